"""Licence statements in texts, found by an ordered list of word patterns in Spark expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Statements that always count, with their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

LICENCE = "licen[cs]e"
VERSION = "(?:version |v |ver |v)?"

# Names with versions: keyword, label, pattern of the name, versions as words.  A keyword is part of
# every text that its pattern matches, between words with two spaces.
VERSIONED = (
    ("affero", "agpl", f"(?:gnu )?affero general public {LICENCE}", ("1", "3")),
    ("lesser", "lgpl", f"(?:gnu )?lesser general public {LICENCE}", ("2 1", "3")),
    ("library", "lgpl", f"(?:gnu )?library general public {LICENCE}", ("2",)),
    ("general", "gpl", f"(?:gnu )?general public {LICENCE}", ("1", "2", "3")),
    ("documentation", "gfdl", f"(?:gnu )?free documentation {LICENCE}", ("1 1", "1 2", "1 3")),
    ("agpl", "agpl", "(?:gnu )?agpl", ("1", "3")),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", ("2", "2 1", "3")),
    ("gpl", "gpl", "(?:gnu )?gpl", ("1", "2", "3")),
    ("apache", "apache", f"apache(?: software)?(?: {LICENCE})?", ("1", "1 1", "2")),
    ("mozilla", "mpl", f"mozilla public {LICENCE}", ("1", "1 1", "2")),
    (" mpl ", "mpl", "mpl", ("1", "1 1", "2")),
    ("eclipse", "epl", f"eclipse public {LICENCE}", ("1", "2")),
    ("european", "eupl", f"european union public {LICENCE}", ("1", "1 1", "1 2")),
    ("development", "cddl", f"common development and distribution {LICENCE}", ("1", "1 1")),
    ("academic", "afl", f"academic free {LICENCE}", ("1 1", "1 2", "2", "2 1", "3")),
    ("open", "osl", f"open software {LICENCE}", ("1", "1 1", "2", "2 1", "3")),
    ("artistic", "artistic", f"artistic {LICENCE}", ("1", "2")),
    ("boost", "bsl", f"boost software {LICENCE}", ("1",)),
    ("python", "psf", f"python(?: software foundation)? {LICENCE}", ("2",)),
    ("php", "php", f"php {LICENCE}", ("3", "3 01")),
    ("zope", "zpl", f"zope public {LICENCE}", ("1 1", "2", "2 1")),
    ("database", "odbl", f"open(?: data commons)? database {LICENCE}", ("1",)),
    ("font", "ofl", f"(?:sil )?open font {LICENCE}", ("1", "1 1")),
)

# Clauses of Creative Commons licences: label, short form, long form.
CLAUSES = (
    ("cc-by-nc-sa", "by nc sa", "attribution non(?: )?commercial share(?: )?alike"),
    ("cc-by-nc-nd", "by nc nd", "attribution non(?: )?commercial no(?: )?deriv(?:ative|ative works|atives|s)"),
    ("cc-by-nc", "by nc", "attribution non(?: )?commercial"),
    ("cc-by-sa", "by sa", "attribution share(?: )?alike"),
    ("cc-by-nd", "by nd", "attribution no(?: )?deriv(?:ative|ative works|atives|s)"),
    ("cc-by", "by", "attribution"),
)
CLAUSE_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")

# Names without versions: keyword, label, pattern.
NAMED = (
    ("mit", "mit", f"(?:the |under |an )?mit {LICENCE}"),
    ("hereby", "mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("bsd", "bsd-2", "(?:2|two) clause(?: simplified)? bsd|bsd (?:2|two) clause|simplified bsd"),
    ("bsd", "bsd-3", "(?:3|three) clause(?: new| revised)? bsd|bsd (?:3|three) clause|(?:new|revised) bsd"),
    ("bsd", "bsd-4", "(?:4|four) clause bsd|bsd (?:4|four) clause|original bsd"),
    ("redistribution", "bsd", "redistributions? (?:of|in) source code must retain the above copyright notice"),
    ("bsd", "bsd", f"(?:0bsd|bsd(?: style)? {LICENCE})"),
    ("isc", "isc", f"isc {LICENCE}"),
    ("zlib", "zlib", f"zlib(?: libpng)? {LICENCE}"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("unencumbered", "unlicense", "free and unencumbered software released into the public domain"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("creative", "cc0", "creative commons zero"),
    ("domain", "public-domain", "(?:in|into|to) the public domain|public domain dedication"),
    ("reserved", "all-rights-reserved", "all rights reserved"),
    ("proprietary", "proprietary", f"proprietary(?: and confidential| software {LICENCE}| {LICENCE})"),
)


def rules() -> list[tuple[str, str, str, float]]:
    """(keyword, label, pattern, weight) in order of priority: versioned names before bare ones,
    longer clause lists before those they contain."""
    found = []
    for keyword, label, name, versions in VERSIONED:
        for v in sorted(versions, key=len, reverse=True):
            number = f"{v}(?: 0)?" if " " not in v else v
            tag = f"{label}-{v.replace(' ', '.')}"
            found.append((keyword, f"{tag}+", f"{name} {VERSION}{number} or (?:any |at your option any )?later", 1.0))
            found.append((keyword, tag, f"{name} {VERSION}{number}(?: only)?", 1.0))
    for short_form in ("gpl", "lgpl", "agpl", "mpl"):
        for v in ("3", "2", "1"):
            found.append((f"{short_form}v{v}", f"{short_form}-{v}", f"{short_form}v{v}(?: 0)?", 1.0))
    for label, short, long in CLAUSES:
        for v in CLAUSE_VERSIONS:
            tag = f"{label}-{v.replace(' ', '.')}"
            found.append(("creative", tag, f"creative commons {long}(?: {LICENCE})? {VERSION}{v}(?: international| unported| generic)?", 1.0))
            found.append(("cc  by", tag, f"cc {short} {VERSION}{v}", 1.0))
            found.append(("creativecommons", tag, f"creativecommons org licenses {short} {v}", 1.0))
        found.append(("creative", label, f"creative commons {long}", 0.9))
        found.append(("cc  by", label, f"cc {short}", 0.9))
    found += [(keyword, label, pattern, 0.9) for keyword, label, pattern in NAMED]
    found += [(keyword, label, name, 0.8) for keyword, label, name, _ in VERSIONED if label != "apache"]
    found.append(("apache", "apache", f"apache(?: software)? {LICENCE}", 0.8))
    found.append(("commons", "cc", f"creative commons(?: {LICENCE})?", 0.6))
    found.append(("licen", "unnamed", f"(?:licen[cs]ed|released|distributed|available) under (?:the |a |an )?(?:terms of )?[^ ]+ {LICENCE}", 0.4))
    return found


def keywords() -> list[str]:
    """Strings of which every text with a licence statement holds one."""
    found = set()
    for keyword, _, pattern, _ in rules():
        fixed = pattern
        while "(" in fixed:  # what is left stands in every match, unless it has alternatives
            fixed = re.sub(r"\([^()]*\)\??", "", fixed)
        found.add("licen" if LICENCE in fixed and "|" not in fixed else keyword)
    return sorted(k for k in found if not any(other != k and other in k for other in found))


def spaced(text: Column) -> Column:
    """The words of a text, each between two spaces of its own: `` a  b  c ``.

    A-Z count as lower case; a word is a run of digits, a to z and non-ASCII characters."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.trim(F.regexp_replace(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", "  "))
    return F.when(words == "", "").otherwise(F.concat(F.lit(" "), words, F.lit(" ")))


def _n_words(words: Column) -> Column:
    return ((F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit("")))) / 2).cast("long")


def _pattern(words: str) -> str:
    return f" (?:{words.replace(' ', '  ')}) "


def _signatures(words: Column) -> Column:
    """Labels and weight that the ordered rules give.  A rule's matches are blanked out, so a
    later rule can't match inside or across an interval that an earlier one has claimed."""
    listed = F.array(*[F.struct(F.lit(k).alias("keyword"), F.lit(label).alias("label"),
                                F.lit(_pattern(p)).alias("pattern"), F.lit(w).alias("weight"))
                       for k, label, p, w in rules()])
    start = F.struct(words.alias("text"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("weight"))

    def apply(seen: Column, rule: Column) -> Column:
        hit = F.contains(seen["text"], rule["keyword"]) & F.rlike(seen["text"], rule["pattern"])
        return F.when(hit, F.struct(
            F.regexp_replace(seen["text"], rule["pattern"], F.lit(" # ")).alias("text"),
            F.array_append(seen["labels"], rule["label"]).alias("labels"),
            F.greatest(seen["weight"], rule["weight"]).alias("weight"))).otherwise(seen)

    return F.aggregate(listed, start, apply)


def license_scan(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score``.

    ``n_base`` counts all places of the base phrases, ``first_word`` and ``last_word`` are the
    smallest and largest word position where one starts (null without any), ``labels`` joins the
    base labels and those of the ordered rules, and ``score`` is the weight of the surest one (0
    without any).  Null and empty texts have no words and no labels; repeated rows give repeated
    rows.  Needs ``doc_id, text``; an empty table gives no row."""
    words = docs.select("doc_id", spaced(F.col("text")).alias("words")).withColumn("n_words", _n_words(F.col("words")))
    places, firsts, lasts, labels = [], [], [], []
    for phrase, label in BASE_PHRASES.items():
        sought = f" {phrase.replace(' ', '  ')} "
        found = F.contains("words", F.lit(sought))
        places.append(F.when(found, (F.length("words") - F.length(F.replace("words", F.lit(sought), F.lit("")))) / len(sought)).otherwise(0).cast("long"))
        firsts.append(F.when(found, _n_words(F.substring_index("words", sought, 1))))
        lasts.append(F.when(found, F.col("n_words") - _n_words(F.substring_index("words", sought, -1)) - len(phrase.split())))
        labels.append(F.when(found, F.lit(label)))
    any_keyword = F.lit(False)
    for keyword in keywords():
        any_keyword = any_keyword | F.contains("words", F.lit(keyword))
    scanned = words.select(
        "doc_id", "n_words", sum(places[1:], places[0]).alias("n_base"),
        F.least(*firsts).alias("first_word"), F.greatest(*lasts).alias("last_word"),
        F.array_compact(F.array(*labels)).alias("base"),
        F.when(any_keyword, _signatures(F.col("words"))).alias("found"))
    joined = F.array_sort(F.array_distinct(F.concat("base", F.coalesce("found.labels", F.array().cast("array<string>")))))
    return scanned.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort("base"), ",").alias("base_labels"), F.array_join(joined, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("found.weight", F.lit(0.0))).alias("score"))
