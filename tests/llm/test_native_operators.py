"""Chat format, exact copies and licence statements against plain models, on rows made up here."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from scorewright.llm import chat_format, exact_dedup, license_scan
from tests.llm.odd_rows import documents, odd_documents

TURNS = "conv_id long, turn long, role string, text string, formatted string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_chat_reads_back(spark):
    # Made-up turns: control strings, backslashes, nulls, repeated rows, one role twice in a row.
    texts = ["hello", "<|end|>", "\\<|more|>", "\\", "<", "|text|>", "", None, "a\\|b<|", "\\### Assistant: </turn> ok", "é\n\n🙂"]
    rows = [(c, t, role, texts[(c * 7 + t) % len(texts)], "x")
            for c in range(1, 12) for t, role in enumerate(["system", "user", "user", "assistant", "assistant", None, "user<|text|>"])]
    rows += [rows[0], rows[0], (None, 1, "user", "no id", None), (50, None, "assistant", "no turn", None)]
    table = spark.createDataFrame(rows, TURNS)
    said = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        said[conv].append((-1 if turn is None else turn, role or "", text or ""))
    back = {r.conv_id: [tuple(t) for t in r.turns] for r in chat_format.format_conversations(table)
            .select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert back == {conv: [turn[1:] for turn in sorted(turns)] for conv, turns in said.items()}
    for r in chat_format.conversation_digests(table).collect():
        turns = sorted(said[r.conv_id])
        loss = "".join(text for _, role, text in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), sha("".join(f"{role}\n{text}\n" for _, role, text in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss))


def test_chat_merges_turns_of_one_role(spark):
    rows = [(1, 1, "user", "b", None), (1, 0, "user", "a", None), (1, 2, "assistant", "c", None)]
    text = chat_format.format_conversations(spark.createDataFrame(rows, TURNS)).first().formatted
    assert text == "<|turn|>user<|text|>a<|more|>b<|end|><|turn|>assistant<|text|>c<|end|>"
    assert chat_format.conversation_digests(spark.createDataFrame([], TURNS)).count() == 0


def expected_copies(rows):
    ids = defaultdict(list)
    for doc_id, text in rows:
        ids[text or ""].append(doc_id)
    return Counter((i, max(ids[t or ""]), len(ids[t or ""]), i == max(ids[t or ""]), sha(t or "")) for i, t in rows)


def test_exact_copies(spark):
    rows = [(i, t) for i, t in enumerate(["a", "b", "a", None, "", "A", "a ", "é", "é", "x" * 200_000, "x" * 200_000] + ["hot"] * 50)]
    rows.append(rows[0])
    assert Counter(map(tuple, exact_dedup.exact_dedup(documents(spark, rows)).collect())) == expected_copies(rows)


def test_exact_copies_tell_texts_of_one_digest_apart(spark):
    rows = [(i, f"text {i % 9}") for i in range(60)]
    weak = exact_dedup.exact_dedup(documents(spark, rows), digest=lambda text: (F.length(text) * 0).cast("string"))
    assert Counter(map(tuple, weak.collect())) == expected_copies(rows)


def test_license_places(spark):
    texts = ["Released under the MIT License.", "under the mit license under the MIT-license", "Licensed under CC BY-NC 4.0.", None, "",
             "Apache License, Version 2.0 and apache license version 20", "éunder the mit license", "ünder the mit license",
             "This work is licensed under the GNU General Public License, version 3.", "GNU Lesser General Public License v2.1 or later",
             "nothing to see", "word " * 50_000 + "under the mit license"]
    got = {r.doc_id: r for r in license_scan.license_scan(documents(spark, list(enumerate(texts)))).collect()}
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for i, text in enumerate(texts):
        words = word.findall((text or "").lower())
        places = [k for phrase in license_scan.BASE_PHRASES for k in range(len(words))
                  if words[k: k + len(phrase.split())] == phrase.split()]
        assert (got[i].n_words, got[i].n_base) == (len(words), len(places)), text
        assert (got[i].first_word, got[i].last_word) == (min(places, default=None), max(places, default=None))
    assert [got[i].labels for i in (0, 2, 8, 9, 10)] == ["mit", "cc-by-nc,cc-by-nc-4.0", "gpl-3", "lgpl-2.1+", ""]


def test_longer_statement_covers_shorter(spark):
    rows = [(1, "Creative Commons Attribution-NonCommercial-ShareAlike 4.0"), (2, "creative commons attribution 4.0, and GPLv2")]
    assert {r.doc_id: r.labels for r in license_scan.license_scan(documents(spark, rows)).collect()} == {
        1: "cc-by-nc-sa-4.0", 2: "cc-by-4.0,gpl-2"}


def phrases(pattern: str) -> set[str]:
    """The texts that a licence pattern matches."""
    pattern = pattern.replace("[cs]", "(?:c|s)").replace("s?", "(?:s)?").replace("[^ ]+", "some")
    group = re.search(r"\(\?:([^()]*)\)(\??)", pattern)
    if not group:
        return set(pattern.split("|"))
    options = group[1].split("|") + [""] * len(group[2])
    return {text for option in options for text in phrases(pattern[:group.start()] + option + pattern[group.end():])}


def test_each_licence_phrase_alone_is_found(spark):
    pick, rules = random.Random(2), license_scan.rules()
    texts = {"under MPL 2.0": "mpl-2", "CC0 1.0 Universal": "cc0", "Proprietary and confidential": "proprietary", "Simplified BSD": "bsd-2",
             "New BSD": "bsd-3", "Revised BSD": "bsd-3", "Original BSD": "bsd-4",
             "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
             "Redistribution of source code must retain the above copyright notice": "bsd"}
    for _, _, pattern, _ in rules:
        found = sorted(phrases(pattern))
        for text in pick.sample(found, min(len(found), 4)):
            # The first rule whose pattern covers the whole phrase names it.
            texts.setdefault(text, next(label for _, label, p, _ in rules if re.fullmatch(p, text)))
    got = {r.doc_id: r for r in license_scan.license_scan(documents(spark, list(enumerate(texts)))).collect()}
    lost = [(text, label, got[i].labels) for i, (text, label) in enumerate(texts.items())
            if label not in got[i].labels.split(",") or not got[i].score]
    assert not lost


def test_odd_and_empty_tables(spark):
    for scan in (exact_dedup.exact_dedup, license_scan.license_scan):
        assert scan(documents(spark, [])).count() == 0
        assert scan(odd_documents(spark)).count() == odd_documents(spark).count()
