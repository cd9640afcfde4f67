"""Languages of texts and of the spans inside mixed texts."""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright.llm.words import CACHED_WORDS, FACTOR
from scorewright.session import ship_package

SAMPLE_DOCS = 1000  # labelled documents per language that the model is fitted on, about
GRAMS = 20_000  # most frequent character runs of each language that the model knows
GRAM_SIZES = (1, 2, 3, 4)
SWITCH = 40.0  # log-likelihood that a change of language must gain: that of several words
SMOOTHING = 0.5

# First code points of script ranges, in order, and the scripts from there on.
SCRIPTS = ((0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
           (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"),
           (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
           (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"))
STARTS = [start for start, _ in SCRIPTS]
WORD = regex.compile(r"\p{L}[\p{L}\p{M}]{0,63}")


def script(word: str) -> str:
    """The script range in which a word begins."""
    return SCRIPTS[bisect_right(STARTS, ord(word[0])) - 1][1]


def gram_codes(marked: str) -> np.ndarray:
    """A code for the run of characters from each place on, one row for each of GRAM_SIZES."""
    letters = np.frombuffer(marked.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    rows, code = np.zeros((len(GRAM_SIZES), len(letters)), np.uint64), np.zeros(len(letters), np.uint64)
    for size in GRAM_SIZES:
        code = code[: len(letters) - size + 1] * FACTOR + letters[size - 1:] + np.uint64(1)
        rows[size - 1, : len(code)] = code
    return rows


class Model:
    """Log-likelihoods of character runs by language, and the scripts that each language uses."""

    def __init__(self, counts: list[tuple[str, str, int]]):
        self.languages = sorted({language for language, _, _ in counts})
        rows = {gram: i for i, gram in enumerate(sorted({gram for _, gram, _ in counts}))}
        seen = np.full((len(rows), len(self.languages)), SMOOTHING)
        for language, gram, n in counts:
            seen[rows[gram], self.languages.index(language)] += n
        logs = np.log(seen / seen.sum(0))
        codes = np.array([gram_codes(gram)[len(gram) - 1, 0] for gram in rows], np.uint64)
        order = np.argsort(codes)
        self.codes, self.logs = codes[order], (logs - logs.sum(1, keepdims=True) / max(1, len(self.languages)))[order]
        letters = {gram: seen[i] for gram, i in rows.items() if len(gram) == 1 and WORD.match(gram)}
        self.scripts = {}
        for name in {script(letter) for letter in letters}:
            share = sum(n for letter, n in letters.items() if script(letter) == name) / sum(letters.values())
            self.scripts[name] = np.where(share >= 0.01, 0.0, -100.0)
        self.seen: dict[str, int] = {}
        self.table = np.empty((0, len(self.languages)))

    def fresh(self, words: list[str]) -> np.ndarray:
        """Log-likelihoods of words in each language, from all runs of characters inside them; the
        languages that don't use a word's script fall away."""
        marked = [f"^{word.lower()}$" for word in words]
        sizes = np.fromiter(map(len, marked), np.int64, len(marked))
        starts, ends = np.cumsum(sizes) - sizes, np.repeat(np.cumsum(sizes), sizes)
        total = np.zeros((len(ends), len(self.languages)))
        for size, codes in zip(GRAM_SIZES, gram_codes("".join(marked))):
            at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            known = (self.codes[at] == codes) & (np.arange(len(codes)) + size <= ends)
            total[known] += self.logs[at[known]]
        scores, nowhere = np.add.reduceat(total, starts), np.full(len(self.languages), np.nan)
        return np.nan_to_num(scores + np.array([self.scripts.get(script(word), nowhere) for word in words]))

    def scores(self, words: list[str]) -> np.ndarray:
        """``fresh`` scores of each word.  A task remembers words, and so does the next one in its process."""
        if not len(self.table) or len(self.seen) + len(words) > len(self.table):
            self.seen, self.table = {}, np.empty((max(CACHED_WORDS, len(words)), len(self.languages)))
        new = list(set(words).difference(self.seen))
        if new:
            first = len(self.seen)
            self.table[first: first + len(new)] = self.fresh(new)
            self.seen.update(zip(new, range(first, first + len(new))))
        return self.table[np.fromiter(map(self.seen.__getitem__, words), np.int64, len(words))]


def one_language(scores: np.ndarray, switch: float) -> int | None:
    """The language of all words where no stretch gains ``switch`` by another one, else None.

    A path that leaves the best language for k stretches pays at least k switches, so it can't
    be better than staying."""
    best = int(scores.sum(0).argmax())
    gains = np.vstack([np.zeros(scores.shape[1]), np.cumsum(scores - scores[:, [best]], 0)])
    most = (gains - np.minimum.accumulate(gains, 0)).max()
    return best if most <= switch else None


def viterbi(scores: np.ndarray, switch: float) -> np.ndarray:
    """The most likely language of each word when every change costs ``switch``."""
    came, total = [], [0.0] * scores.shape[1]
    for score in scores.tolist():  # plain numbers: a few languages are too short for arrays
        top = max(total)
        best, least = total.index(top), top - switch
        came.append([language if held >= least else best for language, held in enumerate(total)])
        total = [(held if held >= least else least) + gain for held, gain in zip(total, score)]
    path = [total.index(max(total))]
    for before in came[:0:-1]:
        path.append(before[path[-1]])
    return np.array(path[::-1])


def fit(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Model:
    """Fit on about ``sample_docs`` documents per language of ``labelled`` (doc_id, text, lang),
    chosen by a hash of ``doc_id``.  Without labelled text the model knows no language."""
    labelled = labelled.where("lang is not null and text is not null")
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    chance = F.lit(0.0)
    for language, n in sizes.items():
        chance = F.when(F.col("lang") == language, min(1.0, sample_docs / n)).otherwise(chance)
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) <= chance * (1 << 30)).select("lang", "text")

    words = sample.select("lang", F.explode(F.expr(r"regexp_extract_all(lower(text), '[\\p{L}\\p{M}]+', 0)")).alias("word"))
    words = words.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    marked = F.concat(F.lit("^"), "word", F.lit("$"))

    def of_size(size: int) -> Column:
        return F.when(F.length(marked) >= size, F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(marked) - size + 1, F.lit(1))), lambda i: F.substr(marked, i, F.lit(size)))).otherwise(F.array().cast("array<string>"))

    counts = words.select("lang", "n", F.explode(F.concat(*map(of_size, GRAM_SIZES))).alias("gram")).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    known = counts.withColumn("rank", rank).where(F.col("rank") <= GRAMS)
    return Model([tuple(r) for r in known.select("lang", "gram", "n").collect()])


def identify(docs: DataFrame, model: Model, switch: float = SWITCH) -> DataFrame:
    """One row per document: ``doc_id, lang_pred, score, spans``.

    Words are runs of letters and their marks; a very long run counts as several words.  Viterbi's algorithm gives each word a language, changes being
    costly; ``lang_pred`` holds the most letters, ``score`` is their share times the chance of
    that language against the others over its own words, and ``spans`` lists (lang, start, end)
    in words.  A null text or one without letters, or any text when the model knows no language,
    is ``und`` with score 0 and no span; letters in scripts that no known language uses count for
    none, and a text of such letters alone gets the first language with score 0.  Repeated rows
    give repeated rows.  Needs ``doc_id, text``; an empty table gives no row."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def one(text: str | None) -> tuple[str, float, list]:
        words = WORD.findall(text or "")
        if not words or not shared.value.languages:
            return "und", 0.0, []
        scores = shared.value.scores(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        single = one_language(scores, switch)
        path = np.full(len(words), single) if single is not None else viterbi(scores, switch)
        held = np.bincount(path, sizes * scores.any(1), minlength=scores.shape[1])
        best = int(held.argmax())
        against = scores[path == best].sum(0)
        chance = 1 / np.exp(np.clip(against - against[best], -700, 700)).sum() if held[best] else 0.0
        ends = [*np.flatnonzero(np.diff(path)) + 1, len(path)]
        names = shared.value.languages
        return names[best], float(min(1.0, chance * held[best] / sizes.sum())), [
            {"lang": names[path[a]], "start": int(a), "end": int(b)} for a, b in zip([0, *ends], ends)]

    def run(batches):
        span = pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            found = [one(text.as_py()) for text in batch.column("text")]
            names, scores, spans = zip(*found) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, pa.list_(span))],
                                             ["doc_id", "lang_pred", "score", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, spans array<struct<lang: string, start: bigint, end: bigint>>")


def held_out() -> Column:
    """A quarter of the documents, by checksum of their id, that no model is fitted on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_of_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, spans`` for all documents, by a model fitted on the
    labels of those not held out."""
    model = fit(docs.where(~held_out()).select("doc_id", "text", "lang"))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")
