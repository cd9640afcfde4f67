"""Phrases whose words stand together far more often than chance would have it, per language.

A phrase has to occur ``SUPPORT`` times.  The texts are dealt to ``SHARDS`` shards; a phrase that reaches the
support in all of them reaches its ``SHARDS``-th part in one.  So each shard is mined completely at that lower
support, the phrases frequent in any shard are united, and their occurrences in all texts are counted
exactly (partitioning by Savasere, Omiecinski and Navathe, 1995).

Shards grow with the input and are counted by many tasks each.  They are mined for words, then for pairs of
frequent words, then for longer phrases of frequent pairs.  What is frequent so far travels as a table of bits
of fixed size.  It may let other phrases through, which are then counted in vain, but loses none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright.llm.packed import byte_columns, from_byte_columns, packed, unpacked
from scorewright.llm.tables import if_small, settled
from scorewright.llm.words import FACTOR, mixed
from scorewright.session import ship_package

SUPPORT = 100
SHARDS = 8
LONGEST = 5
BEST = 2000
SLICE = 4_000_000  # bytes of text that a task counts at once
CELL = 16_000_000  # bytes of a shard's text whose phrases are added up together, on average
CODE_BITS = 48  # of a phrase's hash while shards are mined
TABLE_BITS = 27  # 16 MB, whatever the input
CHUNK_BITS = 19

BREAK = 2
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")] = 1
KIND[list(b".,;:!?\n\x0b\x0c\r")] = BREAK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"): ord("Z") + 1] += 32


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The texts of one language, about ``SLICE`` bytes of all languages at a time."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            text = text.as_py()
            held.setdefault(lang.as_py(), []).append(text)
            size += len(text)
            if size >= SLICE:
                yield from held.items()
                held, size = {}, 0
    yield from held.items()


def _words(texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words of some texts, and for each word in order its number there and its piece."""
    data = LOWER[np.frombuffer(b"\n".join([*texts, b""]), np.uint8)]
    kind = KIND[data]
    inside = kind == 0
    starts = np.flatnonzero(inside & np.append(True, ~inside[:-1]))
    offsets = np.append(np.cumsum(inside)[starts] - 1, inside.sum()).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    words = words.dictionary_encode()
    return words.dictionary.to_pylist(), words.indices.to_numpy().astype(np.int64), np.cumsum(kind == BREAK)[starts]


def _codes(lang: str, words: list[bytes]) -> np.ndarray:
    """Hashes of the words of a language."""
    seed = xxhash.xxh64_intdigest(lang.encode())
    return np.array([xxhash.xxh64_intdigest(word, seed) for word in words], np.uint64)


def _holds(known: np.ndarray, codes: np.ndarray) -> np.ndarray:
    at = (codes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    return (known[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0


def _phrases(codes: np.ndarray, piece: np.ndarray, known: np.ndarray, sizes: range) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each of the sizes, where phrases start whose shorter parts are ``known`` (words, then pairs), and
    their hashes."""
    starts, hashes = np.arange(len(codes)), codes
    for size in range(1, sizes.stop):
        if size in sizes:
            yield size, starts, hashes
        if size + 1 == sizes.stop:
            return
        if size <= 2:
            keep = _holds(known, hashes)
            starts, hashes = starts[keep], hashes[keep]
            fits = np.zeros(len(codes), bool)
            fits[starts] = True
        last = starts + size
        go = last < len(codes)
        go[go] = (piece[last[go]] == piece[starts[go]]) & fits[last[go] - (size > 1)]
        starts, last = starts[go], last[go]
        hashes = mixed(hashes[go] * FACTOR + codes[last])


def _mine(known, sizes: range, cells: int) -> Callable:
    """The phrases of a slice by hash, and how often each occurs there: one row per cell of its shard."""

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % SHARDS
        for lang, texts in _slices(batches):
            words, found, piece = _words(texts)
            for _, _, hashes in _phrases(_codes(lang, words)[found], piece, known.value, sizes):
                codes, n = np.unique(hashes >> np.uint64(64 - CODE_BITS), return_counts=True)
                edges = np.searchsorted(codes, np.arange(cells + 1, dtype=np.uint64) * np.uint64((1 << CODE_BITS) // cells + 1))
                for cell, (low, high) in enumerate(zip(edges[:-1], edges[1:])):
                    steps = byte_columns(np.diff(codes[low:high], prepend=np.uint64(0)))
                    yield pa.RecordBatch.from_pylist([{"shard": shard, "cell": cell, "phrases": packed(steps, byte_columns(n[low:high]))}])

    return mine


def _frequent(least: int) -> Callable:
    """The places in the table of bits of the phrases that a shard holds at least ``least`` times."""

    def frequent(cell: pa.Table) -> pa.Table:
        held = [unpacked(phrases) for phrases in cell["phrases"].to_pylist()]
        codes = np.concatenate([np.cumsum(from_byte_columns(steps, np.uint64)) for steps, _ in held])
        order = np.argsort(codes)
        codes, n = codes[order], np.concatenate([from_byte_columns(n, np.int64) for _, n in held])[order]
        first = np.flatnonzero(np.diff(codes, prepend=~codes[:1]))
        codes = codes[first][np.add.reduceat(n, first) >= least] if len(first) else codes
        return pa.table({"bit": np.unique(codes >> np.uint64(CODE_BITS - TABLE_BITS)).astype(np.int64)})

    return frequent


def _count(known) -> Callable:
    """The known phrases of a slice, single words included, with their numbers; null for all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _slices(batches):
            words, found, piece = _words(texts)
            yield _counted(lang, [None], [len(found)])
            for size, starts, hashes in _phrases(_codes(lang, words)[found], piece, known.value, range(1, LONGEST + 1)):
                starts = starts[_holds(known.value, hashes)]
                same = found[starts]
                for k in range(1, size):
                    same = np.unique(same * len(words) + found[starts + k], return_inverse=True)[1]
                _, first, n = np.unique(same, return_index=True, return_counts=True)
                rows = found[starts[first, None] + np.arange(size)].tolist()
                yield _counted(lang, [b" ".join([words[w] for w in row]) for row in rows], n)

    return count


def _counted(lang: str, phrases: list[bytes | None], n) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.string()), pa.array(n, pa.int64())],
                                      names=["lang", "phrase", "n"])


def _chunk(places: pd.DataFrame) -> pd.DataFrame:
    bits = np.zeros(1 << CHUNK_BITS, np.uint8)
    bits[places["bit"].to_numpy() % len(bits)] = 1
    return pd.DataFrame({"chunk": [places["chunk"].iloc[0]], "bits": [np.packbits(bits, bitorder="little").tobytes()]})


def _with(known: np.ndarray, places: DataFrame) -> np.ndarray:
    """The table ``known`` with some more bits set."""
    known, size = known.copy(), (1 << CHUNK_BITS) // 8
    chunks = places.withColumn("chunk", F.shiftright("bit", CHUNK_BITS)).groupBy("chunk").applyInPandas(_chunk, "chunk long, bits binary")
    for chunk, bits in chunks.collect():
        known[chunk * size: (chunk + 1) * size] |= np.frombuffer(bits, np.uint8)
    return known


def frequent_phrases(docs: DataFrame, support: int = SUPPORT) -> DataFrame:
    """``lang, phrase, n`` of the phrases of 1 to ``LONGEST`` words that occur at least ``support`` times in a
    language, counted exactly, and of each language's words together (``phrase`` is null)."""
    ship_package(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    cells = int(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (SHARDS * CELL) + 1
    known = np.zeros((1 << TABLE_BITS) // 8, np.uint8)
    for sizes in range(1, 2), range(2, 3), range(3, LONGEST + 1):
        mined = texts.mapInArrow(_mine(context.broadcast(known), sizes, cells), "shard long, cell long, phrases binary")
        known = _with(known, mined.groupBy("shard", "cell").applyInArrow(_frequent(-(-support // SHARDS)), "bit long"))
    counts = texts.mapInArrow(_count(context.broadcast(known)), "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return settled(counts.where((F.col("n") >= support) | F.col("phrase").isNull()), "phrases")


def collocations(docs: DataFrame, support: int = SUPPORT, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words of the language, and
    ``score`` is 1000 a n / (l r), rounded down.  Letters A to Z are lower-cased; phrases don't reach across
    punctuation or lines.  A phrase goes when a longer one holds it each time.  Ties are broken by ``a``, then by
    the phrase's bytes.  Null texts are empty, a null language is ``und``, repeated rows count each time, and an
    empty table gives no row."""
    counted = frequent_phrases(docs, support)
    parts = counted.where("phrase is not null")
    split = parts.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words")).where("size > 1")

    def part(start, length) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    longer = split.where("size > 2").select("lang", "n", F.explode(F.array(part(1, F.col("size") - 1), part(2, F.col("size") - 1))).alias("phrase"))
    held = longer.groupBy("lang", "phrase").agg(F.max("n").alias("within"))
    closed = split.join(held, ["lang", "phrase"], "left").where("within is null or within < n")

    cut = closed.select("lang", "phrase", F.col("n").alias("a"), "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    left = if_small(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")))
    right = if_small(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")))
    sizes = if_small(counted.where("phrase is null").select("lang", "n"))
    scored = cut.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).join(sizes, "lang").withColumn(
        "score", F.expr("cast(1000 as decimal(4,0)) * cast(a as decimal(16,0)) * cast(n as decimal(18,0))"
                        " div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"))
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
