"""Lines that repeat across documents, word for word or nearly, kept once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm import similar
from scorewright.llm.graph import components
from scorewright.llm.tables import if_small, passing, settled
from scorewright.session import ship_package

SIMILARITY = 0.8
SHINGLE_CHARS = 5
BANDS, ROWS = 15, 5  # a pair at the similarity shares a band with a chance of 99.7 %
PIECE = 1 << 19  # characters hashed at once, so that the arrays stay in the processor's cache


def _hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of SHINGLE_CHARS characters of the lines put end to end, and the two
    bounds of each line's own runs."""
    codes = np.frombuffer("\n".join([*lines, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    h, size = codes, 1
    while size * 2 <= SHINGLE_CHARS:
        h = h[:-size] * np.uint32(0x9E3779B1) + (h[size:] ^ (h[size:] >> np.uint32(15)))
        size *= 2
    rest = SHINGLE_CHARS - size
    h = h[: len(h) - rest] * np.uint32(0x85EBCA77) + h[rest:]
    h ^= h >> np.uint32(13)
    h *= np.uint32(0xC2B2AE3D)
    h ^= h >> np.uint32(16)
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    starts = np.cumsum(sizes + 1) - sizes - 1
    return h, np.stack([starts, starts + sizes - SHINGLE_CHARS + 1], 1).ravel()


def _bands(lines: list[str]) -> np.ndarray:
    """MinHash band keys of each line, one row per line."""
    h, bounds = _hashes(lines)
    seeds = np.random.default_rng(1).integers(1, 2**32, (BANDS * ROWS, 2), np.uint32)
    keys = np.empty((len(lines), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(lines), band, np.uint64)
        for factor, offset in seeds[band * ROWS: (band + 1) * ROWS]:
            low = np.minimum.reduceat(h * (factor | np.uint32(1)) + offset, bounds)[::2]
            key = (key ^ low) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(32)
        keys[:, band] = key
    return keys.view(np.int64)


def _pieces(lines: list[str]):
    """The lines in runs of about PIECE characters."""
    piece, size = [], 0
    for line in lines:
        piece.append(line)
        size += len(line)
        if size >= PIECE:
            yield piece
            piece, size = [], 0
    if piece:
        yield piece


def _sketched(lines: DataFrame) -> DataFrame:
    """``digest, bands`` of each line; a line too short for a shingle has no bands."""
    def make(batches):
        for batch in batches:
            if batch.num_rows:
                found = batch.column("line").to_pylist()
                long = [len(line) >= SHINGLE_CHARS for line in found]
                keys = np.concatenate([np.empty((0, BANDS), np.int64), *map(_bands, _pieces([line for line, fits in zip(found, long) if fits]))])
                ends = pa.array(np.cumsum([0, *long], dtype=np.int32) * np.int32(BANDS))
                yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.ListArray.from_arrays(ends, pa.array(keys.ravel()))], ["digest", "bands"])

    return lines.select("digest", "line").mapInArrow(make, "digest binary, bands array<bigint>")


def _distinct(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each line, one line after the other, and the line of each."""
    h, bounds = _hashes(lines)
    starts, ends = bounds[::2], bounds[1::2]
    sizes = ends - starts
    at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    both = np.repeat(np.arange(len(lines), dtype=np.uint64) << np.uint64(32), sizes) | h[at]
    both.sort()
    both = both[np.append(True, both[1:] != both[:-1])]
    return both.astype(np.uint32), (both >> np.uint64(32)).astype(np.int64)


def _parities(lines: DataFrame) -> DataFrame:
    """``id, size, bits``: the number of each line's shingles and their parities for ``promising``."""
    def make(batches):
        for batch in batches:
            at = 0
            for piece in _pieces(batch.column("line").to_pylist()):
                items, line = _distinct(piece)
                ends = pa.array(np.arange(len(piece) + 1, dtype=np.int32) * similar.WORDS)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(at, len(piece)), pa.array(np.bincount(line, minlength=len(piece)).astype(np.int32)),
                    pa.ListArray.from_arrays(ends, pa.array(similar.parities(items, line, len(piece))))], ["id", "size", "bits"])
                at += len(piece)

    return lines.select("id", "line").mapInArrow(make, "id bigint, size int, bits array<bigint>").dropDuplicates(["id"])


def _with_shingles(table: pa.Table) -> pa.Table:
    """``table`` with ``items``, the hashes of each line's shingles."""
    items, sizes = [np.empty(0, np.uint32)], [np.zeros(1, np.int64)]
    for piece in _pieces(table.column("line").to_pylist()):
        found, line = _distinct(piece)
        items.append(found)
        sizes.append(np.bincount(line, minlength=len(piece)))
    ends = np.cumsum(np.concatenate(sizes)).astype(np.int32)
    return table.append_column("items", pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(items).view(np.int32))))


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, line_no`` (from 0) of every line that repeats another one and is not the one kept.

    Lines, in lower case, match when the sets of their five-character shingles have a Jaccard
    similarity of ``similarity`` or more; chains of matches form a component, of which the line
    with the smallest document and number stays.  Lines under five characters match when
    they are equal.  Blank lines of any length part paragraphs and stay."""
    ship_package(docs.sparkSession)
    # A line that starts above the blank is not blank, which spares most lines the pattern.
    written = (F.col("line") >= "!") | F.rlike("line", F.lit(r"\S"))
    with passing(docs.sparkSession):
        lines = settled(docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split(F.lower("text"), "\n")).alias("line_no", "line"))
                        .where(written).withColumn("digest", F.unhex(F.md5("line"))), "all_lines", "zstd")
        groups = if_small(_groups(lines, similarity))
        repeated = settled(lines.select("doc_id", "line_no", "digest").join(groups, "digest").select("doc_id", "line_no", "root"), "repeated")
        kept = repeated.groupBy("root").agg(F.min(F.struct("doc_id", "line_no")).alias("kept"))
        return settled(repeated.join(if_small(settled(kept, "kept")), "root").where(F.struct("doc_id", "line_no") != F.col("kept"))
                       .select("doc_id", "line_no"), "drops", keep=True)


def _groups(lines: DataFrame, similarity: float) -> DataFrame:
    """``digest, root`` of every line that has an exact or near copy; copies share their root."""
    with passing(lines.sparkSession):
        texts = settled(_sketched(lines).groupBy("digest", "bands").agg(F.count(F.lit(1)).alias("copies"))
                        .withColumn("id", F.monotonically_increasing_id()), "lines")
        copied = settled(texts.where("copies > 1").select("digest"), "copied", keep=True)
        keys = texts.select("id", F.explode("bands").alias("key"))
        sizes = settled(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "sizes")
        shared = settled(keys.join(if_small(sizes), "key"), "bands")
        met = settled(similar.few_cells(shared.where(F.col("n") <= similar.FEW))
                      .union(similar.many_cells(shared.where(F.col("n") > similar.FEW)).select("cell", "id")).distinct(), "met")
        sharing = if_small(settled(texts.select("digest", "id").join(met.select("id").distinct(), "id"), "sharing", keep=True))
        cells = settled(similar.promising(met, _parities(lines.join(sharing, "digest")), similarity), "cells", keep=True)
    compared = if_small(settled(sharing.join(cells.select("id").distinct(), "id").select("digest", "id"), "compared"))
    # Lines take a fraction of the room of their shingles, which are cut where they are compared.
    sets = settled(lines.join(compared, "digest").dropDuplicates(["digest"]).select("id", "line"), "sets")
    near = components(similar.links(cells, sets, similarity, _with_shingles)).join(compared, F.col("node") == F.col("id"))
    # Eight bytes name a component of near copies, sixteen a line that has exact copies only.
    near = near.select("digest", F.unhex(F.lpad(F.hex("root"), 16, "0")).alias("root"))
    return settled(copied.join(near, "digest", "full").select("digest", F.coalesce("root", "digest").alias("root")), "groups")


def line_dedup(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``lines_dropped``, their number.

    All rows and other columns stay, except a column already named ``lines_dropped``.  A null
    text and a row with a null ``doc_id`` stay as they are; a text whose lines are all kept
    elsewhere becomes empty.  Rows that repeat a ``doc_id`` lose the same lines.  Needs ``doc_id,
    text``; an empty table gives no row."""
    drops = repeated_lines(docs, similarity)
    by_doc = if_small(drops.groupBy("doc_id").agg(F.collect_set("line_no").alias("dropped")), drops)
    # The lines are a column of their own, so that they are cut once and not for each kept line.
    wide = docs.drop("lines_dropped").alias("d").join(by_doc.alias("x"), F.col("d.doc_id") == F.col("x.doc_id"), "left").select(
        F.struct("d.*").alias("doc"), F.col("x.dropped").alias("dropped"),
        F.when(F.col("x.dropped").isNotNull(), F.split("d.text", "\n")).alias("lines"))
    stay = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped"), lambda i: F.get("lines", i))
    cleaned = F.when(F.col("dropped").isNull(), F.col("doc.text")).otherwise(F.array_join(stay, "\n")).alias("text")
    return wide.select(*[cleaned if name == "text" else F.col(f"doc.`{name}`") for name in docs.columns if name != "lines_dropped"],
                       F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("lines_dropped"))
