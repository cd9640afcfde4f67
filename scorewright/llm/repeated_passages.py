"""Removal of passages that an earlier document already holds, byte by byte.

A byte goes when it lies in a string of ``WINDOW`` bytes that also starts in a document with a smaller
id.  Two documents share such a string only if they share its least q-gram (by hash), so each text is cut
into runs of windows with the same least q-gram, and all runs with one q-gram meet in one cell.

Within a cell the strings are sorted the way bucket-pointer refinement sorts suffixes: buckets of
equal 8-grams are refined by the bucket identifiers found 8 bytes on, the result by its own identifiers
16 bytes on, and so on up to ``WINDOW`` bytes.  Places alone in their bucket drop out.

Runs that repeat word for word are settled first, within each task before anything is shuffled, so a
passage that most documents share reaches its cell a few times only.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.llm.packed import byte_columns, from_byte_columns, packed, unpacked
from scorewright.session import ship_package

WINDOW = 50
GRAM = 12
SPAN = WINDOW - GRAM + 1  # q-grams in a window; below 64, so that six bits tell them apart
PART = 1_000_000  # bytes of text or of runs that are hashed or sorted at once
SLICE = 6_000_000  # bytes of text whose repeated runs a task settles itself
CELL = 6_000_000  # bytes of text whose runs one cell receives, on average
FIRST = -(1 << 63)  # stands for a null id
SPARE = bytes(16)  # after a buffer of texts, so that numbers can be read at each place

SPANS = "id long, copy int, start long, stop long"


def _at_every_byte(data: np.ndarray, size: int, first: int = 0) -> np.ndarray:
    """The eight bytes from each place on, as one number."""
    return np.ndarray((size,), np.uint64, data, first, (1,))


def _mixed(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """An even hash of q-grams, given by their first and their last eight bytes."""
    h = low * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(32)
    h += high
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    return (h ^ (h >> np.uint64(32))) >> np.uint64(6)


def _least(values: np.ndarray, span: int) -> np.ndarray:
    """The least of each ``span`` consecutive values."""
    size = 1
    while size * 2 <= span:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return values if size == span else np.minimum(values[: size - span], values[span - size:])


def _strings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The strings at ``starts``, which may overlap; all are longer than twelve bytes."""
    views = np.zeros(len(starts), np.dtype([("length", "<i4"), ("prefix", "<u4"), ("buffer", "<i4"), ("start", "<i4")]))
    views["length"], views["start"] = lengths, starts
    views["prefix"] = np.ndarray((len(data) - 3,), np.uint32, data, 0, (1,))[starts]
    found = pa.Array.from_buffers(pa.binary_view(), len(starts), [None, pa.py_buffer(views), pa.py_buffer(data)])
    return found.cast(pa.large_binary())


def _codes(strings: pa.Array) -> np.ndarray:
    """Equal numbers for equal strings, from 0 in order of first appearance."""
    return strings.dictionary_encode().indices.to_numpy(zero_copy_only=False)


def _runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """The runs of a buffer of texts that stop at ``ends``: text, start, length, place of the least
    q-gram after the start, and its hash.  ``data`` ends with ``SPARE``."""
    found, begin = [], 0
    for texts in np.split(np.arange(len(ends)), np.flatnonzero(np.diff(ends // PART)) + 1):
        text, start, *rest = _runs_of_part(data[begin:], ends[texts] - begin)
        found.append((text + texts[0], start + begin, *rest))
        begin = int(ends[texts[-1]])
    return tuple(np.concatenate(arrays) for arrays in zip(*found))


def _runs_of_part(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    size = int(ends[-1])
    grams = _mixed(_at_every_byte(data, size), _at_every_byte(data, size, GRAM - 8))
    places = np.arange(size, dtype=np.uint64) & np.uint64(63)
    least = _least(grams << np.uint64(6) | places, SPAN)
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[: len(least)]
    whole = ends[text] - np.arange(len(least)) >= WINDOW
    gram = least >> np.uint64(6)
    fresh = np.ones(len(least), bool)
    fresh[1:] = (gram[1:] != gram[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(fresh & whole)
    last = np.flatnonzero(np.append(fresh[1:] | ~whole[1:], True) & whole)
    place = (least[starts] - starts.astype(np.uint64)) & np.uint64(63)
    return text[starts], starts, last - starts + WINDOW, place.astype(np.uint8), gram[starts]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Texts as (id, copy, offset, bytes), about ``SLICE`` bytes at a time, in order of id.

    A text of over ``PART`` bytes is cut; each part but the last goes on into the next by a window less one byte."""
    held, size = [], 0
    for batch in batches:
        for key, copy, text in zip(*batch.columns):
            key, copy, text = key.as_py(), copy.as_py(), text.as_py()
            for offset in range(0, max(len(text) - WINDOW + 1, 0), PART):
                part = text[offset: offset + PART + WINDOW - 1]
                held.append((key, copy, offset, part))
                size += len(part)
                if size >= SLICE:
                    yield sorted(held, key=lambda t: t[:3])
                    held, size = [], 0
    if held:
        yield sorted(held, key=lambda t: t[:3])


def _cut(cells: int):
    """Texts to runs: one row per slice and cell, and the runs that the slice settles itself."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _slices(batches):
            data = np.frombuffer(b"".join([t[3] for t in texts]) + SPARE, np.uint8)
            ends = np.cumsum([len(t[3]) for t in texts])
            text, starts, lengths, place, gram = _runs(data, ends)
            ids, copies, offsets = (np.array([t[k] for t in texts], np.int64) for k in range(3))
            begin = starts - (ends - np.diff(ends, prepend=0))[text] + offsets[text]
            # Texts ascend by id, so a run's first appearance is in the earliest document of the slice.
            codes = _codes(_strings(data, starts, lengths))
            first = np.full(int(codes.max(initial=-1)) + 1, len(codes))
            np.minimum.at(first, codes, np.arange(len(codes)))
            known = ids[text] > ids[text[first[codes]]]
            rows = []
            if known.any():
                at = np.flatnonzero(known)
                new = (np.diff(at, prepend=-2) > 1) | (np.diff(text[at], prepend=-1) > 0)
                stop = np.append(np.flatnonzero(new)[1:], len(at)) - 1
                spans = ids[text[at[new]]], copies[text[at[new]]], begin[at[new]], begin[at[stop]] + lengths[at[stop]]
                rows.append((int(gram[at[0]] % np.uint64(cells)), True, packed(*spans)))
            rest = np.flatnonzero(~known)
            cell = (gram[rest] % np.uint64(cells)).astype(np.int64)
            order = np.argsort(cell, kind="stable")
            rest, cell = rest[order], cell[order]
            edges = np.flatnonzero(np.diff(cell, prepend=-1))
            for low, high in zip(edges, np.append(edges[1:], len(cell))):
                own = rest[low:high]
                strings = _strings(data, starts[own], lengths[own])
                rows.append((int(cell[low]), False, packed(
                    np.diff(ids[text[own]], prepend=0), copies[text[own]].astype(np.int32), byte_columns(begin[own]),
                    lengths[own].astype(np.int32), place[own], strings.buffers()[2].to_pybytes(), level=3)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=["cell", "settled", "runs"])

    return cut


def _refined(keys: np.ndarray, places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket identifiers of ``places`` by equal keys, for all ``size`` places, and the places that
    share their bucket; the others get the identifier 0."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    shared = counts[inverse] > 1
    buckets = np.zeros(size, np.int64)
    buckets[places[shared]] = inverse[shared] + 1
    return buckets, places[shared]


def _buckets(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose window of ``WINDOW`` bytes occurs more than once in the strings that stop at ``ends``,
    and the bucket of each.  ``data`` ends with ``SPARE``."""
    size = int(ends[-1])
    left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(size)
    buckets, places = _refined(_at_every_byte(data, size)[left >= 8], np.flatnonzero(left >= 8), size)
    known = 8
    while known < WINDOW:
        step = min(known, WINDOW - known)
        places = places[left[places] >= known + step]
        places = places[buckets[places + step] > 0]
        buckets, places = _refined(buckets[places] << 32 | buckets[places + step], places, size)
        known += step
    return places, buckets[places]


def _held_before(strings: pa.Array, lengths: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where strings hold windows of strings with a smaller owner: string, start and end there."""
    ends = np.cumsum(lengths)
    data = np.frombuffer(strings.buffers()[2].to_pybytes()[: int(ends[-1])] + SPARE, np.uint8)
    places, buckets = _buckets(data, ends)
    string = np.searchsorted(ends, places, side="right")
    earliest = np.full(int(buckets.max(initial=0)) + 1, np.iinfo(np.int64).max)
    np.minimum.at(earliest, buckets, owners[string])
    known = earliest[buckets] < owners[string]
    places, string = places[known], string[known]
    new = np.flatnonzero((np.diff(places, prepend=-2) > 1) | (np.diff(string, prepend=-1) > 0))
    last = np.append(new[1:], len(places))[: len(new)] - 1
    base = (ends - lengths)[string[new]]
    return string[new], places[new] - base, places[last] - base + WINDOW


def _match(cell: pa.Table) -> pa.Table:
    """The spans of a cell's runs that an earlier document holds."""
    done = [unpacked(blob) for blob, is_done in zip(cell["runs"].to_pylist(), cell["settled"].to_pylist()) if is_done]
    blobs = [unpacked(blob) for blob, is_done in zip(cell["runs"].to_pylist(), cell["settled"].to_pylist()) if not is_done]
    found = [list(spans) for spans in done]
    if blobs:
        ids = np.concatenate([np.cumsum(b[0]) for b in blobs])
        copies = np.concatenate([b[1] for b in blobs])
        begin = np.concatenate([from_byte_columns(b[2], np.int64) for b in blobs])
        lengths = np.concatenate([b[3] for b in blobs]).astype(np.int64)
        place = np.concatenate([b[4] for b in blobs]).astype(np.int64)
        data = np.frombuffer(b"".join([b[5] for b in blobs]) + SPARE, np.uint8)
        starts = np.cumsum(lengths) - lengths
        codes = _codes(pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(np.append(starts, lengths.sum())), pa.py_buffer(data)]))
        first = np.full(int(codes.max()) + 1, np.iinfo(np.int64).max)
        np.minimum.at(first, codes, ids)
        known = ids > first[codes]
        found.append([ids[known], copies[known], begin[known], begin[known] + lengths[known]])

        # Of each distinct run one is left, in its earliest document.  It may still share windows with others.
        holders = np.flatnonzero(~known)
        holders = holders[np.argsort(codes[holders], kind="stable")]
        sample = np.zeros(len(first), np.int64)
        sample[codes] = np.arange(len(codes))
        at = starts[sample] + place[sample]
        gram = _mixed(_at_every_byte(data, len(data) - 7)[at], _at_every_byte(data, len(data) - 7)[at + GRAM - 8])
        _, inverse, counts = np.unique(gram, return_inverse=True, return_counts=True)
        shared = np.flatnonzero(counts[inverse] > 1)
        shared = shared[np.argsort(inverse[shared], kind="stable")]
        sample, gram = sample[shared], inverse[shared]
        # All runs with one q-gram are compared together, and as many q-grams at once as make up a part.
        part = (np.cumsum(lengths[sample]) // PART)[np.searchsorted(gram, gram)]
        for own in np.split(sample, np.flatnonzero(np.diff(part)) + 1) if len(sample) else ():
            string, start, stop = _held_before(_strings(data, starts[own], lengths[own]), lengths[own], first[codes[own]])
            # The earliest document may hold the run several times.
            code = codes[own][string]
            low, high = (np.searchsorted(codes[holders], code, side=s) for s in ("left", "right"))
            times = high - low
            at = holders[np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())]
            found.append([ids[at], copies[at], begin[at] + np.repeat(start, times), begin[at] + np.repeat(stop, times)])
    columns = [np.concatenate(c) for c in zip(*found)]
    return pa.table([pa.array(columns[0]), pa.array(columns[1].astype(np.int32)), pa.array(columns[2]), pa.array(columns[3])],
                    names=["id", "copy", "start", "stop"])


def _squeezed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed for their way to their spans."""
    for batch in batches:
        texts = pa.array([packed(text, level=3) for text in batch["text"].to_pylist()], pa.binary())
        yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)


def _remains(text: bytes, spans: list[dict] | None) -> tuple[int, int, int, bytes]:
    """Bytes of a text, bytes removed, spans removed, and what is left."""
    kept, end, removed, n = [], 0, 0, 0
    for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
        if start > end or not n:
            kept.append(text[end:start])
            n += 1
        removed += max(stop - max(start, end), 0)
        end = max(end, stop)
    kept.append(text[end:])
    return len(text), removed, n, b"".join(kept)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [_remains(*unpacked(text), spans) for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist())]
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array([sha256(t).hexdigest() for t in columns[3]], pa.string()),
             pa.array(columns[3], pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) without the passages of ``WINDOW`` bytes or more that documents with smaller
    ids hold: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``, and ``kept``, the bytes left, which may end
    within a character.

    Null texts count as empty, and a null id as the smallest.  Rows that repeat an id don't shorten each other.
    An empty table gives no row."""
    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST)).alias("id"), F.lit(0).alias("copy"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    if not rows.groupBy("id").count().where("count > 1").isEmpty():
        rows = rows.withColumn("copy", F.dense_rank().over(Window.partitionBy("id").orderBy("text")))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    runs = rows.select("id", "copy", "text").mapInArrow(_cut(int(size) // CELL + 1), "cell long, settled boolean, runs binary")
    spans = runs.groupBy("cell").applyInArrow(_match, SPANS)
    spans = spans.groupBy("id", "copy").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    texts = rows.mapInArrow(_squeezed, rows.schema)
    found = texts.join(spans, ["id", "copy"], "left").select("doc_id", "text", "spans")
    return found.mapInArrow(_apply, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, "
                                    "n_spans long, kept_sha256 string, kept binary")
