"""From shared keys to links between similar sets, without listing the pairs of a group.

Both near-duplicate operators hash sets to keys that similar sets are likely to share.  Members
of a key are dealt to cells of bounded size, each checked by one task at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.tables import settled

FEW = 64  # members of a key that are compared at once
CHUNK = 2048  # members in each half of a large key's cells
WORDS = 8  # 64-bit words of parities kept of a set


def crowded(members: DataFrame) -> DataFrame:
    """The rows of ``members`` (key, id, ...) whose key has more than one, with their number ``n``."""
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return members.join(sizes, "key")


def few_cells(members: DataFrame) -> DataFrame:
    """``cell, id`` of small keys; keys with the same members give one cell."""
    groups = members.groupBy("key").agg(F.array_sort(F.collect_list("id")).alias("ids")).select("ids").distinct()
    return groups.select(F.xxhash64("ids").alias("cell"), F.explode("ids").alias("id"))


def many_cells(members: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """``cell, id, own, chunks`` of keys of any size ``n``: members are dealt to chunks, and every
    two chunks meet in one cell, so each pair meets although no task holds more than two chunks.
    Pairs of one chunk, ``own``, meet in each of its cells."""
    dealt = members.withColumn("chunks", F.ceil(F.col("n") / chunk).cast("int"))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).where("chunks = 1 or own <> other")
    return met.select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "id", "own", "chunks")


def by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole cells, from batches in order of ``cell``; holds one batch and one cell."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        cell = table.column("cell").to_numpy()
        last = int(np.flatnonzero(cell != cell[-1])[-1]) + 1 if cell[0] != cell[-1] else 0
        if last:
            yield table.slice(0, last)
        rest = table.slice(last)
    if rest is not None:
        yield rest


class Sets:
    """The sets of some whole cells, their items coded from 0."""

    def __init__(self, table: pa.Table):
        items = table.column("items").combine_chunks()
        offsets = items.offsets.to_numpy()
        self.starts, self.sizes = offsets[:-1] - offsets[0], np.diff(offsets)
        self.codes = np.unique(items.flatten().to_numpy(), return_inverse=True)[1]
        self.mark = np.zeros(self.codes.max(initial=0) + 1, bool)
        cell = table.column("cell").to_numpy()
        bounds = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1).tolist(), len(cell)]
        self.cells = [np.arange(start, end) for start, end in zip(bounds, bounds[1:])]

    def near(self, i: int, others: np.ndarray, similarity: float) -> np.ndarray:
        """Which of ``others`` have a Jaccard similarity of ``similarity`` or more with set ``i``."""
        size, sizes = self.sizes[i], self.sizes[others]
        hits = (sizes >= size * similarity) & (sizes * similarity <= size)
        others, sizes = others[hits], sizes[hits]
        if not len(others):
            return hits
        own = self.codes[self.starts[i]: self.starts[i] + size]
        self.mark[own] = True
        first = np.cumsum(sizes) - sizes
        picked = self.codes[np.arange(sizes.sum()) + np.repeat(self.starts[others] - first, sizes)]
        common = np.add.reduceat(self.mark[picked], first, dtype=np.int64)
        self.mark[own] = False
        hits[hits] = common >= similarity * (size + sizes - common) - 1e-9
        return hits


def connected(sets: Sets, waiting: np.ndarray, similarity: float) -> Iterator[tuple[int, int]]:
    """Links that join all sets of a cell which similar pairs join.  Sets that have a link leave
    the search, so a group of near copies costs one comparison each."""
    while len(waiting) > 1:
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            i = reached.pop()
            hits = sets.near(i, waiting, similarity)
            if hits.any():
                found, waiting = waiting[hits], waiting[~hits]
                yield from ((i, j) for j in found)
                reached.extend(found)


def with_items(cells: DataFrame, sets: DataFrame) -> DataFrame:
    """``cells`` (cell, id, ...) with the ``items`` of each id, the rows of a cell side by side."""
    return cells.join(sets, "id").repartition("cell").sortWithinPartitions("cell")


def parities(items: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Whether each of 64 * WORDS slots, to which 32-bit hashes are dealt, holds an odd number of
    the ``items`` of a set, for the sets 0 to ``n`` that ``owner`` names.  An item that only one of
    two sets has changes one slot, so two sets differ in at least as many items as slots."""
    slots = owner * (64 * WORDS) + items % np.uint32(64 * WORDS)
    return np.packbits((np.bincount(slots, minlength=n * 64 * WORDS) & 1).astype(bool)).view(np.int64)


def promising(cells: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """``cells`` (cell, id) without the members that the ``sketches`` (id, size, bits) show to be
    similar to no other one of their cell; no similar pair is lost.  Cells left with the same
    members become one."""
    share = (1 - similarity) / (1 + similarity)  # of both sizes, that similar sets differ in at most

    def find(batches):
        for table in by_cell(batches):
            cell, ids, size = (table.column(name).to_numpy() for name in ("cell", "id", "size"))
            bits = table.column("bits").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, WORDS)
            near, left, step = np.zeros(len(cell), bool), np.arange(len(cell)), 0
            while len(left):
                step += 1
                left = left[left + step < len(cell)]
                left = left[cell[left] == cell[left + step]]
                a = left[~(near[left] & near[left + step])]
                apart = np.bitwise_count(bits[a] ^ bits[a + step]).sum(1)
                a = a[apart <= share * (size[a] + size[a + step]) + 1e-6]
                near[a] = near[a + step] = True
            if near.any():
                cell, ids = cell[near], ids[near]
                mixed = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
                mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
                first = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
                names = np.repeat(np.add.reduceat(mixed ^ (mixed >> np.uint64(32)), first), np.diff(np.append(first, len(cell))))
                yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(ids)], ["cell", "id"])

    return with_items(cells, sketches).mapInArrow(find, "cell bigint, id bigint").distinct()


def links(cells: DataFrame, sets: DataFrame, similarity: float, read: Callable[[pa.Table], pa.Table] | None = None) -> DataFrame:
    """Links (a, b) that join the ids of all pairs in a cell whose sets reach ``similarity``.
    ``read`` adds the ``items`` to tables of ``sets`` that come without."""
    def find(batches):
        for table in by_cell(batches):
            ids, here = table.column("id"), Sets(read(table) if read else table)
            pairs = [pair for cell in here.cells for pair in connected(here, cell, similarity)]
            if pairs:
                a, b = np.array(pairs).T
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(a)).combine_chunks(), ids.take(pa.array(b)).combine_chunks()], ["a", "b"])

    kind = cells.schema["id"].dataType.simpleString()
    return settled(with_items(cells, sets).mapInArrow(find, f"a {kind}, b {kind}"), "similar")
