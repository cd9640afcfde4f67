"""Passages of a benchmark inside documents, found although some characters differ.

An item that occurs with at most k errors and is cut into k + 1 pieces leaves one piece
untouched, so exact hits of the pieces lead to every place.  Myers' bit-parallel search then
measures the edit distance there."""

from __future__ import annotations

from collections import defaultdict

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.session import ship_package

ERRORS = 0.1  # edits allowed, as a share of an item's length
BLOCK_CHARS = 2_000_000  # benchmark text searched for in one pass over the documents
SHORT = 40  # characters below which an item must occur letter for letter, as whole words


def normal(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def pieces(item: str, errors: int) -> list[tuple[int, str, tuple]]:
    """Start and text of ``errors + 1`` pieces, and the longer parts (start, end, errors) around each.

    An item is halved, and its errors less one shared out, until no error is left.  If the item
    occurs within its errors, one of the two halves occurs within its own, and so on down to a
    piece.  So a hit of a piece matters only if all parts around it occur there too."""
    def cut(start: int, end: int, errors: int, around: tuple) -> list:
        if not errors:
            return [(start, item[start:end], around)] if end > start else []
        left = (errors - 1) // 2
        middle = start + (end - start) * (left + 1) // (errors + 1)
        around = ((start, end, errors), *around)
        return cut(start, middle, left, around) + cut(middle, end, errors - 1 - left, around)

    return cut(0, len(item), errors, ())


def best_place(item: str, text: str) -> tuple[int, int]:
    """Smallest edit distance between ``item`` and any part of ``text``, and where that part ends."""
    where = defaultdict(int)
    for i, c in enumerate(item):
        where[c] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best, end = distance, 0
    for j, c in enumerate(text, 1):
        same = where.get(c, 0)
        zero = (((same & up) + up) ^ up) | same | down
        rise, fall = down | (full & ~(zero | up)), up & zero
        if rise & last:
            distance += 1
        elif fall & last:
            distance -= 1
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = fall | (full & ~(zero | rise)), rise & zero
        if distance < best:
            best, end = distance, j
    return best, end


def whole_words(text: str, start: int, end: int) -> bool:
    """Whether this part of ``text`` neither begins nor ends inside a word."""
    return not (start and text[start - 1: start + 1].isalnum() or text[end - 1: end + 1].isalnum() and end < len(text))


class Search:
    """All items of one block of the benchmark, sought at once."""

    def __init__(self, items: list[tuple], errors: float):
        self.items = [(item_id, text, int(len(text) * errors) if len(text) >= SHORT else 0) for item_id, text in items]
        found = defaultdict(list)
        for n, (_, text, budget) in enumerate(self.items):
            for start, piece, around in pieces(text, budget):
                found[piece].append((n, start, around[:-1]))
        self.automaton = ahocorasick.Automaton()
        for piece, uses in found.items():
            self.automaton.add_word(piece, (len(piece), uses))
        self.automaton.make_automaton()

    def places(self, text: str) -> list[tuple]:
        """(item_id, distance, n_places) for every item that ``text`` holds within its errors."""
        starts = defaultdict(set)
        for end, (size, uses) in self.automaton.iter(text):
            for n, start, around in uses:
                first, item = end - size + 1 - start, self.items[n][1]
                if len(item) < SHORT:
                    if whole_words(text, first, end + 1):
                        starts[n].add(first)
                elif text.startswith(item, max(first, 0)) or all(
                        best_place(item[a:b], text[max(0, first + a - spare): first + b + spare])[0] <= spare for a, b, spare in around):
                    starts[n].add(first)
        result = []
        for n, at in starts.items():
            item_id, item, budget = self.items[n]
            best, count, free = budget + 1, 0, -len(text)
            at = sorted(at)
            for k, first in enumerate(at):
                if first < free:
                    continue
                if text.startswith(item, first) and first >= 0:
                    distance, free = 0, first + len(item)
                else:
                    low = max(0, first - budget)
                    distance, end = best_place(item, text[low: first + len(item) + budget])
                    free = low + end if distance <= budget else free
                if distance <= budget:
                    best, count = min(best, distance), count + 1
            if count:
                result.append((item_id, best, count))
        return result


def contaminated(docs: DataFrame, benchmark: DataFrame, errors: float = ERRORS) -> DataFrame:
    """``doc_id, item_id, distance, n_places`` for each document that holds a benchmark item.

    An item counts as held where a part of the document lies within ``errors`` times its length
    in edits, after both are put in lower case with single spaces.  ``distance`` is that of the
    best place.  Items under 40 characters must occur without edits and as whole words.  Null and
    blank texts and null item ids match nothing; repeated documents or items give repeated rows.  Needs ``doc_id, text`` and ``item_id, text``.  The
    benchmark is searched for in blocks of bounded size, each in one pass over the documents."""
    ship_package(docs.sparkSession)
    spark = docs.sparkSession
    items = benchmark.where("item_id is not null").where("text is not null").select("item_id", "text")
    n_blocks = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS))
    kinds = (docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString())
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, distance bigint, n_places bigint"
    result = None
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        sought = spark.sparkContext.broadcast([(r.item_id, t) for r in rows if (t := normal(r.text))])

        def find(batches, sought=sought):
            search = Search(sought.value, errors)
            for batch in batches:
                if not search.items:
                    return
                hits = [(row, *hit) for row, text in enumerate(batch.column("text")) for hit in search.places(normal(text.as_py()))]
                if hits:
                    row, item_id, distance, n_places = map(list, zip(*hits))
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), pa.array(item_id), pa.array(distance, pa.int64()), pa.array(n_places, pa.int64())],
                                                     ["doc_id", "item_id", "distance", "n_places"])

        found = docs.select("doc_id", "text").mapInArrow(find, schema)
        result = found if result is None else result.union(found)
    return result
