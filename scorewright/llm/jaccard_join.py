"""Similarity self-join of documents on their five-word shingles, by chosen paths.

Every run picks a few shingles of each document by a hash that all documents share, with a
chance that falls with the document's size.  Documents that pick the same shingle form a bucket.
Small buckets are compared by brute force; crowded ones are split by a second shingle, picked by
a hash of the first.  Runs repeat until a pair at the threshold is found with the target recall
(Christiani, Pagh, Sivertsen: Scalable and Robust Set Similarity Join, 2018)."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm import similar
from scorewright.llm.graph import components
from scorewright.llm.tables import if_small, passing, settled
from scorewright.llm.words import mixed, shingles
from scorewright.session import ship_package

SIMILARITY = 0.8
RECALL = 0.9999
PICKS = 2.5  # shingles that a document picks in each run and at each split, on average


def runs_needed(similarity: float = SIMILARITY, recall: float = RECALL, picks: float = PICKS) -> int:
    """Runs until two sets of equal size at ``similarity`` share a path of two picks in one of them."""
    shared = picks * 2 * similarity / (1 + similarity)
    one_run = 1 - math.exp(-shared * (1 - math.exp(-shared)))
    return math.ceil(math.log(1 - recall) / math.log(1 - one_run))


def _picked(items: np.ndarray, seed: int, picks: float) -> np.ndarray:
    """The items that the hash with this seed picks, as path codes."""
    h = mixed(items, seed)
    return h[h <= np.uint64(min(1.0, picks / len(items)) * (2**64 - 2049))]


def paths(items: np.ndarray, runs: int, picks: float = PICKS) -> tuple[list[int], list[list[int]]]:
    """First path codes of all runs and, for each, the codes after a second pick."""
    first = [int(p) for run in range(runs) for p in _picked(items, 0x9E3779B9 * (run + 1), picks)] if len(items) else []
    return first, [[int(q) for q in _picked(items, p, picks)] for p in first]


def _signed(codes) -> np.ndarray:
    return np.array(codes, np.uint64).view(np.int64)


def _list_array(lists: list, values: pa.Array | None = None) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, lists)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(_signed([code for codes in lists for code in codes])) if values is None else values)


def _sketch(docs: DataFrame, runs: int) -> DataFrame:
    def make(batches):
        for batch in batches:
            firsts, seconds = [], []
            for text in batch.column("text"):
                first, second = paths(shingles(text.as_py()), runs)
                firsts.append(first)
                seconds += second
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("digest"), _list_array(firsts), _list_array(firsts, _list_array(seconds))],
                                             ["doc_id", "digest", "first", "second"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(make, f"doc_id {kind}, digest binary, first array<bigint>, second array<array<bigint>>")


def _sets(docs: DataFrame) -> DataFrame:
    def make(batches):
        for batch in batches:
            found = [shingles(text.as_py()) for text in batch.column("text")]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found or [np.empty(0, np.uint64)]).view(np.int64)))], ["id", "items"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(make, f"id {kind}, items array<bigint>")


def _link_counts(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``id, n_links``: for each member of a class (key, id, copies) the documents similar to it."""
    cells = similar.many_cells(similar.crowded(members.select("key", "id"))).join(members.select("id", "copies"), "id")

    def count(batches):
        for table in similar.by_cell(batches):
            here, counts = similar.Sets(table), np.zeros(len(table))
            own, copies, chunks = (table.column(name).to_numpy() for name in ("own", "copies", "chunks"))
            for cell in here.cells:
                meetings = max(1, chunks[cell[0]] - 1)
                for i in cell:
                    others = cell[cell != i]
                    near = others[here.near(i, others, similarity)]
                    counts[i] = (copies[near] / np.where(own[near] == own[i], meetings, 1)).sum()
            yield pa.RecordBatch.from_arrays([table.column("id").combine_chunks(), pa.array(counts)], ["id", "n"])

    kind = members.schema["id"].dataType.simpleString()
    counted = similar.with_items(cells, sets).mapInArrow(count, f"id {kind}, n double")
    return counted.groupBy("id").agg(F.round(F.sum("n")).cast("long").alias("n_links"))


def jaccard_join(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per document: ``doc_id, class_id, n_links``.

    Two documents are linked when the sets of their five-word shingles (lower-cased words between
    white space) have a Jaccard similarity of ``similarity`` or more; identical texts always are.
    ``class_id`` is the smallest ``doc_id`` among all that chains of links join, ``n_links`` the
    number of documents linked to this one, copies included.  Null and empty texts are copies of
    each other; texts under five words match only the same words.  Rows with a null ``doc_id``
    are left out.  Needs ``doc_id, text``, with no id twice; an empty table gives no row."""
    ship_package(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    docs = docs.where("doc_id is not null").select("doc_id", text.alias("text"), F.unhex(F.md5(text)).alias("digest"))
    with passing(docs.sparkSession):
        sketches = settled(_sketch(docs, runs_needed(similarity, recall)), "sketches")
        classes = settled(sketches.groupBy("digest").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies")), "texts")
        reps = sketches.join(classes.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
        picks = reps.select(F.col("doc_id").alias("id"), F.explode(F.arrays_zip("first", "second")).alias("p"))
        first = settled(similar.crowded(picks.select("id", F.col("p.first").alias("key"), F.col("p.second").alias("next"))), "paths")
        split = first.where(F.col("n") > similar.FEW).select("id", F.explode("next").alias("key"))
        second = similar.crowded(split)
        cells = settled(similar.few_cells(first.where(F.col("n") <= similar.FEW))
                        .union(similar.few_cells(second.where(F.col("n") <= similar.FEW)))
                        .union(similar.many_cells(second.where(F.col("n") > similar.FEW)).select("cell", "id")).distinct(), "cells")
        compared = if_small(cells.select(F.col("id").alias("doc_id")).distinct())
        sets = settled(_sets(docs.drop("digest").join(compared, "doc_id", "left_semi")), "sets")
        near = settled(components(similar.links(cells, sets, similarity)), "classes")
        members = near.join(classes, near["node"] == classes["id"]).select(F.col("root").alias("key"), "id", "copies")
        counts = _link_counts(members, sets, similarity)
        by_text = (classes.join(near, classes["id"] == near["node"], "left").join(counts, "id", "left")
                   .select("digest", F.coalesce("root", "id").alias("class_id"),
                           (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
        return settled(sketches.select("doc_id", "digest").join(by_text, "digest").select("doc_id", "class_id", "n_links"), "joined", keep=True)
