"""A hash tree over a dataset, and the version of it that each changed record leads to.

Records are leaves, one tree per source, the trees' tops are the leaves of one more tree.  Three
consecutive nodes have a common parent.  The tree is persistent: a changed leaf makes a version
that copies its ancestors only and shares all other nodes with the first version.

Nodes are worked on in aligned blocks of ``FAN ** LEVELS``: upwards, each block yields the node above
it, until one is left; downwards, each block learns which nodes lie beside its way to the root.
A task holds one block at a time, whatever the number of records.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright.llm.tables import if_small, settled
from scorewright.session import ship_package

FAN = 3
LEVELS = 6
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
TOPS = "tops"  # the tree over the trees of all sources

NODE = "tree string, place long, size long, digest string"
WAY = "tree string, place long, digest string, subroot string, root string, before array<string>, after array<string>"


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record: each value with its length in bytes before it, ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _height(size: int, levels: int) -> int:
    """Levels that a block of a tree with ``size`` nodes grows by."""
    height = 0
    while height < levels and FAN ** height < size:
        height += 1
    return height


def _grown(nodes: list[str], height: int) -> list[list[str]]:
    """The nodes of a block, level by level from the given ones to the block's top."""
    levels = [nodes]
    for _ in range(height):
        nodes = [_digest(nodes[k: k + FAN]) for k in range(0, len(nodes), FAN)]
        levels.append(nodes)
    return levels


def _beside(levels: list[list[str]], k: int) -> Iterator[tuple[str, str]]:
    """The siblings before and after each node on the way from leaf ``k`` to the block's top."""
    for nodes in levels[:-1]:
        run = k - k % FAN
        yield "".join(nodes[run:k]), "".join(nodes[k + 1: run + FAN])
        k //= FAN


def _top(block: pd.DataFrame, levels: int) -> pd.DataFrame:
    """The node above a block; a tree of one node has none and keeps it."""
    size = int(block["size"].iloc[0])
    height = _height(size, levels)
    top = _grown(block.sort_values("place")["digest"].tolist(), height)[-1][0]
    return pd.DataFrame({"tree": [block["tree"].iloc[0]], "place": [int(block["place"].iloc[0]) // FAN ** levels],
                         "size": [-(-size // FAN ** height)], "digest": [top]})


def _ways(block: pd.DataFrame, above: pd.DataFrame, levels: int) -> pd.DataFrame:
    """The siblings on the way from each node of a block to the root."""
    block, above = block.sort_values("place"), above.iloc[0]
    grown = _grown(block["digest"].tolist(), _height(int(block["size"].iloc[0]), levels))
    ways = [list(_beside(grown, k)) for k in range(len(block))]
    return block[["tree", "place", "digest"]].assign(
        subroot=above["subroot"], root=above["root"],
        before=[[b for b, _ in way] + list(above["before"]) for way in ways],
        after=[[a for _, a in way] + list(above["after"]) for way in ways])


def _copied(digest: str, way: list[tuple[str, str]]) -> list[str]:
    """The nodes that a changed leaf makes anew: itself and its ancestors."""
    nodes = [digest]
    for before, after in way:
        nodes.append(_digest([before, nodes[-1], after]))
    return nodes


def _versions(block: pd.DataFrame, above: pd.DataFrame, levels: int) -> pd.DataFrame:
    """Each record of a block with the proof that it belongs to the root, and its own version."""
    block, above = block.sort_values("place"), above.iloc[0]
    grown = _grown(block["digest"].tolist(), _height(int(block["size"].iloc[0]), levels))
    higher = list(zip(above["before"], above["after"]))
    proofs, copied = [], []
    for k, (leaf, now) in enumerate(zip(block["digest"], block["now"])):
        way = [*_beside(grown, k), *higher]
        proofs.append(_digest([node for pair in way for node in pair]))
        copied.append(None if now == leaf else _copied(now, way))
    return block[["doc_id", "digest"]].assign(subroot=above["subroot"], root=above["root"], proof=proofs, copied=copied)


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``place`` in their tree, from 0 in ``order``, and its ``size``.

    Ranges of the order are counted first, so that no task numbers a whole tree."""
    ranges = nodes.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id())
    ranges = settled(ranges, "manifest-ranges")
    tree = Window.partitionBy("tree")
    counts = ranges.groupBy("tree", "part").count().select(
        "tree", "part", F.sum("count").over(tree).alias("size"),
        (F.sum("count").over(tree.orderBy("part")) - F.col("count")).alias("first"))
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    return (ranges.join(if_small(counts), ["tree", "part"])
            .withColumn("place", F.col("first") + within - 1).drop("part", "first"))


def _block(levels: int) -> Column:
    return F.floor(F.col("place") / FAN ** levels).alias("block")


def _tiers(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes``, the tops of their blocks, and so on until each tree has one node."""
    tiers = [nodes.select("tree", "place", "size", "digest")]
    while True:
        blocks = tiers[-1].groupBy("tree", _block(levels))
        tiers.append(settled(blocks.applyInPandas(lambda block: _top(block, levels), NODE), "manifest-tops"))
        if not (tiers[-1].agg(F.max("size")).first()[0] or 0) > 1:
            return tiers


def _down(tier: DataFrame, above: DataFrame, levels: int, step=_ways, schema: str = WAY) -> DataFrame:
    return (tier.groupBy("tree", _block(levels)).cogroup(above.groupBy("tree", F.col("place").alias("block")))
            .applyInPandas(lambda block, top: step(block, top, levels), schema))


def manifest(docs: DataFrame, now: dict[str, Column] | None = None, levels: int = LEVELS) -> DataFrame:
    """The hash tree of ``docs``, and for records that read otherwise ``now`` their version of it.

    ``now`` gives the present values of some of the columns ``FIELDS``; the others are unchanged.
    One row per record: ``doc_id, leaf, subroot, root``; ``proof_sha256`` over all siblings on the way to
    the root; ``folded_root``, the root of the record's version; ``verified``, whether it is ``root``;
    and ``copied``, the nodes that the version doesn't share, from leaf to root (null if unchanged).

    Within a source, records ascend by ``doc_id``, null first, and repeated ids by their digest.
    A null source is one of its own, before all others.  An empty table gives no row."""
    ship_package(docs.sparkSession)
    present = {**{c: F.col(c) for c in FIELDS}, **(now or {})}
    leaves = _placed(docs.select(
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-")).alias("tree"), "doc_id",
        record_digest(*[F.col(c) for c in FIELDS]).alias("digest"), record_digest(*present.values()).alias("now")),
        ["doc_id", "digest", "now"])
    leaves = settled(leaves, "manifest-leaves")
    tiers = _tiers(leaves, levels)
    tops = settled(_placed(tiers[-1].select(F.lit(TOPS).alias("tree"), F.col("tree").alias("name"), "digest"), ["name"]), "manifest-trees")
    upper = _tiers(tops, levels)

    none = F.array().cast("array<string>")
    ways = upper[-1].select("tree", "place", "digest", F.lit("").alias("subroot"), F.col("digest").alias("root"),
                            none.alias("before"), none.alias("after"))
    for tier in reversed(upper[:-1]):
        ways = _down(tier, ways, levels)
    ways = ways.join(tops.select("place", "name"), "place").select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "digest", F.col("digest").alias("subroot"),
        "root", "before", "after")
    for tier in reversed(tiers[1:-1]):
        ways = _down(tier, ways, levels)
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    found = _down(leaves, settled(ways, "manifest-ways"), levels, _versions,
                  f"doc_id {doc_id}, digest string, subroot string, root string, proof string, copied array<string>")
    folded = F.coalesce(F.element_at("copied", -1), "root")
    return found.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.col("proof").alias("proof_sha256"),
                        folded.alias("folded_root"), (folded == F.col("root")).alias("verified"), "copied")
