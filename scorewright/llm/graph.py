"""Connected components of a table of links: a union-find spread over Spark's tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.tables import settled


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (a, b); ``root`` is its component's smallest node.

    Each pass hangs all larger neighbours of a node below its smallest one, then joins the
    smaller ones (Kiveris et al., Connected Components in MapReduce and Beyond, 2014), until
    every node points at its root.  A node's neighbours are never gathered: a pass is a minimum
    per node and a join.  Passes grow with the logarithm of the longest chain."""
    def lowest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))

    links = settled(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        large = both.join(lowest(both), "a").where("b > a and b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = lowest(large)
        small = large.join(low, "a").select("b", "low").union(low).where("b <> low").distinct()
        links = settled(small.toDF("a", "b"), "links")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.union(links.select("b", "b").distinct()).toDF("node", "root")
        state = now
