"""The change feed as a stream: each change once, and in log order although lines land out of it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.operators import cdc
from scorewright.plans.capture import CAPTURED_DATABASES, CAPTURED_TABLES
from scorewright.streaming import versioned
from scorewright.streaming.sources import table_stream


def distinct_lines(spark: SparkSession, source: str) -> DataFrame:
    """Parsed lines of the feed, each log position once, however late its copies land.

    Malformed lines have no position and all stay.  The positions seen are kept in the state store; for
    long-running jobs use the RocksDB store, which keeps them on disk."""
    parsed = cdc.parse_envelopes(table_stream(spark, "change_log", source))
    position = [F.col(f"env.source.{field}").alias(name) for field, name in zip(("file", "pos", "row"), cdc.LOG_POSITION)]
    malformed = F.when(~F.col("is_envelope"), F.col("log_offset")).alias("malformed")
    return parsed.select("*", *position, malformed).dropDuplicates([*cdc.LOG_POSITION, "malformed"]).drop(*cdc.LOG_POSITION, "malformed")


def captured_stream(spark: SparkSession, source: str, databases: Sequence[str] = CAPTURED_DATABASES,
                    tables: Sequence[str] = CAPTURED_TABLES) -> DataFrame:
    """Typed changes of the captured tables, each once."""
    return cdc.captured(cdc.flatten(distinct_lines(spark, source).where("is_envelope")), databases, tables)


def _position() -> Column:
    return F.struct(*cdc.LOG_POSITION)


class ReorderBuffer:
    """Holds changes back until no earlier one can still land.

    Lines of the feed land at most ``distance`` lines away from their place in log order.  So once that many
    more have landed, everything up to the highest position before them is complete.  What is held is a table
    with one version per micro-batch: a replayed or restarted one finds the same."""

    def __init__(self, root: str, distance: int):
        self.root, self.distance = root, distance

    def release(self, changes: DataFrame, last_offset: int, batch_id: int) -> DataFrame:
        """Of ``changes`` and those held so far, the ones that are complete; the others are held."""
        held = versioned.latest(changes.sparkSession, self.root, before=batch_id)
        pool = changes if held is None else changes.unionByName(held)
        ripe = pool.where(F.col("log_offset") <= last_offset - self.distance).agg(F.max(_position()).alias("complete"))
        marked = pool.crossJoin(F.broadcast(ripe))  # one row
        complete = F.coalesce(_position() <= F.col("complete"), F.lit(False))
        versioned.write_version(marked.where(~complete).drop("complete"), self.root, batch_id)
        return marked.where(complete).drop("complete")

    def held(self, spark: SparkSession) -> DataFrame | None:
        return versioned.latest(spark, self.root)
