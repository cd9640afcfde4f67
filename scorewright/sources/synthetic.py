"""Seeded synthetic rows for a declared schema, as a table or a rate-limited stream.

Every field is a hash of (row number, seed, field name), so the same seed and row count
give the same rows under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamps are drawn from this many seconds after the epoch start below.
TIME_SPAN_S = 365 * 24 * 3600
EPOCH_START_S = 1_767_225_600  # 2026-01-01 00:00:00 UTC


def _field(seq: Column, seed: int, field: T.StructField) -> Column:
    h = F.xxhash64(seq, F.lit(seed), F.lit(field.name))
    dt = field.dataType
    if isinstance(dt, (T.LongType, T.IntegerType, T.ShortType)):
        return (h if isinstance(dt, T.LongType) else F.pmod(h, F.lit(1 << 31))).cast(dt)
    if isinstance(dt, T.DoubleType):
        return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    if isinstance(dt, T.BooleanType):
        return F.pmod(h, F.lit(2)) == 1
    if isinstance(dt, T.StringType):
        return F.sha2(F.concat_ws(":", F.lit(field.name), h.cast("string")), 256).substr(1, 16)
    if isinstance(dt, T.TimestampType):
        return F.timestamp_seconds(F.lit(EPOCH_START_S) + F.pmod(h, F.lit(TIME_SPAN_S)))
    raise TypeError(f"no generator for {dt.simpleString()}")


def synthetic_rows(spark: SparkSession, schema: T.StructType, n: int, seed: int = 42,
                   partitions: int | None = None) -> DataFrame:
    """``n`` seeded rows of ``schema`` (bigint, int, double, boolean, string, timestamp)."""
    seq = F.col("id")
    return spark.range(0, n, numPartitions=partitions).select(
        *[_field(seq, seed, f).alias(f.name) for f in schema.fields])


def synthetic_row_stream(spark: SparkSession, schema: T.StructType, rows_per_second: int = 3,
                         seed: int = 42) -> DataFrame:
    """The same rows as an unbounded stream at ``rows_per_second``."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return rate.select(*[_field(F.col("value"), seed, f).alias(f.name) for f in schema.fields])
