"""Ordered scans (running totals, running maxima, previous row) without a global window.

A window ordered over a whole table, or over a key that holds a third of the rows,
runs in one task.  These scans instead cut the order into buckets (time buckets of the
arrival timestamp, or ranges of an id):

1. aggregate each (key, bucket) — a small table, built with map-side partial aggregation;
2. carry the totals of all earlier buckets with a window over that small table;
3. finish inside each (key, bucket) with an ordinary window, starting from the carry.

Step 3 is partitioned by (key, bucket), so the largest task holds one bucket of one key;
the bucket width bounds it.  The bucket must be non-decreasing along ``order``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}
_COMBINE = {"sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)),
            "max": lambda a, b: F.greatest(a, b),
            "min": lambda a, b: F.least(a, b)}


def time_bucket(ts_col: str = "arrival_ts", width_ms: int = 60_000) -> Column:
    """Bucket number of a timestamp: whole ``width_ms`` periods since the epoch."""
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(width_ms * 1000)).cast("bigint")


def bucket_width_ms(df: DataFrame, ts_col: str = "arrival_ts", rows_per_bucket: int = 2_000_000,
                    min_width_ms: int = 1_000) -> int:
    """Time-bucket width that puts at most about ``rows_per_bucket`` rows in a bucket on
    average, with at least four buckets per core so small inputs still spread out.

    Computed from the row count and time span of ``ts_col`` (one aggregate over that
    column).  The width bounds the largest task of a bucketed scan by ``rows_per_bucket``
    rows of one key, and the carried table by (keys x buckets) rows.
    """
    n, lo, hi = df.agg(F.count(F.lit(1)), F.min(F.unix_micros(ts_col)), F.max(F.unix_micros(ts_col))).first()
    if not n or lo is None:
        return min_width_ms
    span_ms = (hi - lo) // 1000 + 1
    buckets = max(-(-n // rows_per_bucket), 4 * df.sparkSession.sparkContext.defaultParallelism)
    return max(min_width_ms, -(-span_ms // buckets))


def range_bucket(col: str, width: int) -> Column:
    """Bucket number of an integer column: whole ``width`` ranges."""
    return F.floor(F.col(col) / F.lit(width)).cast("bigint")


def hash_part(col: str, parts: int) -> Column:
    """Part of a column's values when they are spread over ``parts`` parts; nulls share one."""
    return F.pmod(F.xxhash64(col), F.lit(parts))


def running_aggregates(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       bucket: Column, aggs: dict[str, tuple[str, Column]],
                       inclusive: bool = True) -> DataFrame:
    """Add one running aggregate column per entry of ``aggs`` (name -> (kind, value)).

    ``kind`` is ``sum``, ``max`` or ``min``; a running count is a sum of 1.  With
    ``inclusive`` the current row counts, otherwise only rows strictly before it.  Keys
    must not be null.  Empty prefixes give 0 for sums and null for max/min.
    """
    keys = list(keys)
    base = df.withColumn("_bk", bucket)
    for name, (_, value) in aggs.items():
        base = base.withColumn(f"_v_{name}", value)
    per_bucket = base.groupBy(*keys, "_bk").agg(
        *[_AGG[kind](f"_v_{name}").alias(f"_t_{name}") for name, (kind, _) in aggs.items()])
    earlier = _window(keys, "_bk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(
        *keys, "_bk",
        *[(_AGG[kind](f"_t_{name}").over(earlier)).alias(f"_c_{name}")
          for name, (kind, _) in aggs.items()])
    joined = base.join(carry, on=[*keys, "_bk"])
    frame = _window([*keys, "_bk"], *order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    for name, (kind, _) in aggs.items():
        within = _AGG[kind](f"_v_{name}").over(frame)
        joined = joined.withColumn(name, _COMBINE[kind](F.col(f"_c_{name}"), within))
    return joined.drop("_bk", *[f"_v_{n}" for n in aggs], *[f"_c_{n}" for n in aggs])


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                   value: str, out: str = "prev", has_out: str = "has_prev") -> DataFrame:
    """Add the previous row's ``value`` per key in ``order`` (``out``) and whether a
    previous row exists (``has_out``); a null previous value stays distinguishable
    from no previous row."""
    keys = list(keys)
    base = df.withColumn("_bk", bucket)
    last = (base.groupBy(*keys, "_bk")
            .agg(F.max(F.struct(*[F.col(c) for c in order], F.col(value).alias("_val"))).alias("_last")))
    by_bucket = _window(keys, "_bk")
    carry = last.select(*keys, "_bk",
                        F.lag("_last._val").over(by_bucket).alias("_c_val"),
                        F.lag("_bk").over(by_bucket).isNotNull().alias("_c_has"))
    joined = base.join(carry, on=[*keys, "_bk"])
    w = _window([*keys, "_bk"], *order)
    first_in_bucket = F.row_number().over(w) == 1
    return (joined
            .withColumn(out, F.when(first_in_bucket, F.col("_c_val")).otherwise(F.lag(value).over(w)))
            .withColumn(has_out, F.when(first_in_bucket, F.col("_c_has")).otherwise(F.lit(True)))
            .drop("_bk", "_c_val", "_c_has"))


def sequence_numbers(df: DataFrame, order: Sequence[str], bucket: Column, out: str = "seq") -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order`` over the whole table, without a global window."""
    return (running_aggregates(df, [], order, bucket, {"_cnt": ("sum", F.lit(1))}, inclusive=False)
            .withColumn(out, F.col("_cnt").cast("bigint")).drop("_cnt"))


def _window(partition: Sequence[str], *order: str):
    w = Window.partitionBy(*partition) if partition else Window.partitionBy(F.lit(0))
    return w.orderBy(*order) if order else w
