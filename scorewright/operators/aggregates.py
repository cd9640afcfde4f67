"""Group aggregates of the leaderboards: truncated averages, maxima, top rows, sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright.functions.arith import trunc_avg_int
from scorewright.operators.events import ARRIVAL_ORDER, best_row_struct


def group_avg(df: DataFrame, keys: Sequence[str], value: str, out: str = "avg_score") -> DataFrame:
    """Average of ``value`` per group as an integer truncated toward zero.

    Rows with a null key or value are ignored; the caller removes copies first.
    """
    return (df.where(_not_null(keys, value)).groupBy(*keys)
            .agg(F.sum(value).alias("_s"), F.count(value).alias("_n"))
            .select(*keys, trunc_avg_int("_s", "_n").alias(out)))


def group_max(df: DataFrame, keys: Sequence[str], value: str, out: str = "max_score") -> DataFrame:
    """Highest ``value`` per group; copies never change a maximum."""
    return (df.where(_not_null(keys, value)).groupBy(*keys)
            .agg(F.max(value).alias(out)))


def group_top(df: DataFrame, keys: Sequence[str], value: str, member: str,
              order: Sequence[str] = ARRIVAL_ORDER, id_col: str = "event_id") -> DataFrame:
    """Per group, the row with the highest ``value``, earliest in ``order`` on ties:
    ``top_name``, ``top_score``, ``top_event_id``."""
    best = best_row_struct(value, order, [member, id_col])
    return (df.where(_not_null(keys, value)).groupBy(*keys)
            .agg(F.max(best).alias("_b"))
            .select(*keys, F.col(f"_b.{member}").alias("top_name"),
                    F.col("_b._v").alias("top_score"), F.col(f"_b.{id_col}").alias("top_event_id")))


def group_summary(df: DataFrame, keys: Sequence[str], value: str, member: str,
                  order: Sequence[str] = ARRIVAL_ORDER, with_count: bool = False) -> DataFrame:
    """Truncated average beside the top member and value, in one aggregate per group.

    Sum, count and the top struct share one partial/final aggregate pair, so a group
    of any size costs one shuffle of one row per map task.  Input must be copy-free.
    """
    best = best_row_struct(value, order, [member])
    cols = [*keys]
    if with_count:
        cols.append(F.col("_n").alias("n_events"))
    return (df.where(_not_null(keys, value)).groupBy(*keys)
            .agg(F.sum(value).alias("_s"), F.count(value).alias("_n"), F.max(best).alias("_b"))
            .select(*cols, trunc_avg_int("_s", "_n").alias("avg_score"),
                    F.col(f"_b.{member}").alias("top_name"), F.col("_b._v").alias("top_score")))


def best_groups(avg: DataFrame, value: str = "avg_score") -> DataFrame:
    """Every group whose ``value`` equals the greatest; ties are all kept.

    ``avg`` is an aggregated table (one row per group), so the greatest value is a window
    over that small table; the aggregate itself is computed once."""
    best = F.max(value).over(Window.partitionBy(F.lit(0)))
    return avg.withColumn("_best", best).where(F.col(value) == F.col("_best")).drop("_best")


def distinct_estimate(df: DataFrame, keys: Sequence[str], member: str, lg_k: int = 14,
                      out: str = "players") -> DataFrame:
    """Approximate distinct ``member`` count per group with an HLL sketch.

    lg_k = 14 gives a relative standard error near 0.8%; small sets stay in the sketch's
    exact list mode.  Sketches merge map-side, so each group ships one 16 KiB sketch per
    map task whatever its size; copies do not change the estimate.  A leading character keeps
    the sketch from skipping empty strings.
    """
    return (df.where(_not_null(keys, member)).groupBy(*keys)
            .agg(F.hll_sketch_agg(F.concat(F.lit("="), F.col(member).cast("string")), lg_k).alias("_sk"))
            .select(*keys, F.round(F.hll_sketch_estimate("_sk")).cast("double").alias(out)))


def approx_median(df: DataFrame, keys: Sequence[str], value: str, accuracy: int = 10000) -> DataFrame:
    """Exact count and an approximate median per group (rank error about n / accuracy)."""
    return (df.where(_not_null(keys, value)).groupBy(*keys)
            .agg(F.count(value).alias("n_scores"),
                 F.percentile_approx(value, 0.5, accuracy).alias("median_score")))


def ordered_join(label: str, order: Sequence[str], sep: str = " - "):
    """Aggregate: the group's ``label`` values joined by ``sep`` in ``order``.

    The result is one string per group, so its size is the group's number of rows."""
    packed = F.struct(*[F.col(c) for c in order], F.col(label).alias("_label"))
    return F.array_join(F.transform(F.array_sort(F.collect_list(packed)), lambda x: x["_label"]), sep)


def joined_labels(df: DataFrame, key: str, label: str, order: Sequence[str], part: Column, sums: dict[str, Column]) -> DataFrame:
    """Per ``key`` the ``label`` values in ``order`` as one string (column ``<label>s``), and totals of ``sums``.

    Rows are joined by ``part`` first, a value that never falls along ``order``, and then the parts: a task
    collects the rows of one part, or one string per part, and never all rows of a large group."""
    by_part = df.groupBy(key, part.alias("_part")).agg(
        ordered_join(label, order).alias("_text"), *[F.sum(value).cast("bigint").alias(name) for name, value in sums.items()])
    return by_part.groupBy(key).agg(
        ordered_join("_text", ["_part"]).alias(f"{label}s"), *[F.sum(name).cast("bigint").alias(name) for name in sums])


def _not_null(keys: Sequence[str], *cols: str):
    cond = F.lit(True)
    for c in [*keys, *cols]:
        cond = cond & F.col(c).isNotNull()
    return cond
