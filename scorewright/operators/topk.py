"""Top-k rows overall and per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.operators.events import ARRIVAL_ORDER


def top_n(df: DataFrame, value: str, n: int, order: Sequence[str] = ARRIVAL_ORDER,
          keys: Sequence[str] = (), id_col: str = "event_id") -> DataFrame:
    """The ``n`` rows with the highest ``value`` (per ``keys`` group), earliest in ``order``
    on ties, numbered ``rank`` from 1.

    ``dense_rank`` over (value, order) gives copies of one row the same rank, so the
    filter runs as a per-partition group limit before the shuffle: only about ``n`` rows
    per group and map task move, even when the input still holds copies.  The copies
    left in the small result are removed after the limit.
    """
    spec = [F.col(value).desc(), *[F.col(c).asc() for c in order]]
    w = Window.partitionBy(*keys).orderBy(*spec) if keys else Window.orderBy(*spec)
    limited = (df.where(F.col(value).isNotNull())
               .withColumn("_dr", F.dense_rank().over(w))
               .where(F.col("_dr") <= n)
               .drop("_dr")
               .dropDuplicates([*keys, id_col] if keys else [id_col]))
    w2 = Window.partitionBy(*keys).orderBy(*spec) if keys else Window.orderBy(*spec)
    return limited.withColumn("rank", F.row_number().over(w2).cast("int"))
