"""Arrival order, copy removal and first-row-per-key selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Arrival order of score events: when the collector received them, then the event id.
ARRIVAL_ORDER = ("arrival_ts", "event_id")


def drop_copies(df: DataFrame, columns: Sequence[str] | None = None, key: str = "event_id") -> DataFrame:
    """Keep one row per ``key`` with ``columns`` (all columns by default).

    Redelivered copies are identical rows, so this is a ``distinct`` over the key and the
    needed columns: a hash aggregate with a map-side partial step (copies in the same
    input split merge before they move) and one shuffle of only those columns.
    """
    if columns is not None:
        df = df.select(key, *[c for c in columns if c != key])
    return df.distinct()


def copy_counts(df: DataFrame, key: str = "event_id") -> DataFrame:
    """Keys that occur on more than one row, with their row count as ``copies``."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def pack(*cols: str) -> Column:
    """A struct of the named columns; struct comparison is field by field, left to right."""
    return F.struct(*[F.col(c) for c in cols])


def unpack(struct_col: str, fields: Sequence[str]) -> list[Column]:
    return [F.col(f"{struct_col}.{f}").alias(f) for f in fields]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  columns: Sequence[str]) -> DataFrame:
    """One row per key: the earliest in ``order``, with ``order`` and ``columns``.

    Written as ``min(struct(order..., columns...))`` so the partial aggregate runs before
    the shuffle: a key holding a third of all rows still sends one row per map task.
    Identical copies do not change the minimum, so no copy removal is needed first.
    """
    fields = [*order, *[c for c in columns if c not in order]]
    return (df.groupBy(*keys).agg(F.min(pack(*fields)).alias("_first"))
            .select(*keys, *unpack("_first", fields)))


def best_row_struct(value: str, order: Sequence[str], payload: Sequence[str]) -> Column:
    """Struct whose maximum is the row with the highest ``value``, earliest in ``order``
    on ties.  Timestamps are compared as epoch microseconds so they can be negated."""
    neg = []
    for c in order:
        neg.append((-F.unix_micros(F.col(c))) if c.endswith("_ts") else (-F.col(c)))
    return F.struct(F.col(value).alias("_v"), *[n.alias(f"_o{i}") for i, n in enumerate(neg)],
                    *[F.col(p).alias(p) for p in payload])
