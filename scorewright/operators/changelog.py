"""Changelogs of running aggregates: '+I' for a new group, '-U'/'+U' when the value changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _entry(op: str, value: Column) -> Column:
    return F.struct(F.lit(op).alias("op"), value.cast("int").alias("_val"))


def changelog_rows(df: DataFrame, is_first: Column, old: Column, new: Column, key_cols: list[str],
                   value_name: str, id_col: str = "event_id") -> DataFrame:
    """Explode each row into its changelog entries (none when the value is unchanged)."""
    none = F.array().cast("array<struct<op:string,_val:int>>")
    changes = (F.when(is_first, F.array(_entry("+I", new)))
               .when(~old.eqNullSafe(new), F.array(_entry("-U", old), _entry("+U", new)))
               .otherwise(none))
    return (df.select(id_col, *key_cols, F.explode(changes).alias("_c"))
            .select(id_col, F.col("_c.op").alias("op"), *key_cols, F.col("_c._val").alias(value_name)))
