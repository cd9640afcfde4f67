"""Column conforming and SQL over named views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType | Sequence[tuple[str, str]]) -> DataFrame:
    """Name ``df``'s columns by position and cast them to ``schema``; extra columns are
    dropped and missing ones fail."""
    fields = ([(f.name, f.dataType) for f in schema.fields] if isinstance(schema, T.StructType)
              else list(schema))
    if len(df.columns) < len(fields):
        raise ValueError(f"{len(df.columns)} columns for {len(fields)} fields")
    return df.select(*[F.col(c).cast(t).alias(n) for c, (n, t) in zip(df.columns, fields)])


def sql_view(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register each frame as a temporary view under its keyword name and run ``query``."""
    for name, frame in tables.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(query)

