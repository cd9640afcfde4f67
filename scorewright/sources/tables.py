"""Declared schemas of the input tables and a schema-checked parquet reader.

Tables are read with their declared schema (never inferred), so a column-pruned
projection reaches the parquet scan and a changed upstream type fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCORE_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("nationality", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("match_id", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

ROSTER_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("nationality", T.StringType()),
])

TOKEN_FEEDS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

LABELLED_BLOCKS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

PLAYER_DB_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("nationality", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

CHANGE_LOG_SCHEMA = T.StructType([
    T.StructField("log_offset", T.LongType()),
    T.StructField("payload", T.StringType()),
])

SCHEMAS = {
    "score_events": SCORE_EVENTS_SCHEMA,
    "roster": ROSTER_SCHEMA,
    "token_feeds": TOKEN_FEEDS_SCHEMA,
    "labelled_blocks": LABELLED_BLOCKS_SCHEMA,
    "player_db": PLAYER_DB_SCHEMA,
    "change_log": CHANGE_LOG_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder`` (one parquet file or folder per table)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
