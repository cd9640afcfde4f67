"""Streaming readers over landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.session import ship_package
from scorewright.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, table: str, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Parquet files of ``table`` landing below ``path``, read in landing order with the
    table's declared schema, ``max_files_per_trigger`` files per micro-batch."""
    ship_package(spark)
    return (spark.readStream.schema(SCHEMAS[table])
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("recursiveFileLookup", "true")
            .parquet(path))


def text_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Text files landing below ``path`` as lines, with each line's file path."""
    ship_package(spark)
    return (spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
            .option("recursiveFileLookup", "true").text(path)
            .selectExpr("value AS line", "_metadata.file_path AS file_path",
                        "_metadata.file_modification_time AS arrival_ts"))


def with_event_time(df: DataFrame, millis_col: str = "ts_ms", out: str = "event_ts",
                    delay: str = "0 seconds") -> DataFrame:
    """Event time from an epoch-millisecond column, with a watermark ``delay`` behind the
    greatest event time seen (zero: event time is assumed never to decrease)."""
    return df.withColumn(out, F.timestamp_millis(F.col(millis_col))).withWatermark(out, delay)


def with_ingest_time(df: DataFrame, out: str = "ingest_ts") -> DataFrame:
    """Processing time of the micro-batch, under a zero-delay (ascending) watermark."""
    return df.withColumn(out, F.current_timestamp()).withWatermark(out, "0 seconds")
