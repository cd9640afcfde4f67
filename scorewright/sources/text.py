"""Text files as lines: bounded scans of landed files, and landed token files in the
shape of the token feed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Landing layout of token files: .../batch-<batch id>/<feed>.txt
TOKEN_FILE_PATTERN = r"batch-(\d+)/([^/]+)\.txt$"


def text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per line of the files at ``paths`` (files, folders or globs): ``file_path``
    and ``line``.  Files are split across tasks like any other input."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return (spark.read.option("recursiveFileLookup", "true").text(paths)
            .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line")))


def landed_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Token files landed below ``root`` as token feed rows: ``batch_id`` and ``feed`` from
    the path, the file's line, and its modification time as ``arrival_ts``.  A file whose
    path does not follow the layout is skipped."""
    lines = (spark.read.option("recursiveFileLookup", "true").option("wholetext", "false").text(root)
             .select(F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_modification_time").alias("arrival_ts"),
                     F.col("value").alias("line")))
    return (lines
            .withColumn("batch_id", F.regexp_extract("file_path", TOKEN_FILE_PATTERN, 1))
            .withColumn("feed", F.regexp_extract("file_path", TOKEN_FILE_PATTERN, 2))
            .where(F.col("batch_id") != "")
            .select(F.col("batch_id").cast("bigint").alias("batch_id"), "feed", "file_path", "line",
                    "arrival_ts"))
