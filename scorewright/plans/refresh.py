"""Table-writing jobs: validated event ingest, the full leaderboard refresh, rolling text
export of rendered events, and seeded synthetic scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from scorewright.functions.arith import trunc_avg_int
from scorewright.functions.render import render_player
from scorewright.operators import aggregates as agg
from scorewright.operators.events import drop_copies
from scorewright.operators.joins import broadcast_if_small
from scorewright.plans.leaderboards import summary_of, top_scores_of
from scorewright.session import work_folder
from scorewright.sinks.text import read_lines, write_lines
from scorewright.sources.tables import SCORE_EVENTS_SCHEMA, read_table

SCORE_EVENT_COLUMNS = [f.name for f in SCORE_EVENTS_SCHEMA.fields]


def ingest_events(raw: DataFrame, out: str) -> tuple[str, str]:
    """Remove redelivered copies, then write usable events to ``<out>/clean`` and rows with a
    null name or score to ``<out>/quarantine`` with their reason.  One shuffle (on event_id)
    and one write, split by a partition column."""
    reason = (F.when(F.col("name").isNull(), F.lit("null_name"))
              .when(F.col("score").isNull(), F.lit("null_score")))
    tagged = drop_copies(raw).withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine")))
    tagged.write.mode("overwrite").partitionBy("status").parquet(f"{out}/events")
    return f"{out}/events/status=clean", f"{out}/events/status=quarantine"


def score_events_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validated, copy-free score events; quarantined rows are written beside them."""
    raw, out = read_table(spark, folder, "score_events"), work_folder(spark, "score_events_ingest", fresh=True)
    ingest_events(raw, out)
    # Read as one table with a given schema: without a usable row there is no clean part.
    written = spark.read.schema(StructType([*raw.schema.fields, StructField("status", StringType())])).parquet(f"{out}/events")
    return written.where("status = 'clean'").select(*SCORE_EVENT_COLUMNS)


def refresh_leaderboards(events: DataFrame, out: str) -> dict[str, str]:
    """Write every leaderboard table from ``events`` under ``out``; returns their paths.

    Copies are removed once and the copy-free events are written first, cutting the
    lineage; the per-nationality tables then come from one small aggregate table."""
    spark = events.sparkSession
    cols = ["event_id", "name", "score", "nationality", "arrival_ts"]
    drop_copies(events.select(*cols)).write.mode("overwrite").parquet(f"{out}/_events")
    clean = spark.read.parquet(f"{out}/_events")
    paths = {name: f"{out}/{name}" for name in (
        "nationality_summary", "nationality_avg_score", "nationality_max_score", "player_avg_score",
        "player_max_score", "best_nationality", "top_scores")}

    per_nationality = (clean.where(F.col("nationality").isNotNull() & F.col("score").isNotNull())
                       .groupBy("nationality").agg(F.sum("score").alias("_s"), F.count("score").alias("_n"),
                                                   F.max("score").alias("max_score")))
    per_nationality.write.mode("overwrite").parquet(f"{out}/_per_nationality")
    nat = spark.read.parquet(f"{out}/_per_nationality")
    avg = nat.select("nationality", trunc_avg_int("_s", "_n").alias("avg_score"))
    avg.write.mode("overwrite").parquet(paths["nationality_avg_score"])
    nat.select("nationality", "max_score").write.mode("overwrite").parquet(paths["nationality_max_score"])
    agg.best_groups(spark.read.parquet(paths["nationality_avg_score"])).write.mode("overwrite").parquet(
        paths["best_nationality"])
    summary_of(clean).write.mode("overwrite").parquet(paths["nationality_summary"])

    named = clean.where(F.col("name").isNotNull())
    per_player = (named.where(F.col("nationality").isNotNull() & F.col("score").isNotNull())
                  .groupBy("nationality", "name")
                  .agg(F.sum("score").alias("_s"), F.count("score").alias("_n"),
                       F.max("score").alias("max_score_player")))
    per_player.write.mode("overwrite").parquet(f"{out}/_per_player")
    player = spark.read.parquet(f"{out}/_per_player")
    player.select("nationality", "name", trunc_avg_int("_s", "_n").alias("avg_score_player")).write.mode(
        "overwrite").parquet(paths["player_avg_score"])
    player.select("nationality", "name", "max_score_player").write.mode("overwrite").parquet(
        paths["player_max_score"])
    top_scores_of(clean).write.mode("overwrite").parquet(paths["top_scores"])
    return paths


def leaderboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute every leaderboard table in one run; returns the per-nationality summary."""
    paths = refresh_leaderboards(read_table(spark, folder, "score_events"),
                                 work_folder(spark, "leaderboard_refresh", fresh=True))
    return spark.read.parquet(paths["nationality_summary"])


def rolling_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write each event's rendered line to rolling text files (at most 1 MiB each) and read
    the folder back, one row per line."""
    out = work_folder(spark, "rolling_text_files", fresh=True)
    lines = (drop_copies(read_table(spark, folder, "score_events"), ["name", "score", "nationality"])
             .select(render_player().alias("value")))
    write_lines(lines, f"{out}/lines")
    return read_lines(spark, f"{out}/lines")


def synthetic_scores_from(roster: DataFrame, n: int = 1_000_000, seed: int = 42,
                          max_score: int = 100, partitions: int | None = None) -> DataFrame:
    """``n`` seeded random player scores: a roster row drawn uniformly with replacement and a
    score uniform in 1..``max_score``, by hashing (seq, seed), so any partitioning gives the
    same rows.  ``ts_ms`` is the generation time, one value per query."""
    spark = roster.sparkSession
    indexed = broadcast_if_small(_indexed_roster(roster), 100_000)
    size = F.lit(indexed.count())
    base = spark.range(0, n, numPartitions=partitions).withColumnRenamed("id", "seq")
    picked = base.select(
        "seq", F.pmod(F.xxhash64(F.col("seq"), F.lit(seed), F.lit("pick")), size).alias("_idx"),
        (F.pmod(F.xxhash64(F.col("seq"), F.lit(seed), F.lit("score")), F.lit(max_score)) + 1).cast("int").alias("score"))
    return (picked.join(indexed, "_idx")
            .select("seq", "name", "score", "nationality",
                    F.unix_millis(F.current_timestamp()).alias("ts_ms")))


def _indexed_roster(roster: DataFrame) -> DataFrame:
    """Roster rows numbered 0.. in (name, nationality) order (the roster is small and fixed)."""
    return roster.select("name", "nationality", (F.row_number().over(
        Window.orderBy("name", "nationality")) - 1).alias("_idx"))


def synthetic_scores(spark: SparkSession, folder: str) -> DataFrame:
    """One million seeded random scores drawn from the roster."""
    return synthetic_scores_from(read_table(spark, folder, "roster"))


def synthetic_score_stream(spark: SparkSession, roster: DataFrame, rows_per_second: int = 3,
                           seed: int = 42, max_score: int = 100) -> DataFrame:
    """The same draws as a rate-limited stream (``rows_per_second``, 3 by default); ``ts_ms``
    is each row's generation time."""
    indexed = broadcast_if_small(_indexed_roster(roster), 100_000)
    size = F.lit(indexed.count())
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    picked = rate.select(
        F.col("value").alias("seq"), F.unix_millis(F.col("timestamp")).alias("ts_ms"),
        F.pmod(F.xxhash64(F.col("value"), F.lit(seed), F.lit("pick")), size).alias("_idx"),
        (F.pmod(F.xxhash64(F.col("value"), F.lit(seed), F.lit("score")), F.lit(max_score)) + 1).cast("int").alias("score"))
    return picked.join(indexed, "_idx").select("seq", "name", "score", "nationality", "ts_ms")


# Reference SQL (DuckDB) of the refresh result and of the ingest.
SCORE_EVENTS_INGEST_SQL = """
SELECT DISTINCT event_id, ts_ms, name, score, nationality, platform, match_id,
       timezone('UTC', arrival_ts) AS arrival_ts
FROM score_events WHERE name IS NOT NULL AND score IS NOT NULL
"""

ROLLING_TEXT_FILES_SQL = """
SELECT 'Name: ' || coalesce(name, 'null') || ', Score: ' || coalesce(CAST(score AS VARCHAR), 'null')
       || ', Nationality: ' || coalesce(nationality, 'null') AS value
FROM (SELECT DISTINCT * FROM score_events)
"""
