"""Late events brought back into hours that the live leaderboard has closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.functions.arith import trunc_avg_int
from scorewright.operators.events import ARRIVAL_ORDER, best_row_struct, drop_copies
from scorewright.operators.scans import bucket_width_ms, running_aggregates, time_bucket
from scorewright.session import work_folder
from scorewright.sources.tables import read_table

HOUR_MS = 3_600_000
FIGURES = ("n_events", "avg_score", "top_name", "top_score")


def _board(prefix: str, counted: Column) -> list[Column]:
    """Number, total and best row of the events that are ``counted``."""
    score = F.when(counted, F.col("score"))
    return [F.count(score).alias(f"{prefix}n"), F.sum(score).alias(f"{prefix}total"),
            F.max(F.when(counted, best_row_struct("score", ARRIVAL_ORDER, ["name"]))).alias(f"{prefix}top")]


def _figures(prefix: str) -> list[Column]:
    """The columns of a leaderboard; null where it counts no event."""
    some = F.col(f"{prefix}n") > 0
    values = (F.col(f"{prefix}n"), trunc_avg_int(f"{prefix}total", f"{prefix}n"), F.col(f"{prefix}top.name"), F.col(f"{prefix}top._v"))
    return [F.when(some, value).alias(f"{prefix}{name}") for name, value in zip(FIGURES, values)]


def hourly_leaderboard_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the hourly leaderboard that late events correct or add, with the published (``old_``) and the
    corrected (``new_``) figures.

    An event is late when one of a later hour arrived before it.  The corrected leaderboard of all hours is written
    below the checkpoint folder."""
    events = drop_copies(read_table(spark, folder, "score_events"), ["arrival_ts", "ts_ms", "name", "score", "nationality"])
    events = events.withColumn("hour_ms", F.col("ts_ms") - F.pmod("ts_ms", F.lit(HOUR_MS)))
    width = bucket_width_ms(read_table(spark, folder, "score_events"))
    seen = running_aggregates(events, [], ARRIVAL_ORDER, time_bucket("arrival_ts", width), {"newest": ("max", F.col("hour_ms"))})
    boards = (seen.where("nationality is not null and score is not null").groupBy("hour_ms", "nationality")
              .agg(*_board("old_", F.col("hour_ms") >= F.col("newest")), *_board("new_", F.lit(True))))
    path = work_folder(spark, "hourly_leaderboard", fresh=True)
    boards.select(F.timestamp_millis("hour_ms").alias("hour_start"), "nationality", *_figures("old_"), *_figures("new_")).write.parquet(path)
    written = spark.read.parquet(path)
    corrected = written.select("hour_start", "nationality", *[F.col(f"new_{name}").alias(name) for name in FIGURES])
    corrected.write.parquet(work_folder(spark, "corrected_hourly_leaderboard", fresh=True))
    changed = ~F.struct(*[f"old_{name}" for name in FIGURES]).eqNullSafe(F.struct(*[F.col(f"new_{name}").alias(f"old_{name}") for name in FIGURES]))
    return written.where(changed)


# Reference SQL (DuckDB).
HOURLY_LEADERBOARD_RESTATEMENT_SQL = """
WITH e AS (SELECT DISTINCT *, ts_ms // 3600000 AS h FROM score_events),
seen AS (SELECT *, max(h) OVER (ORDER BY arrival_ts, event_id) AS newest FROM e),
scored AS (SELECT * FROM seen WHERE nationality IS NOT NULL AND score IS NOT NULL),
published AS (SELECT h, nationality, count(*) AS n, CAST(trunc(sum(score) / count(*)) AS INTEGER) AS average,
                     first(name ORDER BY score DESC, arrival_ts, event_id) AS name, max(score) AS score FROM scored WHERE h >= newest GROUP BY h, nationality),
corrected AS (SELECT h, nationality, count(*) AS n, CAST(trunc(sum(score) / count(*)) AS INTEGER) AS average,
                     first(name ORDER BY score DESC, arrival_ts, event_id) AS name, max(score) AS score FROM scored GROUP BY h, nationality)
SELECT make_timestamp(c.h * 3600000000) AS hour_start, c.nationality, p.n AS old_n_events, p.average AS old_avg_score, p.name AS old_top_name,
       p.score AS old_top_score, c.n AS new_n_events, c.average AS new_avg_score, c.name AS new_top_name, c.score AS new_top_score
FROM corrected c LEFT JOIN published p USING (h, nationality)
WHERE (p.n, p.average, p.name, p.score) IS DISTINCT FROM (c.n, c.average, c.name, c.score)
"""
