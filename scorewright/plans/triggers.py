"""Trigger jobs over score events: delta-trigger firings and the trailing top score,
globally and per nationality, in arrival order (arrival_ts, event_id)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.operators.events import drop_copies
from scorewright.operators.scans import bucket_width_ms
from scorewright.operators.sequential import delta_trigger, trailing_top
from scorewright.sources.tables import read_table

# Rows per bucket of the running-maximum scan, the trigger replay and the winner sweep.  Each core's Python
# holds one bucket with its names.
ROWS_PER_BUCKET = 500_000
# Trigger threshold and window horizon, both in milliseconds of event time.
THRESHOLD_MS = 10
HORIZON_MS = 10_000


def _events(spark: SparkSession, folder: str, columns: tuple[str, ...] = ("arrival_ts", "ts_ms", "score", "name",
                                                                        "nationality")) -> DataFrame:
    return drop_copies(read_table(spark, folder, "score_events"), list(columns))


def _width(spark: SparkSession, folder: str) -> int:
    return bucket_width_ms(read_table(spark, folder, "score_events"), "arrival_ts", ROWS_PER_BUCKET)


def delta_trigger_firings(spark: SparkSession, folder: str) -> DataFrame:
    """Rows at which a 10 ms delta trigger on event time fires, over all events."""
    events = _events(spark, folder, ("arrival_ts", "ts_ms"))
    fired = delta_trigger(events, "ts_ms", THRESHOLD_MS, bucket_ms=_width(spark, folder),
                          rows_per_bucket=ROWS_PER_BUCKET)
    return fired.select("event_id", "ts_ms", "anchor_ts_ms")


def trailing_top_score(spark: SparkSession, folder: str) -> DataFrame:
    """At each firing, the top-scoring event of the trailing 10 s, over one global window."""
    scored = _events(spark, folder).where(F.col("score").isNotNull())
    return trailing_top(scored, threshold=THRESHOLD_MS, horizon=HORIZON_MS, bucket_ms=_width(spark, folder),
                        rows_per_bucket=ROWS_PER_BUCKET)


def nationality_trailing_top_score(spark: SparkSession, folder: str) -> DataFrame:
    """The trailing top score with its trigger and window run separately per nationality."""
    scored = _events(spark, folder).where(F.col("score").isNotNull() & F.col("nationality").isNotNull())
    return trailing_top(scored, threshold=THRESHOLD_MS, horizon=HORIZON_MS, keys=["nationality"],
                        bucket_ms=_width(spark, folder), rows_per_bucket=ROWS_PER_BUCKET).select(
        "fire_event_id", "event_id", "name", "score", "nationality", "ts_ms")


# Reference SQL (DuckDB): a recursive walk carries the anchor row by row, per key k.
def _walk_sql(where: str, key: str) -> str:
    return f"""
WITH RECURSIVE e AS (SELECT DISTINCT * FROM score_events {where}),
n AS (SELECT {key} AS k, row_number() OVER (PARTITION BY {key} ORDER BY arrival_ts, event_id) AS rn, *
      FROM e),
walk(k, rn, anchor, prev_anchor, fired) AS (
  SELECT k, rn, ts_ms, NULL::BIGINT, false FROM n WHERE rn = 1
  UNION ALL
  SELECT n.k, n.rn, CASE WHEN n.ts_ms > w.anchor + 10 THEN n.ts_ms ELSE w.anchor END,
         w.anchor, n.ts_ms > w.anchor + 10
  FROM walk w JOIN n ON n.k = w.k AND n.rn = w.rn + 1),
f AS (SELECT n.*, walk.prev_anchor FROM walk JOIN n USING (k, rn) WHERE walk.fired),
xb AS (SELECT *, ts_ms // 10000 AS b FROM n),
cand AS (
  SELECT f.event_id AS fire_event_id, x.event_id, x.name, x.score, x.nationality, x.ts_ms, x.rn
  FROM f JOIN xb x ON x.k = f.k AND x.b = f.ts_ms // 10000
  WHERE x.rn <= f.rn AND x.ts_ms > f.ts_ms - 10000
  UNION ALL
  SELECT f.event_id, x.event_id, x.name, x.score, x.nationality, x.ts_ms, x.rn
  FROM f JOIN xb x ON x.k = f.k AND x.b = f.ts_ms // 10000 - 1
  WHERE x.rn <= f.rn AND x.ts_ms > f.ts_ms - 10000),
top AS (SELECT *, row_number() OVER (PARTITION BY fire_event_id ORDER BY score DESC, rn) AS wr FROM cand)
"""


DELTA_TRIGGER_FIRINGS_SQL = _walk_sql("", "0") + """
SELECT event_id, ts_ms, prev_anchor AS anchor_ts_ms FROM f
"""

TRAILING_TOP_SCORE_SQL = _walk_sql("WHERE score IS NOT NULL", "0") + """
SELECT fire_event_id, event_id, name, score, nationality, ts_ms FROM top WHERE wr = 1
"""

NATIONALITY_TRAILING_TOP_SCORE_SQL = _walk_sql(
    "WHERE score IS NOT NULL AND nationality IS NOT NULL", "nationality") + """
SELECT fire_event_id, event_id, name, score, nationality, ts_ms FROM top WHERE wr = 1
"""
