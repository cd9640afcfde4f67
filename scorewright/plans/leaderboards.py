"""Leaderboard jobs over score events: averages, maxima, top players and rows, reports.

Every job reads ``score_events`` with its declared schema.  Where a result would change
with redelivered copies (sums, counts, row lists) the copies are removed first by
``event_id``; maxima, minima and first rows are copy-insensitive and skip that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.functions.render import render_player
from scorewright.operators import aggregates as agg
from scorewright.operators.events import (ARRIVAL_ORDER, best_row_struct, copy_counts, drop_copies,
                                          first_per_key)
from scorewright.operators.joins import broadcast_if_small
from scorewright.operators.scans import time_bucket
from scorewright.operators.topk import top_n
from scorewright.sources.tables import read_table


# Columns the per-nationality summary reads.
SUMMARY_COLUMNS = ["nationality", "score", "name", "arrival_ts"]

HOUR_MS = 3_600_000


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score_events")


def first_events(events: DataFrame) -> DataFrame:
    """Each name's earliest event in arrival order (rows without a name are dropped)."""
    return first_per_key(events.where(F.col("name").isNotNull()), ["name"], ARRIVAL_ORDER,
                         ["ts_ms", "score", "nationality"])


def first_event_per_player(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate events by player name, keeping the earliest in arrival order."""
    return first_events(_events(spark, folder)).select("name", "event_id", "ts_ms", "score", "nationality")


def first_players_by_nationality(spark: SparkSession, folder: str) -> DataFrame:
    """Per nationality, the players whose first event carried it, in arrival order, with
    the total of those first scores."""
    first = first_events(_events(spark, folder))
    kept = first.where(F.col("nationality").isNotNull() & F.col("score").isNotNull())
    return agg.joined_labels(kept, "nationality", "name", ARRIVAL_ORDER, time_bucket("arrival_ts", HOUR_MS),
                             {"n_players": F.lit(1), "total_score": F.col("score")})


def nationality_avg_score(spark: SparkSession, folder: str) -> DataFrame:
    """Average score per nationality, truncated toward zero."""
    return agg.group_avg(drop_copies(_events(spark, folder), ["nationality", "score"]), ["nationality"], "score")


def nationality_max_score(spark: SparkSession, folder: str) -> DataFrame:
    """Highest score per nationality."""
    return agg.group_max(_events(spark, folder), ["nationality"], "score")


def player_avg_score(spark: SparkSession, folder: str) -> DataFrame:
    """Truncated average score per (nationality, name)."""
    events = drop_copies(_events(spark, folder), ["nationality", "name", "score"]).where(F.col("name").isNotNull())
    return agg.group_avg(events, ["nationality", "name"], "score", out="avg_score_player")


def player_max_score(spark: SparkSession, folder: str) -> DataFrame:
    """Highest score per (nationality, name)."""
    events = _events(spark, folder).where(F.col("name").isNotNull())
    return agg.group_max(events, ["nationality", "name"], "score", out="max_score_player")


def nationality_top_player(spark: SparkSession, folder: str) -> DataFrame:
    """The highest-scoring event's player per nationality, earliest arrival on ties."""
    return agg.group_top(_events(spark, folder), ["nationality"], "score", "name")


def summary_of(events: DataFrame) -> DataFrame:
    """Flagship leaderboard over copy-free events."""
    return agg.group_summary(events, ["nationality"], "score", "name")


def nationality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per nationality: truncated average score beside the top player and score."""
    return summary_of(drop_copies(_events(spark, folder), SUMMARY_COLUMNS))


def best_nationality(spark: SparkSession, folder: str) -> DataFrame:
    """The nationalities whose truncated average score is the highest (ties kept)."""
    return agg.best_groups(agg.group_avg(drop_copies(_events(spark, folder), ["nationality", "score"]),
                                         ["nationality"], "score"))


def top_scores_of(events: DataFrame, n: int = 3) -> DataFrame:
    return top_n(events, "score", n).select("rank", "event_id", "name", "nationality", "score")


def top_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The three highest-scoring events; a player may appear more than once."""
    return top_scores_of(_events(spark, folder))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Events delivered more than once, with their copy counts."""
    return copy_counts(_events(spark, folder), "event_id")


def nationality_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Names seen with more than one nationality."""
    events = drop_copies(_events(spark, folder), ["name", "nationality"]).where(
        F.col("name").isNotNull() & F.col("nationality").isNotNull())
    return (events.groupBy("name")
            .agg(F.array_sort(F.collect_set("nationality")).alias("nationalities"),
                 F.count(F.lit(1)).alias("n_events"))
            .withColumn("n_nationalities", F.size("nationalities").cast("bigint"))
            .where(F.col("n_nationalities") >= 2)
            .select("name", "nationalities", "n_nationalities", "n_events"))


def top_scores_per_nationality(spark: SparkSession, folder: str) -> DataFrame:
    """The three highest-scoring events of each nationality."""
    events = _events(spark, folder).where(F.col("nationality").isNotNull())
    return (top_n(events, "score", 3, keys=["nationality"])
            .select("nationality", "rank", "event_id", "name", "score"))


def top_distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    """The three players with the highest best score, each once."""
    events = _events(spark, folder).where(F.col("name").isNotNull() & F.col("score").isNotNull())
    best = (events.groupBy("name")
            .agg(F.max(best_row_struct("score", ARRIVAL_ORDER, ["arrival_ts", "event_id"])).alias("_b"))
            .select("name", F.col("_b._v").alias("best_score"), F.col("_b.arrival_ts").alias("arrival_ts"),
                    F.col("_b.event_id").alias("best_event_id")))
    ranked = top_n(best, "best_score", 3, order=("arrival_ts", "best_event_id"), id_col="name")
    return ranked.select("rank", "name", "best_score", "best_event_id")


def match_top_player(spark: SparkSession, folder: str) -> DataFrame:
    """Per match, the event count and the top-scoring event's player."""
    events = drop_copies(_events(spark, folder), ["match_id", "score", "name", "arrival_ts"])
    best = best_row_struct("score", ARRIVAL_ORDER, ["name", "event_id"])
    return (events.groupBy("match_id")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.max(F.when(F.col("score").isNotNull(), best)).alias("_b"))
            .select("match_id", "n_events", F.col("_b.name").alias("top_name"),
                    F.col("_b._v").alias("top_score"), F.col("_b.event_id").alias("top_event_id")))


def daily_nationality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC event day and nationality: events, truncated average, top player and score.
    The day is whole UTC days since the epoch, whatever the session time zone."""
    events = drop_copies(_events(spark, folder), [*SUMMARY_COLUMNS, "ts_ms"]).withColumn(
        "day", F.date_from_unix_date(F.floor(F.col("ts_ms") / F.lit(86_400_000)).cast("int")))
    return (agg.group_summary(events, ["day", "nationality"], "score", "name", with_count=True)
            .select("day", "nationality", "n_events", "avg_score", "top_name", "top_score"))


def player_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per name: events, first and last event time, score total and null scores."""
    events = drop_copies(_events(spark, folder), ["name", "ts_ms", "score"]).where(F.col("name").isNotNull())
    return (events.groupBy("name")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms"),
                 F.coalesce(F.sum("score"), F.lit(0)).cast("bigint").alias("total_score"),
                 F.count_if(F.col("score").isNull()).alias("n_null_scores")))


def unrostered_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names in the events that the roster does not list (exact match), with event counts.

    Events are counted per name first, so the anti-join sees one row per name."""
    events = drop_copies(_events(spark, folder), ["name"]).where(F.col("name").isNotNull())
    counts = events.groupBy("name").agg(F.count(F.lit(1)).alias("n_events"))
    roster = broadcast_if_small(read_table(spark, folder, "roster").select("name"))
    return counts.join(roster, on="name", how="left_anti")


def approx_players_per_nationality(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct player names per nationality (HLL sketch)."""
    return agg.distinct_estimate(_events(spark, folder), ["nationality"], "name")


def approx_median_score(spark: SparkSession, folder: str) -> DataFrame:
    """Exact score count and approximate median score per nationality."""
    return agg.approx_median(drop_copies(_events(spark, folder), ["nationality", "score"]), ["nationality"], "score")


def platform_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per platform: events, truncated average score, and the top player and score
    (earliest arrival on ties); rows with a null platform or score are ignored."""
    events = drop_copies(_events(spark, folder), [*SUMMARY_COLUMNS, "platform"])
    return (agg.group_summary(events.where(F.col("platform").isNotNull()), ["platform"], "score", "name",
                              with_count=True)
            .select("platform", "n_events", "avg_score", "top_name", "top_score"))


def rendered_player_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each event as the line 'Name: n, Score: s, Nationality: c'."""
    return (drop_copies(_events(spark, folder), ["name", "score", "nationality"])
            .select("event_id", render_player().alias("value")))


# Reference SQL (DuckDB) for the jobs above, over views named after the input tables.
_DISTINCT_EVENTS = "(SELECT DISTINCT * FROM score_events)"

FIRST_EVENT_PER_PLAYER_SQL = """
SELECT name, event_id, ts_ms, score, nationality FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY arrival_ts, event_id) AS rn
  FROM score_events WHERE name IS NOT NULL) WHERE rn = 1
"""

FIRST_PLAYERS_BY_NATIONALITY_SQL = """
WITH f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY arrival_ts, event_id) AS rn
    FROM score_events WHERE name IS NOT NULL) WHERE rn = 1)
SELECT nationality, string_agg(name, ' - ' ORDER BY arrival_ts, event_id) AS names,
       count(*) AS n_players, CAST(sum(score) AS BIGINT) AS total_score
FROM f WHERE nationality IS NOT NULL AND score IS NOT NULL GROUP BY nationality
"""

NATIONALITY_AVG_SCORE_SQL = f"""
SELECT nationality, CAST(sum(score) // count(score) AS INTEGER) AS avg_score
FROM {_DISTINCT_EVENTS} WHERE nationality IS NOT NULL AND score IS NOT NULL GROUP BY nationality
"""

NATIONALITY_MAX_SCORE_SQL = """
SELECT nationality, max(score) AS max_score FROM score_events
WHERE nationality IS NOT NULL AND score IS NOT NULL GROUP BY nationality
"""

PLAYER_AVG_SCORE_SQL = f"""
SELECT nationality, name, CAST(sum(score) // count(score) AS INTEGER) AS avg_score_player
FROM {_DISTINCT_EVENTS}
WHERE nationality IS NOT NULL AND name IS NOT NULL AND score IS NOT NULL GROUP BY nationality, name
"""

PLAYER_MAX_SCORE_SQL = """
SELECT nationality, name, max(score) AS max_score_player FROM score_events
WHERE nationality IS NOT NULL AND name IS NOT NULL AND score IS NOT NULL GROUP BY nationality, name
"""

_RANKED_BY_NATIONALITY = f"""
SELECT *, row_number() OVER (PARTITION BY nationality ORDER BY score DESC, arrival_ts, event_id) AS rk
FROM {_DISTINCT_EVENTS} WHERE nationality IS NOT NULL AND score IS NOT NULL
"""

NATIONALITY_TOP_PLAYER_SQL = f"""
SELECT nationality, name AS top_name, score AS top_score, event_id AS top_event_id
FROM ({_RANKED_BY_NATIONALITY}) WHERE rk = 1
"""

NATIONALITY_SUMMARY_SQL = f"""
SELECT a.nationality, a.avg_score, t.top_name, t.top_score
FROM ({NATIONALITY_AVG_SCORE_SQL}) a JOIN ({NATIONALITY_TOP_PLAYER_SQL}) t USING (nationality)
"""

BEST_NATIONALITY_SQL = f"""
WITH a AS ({NATIONALITY_AVG_SCORE_SQL})
SELECT nationality, avg_score FROM a WHERE avg_score = (SELECT max(avg_score) FROM a)
"""

TOP_SCORES_SQL = f"""
SELECT CAST(rk AS INTEGER) AS rank, event_id, name, nationality, score FROM (
  SELECT *, row_number() OVER (ORDER BY score DESC, arrival_ts, event_id) AS rk
  FROM {_DISTINCT_EVENTS} WHERE score IS NOT NULL) WHERE rk <= 3
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT event_id, count(*) AS copies FROM score_events GROUP BY event_id HAVING count(*) > 1
"""

NATIONALITY_CONFLICTS_SQL = f"""
SELECT name, list_sort(list(DISTINCT nationality)) AS nationalities,
       count(DISTINCT nationality) AS n_nationalities, count(*) AS n_events
FROM {_DISTINCT_EVENTS} WHERE name IS NOT NULL AND nationality IS NOT NULL
GROUP BY name HAVING count(DISTINCT nationality) >= 2
"""

TOP_SCORES_PER_NATIONALITY_SQL = f"""
SELECT nationality, CAST(rk AS INTEGER) AS rank, event_id, name, score
FROM ({_RANKED_BY_NATIONALITY}) WHERE rk <= 3
"""

TOP_DISTINCT_PLAYERS_SQL = f"""
WITH best AS (
  SELECT name, score AS best_score, event_id AS best_event_id, arrival_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY score DESC, arrival_ts, event_id) AS rk
    FROM {_DISTINCT_EVENTS} WHERE name IS NOT NULL AND score IS NOT NULL) WHERE rk = 1)
SELECT CAST(rk AS INTEGER) AS rank, name, best_score, best_event_id FROM (
  SELECT *, row_number() OVER (ORDER BY best_score DESC, arrival_ts, best_event_id) AS rk FROM best)
WHERE rk <= 3
"""

MATCH_TOP_PLAYER_SQL = f"""
WITH e AS {_DISTINCT_EVENTS},
n AS (SELECT match_id, count(*) AS n_events FROM e GROUP BY match_id),
t AS (SELECT match_id, name AS top_name, score AS top_score, event_id AS top_event_id FROM (
  SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY score DESC, arrival_ts, event_id) AS rk
  FROM e WHERE score IS NOT NULL) WHERE rk = 1)
SELECT n.match_id, n.n_events, t.top_name, t.top_score, t.top_event_id FROM n LEFT JOIN t USING (match_id)
"""

DAILY_NATIONALITY_SUMMARY_SQL = f"""
WITH e AS (SELECT *, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day FROM {_DISTINCT_EVENTS}
           WHERE nationality IS NOT NULL AND score IS NOT NULL),
a AS (SELECT day, nationality, count(*) AS n_events,
             CAST(sum(score) // count(score) AS INTEGER) AS avg_score FROM e GROUP BY day, nationality),
t AS (SELECT day, nationality, name AS top_name, score AS top_score FROM (
  SELECT *, row_number() OVER (PARTITION BY day, nationality ORDER BY score DESC, arrival_ts, event_id) AS rk
  FROM e) WHERE rk = 1)
SELECT a.day, a.nationality, a.n_events, a.avg_score, t.top_name, t.top_score
FROM a JOIN t USING (day, nationality)
"""

PLAYER_ACTIVITY_SQL = f"""
SELECT name, count(*) AS n_events, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms,
       CAST(coalesce(sum(score), 0) AS BIGINT) AS total_score,
       count(*) FILTER (WHERE score IS NULL) AS n_null_scores
FROM {_DISTINCT_EVENTS} WHERE name IS NOT NULL GROUP BY name
"""

UNROSTERED_NAMES_SQL = f"""
SELECT name, count(*) AS n_events FROM {_DISTINCT_EVENTS} e
WHERE name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM roster r WHERE r.name = e.name)
GROUP BY name
"""

PLATFORM_SUMMARY_SQL = f"""
WITH e AS (SELECT * FROM {_DISTINCT_EVENTS} WHERE platform IS NOT NULL AND score IS NOT NULL),
a AS (SELECT platform, count(*) AS n_events, CAST(sum(score) // count(score) AS INTEGER) AS avg_score
      FROM e GROUP BY platform),
t AS (SELECT platform, name AS top_name, score AS top_score FROM (
  SELECT *, row_number() OVER (PARTITION BY platform ORDER BY score DESC, arrival_ts, event_id) AS rk FROM e)
  WHERE rk = 1)
SELECT a.platform, a.n_events, a.avg_score, t.top_name, t.top_score FROM a JOIN t USING (platform)
"""

RENDERED_PLAYER_LINES_SQL = f"""
SELECT event_id, 'Name: ' || coalesce(name, 'null') || ', Score: ' || coalesce(CAST(score AS VARCHAR), 'null')
       || ', Nationality: ' || coalesce(nationality, 'null') AS value
FROM {_DISTINCT_EVENTS}
"""
