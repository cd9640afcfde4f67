"""Order-dependent jobs over score events: rolling first rows, running totals, change
filters, changelogs of running aggregates and late-arrival detection.

All of them follow arrival order (arrival_ts, event_id).  None uses a window over the
whole table or over a whole key: the bucketed scans of ``scorewright.operators.scans``
bound each task by one time bucket of one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.functions.arith import trunc_avg_int
from scorewright.operators.changelog import changelog_rows
from scorewright.operators.events import ARRIVAL_ORDER, drop_copies
from scorewright.operators.scans import bucket_width_ms, previous_value, running_aggregates, time_bucket
from scorewright.plans.leaderboards import first_events
from scorewright.sources.tables import read_table

# Rows per arrival-time bucket of the ordered scans (the bound on their largest task).
ROWS_PER_BUCKET = 2_000_000
NAME_SEPARATOR = " - "


def arrival_buckets(spark: SparkSession, folder: str):
    """Arrival-time bucket expression sized from the score events' count and time span."""
    width = bucket_width_ms(read_table(spark, folder, "score_events"), "arrival_ts", ROWS_PER_BUCKET)
    return time_bucket("arrival_ts", width)


def _named_events(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    events = read_table(spark, folder, "score_events")
    return drop_copies(events, columns).where(F.col("name").isNotNull())


# Columns that replacing rows by their name's first row reads.
_FIRST_COLUMNS = ["name", "arrival_ts", "ts_ms", "score", "nationality"]


def replaced_by_first(events: DataFrame) -> DataFrame:
    """Each named event with its name's first row: first_event_id, score and nationality.

    The first rows (one per name) are joined back on name; adaptive execution broadcasts
    them when small and splits a hot name's partition otherwise."""
    first = first_events(events).select(
        "name", F.col("event_id").alias("first_event_id"),
        F.col("score").alias("first_score"), F.col("nationality").alias("first_nationality"))
    return events.join(first, on="name")


def running_first_player(spark: SparkSession, folder: str) -> DataFrame:
    """Every event replaced by the first event of its name; the row count is kept."""
    return (replaced_by_first(_named_events(spark, folder, _FIRST_COLUMNS))
            .select("event_id", "first_event_id", "name",
                    F.col("first_score").alias("score"), F.col("first_nationality").alias("nationality")))


def running_nationality_totals(spark: SparkSession, folder: str) -> DataFrame:
    """After each event, the running score total and row count of its (replaced) nationality."""
    rows = (replaced_by_first(_named_events(spark, folder, _FIRST_COLUMNS))
            .select("event_id", "arrival_ts", F.col("first_nationality").alias("nationality"),
                    F.col("first_score").alias("score"))
            .where(F.col("nationality").isNotNull() & F.col("score").isNotNull()))
    out = running_aggregates(rows, ["nationality"], ARRIVAL_ORDER, arrival_buckets(spark, folder),
                             {"running_total": ("sum", F.col("score").cast("bigint")),
                              "running_count": ("sum", F.lit(1).cast("bigint"))})
    return out.select("event_id", "nationality", "running_total", "running_count")


def running_nationality_names(spark: SparkSession, folder: str) -> DataFrame:
    """After each event, the names so far of its (replaced) nationality, joined by ' - '.

    The lists of a nationality are all beginnings of one text, so that text is stored once: each event's
    row holds the part that it ``added`` and where it ends (``names_end``, in characters).  The list after an
    event is the text up to there, as ``names_after`` builds it.  Rows are those of
    ``running_nationality_totals``."""
    rows = (replaced_by_first(_named_events(spark, folder, _FIRST_COLUMNS))
            .where("first_nationality is not null and first_score is not null")
            .select("event_id", "arrival_ts", F.col("first_nationality").alias("nationality"), "name"))
    out = running_aggregates(rows, ["nationality"], ARRIVAL_ORDER, arrival_buckets(spark, folder),
                             {"_chars": ("sum", F.length("name").cast("bigint") + len(NAME_SEPARATOR)),
                              "n_names": ("sum", F.lit(1).cast("bigint"))})
    added = F.when(F.col("n_names") == 1, F.col("name")).otherwise(F.concat(F.lit(NAME_SEPARATOR), "name"))
    return out.select("event_id", "nationality", "n_names", added.alias("added"),
                      (F.col("_chars") - len(NAME_SEPARATOR)).alias("names_end"))


def names_after(running: DataFrame, events: DataFrame) -> DataFrame:
    """The written-out lists (``event_id, nationality, names``) after chosen ``events`` (event_id).

    ``running`` is the result of ``running_nationality_names``.  Each list is one string, so choose events
    whose lists fit into one."""
    ends = running.join(events.select("event_id").distinct(), "event_id").select("event_id", "nationality", F.col("names_end").alias("_end"))
    parts = running.select("nationality", "n_names", "added", "names_end").join(ends, "nationality").where("names_end <= _end")
    return (parts.groupBy("event_id", "nationality").agg(F.array_sort(F.collect_list(F.struct("n_names", "added"))).alias("_parts"))
            .select("event_id", "nationality", F.array_join("_parts.added", "").alias("names")))


def nationality_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per name, the first event and every event whose nationality differs from the
    name's previous event (null equals null).  Copies of an event follow it in arrival order,
    so they are never a change and need no removal."""
    events = read_table(spark, folder, "score_events").where(F.col("name").isNotNull())
    with_prev = previous_value(events, ["name"], ARRIVAL_ORDER, arrival_buckets(spark, folder),
                               "nationality", out="_prev", has_out="_has_prev")
    kept = with_prev.where(~F.col("_has_prev") | ~F.col("nationality").eqNullSafe(F.col("_prev")))
    return kept.select("event_id", "ts_ms", "name", "score", "nationality", "platform", "match_id",
                       "arrival_ts")


def _scored_by_nationality(spark: SparkSession, folder: str) -> DataFrame:
    return (drop_copies(read_table(spark, folder, "score_events"), ["arrival_ts", "nationality", "score"])
            .where(F.col("nationality").isNotNull() & F.col("score").isNotNull())
            .select("event_id", "arrival_ts", "nationality", "score"))


def nationality_avg_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Changelog of the running truncated average per nationality."""
    rows = running_aggregates(_scored_by_nationality(spark, folder), ["nationality"], ARRIVAL_ORDER,
                              arrival_buckets(spark, folder),
                              {"_s": ("sum", F.col("score").cast("bigint")),
                               "_n": ("sum", F.lit(1).cast("bigint"))})
    new = trunc_avg_int("_s", "_n")
    old = trunc_avg_int(F.col("_s") - F.col("score"), F.col("_n") - 1)
    return changelog_rows(rows, F.col("_n") == 1, old, new, ["nationality"], "avg_score")


def nationality_max_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Changelog of the running maximum score per nationality."""
    rows = running_aggregates(_scored_by_nationality(spark, folder), ["nationality"], ARRIVAL_ORDER,
                              arrival_buckets(spark, folder),
                              {"_before": ("max", F.col("score"))}, inclusive=False)
    new = F.greatest(F.col("_before"), F.col("score"))
    return changelog_rows(rows, F.col("_before").isNull(), F.col("_before"), new, ["nationality"],
                          "max_score")


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events whose event time is behind the zero-delay watermark when they arrive: the
    greatest ts_ms of all strictly earlier rows in arrival order.  A copy never raises the
    watermark of a late event, so copies are removed from the few late rows only."""
    events = read_table(spark, folder, "score_events").select("event_id", "ts_ms", "arrival_ts")
    rows = running_aggregates(events, [], ARRIVAL_ORDER, arrival_buckets(spark, folder),
                              {"watermark_ms": ("max", F.col("ts_ms"))}, inclusive=False)
    return (rows.where(F.col("ts_ms") < F.col("watermark_ms"))
            .select("event_id", "ts_ms", "watermark_ms",
                    (F.col("watermark_ms") - F.col("ts_ms")).alias("lateness_ms")).distinct())


# Reference SQL (DuckDB), over views named after the input tables.
_FIRST_ROWS = """
WITH e AS (SELECT DISTINCT * FROM score_events WHERE name IS NOT NULL),
f AS (SELECT name, event_id AS first_event_id, score AS first_score, nationality AS first_nationality
      FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY arrival_ts, event_id) AS rn FROM e)
      WHERE rn = 1),
r AS (SELECT e.*, f.first_event_id, f.first_score, f.first_nationality FROM e JOIN f USING (name))
"""

RUNNING_FIRST_PLAYER_SQL = _FIRST_ROWS + """
SELECT event_id, first_event_id, name, first_score AS score, first_nationality AS nationality FROM r
"""

RUNNING_NATIONALITY_TOTALS_SQL = _FIRST_ROWS + """
SELECT event_id, first_nationality AS nationality,
       CAST(sum(first_score) OVER w AS BIGINT) AS running_total, count(*) OVER w AS running_count
FROM r WHERE first_nationality IS NOT NULL AND first_score IS NOT NULL
WINDOW w AS (PARTITION BY first_nationality ORDER BY arrival_ts, event_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RUNNING_NATIONALITY_NAMES_SQL = _FIRST_ROWS + """
SELECT event_id, first_nationality AS nationality, count(*) OVER w AS n_names,
       CASE WHEN count(*) OVER w = 1 THEN name ELSE ' - ' || name END AS added,
       CAST(sum(length(name) + 3) OVER w - 3 AS BIGINT) AS names_end
FROM r WHERE first_nationality IS NOT NULL AND first_score IS NOT NULL
WINDOW w AS (PARTITION BY first_nationality ORDER BY arrival_ts, event_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

NATIONALITY_CHANGES_SQL = """
WITH e AS (SELECT DISTINCT * FROM score_events WHERE name IS NOT NULL),
p AS (SELECT *, lag(nationality) OVER w AS prev, row_number() OVER w AS rn FROM e
      WINDOW w AS (PARTITION BY name ORDER BY arrival_ts, event_id))
SELECT event_id, ts_ms, name, score, nationality, platform, match_id, timezone('UTC', arrival_ts) AS arrival_ts
FROM p WHERE rn = 1 OR nationality IS DISTINCT FROM prev
"""

_RUNNING_BY_NATIONALITY = """
WITH e AS (SELECT DISTINCT * FROM score_events WHERE nationality IS NOT NULL AND score IS NOT NULL),
r AS (SELECT event_id, nationality, score,
             sum(score) OVER w AS s, count(*) OVER w AS n,
             max(score) OVER (PARTITION BY nationality ORDER BY arrival_ts, event_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_max
      FROM e WINDOW w AS (PARTITION BY nationality ORDER BY arrival_ts, event_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

NATIONALITY_AVG_CHANGELOG_SQL = _RUNNING_BY_NATIONALITY + """,
a AS (SELECT event_id, nationality, n, CAST(s // n AS INTEGER) AS new_avg,
             CASE WHEN n > 1 THEN CAST((s - score) // (n - 1) AS INTEGER) END AS old_avg FROM r)
SELECT event_id, '+I' AS op, nationality, new_avg AS avg_score FROM a WHERE n = 1
UNION ALL SELECT event_id, '-U', nationality, old_avg FROM a WHERE n > 1 AND old_avg <> new_avg
UNION ALL SELECT event_id, '+U', nationality, new_avg FROM a WHERE n > 1 AND old_avg <> new_avg
"""

NATIONALITY_MAX_CHANGELOG_SQL = _RUNNING_BY_NATIONALITY + """
SELECT event_id, '+I' AS op, nationality, score AS max_score FROM r WHERE before_max IS NULL
UNION ALL SELECT event_id, '-U', nationality, before_max FROM r WHERE score > before_max
UNION ALL SELECT event_id, '+U', nationality, score FROM r WHERE score > before_max
"""

LATE_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM score_events),
w AS (SELECT event_id, ts_ms, max(ts_ms) OVER (ORDER BY arrival_ts, event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ms FROM e)
SELECT event_id, ts_ms, watermark_ms, watermark_ms - ts_ms AS lateness_ms FROM w WHERE ts_ms < watermark_ms
"""
