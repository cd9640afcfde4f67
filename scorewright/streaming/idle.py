"""Players who fall silent, reported while events stream in.

Event time only moves on when an event arrives, so a player's silence is noticed at another one's event.
The latest event of each player waits in a table cut by the time at which it is due.  A micro-batch reads only the
slots that event time passes in it, not all players.

Most events only end a short silence.  Event time at the end of each stretch of arrivals, a small table, rules them out
before any are sorted.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from scorewright.operators.events import ARRIVAL_ORDER
from scorewright.operators.scans import bucket_width_ms, hash_part, range_bucket, running_aggregates, time_bucket
from scorewright.streaming import versioned
from scorewright.streaming.sources import table_stream
from scorewright.streaming.state import NAME_PARTS, by_name

DAY_MS = 86_400_000
SLOT_MS = 3_600_000
ROWS_PER_STRETCH = 1_000
SPANS = ("name string, last_ts_ms long, since_ts timestamp, since_id long, until_ts timestamp, until_id long, newest boolean")


def last_seen(key, pdfs, state):
    """For each player in a part, the spans in which the greatest event time stayed the same, from the event that set it until
    the one that raised it.  A span that began in an earlier micro-batch has no ``since``, one that is still open no ``until``."""
    rows = pd.concat(list(pdfs), ignore_index=True).sort_values(list(ARRIVAL_ORDER), kind="mergesort")
    rows["event_id"] = rows["event_id"].astype("Int64")
    names, greatest = state.get if state.exists else ([], [])
    if names:
        carried = pd.DataFrame({"name": pd.Series(names, dtype=object), "ts_ms": greatest, "event_id": pd.array([None] * len(names), dtype="Int64"),
                                "arrival_ts": pd.Series([pd.NaT] * len(names), dtype=rows["arrival_ts"].dtype)})
        rows = pd.concat([carried, rows], ignore_index=True)
    places, first, last = by_name(rows["name"])
    rows = rows.iloc[places]
    times = rows["ts_ms"].to_numpy(np.int64)
    reached = pd.Series(times).groupby(np.cumsum(first)).cummax().to_numpy()
    state.update((rows["name"][last].tolist(), reached[last].tolist()))

    raised = first | np.append(True, times[1:] > reached[:-1])
    rows, player, old = rows[raised], np.cumsum(first)[raised], places[raised] < len(names)
    newest = np.append(player[1:] != player[:-1], True)
    spans = pd.DataFrame({"name": rows["name"], "last_ts_ms": rows["ts_ms"], "since_ts": rows["arrival_ts"], "since_id": rows["event_id"],
                          "until_ts": rows["arrival_ts"].shift(-1).mask(newest), "until_id": rows["event_id"].shift(-1).mask(newest), "newest": newest})
    # A span carried over whose player was not heard of later is no news.
    yield spans[~(old & newest)]


def _at(side: str):
    """The place in arrival order at which a span begins or ends; null where it is open."""
    place = F.struct(F.col(f"{side}_ts").alias("arrival_ts"), F.col(f"{side}_id").alias("event_id"))
    return F.when(F.col(f"{side}_id").isNotNull(), place)


def _due_slots(spark: SparkSession, root: str, after: int, upto: int, batch_id: int) -> DataFrame | None:
    """What earlier micro-batches left in the slots from ``after`` to ``upto`` (event times)."""
    slots = ",".join(str(slot) for slot in range(after // SLOT_MS, upto // SLOT_MS + 1))
    try:
        return spark.read.option("basePath", root).parquet(f"{root}/slot={{{slots}}}").where(F.col("batch") < batch_id).drop("slot", "batch")
    except AnalysisException:  # none of these slots was ever written
        return None


def may_be_silent(spans: DataFrame, stretches: DataFrame, width_ms: int, started: int | None) -> DataFrame:
    """``spans`` without those that ended before event time can have reached ``due``.  ``stretches`` has the greatest event time
    (``now``) of each ``stretch`` of ``width_ms`` of arrivals.  Spans that began or end in another micro-batch stay."""
    so_far = F.max("now").over(Window.partitionBy(F.lit(0)).orderBy("stretch"))
    ends = stretches.select("stretch", F.greatest(so_far, F.lit(started).cast("long")).alias("by_then"))
    both = spans.join(F.broadcast(ends), time_bucket("until_ts", width_ms) == F.col("stretch"), "left")
    return both.where("since_id is null or until_id is null or due <= by_then").select(*spans.columns)


def _first_reaching(spans: DataFrame, marks: DataFrame) -> DataFrame:
    """``spans`` with ``first``, the least ``reached`` of the ``marks`` (now, reached) at or after ``due``."""
    # Both in falling order of time, so that these marks come before the span.
    both = (marks.withColumnRenamed("now", "due").unionByName(spans, allowMissingColumns=True)
            .withColumn("back", -F.col("due")).withColumn("is_span", F.col("reached").isNull()))
    return running_aggregates(both, [], ["back", "is_span"], range_bucket("back", SLOT_MS), {"first": ("min", F.col("reached"))}).where("is_span")


def _noticed(spans: DataFrame, begun: DataFrame, stretches: DataFrame, started: int | None) -> DataFrame:
    """``spans`` with ``noticed``, the first event at which event time has reached ``due`` and the span has begun.  ``begun`` has
    the events (now, reached, stretch) that moved their player's time on; only the stretches in question are searched."""
    waited = F.lit(True) if started is None else F.col("due") > started
    searched = _first_reaching(spans.where(waited), stretches.select("now", F.col("stretch").alias("reached"))).select(F.col("first").alias("stretch")).distinct()
    marks = begun.join(F.broadcast(searched), "stretch", "left_semi").select("now", "reached")
    return _first_reaching(spans, marks).withColumn("noticed", F.greatest("since", F.when(waited, F.col("first"))))


def idle_players(spark: SparkSession, source: str, output: str, checkpoint: str, trigger: dict, idle_ms: int = DAY_MS) -> StreamingQuery:
    """Append each player who has sent nothing for ``idle_ms`` of event time to ``<output>/reports``, once per silence:
    ``name, last_ts_ms, noticed_event_id``, the event at which event time had moved on far enough.

    Event time is the greatest ``ts_ms`` so far, also of events without a name.  Late events count from their own time,
    so a player who returns with an old event can be reported at once.  Copies change nothing.  The greatest event time of
    every player stays in the state store; for long-running jobs use the RocksDB store, which keeps it on disk."""
    events = table_stream(spark, "score_events", source).select("name", "ts_ms", *ARRIVAL_ORDER)
    spans = events.withColumn("part", hash_part("name", NAME_PARTS)).groupBy("part").applyInPandasWithState(
        last_seen, SPANS, "name array<string>, last_ts_ms array<long>", "append", GroupStateTimeout.NoTimeout)
    waiting = f"{output}/waiting"

    def report(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        batch = batch.withColumn("due", F.col("last_ts_ms") + idle_ms).persist()
        try:
            newest = batch.agg(F.max("last_ts_ms")).first()[0]
            if newest is None:
                return
            clock = versioned.latest(s, f"{output}/clock", before=batch_id)
            started = None if clock is None else clock.first()[0]
            now = newest if started is None else max(started, newest)

            # An event that moves event time on also raises its own player's, so the spans hold all such events.
            width = bucket_width_ms(batch, "since_ts", ROWS_PER_STRETCH)
            begun = batch.where("since_id is not null").select(F.col("last_ts_ms").alias("now"), _at("since").alias("reached"), time_bucket("since_ts", width).alias("stretch"))
            stretches = begun.groupBy("stretch").agg(F.max("now").alias("now"))

            named = batch.where("name is not null")
            pool = may_be_silent(named, stretches, width, started).drop("newest")
            if started is not None:
                # What waits was last heard of by then, so it is due within one idle time.
                left = _due_slots(s, waiting, started, min(now, started + idle_ms), batch_id)
                if left is not None:
                    pool = pool.unionByName(left.where(F.col("due") > started))
            pool = pool.where(F.col("due") <= now).groupBy("name", "last_ts_ms", "due").agg(F.min(_at("since")).alias("since"), F.min(_at("until")).alias("until"))
            pool = pool.where("since is not null").persist()
            found = _noticed(pool, begun, stretches, started)
            silent = found.where(F.col("until").isNull() | (F.col("noticed") < F.col("until")))
            (silent.select("name", "last_ts_ms", F.col("noticed.event_id").alias("noticed_event_id"))
             .write.mode("overwrite").parquet(f"{output}/reports/batch={batch_id:012d}"))
            pool.unpersist()

            # Later micro-batches need the span that is still open and the end of the one that was.
            later = named.where((F.col("newest") | F.col("since_id").isNull()) & (F.col("due") > now)).drop("newest")
            (later.withColumn("slot", F.floor(F.col("due") / SLOT_MS)).withColumn("batch", F.lit(batch_id)).repartition("slot")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slot", "batch").parquet(waiting))
            versioned.write_version(s.range(1).select(F.lit(now).alias("now")), f"{output}/clock", batch_id)
        finally:
            batch.unpersist()

    return (spans.writeStream.option("checkpointLocation", checkpoint).outputMode("append").trigger(**trigger).foreachBatch(report).start())


def idle_reports(spark: SparkSession, output: str) -> DataFrame:
    """All reports of ``idle_players`` so far."""
    return spark.read.schema("name string, last_ts_ms bigint, noticed_event_id bigint").parquet(f"{output}/reports/batch=*")


# Reference SQL (DuckDB).
IDLE_PLAYERS_SQL = """
WITH e AS (SELECT DISTINCT event_id, arrival_ts, ts_ms, name FROM score_events),
o AS (SELECT *, row_number() OVER (ORDER BY arrival_ts, event_id) AS i, max(ts_ms) OVER (ORDER BY arrival_ts, event_id) AS now,
             max(ts_ms) OVER (PARTITION BY name ORDER BY arrival_ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM e),
heard AS (SELECT name, ts_ms, i, lead(i) OVER (PARTITION BY name ORDER BY i) AS again FROM o
          WHERE name IS NOT NULL AND (before IS NULL OR ts_ms > before)),
steps AS (SELECT now, min(i) AS i FROM o GROUP BY now),
noticed AS (SELECT h.name, h.ts_ms, h.again, greatest(h.i, s.i) AS i FROM heard h ASOF JOIN steps s ON h.ts_ms + 86400000 <= s.now)
SELECT n.name, n.ts_ms AS last_ts_ms, o.event_id AS noticed_event_id FROM noticed n JOIN o USING (i) WHERE n.again IS NULL OR n.i < n.again
"""
