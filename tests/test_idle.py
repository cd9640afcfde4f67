"""Silent players: the stream against a model that looks at every player after every event."""

import pytest
from pyspark.sql import functions as F

from scorewright.operators.events import drop_copies
from scorewright.streaming import idle
from tests.test_streaming import DRAIN, land_and_run, made_up_events


def expected(events, idle_ms):
    last, now, reported = {}, 0, {}
    for r in sorted(drop_copies(events).collect(), key=lambda r: (r.arrival_ts, r.event_id)):
        now = max(now, r.ts_ms)
        if r.name is not None:
            last[r.name] = max(last.get(r.name, 0), r.ts_ms)
        for name, seen in last.items():
            if seen + idle_ms <= now:
                reported.setdefault((name, seen), r.event_id)
    return sorted((*silence, event) for silence, event in reported.items())


@pytest.mark.parametrize("idle_ms,chunks", [(30_000, 4), (3_000, 6), (7_200_000, 2)])
def test_each_silence_is_reported_once(spark, idle_ms, chunks):
    # Made-up events, the rarer names thinned out; in the last case spread over days.
    events = made_up_events(spark, 500, seed=idle_ms).where("name <> 'Bri' or name is null or event_id % 5 = 0")
    if idle_ms > 1_000_000:
        events = events.withColumn("ts_ms", F.col("ts_ms") + (F.col("ts_ms") - 1_772_400_000_000) * 400)
    out = land_and_run(spark, events, lambda src, out, ck: [idle.idle_players(spark, src, out, ck, DRAIN, idle_ms)], chunks)
    want = expected(events, idle_ms)
    assert want and sorted(tuple(r) for r in idle.idle_reports(spark, out).collect()) == want


def test_short_silences_are_ruled_out_by_stretch(spark):
    # Made-up spans over two stretches of 10 s of arrivals, after which event time is 40 and 100.
    stretches = spark.createDataFrame([(0, 40), (1, 100)], "stretch long, now long")
    rows = [("ended early", 1, 3, 2, 50), ("ended late", 1, 13, 2, 50), ("still open", 1, None, None, 50), ("began before", None, 3, 2, 50)]
    spans = spark.createDataFrame(rows, "name string, since_id long, until_s long, until_id long, due long")
    spans = spans.withColumn("until_ts", F.timestamp_seconds("until_s")).drop("until_s")

    def left(started):
        return {r.name for r in idle.may_be_silent(spans, stretches, 10_000, started).collect()}

    assert left(None) == left(45) == {"ended late", "still open", "began before"}
    assert left(60) == {name for name, *_ in rows}
