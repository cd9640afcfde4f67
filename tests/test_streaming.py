"""Streaming jobs on small made-up event files landed in arrival order, with a stop and a
restart between landings; final tables equal the batch jobs over the same rows."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from scorewright.operators.aggregates import best_groups, group_avg
from scorewright.operators.events import ARRIVAL_ORDER, drop_copies, first_per_key
from scorewright.session import work_folder
from scorewright.sources.tables import SCORE_EVENTS_SCHEMA
from scorewright.streaming import jobs

DRAIN = {"availableNow": True}


def made_up_events(spark, n=600, seed=5):
    """Invented score events: a few names (one hot), null fields, copies and late rows."""
    rnd = random.Random(seed)
    base = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)
    names = ["Orvane", "Orvane", "Orvane", "orvane", " Kel", "Véund", None, "Bri"]
    nats = ["Keldora", "keldora", "Istrova", None]
    rows, ts = [], 1_772_400_000_000
    for i in range(n):
        ts += rnd.choice([1, 3, 8, 15, 400, 12_000])
        event_ts = ts - (rnd.randint(1, 20_000) if rnd.random() < 0.05 else 0)
        score = None if rnd.random() < 0.03 else rnd.randint(-5, 60)
        row = (1000 + i, event_ts, rnd.choice(names), score, rnd.choice(nats), "pc", i // 7,
               base + datetime.timedelta(milliseconds=3 * i))
        rows.append(row)
        if rnd.random() < 0.05:
            rows.append(row)
    return spark.createDataFrame(rows, SCORE_EVENTS_SCHEMA)


def land_and_run(spark, events, start, chunks=4):
    """Land ``events`` as ``chunks`` files in arrival order; run the job over the first
    half, stop, land the rest and run it again from the same checkpoint."""
    run = work_folder(spark, "stream-test", fresh=True)
    landing = f"{run}/landing"
    lo, hi = events.agg(F.min(F.unix_micros("arrival_ts")), F.max(F.unix_micros("arrival_ts"))).first()
    width = (hi - lo) // chunks + 1
    part = F.floor((F.unix_micros("arrival_ts") - F.lit(lo)) / F.lit(width))
    for phase in (range(0, chunks // 2), range(chunks // 2, chunks)):
        for k in phase:
            events.where(part == k).coalesce(1).write.parquet(f"{landing}/chunk-{k:03d}")
        for q in start(landing, f"{run}/out", f"{run}/checkpoint"):
            q.awaitTermination()
            q.stop()
    return f"{run}/out"


def rows_of(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_first_events(spark):
    events = made_up_events(spark)
    out = land_and_run(spark, events, lambda src, out, ck: [jobs.live_first_events(spark, src, out, ck, DRAIN)])
    want = first_per_key(events.where("name IS NOT NULL"), ["name"], ARRIVAL_ORDER, ["ts_ms", "score", "nationality"])
    cols = ["name", "event_id", "ts_ms", "score", "nationality"]
    assert rows_of(spark.read.parquet(out), cols) == rows_of(want, cols)


def test_pair_tokens_stream_equals_batch(spark):
    from scorewright.operators.tokens import numbered_tokens, pair_once
    from scorewright.sources.tables import TOKEN_FEEDS_SCHEMA

    rnd = random.Random(11)
    base = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)
    rows = []
    # invented token files: re-deliveries, feeds out of order, unequal lengths, quoted names
    for i in range(120):
        batch = 500 + i // 3
        feed = rnd.choice(["names", "scores", "names", "scores", "nationality"])
        n = rnd.randint(1, 5)
        line = (f'"{" ".join(rnd.choice(["Alex", "Peter", "Max"]) for _ in range(n))}"' if feed == "names"
                else " ".join(str(rnd.randint(0, 9)) for _ in range(n)))
        rows.append((batch, feed, f"landing/batch-{batch}/{feed}.txt", line, base + datetime.timedelta(seconds=i)))
    feeds = spark.createDataFrame(rows, TOKEN_FEEDS_SCHEMA)
    out = land_and_run(spark, feeds, lambda src, out, ck: [jobs.pair_tokens(spark, src, out, ck, DRAIN)])
    both = feeds.where(F.col("feed").isin("names", "scores"))
    tokens = (numbered_tokens(both.where("feed = 'names'"), strip=True)
              .unionByName(numbered_tokens(both.where("feed = 'scores'")))
              .withColumn("_side_rank", F.when(F.col("feed") == "names", 0).otherwise(1)))
    want = pair_once(tokens.select("batch_id", "pos", "feed", "token", "arrival_ts", "_side_rank", "file_path"),
                     ["batch_id", "pos"], "feed", ["arrival_ts", "_side_rank", "file_path", "token"], "names")
    got = rows_of(spark.read.parquet(out), ["batch_id", "pos", "name", "score_token"])
    assert got == rows_of(want, ["batch_id", "pos", "l_token", "r_token"])
    assert len(got) > 10


def test_text_stream_and_event_time(spark, tmp_path):
    from scorewright.streaming.sources import text_stream, with_event_time

    landing = tmp_path / "landing"
    for i in range(3):
        folder = landing / f"batch-{i}"
        folder.mkdir(parents=True)
        (folder / "names.txt").write_text(f"a{i} b{i}\nc{i}\n", encoding="utf-8")
    lines = text_stream(spark, str(landing))
    q = lines.writeStream.format("memory").queryName("landed_lines").trigger(availableNow=True).start()
    q.awaitTermination()
    got = sorted(r.line for r in spark.table("landed_lines").collect())
    assert got == sorted([f"a{i} b{i}" for i in range(3)] + [f"c{i}" for i in range(3)])
    (tmp_path / "events").mkdir()
    events = spark.readStream.schema(SCORE_EVENTS_SCHEMA).parquet(str(tmp_path / "events"))
    stamped = with_event_time(events)
    assert stamped.isStreaming and "EventTimeWatermark" in stamped._jdf.queryExecution().logical().toString()


def test_synthetic_score_stream(spark):
    import time

    from scorewright.plans.refresh import synthetic_score_stream, synthetic_scores_from

    # a made-up three-player roster
    roster = spark.createDataFrame([("Alex", "USA"), ("Peter", "Germany"), ("john", "Greece")],
                                   "name string, nationality string")
    stream = synthetic_score_stream(spark, roster, rows_per_second=20)
    q = stream.writeStream.format("memory").queryName("synthetic_live").start()
    time.sleep(4)
    q.stop()
    rows = spark.table("synthetic_live").collect()
    assert rows and all((r.name, r.nationality) in {("Alex", "USA"), ("Peter", "Germany"), ("john", "Greece")}
                        and 1 <= r.score <= 100 for r in rows)
    batch = {r.seq: (r.name, r.score) for r in synthetic_scores_from(roster, n=50).collect()}
    assert all(batch[r.seq] == (r.name, r.score) for r in rows if r.seq in batch)


def test_merge_change_feed_applies_each_change_once(spark):
    from scorewright.sources.tables import CHANGE_LOG_SCHEMA

    def line(op, before, after, pos):
        def img(r):
            return "null" if r is None else '{"id":%d,"name":"%s","score":%d,"nationality":"%s"}' % r

        return ('{"before":%s,"after":%s,"source":{"db":"league","table":"player","file":"f1","pos":%d,'
                '"row":0,"ts_ms":%d},"op":"%s","ts_ms":1}' % (img(before), img(after), pos, 1000 + pos, op))

    # made-up change feed: an update, a re-delivery of it after a later update, a delete,
    # a truncated line and an insert
    a0, a1, a2 = (1, "Alex", 7, "Austria"), (1, "Alex", 9, "Austria"), (1, "Alex", 11, "Austria")
    rows = [(0, line("u", a0, a1, 100)), (1, line("u", a1, a2, 200)), (2, line("u", a0, a1, 100)),
            (3, line("d", (2, "Peter", 2, "US"), None, 300)), (4, '{"before":null,"after":{"id":3'),
            (5, line("c", None, (4, "Max", 4, "Spain"), 400))]
    log = spark.createDataFrame(rows, CHANGE_LOG_SCHEMA)
    snapshot = spark.createDataFrame([(1, "Alex", 7, "Austria"), (2, "Peter", 2, "US")],
                                     "id long, name string, score int, nationality string")
    run = work_folder(spark, "merge-test", fresh=True)
    for k, part in enumerate([log.where("log_offset < 2"), log.where("log_offset >= 2")]):
        part.coalesce(1).write.parquet(f"{run}/landing/chunk-{k}")
        q = jobs.merge_change_feed(spark, snapshot, f"{run}/landing", f"{run}/out", f"{run}/checkpoint", DRAIN)
        q.awaitTermination()
        q.stop()
    got = rows_of(jobs.current_table(spark, f"{run}/out"), ["id", "name", "score", "nationality"])
    assert got == [(1, "Alex", 11, "Austria"), (4, "Max", 4, "Spain")]


def test_hours_close_once(spark):
    # Spread over some hours, so that late rows cross their bounds.
    events = made_up_events(spark).withColumn("ts_ms", F.col("ts_ms") + (F.col("ts_ms") - 1_772_400_000_000) * 20)
    out = land_and_run(spark, events, lambda src, out, ck: [jobs.live_hourly_leaderboard(spark, src, out, ck, DRAIN)])
    newest, late, groups = 0, set(), {}
    for r in sorted(drop_copies(events).collect(), key=lambda r: (r.arrival_ts, r.event_id)):
        hour = r.ts_ms // 3_600_000
        if hour < newest:
            late.add(r.event_id)
        elif r.nationality is not None and r.score is not None:
            groups.setdefault((hour, r.nationality), []).append(r)
        newest = max(newest, hour)
    assert {r.event_id for r in spark.read.parquet(f"{out}/late").collect()} == late
    want = {k: (len(g), int(sum(r.score for r in g) / len(g)), max(r.score for r in g)) for k, g in groups.items()}
    got = {(int(r.hour_start.timestamp()) // 3600, r.nationality): (r.n_events, r.avg_score, r.top_score)
           for r in jobs.hourly_leaderboard(spark, out).collect()}
    assert late and len(groups) > 6 and got == want


def test_change_filter_ignores_copies_in_later_files(spark):
    """An invented player whose first event lands again after a change of nationality."""
    at = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)
    rows = [(k, 1000 * k, "Kel", 5, nationality, "pc", 1, at + datetime.timedelta(seconds=second))
            for k, nationality, second in ((1, "A", 0), (2, "B", 10), (1, "A", 20), (3, "B", 30))]
    out = land_and_run(spark, spark.createDataFrame(rows, SCORE_EVENTS_SCHEMA), lambda src, out, ck: [jobs.monitor_changes(spark, src, out, ck, DRAIN)])
    assert rows_of(spark.read.option("recursiveFileLookup", "true").parquet(f"{out}/rows"), ["event_id"]) == [(1,), (2,)]
