"""Order-dependent jobs against their reference SQL, and the bucketed scans against plain windows."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from scorewright.operators.scans import previous_value, running_aggregates, sequence_numbers, time_bucket
from scorewright.plans import sequences as sq
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (sq.running_first_player, sq.RUNNING_FIRST_PLAYER_SQL),
    (sq.running_nationality_totals, sq.RUNNING_NATIONALITY_TOTALS_SQL),
    (sq.running_nationality_names, sq.RUNNING_NATIONALITY_NAMES_SQL),
    (sq.nationality_changes, sq.NATIONALITY_CHANGES_SQL),
    (sq.nationality_avg_changelog, sq.NATIONALITY_AVG_CHANGELOG_SQL),
    (sq.nationality_max_changelog, sq.NATIONALITY_MAX_CHANGELOG_SQL),
    (sq.late_events, sq.LATE_EVENTS_SQL),
]


@pytest.mark.parametrize("folder,rows_per_bucket", [("sf0.01", 2_000_000), ("sf0.01", 3_000), ("odd", 5_000)])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, monkeypatch, folder, rows_per_bucket, job, sql):
    monkeypatch.setattr(sq, "ROWS_PER_BUCKET", rows_per_bucket)
    path = data_dir(folder)
    assert_same_rows(job(spark, path), path, sql)


def test_names_after_chosen_events(spark):
    path = data_dir("sf0.001")
    running = sq.running_nationality_names(spark, path).persist()
    names = {}
    for r in running.orderBy("nationality", "n_names").collect():
        names[r.event_id] = r.nationality, names.get(("last", r.nationality), "") + r.added
        names["last", r.nationality] = names[r.event_id][1]
        assert len(names[r.event_id][1]) == r.names_end
    chosen = running.where("event_id % 97 = 0").select("event_id")
    got = {r.event_id: (r.nationality, r.names) for r in sq.names_after(running, chosen).collect()}
    assert got == {r.event_id: names[r.event_id] for r in chosen.collect()} and got


def _rows(spark):
    base = datetime.datetime(2026, 3, 2)
    # small made-up rows: two keys, gaps across several buckets, a null value
    data = [(i, "a" if i % 3 else "b", base + datetime.timedelta(seconds=7 * i), None if i == 4 else i % 5)
            for i in range(40)]
    return spark.createDataFrame(data, "id long, k string, ts timestamp, v int")


@pytest.mark.parametrize("width", [1_000, 20_000, 10 ** 9])
def test_running_aggregates_equal_plain_windows(spark, width):
    df = _rows(spark)
    got = running_aggregates(df, ["k"], ["ts", "id"], time_bucket("ts", width),
                             {"s": ("sum", F.col("v")), "m": ("max", F.col("v"))})
    w = Window.partitionBy("k").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("id", F.coalesce(F.sum("v").over(w), F.lit(0)).alias("s"), F.max("v").over(w).alias("m"))
    assert sorted(got.select("id", "s", "m").collect()) == sorted(want.collect())


@pytest.mark.parametrize("width", [1_000, 20_000])
def test_previous_value_and_sequence(spark, width):
    df = _rows(spark)
    got = previous_value(df, ["k"], ["ts", "id"], time_bucket("ts", width), "v")
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = df.select("id", F.lag("v").over(w).alias("prev"), (F.row_number().over(w) > 1).alias("has_prev"))
    assert sorted(got.select("id", "prev", "has_prev").collect()) == sorted(want.collect())
    seq = sequence_numbers(df, ["ts", "id"], time_bucket("ts", width))
    assert sorted((r.id, r.seq) for r in seq.collect()) == [(i, i) for i in range(40)]
