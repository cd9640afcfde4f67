"""Table-writing jobs: ingest laws, the leaderboard refresh tables, rolling text files and
synthetic scores."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from scorewright.plans import leaderboards as lb
from scorewright.plans import refresh as rf
from scorewright.session import work_folder
from tests.conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest(spark, folder):
    path = data_dir(folder)
    raw = spark.read.parquet(f"{path}/score_events.parquet")
    out = work_folder(spark, "test_ingest", fresh=True)
    clean, quarantine = rf.ingest_events(raw, out)
    assert_same_rows(spark.read.parquet(clean).select(*rf.SCORE_EVENT_COLUMNS), path, rf.SCORE_EVENTS_INGEST_SQL)
    c = spark.read.parquet(clean).select("event_id")
    q = spark.read.parquet(quarantine)
    assert c.count() == c.distinct().count()
    assert c.join(q, "event_id").count() == 0
    assert c.union(q.select("event_id")).distinct().count() == raw.select("event_id").distinct().count()
    assert q.where(F.col("reason").isNull()).count() == 0


def test_leaderboard_refresh_tables(spark):
    path = data_dir("sf0.01")
    paths = rf.refresh_leaderboards(spark.read.parquet(f"{path}/score_events.parquet"),
                                    work_folder(spark, "test_refresh", fresh=True))
    expected = {
        "nationality_summary": lb.NATIONALITY_SUMMARY_SQL,
        "nationality_avg_score": lb.NATIONALITY_AVG_SCORE_SQL,
        "nationality_max_score": lb.NATIONALITY_MAX_SCORE_SQL,
        "player_avg_score": lb.PLAYER_AVG_SCORE_SQL,
        "player_max_score": lb.PLAYER_MAX_SCORE_SQL,
        "best_nationality": lb.BEST_NATIONALITY_SQL,
        "top_scores": lb.TOP_SCORES_SQL,
    }
    for name, sql in expected.items():
        assert_same_rows(spark.read.parquet(paths[name]), path, sql)


def test_rolling_text_files(spark):
    path = data_dir("sf0.01")
    assert_same_rows(rf.rolling_text_files(spark, path), path, rf.ROLLING_TEXT_FILES_SQL)


def test_synthetic_scores_laws(spark):
    roster = spark.read.parquet(f"{data_dir('sf0.01')}/roster.parquet")
    n = 200_000
    a = rf.synthetic_scores_from(roster, n=n, partitions=3)
    b = rf.synthetic_scores_from(roster, n=n, partitions=11)
    cols = ["seq", "name", "score", "nationality"]
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0
    assert a.count() == n and a.select("seq").distinct().count() == n
    assert a.join(roster, ["name", "nationality"], "left_anti").count() == 0
    k = roster.count()
    per_row = [r["count"] for r in a.groupBy("name", "nationality").count().collect()]
    mean, sd = n / k, (n * (1 / k) * (1 - 1 / k)) ** 0.5
    assert len(per_row) == k and all(abs(c - mean) <= 5 * sd for c in per_row)
    per_score = {r.score: r["count"] for r in a.groupBy("score").count().collect()}
    mean, sd = n / 100, (n * 0.01 * 0.99) ** 0.5
    assert sorted(per_score) == list(range(1, 101)) and all(abs(c - mean) <= 5 * sd for c in per_score.values())
