"""Leaderboard jobs against their reference SQL on the shared tables and the odd copy."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from scorewright.operators.aggregates import joined_labels
from scorewright.operators.scans import range_bucket
from scorewright.plans import leaderboards as lb
from scorewright.sources.tables import SCORE_EVENTS_SCHEMA
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (lb.first_event_per_player, lb.FIRST_EVENT_PER_PLAYER_SQL),
    (lb.first_players_by_nationality, lb.FIRST_PLAYERS_BY_NATIONALITY_SQL),
    (lb.nationality_avg_score, lb.NATIONALITY_AVG_SCORE_SQL),
    (lb.nationality_max_score, lb.NATIONALITY_MAX_SCORE_SQL),
    (lb.player_avg_score, lb.PLAYER_AVG_SCORE_SQL),
    (lb.player_max_score, lb.PLAYER_MAX_SCORE_SQL),
    (lb.nationality_top_player, lb.NATIONALITY_TOP_PLAYER_SQL),
    (lb.nationality_summary, lb.NATIONALITY_SUMMARY_SQL),
    (lb.best_nationality, lb.BEST_NATIONALITY_SQL),
    (lb.top_scores, lb.TOP_SCORES_SQL),
    (lb.duplicate_deliveries, lb.DUPLICATE_DELIVERIES_SQL),
    (lb.nationality_conflicts, lb.NATIONALITY_CONFLICTS_SQL),
    (lb.top_scores_per_nationality, lb.TOP_SCORES_PER_NATIONALITY_SQL),
    (lb.top_distinct_players, lb.TOP_DISTINCT_PLAYERS_SQL),
    (lb.match_top_player, lb.MATCH_TOP_PLAYER_SQL),
    (lb.daily_nationality_summary, lb.DAILY_NATIONALITY_SUMMARY_SQL),
    (lb.player_activity, lb.PLAYER_ACTIVITY_SQL),
    (lb.unrostered_names, lb.UNROSTERED_NAMES_SQL),
    (lb.rendered_player_lines, lb.RENDERED_PLAYER_LINES_SQL),
    (lb.platform_summary, lb.PLATFORM_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    path = data_dir(folder)
    assert_same_rows(job(spark, path), path, sql)


def test_approximate_jobs_within_bounds(spark):
    import math

    path = data_dir("sf0.1")
    exact = {r.nationality: r.n for r in spark.read.parquet(f"{path}/score_events.parquet")
             .where("name IS NOT NULL AND nationality IS NOT NULL").groupBy("nationality")
             .agg(F.count_distinct("name").alias("n")).collect()}
    for r in lb.approx_players_per_nationality(spark, path).collect():
        n = exact[r.nationality]
        assert (r.players == n) if n < 100 else abs(r.players - n) <= 0.05 * n
    events = spark.read.parquet(f"{path}/score_events.parquet").dropDuplicates(["event_id"]).where(
        "nationality IS NOT NULL AND score IS NOT NULL")
    scores = {}
    for r in events.groupBy("nationality").agg(F.sort_array(F.collect_list("score")).alias("s")).collect():
        scores[r.nationality] = r.s
    for r in lb.approx_median_score(spark, path).collect():
        s = scores[r.nationality]
        assert r.n_scores == len(s)
        target = math.ceil(len(s) / 2)
        ranks = [i + 1 for i, v in enumerate(s) if v == r.median_score]
        assert any(abs(k - target) <= 0.01 * len(s) for k in ranks)


def test_days_do_not_follow_session_time_zone(spark):
    path = data_dir("sf0.01")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = lb.daily_nationality_summary(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    from tests.conftest import duckdb_rows, normalise, sort_key
    _, want = duckdb_rows(path, lb.DAILY_NATIONALITY_SUMMARY_SQL)
    got = sorted([tuple(normalise(v) for v in r) for r in rows], key=sort_key)
    assert got == sorted([tuple(normalise(v) for v in r) for r in want], key=sort_key)


def test_small_board_worked_by_hand(spark, tmp_path):
    """Made-up rows with one copy, null names and scores, a tie and a negative average."""
    rows = [(0, "Alex", 10, "USA"), (1, "Peter", 20, "USA"), (2, "Josef", 30, "Austria"), (3, "Alex", 22, "USA"),
            (4, "Max", 40, "Austria"), (5, "Peter", 20, "USA"), (5, "Peter", 20, "USA"), (6, "Ida", -3, "Peru"),
            (7, "Eva", -4, "Peru"), (8, "Ida", None, "Peru"), (9, "Nil", 5, None)]
    data = [(i, i, name, score, country, "pc", 0, datetime(2026, 3, 2, 0, 0, i)) for i, name, score, country in rows]
    spark.createDataFrame(data, SCORE_EVENTS_SCHEMA).write.parquet(f"{tmp_path}/score_events.parquet")

    def got(job, *columns):
        return sorted(tuple(r) for r in job(spark, str(tmp_path)).select(*columns).collect())

    assert got(lb.nationality_avg_score, "nationality", "avg_score") == [("Austria", 35), ("Peru", -3), ("USA", 18)]
    assert got(lb.nationality_max_score, "nationality", "max_score") == [("Austria", 40), ("Peru", -3), ("USA", 22)]
    of_players = got(lb.player_avg_score, "name", "avg_score_player")
    assert {("Alex", 16), ("Peter", 20), ("Josef", 30), ("Max", 40), ("Ida", -3), ("Eva", -4)} <= set(of_players)
    assert {("Alex", 22), ("Peter", 20), ("Max", 40)} <= set(got(lb.player_max_score, "name", "max_score_player"))
    assert got(lb.nationality_summary, "nationality", "avg_score", "top_name", "top_score") == [
        ("Austria", 35, "Max", 40), ("Peru", -3, "Ida", -3), ("USA", 18, "Alex", 22)]
    assert got(lb.best_nationality, "nationality", "avg_score") == [("Austria", 35)]
    assert got(lb.top_scores, "rank", "name", "score") == [(1, "Max", 40), (2, "Josef", 30), (3, "Alex", 22)]


def test_names_joined_part_by_part(spark):
    # Made-up rows: ties in the first order column, one part without a score.
    rows = [(k, i // 2, i, f"n{i}", None if i > 15 else i) for k in "ab" for i in range(20)]
    table = spark.createDataFrame(rows, "k string, a long, b long, name string, score int").repartition(5)
    got = joined_labels(table, "k", "name", ["a", "b"], range_bucket("a", 3), {"n": F.lit(1), "total": F.col("score")})
    text = " - ".join(f"n{i}" for i in range(20))
    assert sorted(map(tuple, got.collect())) == [("a", text, 20, 120), ("b", text, 20, 120)]
