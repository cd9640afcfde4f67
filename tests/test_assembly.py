"""Token assembly jobs against reference SQL; pairing against a sequential model."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from scorewright.plans import assembly as asm
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (asm.feed_latest_files, asm.FEED_LATEST_FILES_SQL),
    (asm.name_tokens, asm.NAME_TOKENS_SQL),
    (asm.score_tokens, asm.SCORE_TOKENS_SQL),
    (asm.assembled_players, asm.ASSEMBLED_PLAYERS_SQL),
    (asm.assembly_rejects, asm.ASSEMBLY_REJECTS_SQL),
    (asm.token_assembly_groups, asm.TOKEN_ASSEMBLY_GROUPS_SQL),
    (asm.token_assembly_literal, asm.TOKEN_ASSEMBLY_LITERAL_SQL),
    (asm.assembly_leaderboards, asm.ASSEMBLY_LEADERBOARDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    path = data_dir(folder)
    assert_same_rows(job(spark, path), path, sql)


def test_strict_score_tokens_fail(spark):
    with pytest.raises(Exception):
        asm.score_tokens(spark, data_dir("sf0.01"), strict=True).collect()


def pair_model(events):
    """events: (key, order, side, value) in any order; returns pairs (key, left, right)."""
    waiting, pairs = {}, []
    for key, _, side, value in sorted(events, key=lambda e: (e[0], e[1])):
        w = waiting.get(key)
        if w is None or w[0] == side:
            waiting[key] = (side, value)
        else:
            left, right = (w[1], value) if w[0] == "names" else (value, w[1])
            pairs.append((key, left, right))
            del waiting[key]
    return sorted(pairs)


def test_pair_once_matches_model_on_table(spark):
    path = data_dir("sf0.01")
    got = sorted(((r.batch_id, r.pos), (r.name, r.name_arrival_ts), (r.score_token, r.score_arrival_ts))
                 for r in asm.tokens_pair_once(spark, path).collect())
    feeds = spark.read.parquet(f"{path}/token_feeds.parquet").where(F.col("feed").isin("names", "scores"))
    events = []
    for r in feeds.collect():
        line = r.line.replace('"', "") if r.feed == "names" else r.line
        body = line.rstrip(" ")
        toks = [] if (line != "" and body == "") else body.split(" ")
        side_rank = 0 if r.feed == "names" else 1
        for pos, tok in enumerate(toks):
            events.append(((r.batch_id, pos), (r.arrival_ts, side_rank, r.file_path, tok), r.feed,
                           (tok, r.arrival_ts)))
    assert got == pair_model(events)


def test_pair_once_small_case(spark):
    # key 0 receives L a, L b, R 1, R 2, L c, R 3; key 1 only R 9
    base = datetime.datetime(2026, 3, 2)
    seq = [(0, "names", "a"), (0, "names", "b"), (0, "scores", "1"), (0, "scores", "2"),
           (0, "names", "c"), (0, "scores", "3"), (1, "scores", "9")]
    rows = [(k, 0, side, tok, base + datetime.timedelta(seconds=i), 0 if side == "names" else 1, "f")
            for i, (k, side, tok) in enumerate(seq)]
    df = spark.createDataFrame(rows, "batch_id long, pos int, feed string, token string, arrival_ts timestamp, "
                                     "_side_rank int, file_path string")
    from scorewright.operators.tokens import pair_once
    got = sorted((r.batch_id, r.l_token, r.r_token) for r in
                 pair_once(df, ["batch_id", "pos"], "feed", ["arrival_ts", "_side_rank"], "names").collect())
    assert got == [(0, "b", "1"), (0, "c", "2")]


def test_pair_once_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from scorewright.operators.tokens import pair_once

    base = datetime.datetime(2026, 3, 2)
    events = st.lists(st.tuples(st.integers(0, 3), st.sampled_from(["names", "scores"])), min_size=1, max_size=40)

    @settings(max_examples=12, deadline=None)
    @given(events)
    def check(seq):
        rows = [(k, 0, side, f"t{i}", base + datetime.timedelta(seconds=i), 0 if side == "names" else 1, "f")
                for i, (k, side) in enumerate(seq)]
        df = spark.createDataFrame(rows, "batch_id long, pos int, feed string, token string, arrival_ts timestamp, "
                                         "_side_rank int, file_path string")
        got = sorted((r.batch_id, r.l_token, r.r_token) for r in
                     pair_once(df, ["batch_id", "pos"], "feed", ["arrival_ts", "_side_rank"], "names").collect())
        want = pair_model([((k, 0), i, side, f"t{i}") for i, (k, side) in enumerate(seq)])
        assert got == sorted((key[0], left, right) for key, left, right in want)

    check()
