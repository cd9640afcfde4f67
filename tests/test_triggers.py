"""Delta trigger and trailing top score: reference SQL on the tables, a sequential model on
small rows."""

from __future__ import annotations

import datetime
import random

import pytest
from scorewright.plans import triggers as tr
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (tr.delta_trigger_firings, tr.DELTA_TRIGGER_FIRINGS_SQL),
    (tr.trailing_top_score, tr.TRAILING_TOP_SCORE_SQL),
    (tr.nationality_trailing_top_score, tr.NATIONALITY_TRAILING_TOP_SCORE_SQL),
]


@pytest.mark.parametrize("folder,rows_per_bucket", [("sf0.01", 2_000_000), ("sf0.01", 3_000), ("odd", 5_000)])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, monkeypatch, folder, rows_per_bucket, job, sql):
    monkeypatch.setattr(tr, "ROWS_PER_BUCKET", rows_per_bucket)
    path = data_dir(folder)
    assert_same_rows(job(spark, path), path, sql)


def model(rows, threshold, horizon):
    """Sequential model: rows are (event_id, ts_ms, score) in arrival order."""
    firings, winners, window, anchor = [], [], [], None
    for pos, (eid, ts, score) in enumerate(rows):
        window.append((pos, eid, ts, score))
        if anchor is None:
            anchor = ts
            continue
        if ts > anchor + threshold:
            firings.append((eid, ts, anchor))
            anchor = ts
            top = max(t for _, _, t, _ in window)
            window = [w for w in window if w[2] > top - horizon]
            best = min(window, key=lambda w: (-w[3], w[0]))
            winners.append((eid, best[1]))
    return firings, winners


def _frame(spark, rows):
    base = datetime.datetime(2026, 3, 2)
    data = [(eid, ts, score, "n", "c", base + datetime.timedelta(milliseconds=pos))
            for pos, (eid, ts, score) in enumerate(rows)]
    return spark.createDataFrame(data, "event_id long, ts_ms long, score int, name string, "
                                       "nationality string, arrival_ts timestamp")


# (gap choices, late share): sparse rows with long gaps, dense rows, and strictly periodic
# streams, where chains of firings that start at different anchors never meet.
SHAPES = [([0, 1, 3, 8, 12, 40, 2_000, 11_000], 0.1), ([0, 1, 2, 3, 4, 5, 6, 7], 0.05), ([3, 4, 5, 6, 7], 0.0),
          ([7], 0.0), ([1], 0.0)]
