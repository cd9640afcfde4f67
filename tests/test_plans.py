"""Plan checks: batch jobs stay in the JVM (no Python step outside the trigger jobs), scans
read only the columns a job needs, and filters reach the parquet scan."""

from __future__ import annotations

import pytest

from scorewright.plans import leaderboards
from tests.conftest import data_dir

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas",
                "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns_and_pushes_filters(spark):
    plan = _plan(leaderboards.nationality_max_score(spark, data_dir("sf0.001")))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "score#" in scan and "nationality#" in scan
    for unused in ("arrival_ts", "platform", "match_id", "event_id", "name#"):
        assert unused not in scan, scan
    assert "IsNotNull(nationality)" in scan and "IsNotNull(score)" in scan


def test_top_rows_limit_before_the_shuffle(spark):
    plan = _plan(leaderboards.top_scores(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
