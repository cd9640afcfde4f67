"""The corrected hourly leaderboard against reference SQL."""

import pytest

from scorewright.plans.restatement import HOURLY_LEADERBOARD_RESTATEMENT_SQL, hourly_leaderboard_restatement
from tests.conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder):
    path = data_dir(folder)
    assert_same_rows(hourly_leaderboard_restatement(spark, path), path, HOURLY_LEADERBOARD_RESTATEMENT_SQL)
