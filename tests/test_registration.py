"""Events attributed to registered players."""

from __future__ import annotations

import pytest

from scorewright.plans import registration as reg
from tests.conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder):
    path = data_dir(folder)
    assert_same_rows(reg.registered_score_events(spark, path), path, reg.REGISTERED_SCORE_EVENTS_SQL)


def test_names_fit_exactly_then_loosely(spark):
    # Invented players; two of them differ by case only.
    roster = spark.createDataFrame([("Véund", "K"), ("Bri", "I"), ("BRI", "J")], "name string, nationality string")
    names = spark.createDataFrame([("Bri",), ("bri",), (" véund ",), ("Kel",), ("",)], "name string")
    found = {r.name: (r.player, r.exact_name, r.reason) for r in reg.match_names(names, roster).collect()}
    assert found == {"Bri": ("Bri", True, None), "bri": (None, False, "several_fits"), " véund ": ("Véund", False, None),
                     "Kel": (None, False, "no_fit"), "": (None, False, "no_fit")}
