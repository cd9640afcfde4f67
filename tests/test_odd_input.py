"""Input with Windows line ends, missing labels, empty names and empty results, made up here."""

from __future__ import annotations

from pyspark.sql import functions as F
from scorewright.operators.aggregates import distinct_estimate
from scorewright.plans.refresh import score_events_ingest
from scorewright.sources.tables import SCHEMAS


def test_empty_names_count(spark):
    rows = spark.createDataFrame([("x", ""), ("x", "a"), ("x", "b")], "team string, name string")
    assert distinct_estimate(rows, ["team"], "name").first().players == 3


def test_ingest_without_usable_rows(spark, tmp_path):
    events = spark.createDataFrame([(1, None)], "event_id long, name string")
    columns = [F.lit(None).cast(f.dataType).alias(f.name) if f.name not in events.columns else F.col(f.name) for f in SCHEMAS["score_events"].fields]
    events.select(*columns).write.parquet(f"{tmp_path}/score_events.parquet")
    assert score_events_ingest(spark, str(tmp_path)).count() == 0
