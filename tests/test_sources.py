"""Sources and small operators: landed text files, synthetic rows, conforming, SQL views,
tuple rendering, event-time watermarks."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T
from scorewright.operators.views import conform, sql_view
from scorewright.sources.synthetic import synthetic_rows
from scorewright.sources.text import landed_token_files, text_lines
from tests.conftest import data_dir


def test_landed_token_files_round_trip(spark, tmp_path):
    feeds = spark.read.parquet(f"{data_dir('sf0.001')}/token_feeds.parquet")
    latest = feeds.groupBy("batch_id", "feed").agg(F.max("line").alias("line")).orderBy("batch_id", "feed").limit(30)
    rows = latest.collect()
    for r in rows:
        folder = tmp_path / "landing" / f"batch-{r.batch_id}"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"{r.feed}.txt").write_text(r.line, encoding="utf-8")
    (tmp_path / "landing" / "README").write_text("not a token file\n")
    got = landed_token_files(spark, str(tmp_path / "landing"))
    assert sorted((r.batch_id, r.feed, r.line) for r in got.collect()) == sorted(
        (r.batch_id, r.feed, r.line) for r in rows)
    assert got.where(F.col("arrival_ts").isNull()).count() == 0
    lines = text_lines(spark, str(tmp_path / "landing"))
    assert lines.count() == len(rows) + 1


def test_synthetic_rows_are_seeded(spark):
    schema = T.StructType([T.StructField("uid", T.LongType()), T.StructField("s", T.StringType()),
                           T.StructField("ts", T.TimestampType())])
    a = synthetic_rows(spark, schema, 5000, seed=7, partitions=2)
    b = synthetic_rows(spark, schema, 5000, seed=7, partitions=9)
    assert a.exceptAll(b).count() == 0 and a.count() == 5000
    assert a.select("uid").distinct().count() == 5000
    c = synthetic_rows(spark, schema, 5000, seed=8)
    assert a.join(c, "uid").count() == 0


def test_conform_and_sql_views(spark):
    # rows in the order of the leaderboard example: name, score, nationality
    raw = spark.createDataFrame([("Alex", "10", "USA"), ("Peter", "20", "USA"), ("Josef", "30", "Austria"),
                                 ("Alex", "22", "USA"), ("Max", "40", "Austria"), ("Peter", "20", "USA")],
                                "_1 string, _2 string, _3 string")
    players = conform(raw, [("name", "string"), ("score", "int"), ("nationality", "string")])
    rows = sql_view(spark, "SELECT p.name, r.town FROM players p JOIN towns r USING (nationality) WHERE score > 25", players=players,
                    towns=spark.createDataFrame([("Austria", "Graz")], "nationality string, town string"))
    assert sorted(map(tuple, rows.collect())) == [("Josef", "Graz"), ("Max", "Graz")]
