"""Players kept up to date while token files land, against the batch job over all files so far."""

from __future__ import annotations

import datetime

from scorewright.plans import assembly
from scorewright.streaming.assembled import AssembledGroups
from tests.conftest import data_dir, sort_key, spark_rows

START = datetime.datetime(2026, 3, 2)


def landed(spark, rows):
    """Token files made up for the test: (minute, batch, feed, line)."""
    return spark.createDataFrame([(b, feed, f"/{feed}/{b}", line, START + datetime.timedelta(minutes=m)) for m, b, feed, line in rows],
                                 "batch_id long, feed string, file_path string, line string, arrival_ts timestamp")


def same(got, want):
    assert sorted(spark_rows(got), key=sort_key) == sorted(spark_rows(want.select(*got.columns)), key=sort_key)


def files(minute, batch, names, scores, nationalities):
    return [(minute, batch, "names", names), (minute, batch, "scores", scores), (minute, batch, "nationality", nationalities)]


def test_later_deliveries_take_players_back(spark, tmp_path, monkeypatch):
    steps = [
        files(1, 1, "ann bob", "10 20", "NO SE") + files(1, 2, "ann cy", "5 6", "SE SE") + files(1, 9, "dee", "1", "NO"),
        [(2, 1, "names", "eve bob")],  # takes ann's first row back: her next one is in batch 2
        [(3, 2, "scores", "5 x")],  # the batch is rejected: ann and cy go
        [(4, 2, "scores", "7 8"), (4, 3, "names", "late")],  # it comes back; batch 3 lacks feeds
        [(0, 1, "names", "old old")],  # an older file that lands last changes nothing
        [(5, 3, "scores", "3"), (5, 3, "nationality", "NO")],
    ]
    tables, so_far, read = AssembledGroups(spark, str(tmp_path), batches_per_part=1, name_parts=8), [], []
    whole = AssembledGroups.stored

    def stored(self, table, parts=None):
        read.append((table, parts))
        return whole(self, table, parts)

    monkeypatch.setattr(AssembledGroups, "stored", stored)
    for version, rows in enumerate(steps):
        read.clear()
        so_far += rows
        for _ in range(1 + version % 2):  # every other micro-batch is replayed
            tables.update(landed(spark, rows), version)
        assert {p for table, parts in read if table == "deliveries" and parts for p in parts} == {row[1] for row in rows}
        arrays = assembly.token_batches(landed(spark, so_far))
        same(tables.groups(), assembly.groups_of_first_rows(assembly.kept_players(arrays)))
        same(tables.quarantined(), assembly.quarantined_batches(arrays))


def test_odd_files_in_any_order(spark, tmp_path):
    feeds = spark.read.parquet(f"{data_dir('odd')}/token_feeds.parquet")
    tables = AssembledGroups(spark, str(tmp_path), batches_per_part=50)
    for version in range(3):
        tables.update(feeds.where(f"pmod(hash(file_path, arrival_ts), 3) = {version}"), version)
    arrays = assembly.token_batches(feeds)
    same(tables.groups(), assembly.groups_of_first_rows(assembly.kept_players(arrays)))
    tables.update(feeds.limit(0), 3)
    assert tables.groups().count()
