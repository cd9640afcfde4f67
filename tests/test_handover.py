"""Change feeds that land out of order and twice, and a table read while it changes."""

from __future__ import annotations

import json
from scorewright.session import work_folder
from scorewright.streaming import jobs

DRAIN = {"availableNow": True}
TABLE = "id long, name string, score int, nationality string"


def line(pos, op="u", player=1, score=0, row=0):
    """A made-up change of one player."""
    image = {"id": player, "name": f"p{player}", "score": score, "nationality": "A"}
    return json.dumps({"before": None if op == "c" else image, "after": None if op == "d" else image, "op": op, "ts_ms": pos,
                       "source": {"db": "league", "table": "player", "file": "f", "pos": pos, "row": row, "ts_ms": pos}})


def test_log_order_across_files_and_a_restart(spark):
    # Neighbours are swapped at the ends of files; positions 3 and 8 land twice, once without a row number.
    files = [[line(1), line(3, row=None), "{broken"], [line(2), line(5)], [line(4), line(3, row=None), line(8)], [line(7), line(8), line(9)]]
    run, offset = work_folder(spark, "capture-test", fresh=True), 0
    snapshot = spark.createDataFrame([(1, "p1", 7, "A")], TABLE)
    exported = []
    for k, lines in enumerate(files):
        rows = [(offset + i, text) for i, text in enumerate(lines)]
        offset += len(lines)
        spark.createDataFrame(rows, "log_offset long, payload string").coalesce(1).write.parquet(f"{run}/landing/{k}")
        query = jobs.change_capture(spark, snapshot, f"{run}/landing", f"{run}/out", f"{run}/checkpoint", DRAIN, distance=2)
        query.awaitTermination()
        query.stop()
        done = spark.read.option("recursiveFileLookup", "true").parquet(f"{run}/out/rows").orderBy("seq").collect()
        assert done[:len(exported)] == exported  # what is exported stays as it is
        exported = done
    assert [r.log_pos for r in exported] == [1, 2, 3, 4, 5, 7, 8][:len(exported)] and len(exported) >= 5
    everything = jobs.exported_changes(spark, f"{run}/out").orderBy("seq").collect()
    assert [(r.seq, r.log_pos) for r in everything] == list(enumerate([None, 1, 2, 3, 4, 5, 7, 8, 9]))
