"""Python functions run on executors find the package even when the session's process has
it only on its own import path (not installed, not in the working folder)."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent("""
    import datetime, sys, tempfile
    sys.path.insert(0, {repo!r})
    from scorewright.session import build_session
    from scorewright.operators.sequential import delta_trigger
    from scorewright.streaming import jobs
    scratch = tempfile.mkdtemp(prefix="shipping-")
    spark = build_session("local[2]", shuffle_partitions=2, extra={{"spark.checkpoint.dir": scratch}})
    base = datetime.datetime(2026, 3, 2)
    rows = [(i, 1000 + 7 * i, i % 5, base + datetime.timedelta(seconds=i)) for i in range(50)]
    df = spark.createDataFrame(rows, "event_id long, ts_ms long, score int, arrival_ts timestamp")
    assert delta_trigger(df, "ts_ms", 10, bucket_ms=5_000).count() > 0
    events = spark.createDataFrame(
        [(i, 1000 + i, "n%d" % (i % 3), i, "x", "pc", 1, base + datetime.timedelta(seconds=i)) for i in range(20)],
        "event_id long, ts_ms long, name string, score int, nationality string, platform string, "
        "match_id long, arrival_ts timestamp")
    events.write.parquet(scratch + "/landing/chunk-0")
    q = jobs.live_first_events(spark, scratch + "/landing", scratch + "/out", scratch + "/chk",
                               {{"availableNow": True}})
    q.awaitTermination()
    assert spark.read.parquet(scratch + "/out").count() == 3
    print("shipped")
""")


def test_workers_import_the_package_from_another_folder(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT.format(repo=REPO)], cwd=tmp_path, env=env,
                          capture_output=True, text=True, timeout=600)
    assert "shipped" in done.stdout, done.stderr[-3000:]
