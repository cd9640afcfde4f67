"""Taking over a database table that keeps changing: its rows are read range by range of ids, then its
change feed goes on from there.

The database is never locked.  For each range the log position is noted before and after the read; changes
between the two correct what was read, and only changes after the second are handed on for that range.  Every
step leaves a finished table behind, so a restarted job goes on with the next one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scorewright.operators import cdc
from scorewright.streaming import versioned
from scorewright.streaming.changes import captured_stream

ID_RANGE = 1000


def read_table_in_steps(spark: SparkSession, read: Callable[[int], tuple[DataFrame, DataFrame]], steps: int, changes: Callable[[], DataFrame],
                        output: str, id_range: int = ID_RANGE) -> None:
    """Read the table in ``steps`` and write its rows as read events below ``output``.

    ``read(step)`` gives the step's rows (id, name, score, nationality) and, for each of its ranges, the log
    positions around the read (id_range, low, high).  ``changes()`` gives the feed as far as it has landed, which must
    be up to the step's last ``high``.  Steps finished by an earlier run are not read again."""
    for step in range(steps):
        if versioned.latest(spark, f"{output}/reads/{step}") is not None:
            continue
        rows, marks = read(step)
        marks.write.mode("overwrite").parquet(f"{output}/marks/step={step}")
        marks = spark.read.parquet(f"{output}/marks/step={step}")
        versioned.write_version(cdc.corrected_reads(rows, changes(), marks, id_range), f"{output}/reads/{step}", 0)


def follow_changes(spark: SparkSession, source: str, output: str, checkpoint: str, trigger: dict, id_range: int = ID_RANGE) -> StreamingQuery:
    """Hand on the change feed from where each range was read, each change once."""
    later = cdc.changes_after_reads(captured_stream(spark, source), spark.read.parquet(f"{output}/marks"), id_range)
    return (later.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)
            .format("parquet").option("path", f"{output}/changes").start())


def handed_over(spark: SparkSession, output: str, steps: int) -> DataFrame:
    """All events so far: ``id, op, log_file, log_pos, log_row, before, after``."""
    changes = spark.read.parquet(f"{output}/changes")
    reads = spark.read.parquet(*[f"{output}/reads/{step}/version=0" for step in range(steps)])
    return reads.unionByName(changes, allowMissingColumns=True).select(changes.columns)
