"""Tables between two steps of a job, written below the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.session import work_folder

# Rows of plain keys that one broadcast may hold: 2 million keys of 8 to 24 bytes stay below 100 MB.
BROADCAST_KEYS = 2_000_000


# Folders of the tables written in each open ``passing`` block, the innermost last.
_passing: ContextVar[tuple[list[str], ...]] = ContextVar("passing", default=())


@contextmanager
def passing(spark: SparkSession) -> Iterator[None]:
    """Tables that ``settled`` writes inside the block are removed when it ends, since they take more
    room than the documents.  What must outlast the block is written with ``keep``."""
    made: list[str] = []
    token = _passing.set((*_passing.get(), made))
    try:
        yield
    finally:
        _passing.reset(token)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def settled(df: DataFrame, name: str, compression: str = "snappy", keep: bool = False) -> DataFrame:
    """``df`` written once and read back: later steps never run its plan again, also after
    an executor was lost.  With ``keep`` it outlasts the innermost ``passing`` block, but not the one around that."""
    path = work_folder(df.sparkSession, "llm", name, fresh=True)
    blocks = _passing.get()[:-1] if keep else _passing.get()
    if blocks:
        blocks[-1].append(path)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def if_small(df: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """``df`` marked for broadcast only when a count shows that it fits: of its rows, a few key
    columns each, or of ``keys``, the rows that ``df`` gathers.  Else a join shuffles it."""
    fits = (df if keys is None else keys).limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS
    return F.broadcast(df) if fits else df
