"""Small DataFrame helpers shared by the operators of this package."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.session import work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as Parquet in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """Column names like ``wanted`` that no column of ``df`` has yet (Spark ignores case)."""
    taken = {c.lower() for c in df.columns}
    names = []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        names.append(name)
    return names


# Beyond this many rows a stored table is shuffled to a join instead of broadcast.
BROADCAST_ROWS = 500_000


def small(df: DataFrame) -> DataFrame:
    """``df``, a stored table of narrow rows, marked for broadcast if it has few enough of them."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


# Rows go to Python in batches of about so many bytes. Spark's own limit is 64 MB, which every task holds in the
# executor and again in Python.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Limits the bytes of the batches that Python functions get, unless the session has a limit of its own.

    The session keeps the limit, as results may be computed later.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def releasing(function: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``function``, made for mapInArrow, giving its memory back at the end of a task.

    Python workers stay for later tasks and would keep it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        gc.collect()
        pa.default_memory_pool().release_unused()
        getattr(ctypes.CDLL(None), "malloc_trim", int)(0)

    return run


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared working folder and read back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation, and several later
    steps read the rows without computing them again.
    """
    bound_batches(df.sparkSession)
    path = work_dir(df.sparkSession, "llm", label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
