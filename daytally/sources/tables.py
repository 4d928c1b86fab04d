"""Parquet tables and the shared working folder.

Given tables lie in a folder, one per name, at ``<folder>/<name>.parquet`` (a file or a
folder of part files).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Facts take less than a byte per row, and Spark deals files out to tasks by their bytes.
#: With more rows per file, a single task would read most of a table.
ROWS_PER_FILE = 1_000_000

WAREHOUSE_TABLES = ("country", "department", "town", "local_daily", "national_daily")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and work tables, as named by
    ``spark.checkpoint.dir`` (or the context's checkpoint folder)."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Points ``DataFrame.checkpoint`` at the shared folder when it is not set yet."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run's tables."""
    return f"{shared_dir(spark)}/daytally/{purpose}-{uuid.uuid4().hex[:12]}"


def _remove(spark: SparkSession, path: str, at_exit: bool = False) -> None:
    """Deletes a folder of this run's own, now or when the Spark application ends."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if at_exit:
        store.deleteOnExit(folder)
    else:
        store.delete(folder, True)


def persist_table(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` as Parquet to a new folder under the shared folder and
    returns it read back: the lineage is cut, the rows survive lost executors,
    and later steps read columnar, compressed files.  For large intermediate
    tables that several steps read.  The files go when the application ends."""
    path = work_dir(spark, purpose)
    df.write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(path)
    _remove(spark, path, at_exit=True)
    return spark.read.parquet(path)


class TemporaryTables:
    """Stores tables like :func:`persist_table`, until the end of a block."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folders: list[str] = []

    def folder(self, purpose: str) -> str:
        """A new folder that goes at the end of the block."""
        self.folders.append(work_dir(self.spark, purpose))
        return self.folders[-1]

    def __call__(self, df: DataFrame, purpose: str) -> DataFrame:
        path = self.folder(purpose)
        df.write.parquet(path)
        self.collect_garbage()
        return self.spark.read.parquet(path)

    def collect_garbage(self) -> None:
        """Spark deletes shuffle files once the driver finds their plans to be garbage."""
        self.spark.sparkContext._jvm.System.gc()


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[TemporaryTables]:
    """For tables that are needed only within a block.  What is needed after it must be
    written before it ends."""
    tables = TemporaryTables(spark)
    try:
        yield tables
    finally:
        for folder in tables.folders:
            _remove(spark, folder)
        tables.collect_garbage()


_shared: dict[tuple, DataFrame] = {}


def persist_once(spark: SparkSession, df: DataFrame, purpose: str, *parameters: object) -> DataFrame:
    """:func:`persist_table` for results that several jobs of one application need: if one
    was stored with the same purpose and parameters from the same input files, unchanged
    since, it is returned instead."""
    files = spark.read.format("binaryFile").load([unquote(file) for file in df.inputFiles()])
    state = files.agg(F.count("*"), F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)"))).first()
    key = (spark.sparkContext.applicationId, purpose, *parameters, *state)
    if key not in _shared:
        _shared[key] = persist_table(spark, df, purpose)
    return _shared[key]
