"""Stored intermediate tables: shared within a run, gone after it."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from daytally.sources.tables import persist_once, temporary_tables

RUN = """
import os, sys
from pyspark.sql import SparkSession
from daytally import jobs
spark = (SparkSession.builder.master("local[2]").config("spark.sql.shuffle.partitions", "2")
         .config("spark.ui.enabled", "false").config("spark.checkpoint.dir", sys.argv[2]).getOrCreate())
spark.sparkContext.setCheckpointDir(sys.argv[2])
assert jobs.daily_means(spark, sys.argv[1]).count() and jobs.correlation_matrix(spark, sys.argv[1]).count() == 25
print("tables:", len([n for n in os.listdir(f"{sys.argv[2]}/daytally") if n.startswith("trimmed")]))
spark.stop()
"""


def test_two_analyses_share_one_copy_and_leave_nothing(data_dir, scratch):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", RUN, os.path.join(data_dir, "sf0.001"), scratch], cwd=root, text=True,
                          capture_output=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "tables: 1" in done.stdout
    assert os.listdir(os.path.join(scratch, "daytally")) == []


def test_changed_inputs_are_stored_anew(spark, scratch):
    path = os.path.join(scratch, "t")
    spark.range(3).write.parquet(path)
    first = persist_once(spark, spark.read.parquet(path), "probe")
    assert persist_once(spark, spark.read.parquet(path), "probe") is first
    assert persist_once(spark, spark.read.parquet(path), "probe", 2) is not first
    spark.range(5).write.mode("overwrite").parquet(path)
    assert persist_once(spark, spark.read.parquet(path), "probe").count() == 5


def test_temporary_tables_end_with_their_block(spark):
    with pytest.raises(ValueError), temporary_tables(spark) as keep:
        table = keep(spark.range(3), "probe")
        folder = os.path.dirname(table.inputFiles()[0]).removeprefix("file://")
        assert table.count() == 3 and os.path.isdir(folder)
        raise ValueError
    assert not os.path.exists(folder)
