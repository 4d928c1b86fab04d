"""Versions of a warehouse: loads that are visible whole, stopped loads, and retries."""

from __future__ import annotations

import os

import pytest

from daytally import jobs
from daytally.plans import loading_sql
from daytally.sources.tables import WAREHOUSE_TABLES
from oracle_compare import compare


@pytest.mark.parametrize("job, sql", [
    (jobs.etl_retry_failed_blocks, loading_sql.RETRY_FAILED_BLOCKS_SQL),
    (jobs.load_by_month, loading_sql.LOAD_BY_MONTH_SQL),
])
def test_loads_match_reference_sql(spark, data_dir, job, sql):
    folder = os.path.join(data_dir, "sf0.001")
    assert compare(job(spark, folder), sql, folder) == []


def _rows(warehouse, version=None):
    return {name: sorted(map(tuple, table.collect()), key=str)
            for name, table in zip(WAREHOUSE_TABLES, warehouse.tables(*WAREHOUSE_TABLES, version=version), strict=True)}
