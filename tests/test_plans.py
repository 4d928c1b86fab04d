"""Steps that must stay cheap on large tables, checked on Spark's plans for small ones.

All names and numbers here are made up for the tests."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from daytally.plans import cleaning, dataset, loading, trends
from daytally.sources.feeds import read_feed_csv
from fixtures import COUNTRY, country_feed, town_feed

FACTS = [("2020-03-14", 5, 1), ("2020-03-15", 7, 1)]


def _plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _fact_joins(df: DataFrame) -> set[str]:
    """Kinds of the joins by date and town."""
    found = re.findall(r"(\w+Join) \[([^\]]*)\]", _plan(df))
    return {kind for kind, keys in found if "date" in keys and "town_id" in keys}


def _facts(spark, name="number"):
    return spark.createDataFrame(FACTS, f"date string, {name} bigint, town_id bigint").selectExpr(
        "CAST(date AS date) AS date", name, "town_id")


def test_new_facts_do_not_broadcast_stored_ones(spark):
    new = loading.build_local_facts(_facts(spark, "local_count"), _facts(spark))
    assert _fact_joins(new) == {"SortMergeJoin"}
    assert new.count() == 0


def test_retries_do_not_broadcast_facts(spark):
    rejected = spark.createDataFrame(
        [(1, 1, 1, "bad_date", "Norte", "Lago", None), (2, 1, 1, "failed_batch", "Norte", "Lago", 3)],
        "reject_id bigint, batch_id bigint, attempt int, reason string, department string, town string, day int",
    ).selectExpr("* except (day)", "date_add(DATE'2020-03-11', day) AS date")
    department = spark.createDataFrame([(1, "Norte")], "id bigint, name string")
    town = spark.createDataFrame([(1, "Lago", 1)], "id bigint, name string, department_id bigint")
    statuses = loading.replay_statuses(rejected, department, town, _facts(spark))
    assert _fact_joins(statuses) == {"SortMergeJoin"}
    assert {(r.reject_id, r.status) for r in statuses.collect()} == {(1, "quarantined"), (2, "already_loaded")}


def test_delays_do_not_broadcast_facts(spark):
    national = spark.createDataFrame([(9, 1)], "number bigint, country_id bigint").selectExpr("DATE'2020-03-14' AS date", "*")
    country = spark.createDataFrame([(1, COUNTRY)], "id bigint, name string")
    department = spark.createDataFrame([(1, "Norte")], "id bigint, name string")
    town = spark.createDataFrame([(1, 1)], "id bigint, department_id bigint")
    delays = trends.department_delay(_facts(spark), national, country, town, department, COUNTRY)
    assert re.search(r"SortMergeJoin \[town_id", _plan(delays))


def test_feed_with_files_for_all_cores_is_not_shuffled(spark, scratch):
    lines = town_feed(spark)
    for _ in range(spark.sparkContext.defaultParallelism):
        lines.coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1000")
    try:
        plan = _plan(cleaning.clean_local_feed(spark.read.parquet(f"{scratch}/feed")))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert "REPARTITION" not in plan


def test_day_columns_are_packed_before_lines_become_daily_rows(spark):
    merged = _plan(loading.merge_sources(town_feed(spark), country_feed(spark), COUNTRY))
    assert "Generate posexplode(_cells" in merged
    # Packed below the join that drops repeated towns, which then copies no day columns.
    assert merged.index("LeftAnti") < merged.index("AS _cells")


def test_compared_sources_pack_day_columns_first(spark):
    compared = _plan(trends.compare_sources(town_feed(spark), country_feed(spark), COUNTRY))
    assert compared.index("LeftAnti") < compared.index("AS _cells")


def test_packed_day_columns_are_not_broadcast(spark):
    feed = town_feed(spark)
    days = cleaning.line_days(feed, cleaning.numbered_lines(feed), cleaning.day_headers(feed.columns))
    assert set(re.findall(r"(\w+Join) \[line_no[^\n]*(Build\w+)", _plan(days))) == {("ShuffledHashJoin", "BuildRight")}


def test_forecast_reads_the_feed_once(spark):
    assert not re.search("stack|posexplode", _plan(trends.forecast_department_deaths(town_feed(spark))))


def test_measures_are_joined_once(spark):
    national = spark.createDataFrame([(9, 9)], "number bigint, cumulative bigint").selectExpr("DATE'2020-03-14' AS date", "*")
    department = spark.createDataFrame([(1, "Norte")], "id bigint, name string")
    town = spark.createDataFrame([(1, "Lago", 50, 1)], "id bigint, name string, population bigint, department_id bigint")
    rows = dataset.dataset_measures(_facts(spark), national, town, department)
    assert "town_id" not in _plan(rows)
    assert [tuple(r)[1:] for r in rows.collect()] == [(5, 9, 5, 9, 50)]


def test_csv_text_is_parsed_once(spark, scratch):
    town_feed(spark).drop("line_no").coalesce(1).write.option("header", True).csv(f"{scratch}/csv")
    feed = read_feed_csv(spark, f"{scratch}/csv")
    assert "MapInArrow" not in _plan(feed)
    assert feed.count() == 7
