"""Distributed ordering operators against brute-force equivalents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from daytally.operators.ordering import keep_first, top_k, with_positions
from daytally.operators.running import daily_totals


def test_positions_match_a_sort(spark):
    rnd = random.Random(3)
    data = [(rnd.choice("abc"), rnd.randint(0, 40), i) for i in range(500)]
    df = spark.createDataFrame(data, "g string, v int, id int").repartition(7)
    out = with_positions(df, [F.desc("v"), F.asc("id")], partition_by=["g"],
                         num_partitions=5).collect()
    for g in "abc":
        rows = sorted((r for r in out if r["g"] == g), key=lambda r: r["position"])
        assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
        expected = sorted((x for x in data if x[0] == g), key=lambda x: (-x[1], x[2]))
        assert [r["id"] for r in rows] == [x[2] for x in expected]


def test_positions_without_groups_and_empty(spark):
    df = spark.createDataFrame([(i,) for i in range(100, 0, -1)], "v int").repartition(4)
    rows = with_positions(df, ["v"]).collect()
    assert sorted((r["v"], r["position"]) for r in rows) == [(i, i) for i in range(1, 101)]
    assert with_positions(df.limit(0), ["v"]).count() == 0


def test_keep_first_nulls_equal(spark):
    df = spark.createDataFrame([(None, 3), (None, 1), ("a", 2), ("a", 5)], "k string, o int")
    rows = sorted(keep_first(df, ["k"], ["o"]).collect(), key=lambda r: r["o"])
    assert [(r["k"], r["o"]) for r in rows] == [(None, 1), ("a", 2)]


def test_top_k_ties_by_key(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 3), ("d", 1)], "k string, n int")
    rows = top_k(df, [F.desc("n"), F.asc("k")], 3).collect()
    assert [(r["k"], r["position"]) for r in rows] == [("c", 1), ("a", 2), ("b", 3)]


def test_running_total_shares_value_within_a_date(spark):
    df = spark.createDataFrame([("2020-01-02", 3), ("2020-01-01", 1), ("2020-01-02", 4)],
                               "date string, local_count bigint").withColumn(
        "date", F.to_date("date"))
    rows = sorted(tuple(r) for r in daily_totals(df).collect())
    assert [r[1:] for r in rows] == [(1, 1), (7, 8)]
