"""Statistics against hand-worked values and pandas/NumPy definitions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from pyspark.sql import functions as F

from daytally.operators import stats


def _frame(spark, xs, name="x"):
    return spark.createDataFrame([(v,) for v in xs], f"{name} bigint")


def _by(rows, key="column_name"):
    return {r[key]: r for r in rows}


def test_describe_and_quartiles(spark):
    row = stats.describe(_frame(spark, [1, 2, 3, 10]), ["x"]).collect()[0]
    assert row["count"] == 4 and row["mean"] == 4.0
    assert row["std"] == pytest.approx(4.082483, abs=1e-6)
    assert (row["q25"], row["q50"], row["q75"]) == (1.75, 2.5, 4.75)
    fences = stats.quartile_fences(_frame(spark, [1, 2, 3, 10]), ["x"]).collect()[0]
    assert (fences["lower_fence"], fences["upper_fence"]) == (-2.75, 9.25)


def test_skewness_matches_pandas(spark):
    xs = [1, 2, 3, 10]
    row = stats.sample_skewness(_frame(spark, xs), ["x"]).collect()[0]
    assert row["skewness"] == pytest.approx(1.763633, abs=1e-6)
    assert row["skewness"] == pytest.approx(pd.Series(xs).skew(), rel=1e-12)
    assert stats.sample_skewness(_frame(spark, [1, 1, 1]), ["x"]).collect()[0]["skewness"] == 0.0
    assert stats.sample_skewness(_frame(spark, [1, 2]), ["x"]).collect()[0]["skewness"] is None


def test_boxplot(spark):
    row = stats.boxplot_stats(_frame(spark, [1, 2, 3, 10]), ["x"]).collect()[0]
    assert (row["lower_whisker"], row["upper_whisker"], row["outliers"]) == (1.0, 3.0, 1)


def test_histogram_edges_and_constant_column(spark):
    rows = stats.histogram(_frame(spark, [1, 2, 3, 10]), ["x"], 10).orderBy("bin").collect()
    assert [r["n"] for r in rows] == [1, 1, 1, 0, 0, 0, 0, 0, 0, 1]
    counts, _ = np.histogram([1, 2, 3, 10], bins=10)
    assert [r["n"] for r in rows] == list(counts)
    const = stats.histogram(_frame(spark, [1, 1, 1]), ["x"], 10).orderBy("bin").collect()
    assert const[0]["bin_lo"] == 0.5 and const[-1]["bin_hi"] == pytest.approx(1.5)
    assert sum(r["n"] for r in const) == 3


def test_histogram_inner_edge_goes_up(spark):
    # 0..10 in ten bins: each integer sits on an inner edge.
    rows = stats.histogram(_frame(spark, list(range(11))), ["x"], 10).orderBy("bin").collect()
    assert [r["n"] for r in rows] == [1] * 9 + [2]


def test_correlation_pairwise_complete(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (4, 3), (None, 9), (7, None)], "x bigint, y bigint")
    out = {(r["col_x"], r["col_y"]): r["corr"]
           for r in stats.correlation_matrix(df, ["x", "y"]).collect()}
    expected = pd.DataFrame({"x": [1, 2, 4, None, 7], "y": [1, 2, 3, 9, None]}).corr()
    assert out[("x", "y")] == pytest.approx(0.981981, abs=1e-6)
    assert out[("x", "y")] == pytest.approx(expected.loc["x", "y"], rel=1e-12)
    assert out[("x", "x")] == 1.0 and out[("y", "x")] == out[("x", "y")]


def test_constant_and_empty_inputs(spark):
    const = spark.createDataFrame([(1, 2), (1, 3), (1, 4)], "x bigint, y bigint")
    out = {(r["col_x"], r["col_y"]): r["corr"]
           for r in stats.correlation_matrix(const, ["x", "y"]).collect()}
    assert out[("x", "y")] is None and out[("x", "x")] is None
    empty = _frame(spark, [])
    row = stats.describe(empty, ["x"]).collect()[0]
    assert row["count"] == 0 and row["mean"] is None and row["q50"] is None
    assert stats.histogram(empty, ["x"]).count() == 0
    assert stats.boxplot_stats(empty, ["x"]).count() == 0
    prof = stats.column_profile(empty).collect()[0]
    assert prof["rows"] == 0 and prof["null_pct"] is None


def test_profile(spark):
    df = spark.createDataFrame([("a", 1), (None, 1), ("a", None), ("b", 2)], "s string, n bigint")
    rows = _by(stats.column_profile(df).collect())
    assert rows["s"]["distinct_count"] == 2 and rows["s"]["null_pct"] == 25.0
    assert rows["s"]["kind"] == "qualitative" and rows["n"]["kind"] == "quantitative"
    assert rows["n"]["non_null"] == 3


def test_pairwise_density_is_symmetric(spark):
    rng = np.random.default_rng(7)
    data = [(int(a), int(b)) for a, b in rng.integers(0, 50, size=(200, 2))]
    df = spark.createDataFrame(data, "x bigint, y bigint")
    out = {(r["col_x"], r["col_y"], r["bin_x"], r["bin_y"]): r["n"]
           for r in stats.pairwise_density(df, ["x", "y"]).collect()}
    assert sum(v for k, v in out.items() if k[0] == "x") == 200
    for (a, b, i, j), n in out.items():
        assert out[(b, a, j, i)] == n


def test_approximate_quartiles_are_observed_values(spark):
    xs = list(range(1, 1001))
    row = stats.quartile_fences(_frame(spark, xs), ["x"], approx=True).collect()[0]
    for q, p in ((row["q1"], 0.25), (row["q3"], 0.75)):
        assert q in xs and abs(q - p * len(xs)) <= 0.01 * len(xs) + 1
    assert math.isclose(row["iqr"], row["q3"] - row["q1"])


def test_exact_percentiles_match_sorted_values(spark):
    xs = [None, 7.0, 7.0, 7.0, 1.0, 2.5, 40.0, -3.0, None, 2.5]
    df = spark.createDataFrame([(x, None) for x in xs], "x double, empty double").repartition(3)
    shares = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    got = stats.exact_percentiles(df, [df["x"], df["empty"]], shares).collect()[0]
    want = df.agg(F.percentile("x", shares)).collect()[0][0]
    assert got["_q0"] == want and got["_q1"] is None
