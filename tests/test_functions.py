"""Cell-level rules: missing-value tokens, counts, digits, dates and headers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from daytally.functions import (
    has_digit,
    lowercase_columns,
    null_na_tokens,
    parse_date_text,
    parse_day_header,
    strip_misdecoded_bom,
    with_counts,
)


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def _counts(spark, values, **kwargs):
    df = spark.createDataFrame(list(enumerate(values)), "i int, s string")
    return [r.n for r in with_counts(df, {"n": F.col("s")}, **kwargs).orderBy("i").collect()]


def test_counts_keep_valid_integers_and_zero_everything_else(spark):
    values = ["6.0", "1e1", "3.7", "inf", "1d", "1,000", "-0", "-50", "9007199254740993",
              " 5", "NaN", None, "abc", "12", "1.2e4", "99999999999999999999", "5\n",
              "5.0000000000000000001", "500e-2", "505e-2", ".", "5.", ".5e1", "1e999999999999",
              "9223372036854775807", "9223372036854775808.0", "0.00000000000000000009e20"]
    assert _counts(spark, values) == [
        6, 10, 0, 0, 0, 0, 0, 0, 9007199254740993, 0, 0, 0, 0, 12, 12000, 0, 0,
        0, 5, 0, 0, 5, 5, 0, 9223372036854775807, 0, 9]


def test_count_outcomes(spark):
    values = [None, "x", "-3", "-0", "4", "3.7", "1e-19", "0e50", "5\n"]
    assert _counts(spark, values, outcomes=True) == [
        "null", "invalid", "negative", "valid", "valid", "invalid", "invalid", "valid", "invalid"]


def test_exponents_beyond_every_integer(spark):
    values = ["1e9223372036854775807", "1.5e-9223372036854775808", "1e2147483647", "1e-2147483648",
              "0e9223372036854775807", "1e00000000000000000000001"]
    assert _counts(spark, values) == [0, 0, 0, 0, 0, 10]
    assert _counts(spark, values, outcomes=True) == ["invalid"] * 4 + ["valid"] * 2


def test_na_tokens_are_exact_and_case_sensitive(spark):
    got = _one_col(spark, ["NA", "na", "", " NA", "N/A", "#N/A N/A", "None", "x"], null_na_tokens)
    assert got == [None, "na", None, " NA", None, None, None, "x"]


def test_digit_names_follow_python_isdigit(spark):
    names = ["a1", "a٣", "a²", "a½", "K'iche'", "plain"]
    got = _one_col(spark, names, has_digit)
    assert got == [n != "plain" and any(ch.isdigit() for ch in n) for n in names]
    assert got == [True, True, True, False, False, False]


def test_bom_removed_anywhere(spark):
    got = _one_col(spark, ["ï»¿2020-01-22", "aï»¿b", "x"], strip_misdecoded_bom)
    assert got == ["2020-01-22", "ab", "x"]


def test_date_patterns_whole_text_only(spark):
    got = _one_col(spark, ["2020-03-05", "2020-3-5", "3/5/2020", "03/05/2020", "2020-02-30",
                           "bad", " 2020-03-05", None], parse_date_text)
    five = dt.date(2020, 3, 5)
    assert got == [five, five, five, five, None, None, None, None]


def test_day_headers():
    assert parse_day_header("d_3_14_2020") == dt.date(2020, 3, 14)
    assert parse_day_header("d_2020_6_30") == dt.date(2020, 6, 30)
    assert parse_day_header("D_12_31_2021") == dt.date(2021, 12, 31)
    assert parse_day_header("d_2_30_2020") is None
    assert parse_day_header("poblacion") is None


def test_lowercase_columns_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "A int, b int")
    assert lowercase_columns(df).columns == ["a", "b"]
    clash = spark.createDataFrame([(1, 2)], "A int, a2 int").toDF("A", "a")
    try:
        lowercase_columns(clash)
    except ValueError:
        return
    raise AssertionError("collision not detected")


def test_strict_cast_fails_on_bad_text(spark):
    from daytally.functions.numbers import cast_strict

    ok = spark.createDataFrame([("12",), (None,)], "s string")
    assert [r[0] for r in ok.select(cast_strict(F.col("s"), "bigint")).collect()] == [12, None]
    bad = spark.createDataFrame([("x",)], "s string")
    try:
        bad.select(cast_strict(F.col("s"), "bigint")).collect()
    except Exception as exc:
        assert "cannot convert" in str(exc)
        return
    raise AssertionError("bad text passed a strict cast")
