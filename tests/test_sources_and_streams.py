"""Round trips through CSV, JDBC and the streaming cleaners."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import types as T
from daytally.sources.feeds import normalize_feed, read_feed_csv


def test_csv_feed_keeps_file_order_and_text(spark, scratch):
    path = os.path.join(scratch, "national.csv")
    lines = ["\ufeffDate_reported,Country,New_deaths"]
    lines += [f"2020-01-{i % 28 + 1:02d},ï»¿X,{'6.0' if i == 3 else i}" for i in range(1, 301)]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    df = normalize_feed(read_feed_csv(spark, path))
    rows = sorted(df.collect(), key=lambda r: r["line_no"])
    assert df.columns == ["line_no", "date_reported", "country", "new_deaths"]
    assert [r["line_no"] for r in rows] == list(range(1, 301))
    assert rows[2]["new_deaths"] == "6.0" and rows[0]["country"] == "X"
