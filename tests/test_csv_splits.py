"""CSV files read in many splits against Python's csv module.  All records are made up."""

from __future__ import annotations

import csv
import io
import os
import random

import pytest

from daytally.sources.feeds import read_feed_csv

VALUES = ["", "a", "7", "San José ", " x", "a,b", 'say "no"', "two\nlines", "\n\n", "a\r\nb", '"', "long " * 30, "back\\"]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_splits_give_the_records_of_the_csv_module(spark, scratch, ending):
    rng = random.Random(7)
    want = []
    for number in range(3):
        text = io.StringIO(newline="")
        writer = csv.writer(text, lineterminator=ending)
        writer.writerow(["﻿Name" if not number else "Name", "count", "note"])
        for k in range(120):
            writer.writerow([f"{number}-{k}", rng.choice(VALUES), rng.choice(VALUES)])
            if k % 40 == 0:
                text.write(ending)  # an empty line
        with open(os.path.join(scratch, f"part-{number}.csv"), "w", encoding="utf-8", newline="") as file:
            file.write(text.getvalue().removesuffix(ending) if number == 1 else text.getvalue())
        want += [r for r in csv.reader(io.StringIO(text.getvalue(), newline="")) if r][1:]
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for size in ("64", "700", "1m"):  # bytes in a split; the smallest lie within quoted fields
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            spark.conf.set("spark.sql.files.openCostInBytes", "1")
            feed = read_feed_csv(spark, scratch)
            assert feed.columns == ["line_no", "Name", "count", "note"]
            rows = sorted(map(tuple, feed.collect()))
            assert [r[0] for r in rows] == list(range(1, len(want) + 1))
            assert [[v or "" for v in r[1:]] for r in rows] == want
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_files_without_records(spark, scratch):
    with open(os.path.join(scratch, "empty.csv"), "w", encoding="utf-8") as file:
        file.write("a,b\n")
    assert read_feed_csv(spark, scratch).collect() == []
