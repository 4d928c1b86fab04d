"""Peaks, delays and forecasts on small made-up rows, and the forecasts' error on the town
feed."""

from __future__ import annotations

import datetime as dt
import os
import random
import statistics

from pyspark.sql import functions as F

from daytally import jobs
from daytally.plans import trends
from daytally.sources.tables import read_table
from fixtures import WAREHOUSE_SCHEMAS, country_feed, d, town_feed


def _tables(spark, **rows):
    return [spark.createDataFrame(found, WAREHOUSE_SCHEMAS[name]) for name, found in rows.items()]


def test_peak_week_is_the_earliest_of_equal_ones(spark):
    facts = [(d("2020-03-01"), 4, 1), (d("2020-03-07"), 2, 1), (d("2020-03-08"), 4, 1), (d("2020-03-08"), 0, 1),
             (d("2020-03-02"), 0, 2), (d("2020-03-02"), 9, None), (d("2020-03-02"), 9, 8)]
    tables = _tables(spark, local_daily=facts, town=[(1, "Alto", 1, 5), (2, "Alto", 1, None), (3, "Bajo", 1, 5)],
                     department=[(5, "Norte", 1)])
    found = {tuple(r) for r in trends.town_peak_weeks(*tables).collect()}
    assert found == {(1, "Alto", "Norte", 10, d("2020-03-01"), d("2020-03-07"), 6, 0.6), (2, "Alto", None, 0, None, None, 0, None)}


def test_delay_is_found_and_constant_series_have_none(spark):
    rng = random.Random(1)
    national = {dt.date(2020, 3, 1) + dt.timedelta(k): rng.randrange(50) for k in range(60)}
    facts = [(day + dt.timedelta(4), 2 * n, 1) for day, n in national.items()] + [(day, 3, 2) for day in national]
    tables = _tables(
        spark, local_daily=facts, national_daily=[(day, n, 0, 1) for day, n in national.items()],
        country=[(1, "Monte Claro")], town=[(1, "Alto", 1, 5), (2, "Bajo", 1, 6)], department=[(5, "Norte", 1), (6, "Sur", 1)])
    found = trends.department_delay(*tables, "Monte Claro").collect()
    assert len(found) == 86
    assert [(r.department_id, r.delay, r.pairs, round(r["corr"], 9)) for r in found if r.best] == [(5, 4, 60, 1.0)]
    assert all(r["corr"] is None for r in found if r.department_id == 6)
    none = trends.department_delay(*tables, "Rio Verde").collect()
    assert len(none) == 86 and not any(r.best or r.pairs for r in none)


def test_sources_are_compared_by_day(spark):
    found = {r.date: tuple(r)[1:] for r in trends.compare_sources(town_feed(spark), country_feed(spark), "Monte Claro").collect()}
    assert found == {
        d("2020-03-14"): (11, 12, -1, 11, 12, 12, 0),
        d("2020-03-15"): (17, 0, 17, 28, 30, 12, 18),
        d("2020-03-16"): (3, None, None, 31, None, 12, None),
    }


def test_forecasts_beat_the_month_before_and_see_no_later_month(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = jobs.forecast_department_deaths(spark, folder).collect()
    error = statistics.median(abs(r.forecast - r.deaths) for r in rows)
    assert error <= 0.7 * statistics.median(abs(r.previous - r.deaths) for r in rows)
    assert all(r.forecast >= 0 for r in rows)
    feed = read_table(spark, folder, "town_feed")
    later = [c for c in feed.columns if c.startswith(("d_7_", "d_8_", "d_9_", "d_10_", "d_11_", "d_12_"))]
    changed = feed.withColumns({c: F.lit("1000") for c in later})
    known = {(r.department, r.month): r.forecast for r in rows if r.month <= d("2020-07-01")}
    again = trends.forecast_department_deaths(changed).where("month <= '2020-07-01'").collect()
    assert later and {(r.department, r.month): r.forecast for r in again} == known
