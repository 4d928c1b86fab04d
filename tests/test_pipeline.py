"""The feeds from cleaning to warehouse to analysis, on the small made-up feeds."""

from __future__ import annotations

from fixtures import COUNTRY, country_feed, d, town_feed
from daytally.plans import cleaning, loading
from daytally.sources.tables import read_table


def test_clean_local_feed(spark):
    rows = cleaning.clean_local_feed(town_feed(spark)).collect()
    wide = {}
    for r in rows:
        wide.setdefault((r["department"], r["town"], r["population"]), {})[r["day_header"]] = r["count"]
    assert wide == {
        ("Norte", "San José", 1000): {"d_3_14_2020": 5, "d_3_15_2020": 7, "d_3_16_2020": 1},
        ("Norte", "Río Alto", 0): {"d_3_14_2020": 0, "d_3_15_2020": 0, "d_3_16_2020": 2},
        ("Sur", "San José", 3000): {"d_3_14_2020": 6, "d_3_15_2020": 10, "d_3_16_2020": 0},
    }


def test_local_rejects_cover_every_dropped_line(spark):
    rejects = {r["line_no"]: r["reason"]
               for r in cleaning.local_feed_rejects(town_feed(spark)).collect()}
    assert rejects == {2: "duplicate", 5: "digit_in_name", 6: "null_key", 7: "null_key"}


def test_clean_national_feed(spark):
    national = cleaning.read_national_feed(country_feed(spark))
    rows = sorted(cleaning.clean_national_feed(national, COUNTRY, 2020).collect())
    assert [tuple(r) for r in rows] == [(d("2020-03-14"), "Monte Claro", 12, 12),
                                        (d("2020-03-15"), "MONTE CLARO", 0, 30)]
    rejects = {r["line_no"]: r["reason"]
               for r in cleaning.national_feed_rejects(national, COUNTRY, 2020).collect()}
    assert rejects == {3: "duplicate_text", 5: "bad_date", 6: "null_key", 7: "other_year"}


def test_same_day_in_two_spellings_keeps_the_first(spark):
    feed = spark.createDataFrame(
        [(1, "3/5/2020", "X", "1", "1"), (2, "2020-03-05", "X", "2", "2")],
        "line_no bigint, Date_reported string, Country string, New_deaths string, "
        "Cumulative_deaths string")
    rows = cleaning.clean_national_feed(cleaning.read_national_feed(feed), "x", 2020).collect()
    assert [r["new_deaths"] for r in rows] == [1]


def test_merge_sources(spark):
    rows = loading.merge_sources(town_feed(spark), country_feed(spark), COUNTRY).collect()
    assert len(rows) == 9
    missing = [r for r in rows if r["date"] == d("2020-03-16")]
    assert len(missing) == 3 and all(r["national_count"] is None for r in missing)


def test_batch_scope_depends_on_block_size(spark):
    for size, expected in ((3, {1: "accepted", 2: "accepted", 3: "quarantined"}),
                           (9, {1: "quarantined"})):
        staged = loading.stage_feeds(town_feed(spark), country_feed(spark), COUNTRY, 2020, size)
        blocks = {r["batch_id"]: r["status"]
                  for r in loading.quarantine_failed_batches(staged).collect()}
        assert blocks == expected


def test_load_order_matches_a_full_sort(spark, data_dir):
    import os

    folder = os.path.join(data_dir, "sf0.001")
    feed = read_table(spark, folder, "town_feed")
    batched = loading.assign_load_batches(feed, read_table(spark, folder, "country_feed"),
                                          "Tierra Alta", 2020, 97)
    got = batched.select("line_no", "day_header", "batch_id").toPandas()
    headers = [c.lower() for c in feed.columns]
    got["pos"] = got["day_header"].map(headers.index)
    expected = got.sort_values(["pos", "line_no"]).reset_index(drop=True)
    expected["want"] = expected.index // 97 + 1
    assert (expected["batch_id"] == expected["want"]).all()
    assert got.groupby(["line_no", "day_header"]).size().max() == 1


def test_profile_of_an_empty_feed_has_a_row_per_column(spark):
    feed = town_feed(spark)
    rows = cleaning.raw_feed_profile({"town_feed": feed.limit(0)}, {}).collect()
    assert {tuple(r) for r in rows} == {("town_feed", c, 0, 0, 0, 0) for c in feed.columns}
