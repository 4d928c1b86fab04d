"""Jobs that correct stored figures from a later feed, which loads never do.

Only cells that hold a valid count correct anything.  A correction writes anew only the
files in which a row changes, and is published as one version of the warehouse.  Running
it again changes nothing.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.operators.keys import many_rows, next_ids
from daytally.plans.cleaning import clean_national_all_countries, day_headers, line_days, numbered_lines
from daytally.sources.tables import ensure_checkpoint_dir, persist_table
from daytally.sources.warehouse import Warehouse


def _totals(facts: DataFrame, key: str, when: str) -> DataFrame:
    """Facts per key and the sum of their numbers."""
    return facts.groupBy(key).agg(F.count("*").alias(f"facts_{when}"), F.sum("number").alias(f"total_{when}"))


def refresh_towns(town_feed: DataFrame, warehouse: Warehouse, year: int = 2020) -> DataFrame:
    """Gives stored towns and their facts the feed's populations and daily counts.

    A town's line is the kept one with exactly its department's and its own name.  If two
    day columns name one date, the first with a valid cell counts.  Facts of no known town
    stay as they are, and facts stored twice are corrected alike.

    One row per town: ``(town_id, in_feed, population_before, population_after, facts,
    facts_changed, total_before, total_after)``.
    """
    spark = warehouse.spark
    ensure_checkpoint_dir(spark)
    change = warehouse.begin()
    departments = change.table("department").select(F.col("id").alias("department_id"), F.col("name").alias("department"))
    towns = change.table("town").select(
        F.col("id").alias("town_id"), F.col("name").alias("town"), F.col("population").alias("population_before"), "department_id")
    matched = persist_table(spark, towns.join(departments, "department_id", "left").join(
        numbered_lines(town_feed, fill=False), ["department", "town"], "left"
    ).select("town_id", "line_no", "population_before", F.coalesce("population", "population_before").alias("population_after")),
        "matched-towns")

    places = matched.where("line_no is not null").select("line_no", "town_id")
    days = [day for day in day_headers(town_feed.columns, str(year)) if day.date]
    named = Counter(day.date for day in days)
    once, again = ([day for day in days if (named[day.date] > 1) == repeated] for repeated in (False, True))
    first = F.min(F.struct("day_index", "count"))["count"].alias("count")
    counts = line_days(town_feed, places, once, fill=False).where("count is not null").select("town_id", "date", "count").unionByName(
        line_days(town_feed, places, again, fill=False).where("count is not null").groupBy("town_id", "date").agg(first))
    stored = change.table("local_daily")
    changed = persist_table(spark, many_rows(stored).join(counts.withColumnRenamed("count", "corrected"), ["town_id", "date"]).where(
        "number <> corrected").groupBy("town_id", "date", "corrected").agg(F.count("*").alias("changed")), "changed-facts")

    change.update("local_daily", ["town_id", "date"], many_rows(changed.drop("changed")), {"number": F.col("corrected")})
    populations = matched.where("population_after <> population_before").select(F.col("town_id").alias("id"), "population_after")
    change.update("town", ["id"], populations, {"population": F.col("population_after")})
    before, after = stored, change.table("local_daily")
    change.publish()

    report = matched.join(_totals(before, "town_id", "before"), "town_id", "left").join(
        _totals(after, "town_id", "after"), "town_id", "left").join(
        changed.groupBy("town_id").agg(F.sum("changed").alias("changed")), "town_id", "left")
    filled = {name: F.coalesce(column, F.lit(0)).cast("bigint").alias(name) for name, column in (
        ("facts", "facts_before"), ("facts_changed", "changed"), ("total_before", "total_before"), ("total_after", "total_after"))}
    return report.select("town_id", F.col("line_no").isNotNull().alias("in_feed"), "population_before", "population_after", *filled.values())


def update_national(records: DataFrame, warehouse: Warehouse, year: int = 2020) -> DataFrame:
    """Brings the national figures of all countries up to a later export, read by
    :func:`~daytally.sources.feeds.read_feed_files` with a ``file_no``: adds countries and
    days the warehouse lacks, and corrects stored figures.

    A country is the stored one whose lower-cased name equals the export's.  New ones are
    numbered in the order of these names, and keep the spelling of their earliest day.

    One row per country of the export: ``(country_id, name, is_new, days_added,
    days_changed, deaths_before, deaths_after)``.
    """
    spark = warehouse.spark
    ensure_checkpoint_dir(spark)
    change = warehouse.begin()
    ordered = records.withColumn("place", F.struct("file_no", "record_no"))
    cleaned = persist_table(spark, clean_national_all_countries(ordered, year, "place", fill=False), "national-export")
    known = change.table("country").groupBy(F.lower("name").alias("country_key")).agg(F.min("id").alias("country_id"))
    names = cleaned.groupBy("country_key").agg(F.min(F.struct("date_reported", "country"))["country"].alias("name"))
    added = persist_table(spark, next_ids(
        names.join(known, "country_key", "left_anti"), change.table("country"), "id", ["country_key"]), "new-countries")
    change.append("country", added.select("id", "name"))
    countries = known.withColumn("is_new", F.lit(False)).unionByName(
        added.select("country_key", F.col("id").alias("country_id"), F.lit(True).alias("is_new")))
    figures = persist_table(spark, cleaned.join(countries, "country_key").select(
        "country_id", "is_new", F.col("date_reported").alias("date"), "new_deaths", "cumulative_deaths"), "national-figures")

    stored = change.table("national_daily")
    key = ["country_id", "date"]
    new = F.coalesce("new_deaths", "number"), F.coalesce("cumulative_deaths", "cumulative")
    changed = persist_table(spark, stored.join(figures.drop("is_new"), key).where(
        (new[0] != F.col("number")) | (new[1] != F.col("cumulative"))
    ).select(*key, "new_deaths", "cumulative_deaths").distinct(), "changed-facts")
    missing = persist_table(spark, figures.join(stored.select(*key), key, "left_anti").select(
        "date", F.coalesce("new_deaths", F.lit(0)).alias("number"), F.coalesce("cumulative_deaths", F.lit(0)).alias("cumulative"),
        "country_id"), "added-facts")
    change.update("national_daily", key, changed, {"number": new[0], "cumulative": new[1]})
    change.append("national_daily", missing)
    after, stored_names = change.table("national_daily"), change.table("country").select(F.col("id").alias("country_id"), "name")
    change.publish()

    report = figures.groupBy("country_id", "is_new").count().join(stored_names, "country_id")
    for part in (missing.groupBy("country_id").agg(F.count("*").alias("days_added")),
                 changed.groupBy("country_id").agg(F.count("*").alias("days_changed")),
                 _totals(stored, "country_id", "before"), _totals(after, "country_id", "after")):
        report = report.join(part, "country_id", "left")
    return report.select("country_id", "name", "is_new", *[
        F.coalesce(column, F.lit(0)).cast("bigint").alias(name) for name, column in (
            ("days_added", "days_added"), ("days_changed", "days_changed"), ("deaths_before", "total_before"), ("deaths_after", "total_after"))])
