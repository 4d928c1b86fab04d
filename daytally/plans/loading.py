"""From cleaned feeds to warehouse rows: merge, load blocks, validation, new
dimension and fact rows, the outcome of retrying set-aside rows, and checks.

Warehouse tables: country(id, name), department(id, name, country_id),
town(id, name, population, department_id), local_daily(date, number, town_id)
and national_daily(date, number, cumulative, country_id).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.operators.batches import accepted_ranks, batch_of, block_report, row_status
from daytally.operators.keys import many_rows, missing_keys, next_ids, single_id, unique_lookup
from daytally.plans.cleaning import (
    DayHeader,
    clean_national_feed,
    day_headers,
    kept_town_lines,
    line_days,
    numbered_lines,
    read_national_feed,
    town_days,
)
from daytally.sources.tables import persist_table

MERGED_COLUMNS = ("department", "town", "population", "date", "local_count", "date_reported",
                  "national_count", "national_cumulative")


# ---------------------------------------------------------------- merge and blocks


def national_figures(national: DataFrame) -> DataFrame:
    """``(date_reported, national_count, national_cumulative)`` of a cleaned national series."""
    return national.select("date_reported", F.col("new_deaths").alias("national_count"),
                           F.col("cumulative_deaths").alias("national_cumulative"))


def merge_lines(lines: DataFrame, days: list[DayHeader], national: DataFrame) -> DataFrame:
    """Unpivots kept town lines to one row per line and day and attaches the
    national figures of that day (null when the day has none or names no day).

    The cleaned national series has one row per day of one year, at most 366
    rows, so it is broadcast and the town rows never shuffle for this join.
    """
    local = town_days(lines, days, ["department", "town"]).withColumnRenamed(
        "count", "local_count")
    nat = national_figures(national)
    return local.join(F.broadcast(nat), local["date"] == nat["date_reported"], "left")


def merge_sources(town_feed: DataFrame, country_feed: DataFrame, country: str,
                  year: int = 2020) -> DataFrame:
    """``(department, town, population, date, local_count, date_reported,
    national_count, national_cumulative)``: one row per cleaned town-day."""
    lines, days = kept_town_lines(town_feed, str(year), packed=True)
    national = clean_national_feed(read_national_feed(country_feed), country, year)
    return merge_lines(lines, days, national).select(*MERGED_COLUMNS)


@dataclass(frozen=True)
class StagedFeeds:
    """What a load needs of both feeds before it reads any day cell."""

    feed: DataFrame  # the town feed
    lines: DataFrame  # its kept lines, numbered (stored)
    days: list[DayHeader]
    national: DataFrame  # national figures, at most one per day of the year (stored)
    reported: frozenset[dt.date]  # their dates
    n_lines: int
    block_size: int

    @property
    def bad_days(self) -> list[bool]:
        """The all-or-nothing rule's bad rows: those of days without a date or a national
        figure.  They fill whole day columns."""
        return [day.date not in self.reported for day in self.days]


def stage_feeds(town_feed: DataFrame, country_feed: DataFrame, country: str, year: int = 2020,
                block_size: int = 5000) -> StagedFeeds:
    spark = town_feed.sparkSession
    lines = numbered_lines(town_feed)
    national = persist_table(spark, national_figures(
        clean_national_feed(read_national_feed(country_feed), country, year)), "national-figures")
    return StagedFeeds(
        town_feed, lines, day_headers(town_feed.columns, str(year)), national,
        frozenset(row[0] for row in national.select("date_reported").collect()), lines.count(), block_size)


def load_rows(staged: StagedFeeds, days: list[DayHeader] | None = None,
              ranks: list[tuple[int, int]] | None = None, outside: bool = False) -> DataFrame:
    """Merged rows in their load blocks: ``(line_no, day_header, ordinal, batch_id, merged
    columns...)``, of the given day columns or all.

    Every kept line has exactly one row per kept day column, so a row's ordinal is
    ``(day_index - 1) * K + r`` with K kept lines and r the line's rank; the K x days rows
    are never sorted.  ``ranks`` limits each day column of the feed to lines of certain
    ranks, or with ``outside`` to all others.
    """
    long = line_days(staged.feed, staged.lines, staged.days if days is None else days)
    if ranks is not None:
        low, high = (f"array({', '.join(f'{r[k]}L' for r in ranks)})[day_index - 1]" for k in (0, 1))
        inside = F.expr(f"line_rank between {low} and {high}")
        long = long.where(~inside if outside else inside)
    ordinal = (F.col("day_index").cast("bigint") - 1) * staged.n_lines + F.col("line_rank")
    return long.withColumnRenamed("count", "local_count").join(
        F.broadcast(staged.national), F.col("date") == F.col("date_reported"), "left"
    ).select("line_no", "day_header", ordinal.alias("ordinal"),
             batch_of(ordinal, staged.block_size).alias("batch_id"), *MERGED_COLUMNS)


def assign_load_batches(town_feed: DataFrame, country_feed: DataFrame, country: str,
                        year: int = 2020, block_size: int = 5000) -> DataFrame:
    """Merged rows numbered in load order (day column in file order, then line
    number) and cut into blocks: ``(line_no, day_header, batch_id, merged
    columns...)``."""
    return load_rows(stage_feeds(town_feed, country_feed, country, year, block_size)).drop("ordinal")


def quarantine_invalid_rows(batched: DataFrame) -> DataFrame:
    """Row scope: ``(line_no, day_header, batch_id, status, reason)``; a row is
    set aside (reason bad_date) only when its date is null.  Rows without a
    national figure stay valid."""
    reason = F.when(F.col("date").isNull(), F.lit("bad_date"))
    return row_status(batched, reason).select("line_no", "day_header", "batch_id", "status",
                                              "reason")


def quarantine_failed_batches(staged: StagedFeeds) -> DataFrame:
    """Block scope: ``(batch_id, rows, bad_rows, status)``; a block with any bad
    row is quarantined whole."""
    return block_report(staged.feed.sparkSession, staged.bad_days, staged.n_lines, staged.block_size)


def failed_rows(staged: StagedFeeds) -> DataFrame:
    """Every row of the blocks that :func:`quarantine_failed_batches` sets aside, with the
    ``reason`` for each.  Day columns without such a row are not read."""
    ranks = accepted_ranks(staged.bad_days, staged.n_lines, staged.block_size)
    affected = [day for day, whole in zip(staged.days, ranks, strict=True) if whole != (1, staged.n_lines)]
    reason = (F.when(F.col("date").isNull(), F.lit("bad_date"))
              .when(F.col("date_reported").isNull(), F.lit("no_national_figure"))
              .otherwise(F.lit("failed_batch")))
    return load_rows(staged, affected, ranks, outside=True).withColumn("reason", reason)


# ---------------------------------------------------------------- new warehouse rows


def build_departments(lines: DataFrame, department: DataFrame, country: DataFrame,
                      country_name: str) -> DataFrame:
    """``(id, name, country_id)`` for department names of the town lines that
    the warehouse lacks (exact comparison); ids continue after the current
    maximum in code-point order of the names."""
    names = lines.select(F.col("department").alias("name")).where(
        F.col("name").isNotNull()).distinct()
    new = missing_keys(names, department, ["name"])
    cid = single_id(country, F.col("name") == F.lit(country_name), "id", "country")
    return next_ids(new, department, "id", ["name"]).select(
        "id", "name", cid.cast("bigint").alias("country_id"))


def _department_ids(departments: DataFrame) -> DataFrame:
    return unique_lookup(departments, [("name", "department")], "id", "department_id",
                         "department")


def _town_ids(towns: DataFrame) -> DataFrame:
    return unique_lookup(towns, [("department_id", "department_id"), ("name", "town")], "id",
                         "town_id", "town")


def build_towns(lines: DataFrame, department: DataFrame, new_departments: DataFrame,
                town: DataFrame) -> DataFrame:
    """``(id, name, population, department_id)`` for (department, town) pairs of
    the town lines that the warehouse lacks.  Existing towns are never updated;
    namesakes in other departments are separate towns."""
    pairs = lines.where(F.col("department").isNotNull() & F.col("town").isNotNull()).groupBy(
        "department", "town").agg(F.min("population").alias("population"))
    depts = department.select("id", "name").unionByName(new_departments.select("id", "name"))
    resolved = pairs.join(_department_ids(depts), "department")
    new = missing_keys(resolved.withColumnRenamed("town", "name"), town,
                       ["department_id", "name"])
    return next_ids(new, town, "id", ["department_id", "name"]).select(
        "id", "name", "population", "department_id")


def resolve_town_ids(lines: DataFrame, departments: DataFrame, towns: DataFrame) -> DataFrame:
    """Adds ``town_id`` by exact department name, then (department id, town name)."""
    return (lines.join(_department_ids(departments.select("id", "name")), "department", "left")
            .join(_town_ids(towns.select("id", "name", "department_id")),
                  ["department_id", "town"], "left"))


def build_local_facts(counts: DataFrame, local_daily: DataFrame) -> DataFrame:
    """``(date, number, town_id)``: one fact per row of ``counts`` (town_id, date,
    local_count) with a date whose (date, town) is not stored yet; no deduplication
    among new rows.

    Stored facts are first cut to the new rows' date range, which Parquet statistics
    (or a date-partitioned layout) turn into skipped reads.
    """
    dated = counts.where(F.col("date").isNotNull())
    span = dated.agg(F.struct(F.min("date").alias("lo"), F.max("date").alias("hi"))).scalar()
    facts = dated.select(
        "date", F.col("local_count").alias("number"), "town_id")
    stored = local_daily.where(F.col("date").between(span.getField("lo"), span.getField("hi")))
    return missing_keys(facts, many_rows(stored), ["date", "town_id"]).select("date", "number", "town_id")


def with_stored_days(places: DataFrame, local_daily: DataFrame, days: list[DayHeader]) -> DataFrame:
    """``places`` (with ``town_id``) and ``stored``: for which of the days, which must have a
    date, the town already has a fact.  That is one bit per calendar day from the first to
    the last, null for towns without facts.

    It is joined before lines become one row per day, so neither those rows nor the stored
    facts are shuffled by day.
    """
    first, last = min(day.date for day in days), max(day.date for day in days)
    day = f"date_diff(date, DATE'{first}')"
    bits = [F.expr(f"bit_or(if({day} div 64 = {k}, shiftleft(1L, pmod({day}, 64)), 0L))")
            for k in range((last - first).days // 64 + 1)]
    known = local_daily.where(F.col("date").between(first, last) & F.col("town_id").isNotNull())
    return places.join(known.groupBy("town_id").agg(F.array(*bits).alias("stored")), "town_id", "left")


def new_local_facts(feed: DataFrame, places: DataFrame, local_daily: DataFrame, days: list[DayHeader]) -> DataFrame:
    """What :func:`build_local_facts` gives for day columns with a date, from the feed itself
    and a small table of its lines, ``places`` (``line_no``, ``town_id``)."""
    # Stored, so that the day columns are read beside a finished table.
    lines = persist_table(feed.sparkSession, with_stored_days(places, local_daily, days), "stored-days")
    day = f"date_diff(date, DATE'{min(day.date for day in days)}')"
    is_stored = F.expr(f"get(stored, cast({day} div 64 as int)) & shiftleft(1L, pmod({day}, 64)) <> 0")
    return line_days(feed, lines, days).where(~F.coalesce(is_stored, F.lit(False))).select(
        "date", F.col("count").alias("number"), "town_id")


def build_national_facts(reported: DataFrame, national_daily: DataFrame, country: DataFrame,
                         country_name: str) -> DataFrame:
    """``(date, number, cumulative, country_id)`` for the dates of
    ``reported`` (date_reported, national_count, national_cumulative) that the country's stored series lacks.  Days only in
    the national feed are never loaded."""
    cid = single_id(country, F.col("name") == F.lit(country_name), "id", "country")
    days = reported.where(F.col("date_reported").isNotNull()).groupBy(
        F.col("date_reported").alias("date")).agg(
        F.min("national_count").alias("number"), F.min("national_cumulative").alias("cumulative"))
    stored = national_daily.where(F.col("country_id") == cid)
    return missing_keys(days, stored, ["date"]).select(
        "date", "number", "cumulative", cid.cast("bigint").alias("country_id"))


# ---------------------------------------------------------------- replay and audit


def replay_statuses(rejected: DataFrame, department: DataFrame, town: DataFrame,
                    local_daily: DataFrame) -> DataFrame:
    """``(reject_id, attempt, status, reason, town_id)`` for rows set aside by an
    earlier load, retried against the current dimensions: quarantined
    (bad_date or unknown_town), already_loaded, or loaded.

    Only stored facts whose (date, town) a rejected row could hit are looked up:
    a semi join of the facts against the rejected keys, not a scan-and-shuffle
    of every stored key.
    """
    resolved = resolve_town_ids(rejected, department, town).withColumn(
        "town_id", F.when(F.col("date").isNotNull(), F.col("town_id")))
    candidates = resolved.where(F.col("town_id").isNotNull()).select("date", "town_id").distinct()
    present = (local_daily.select("date", "town_id").join(many_rows(candidates), ["date", "town_id"], "left_semi")
               .distinct().withColumn("_present", F.lit(True)))
    checked = resolved.join(many_rows(present), ["date", "town_id"], "left")
    status = (F.when(F.col("date").isNull(), F.lit("quarantined"))
              .when(F.col("town_id").isNull(), F.lit("quarantined"))
              .when(F.col("_present"), F.lit("already_loaded"))
              .otherwise(F.lit("loaded")))
    reason = (F.when(F.col("date").isNull(), F.lit("bad_date"))
              .when(F.col("town_id").isNull(), F.lit("unknown_town")))
    return checked.select("reject_id", (F.col("attempt") + 1).cast("int").alias("attempt"),
                          status.alias("status"), reason.alias("reason"), "town_id",
                          "batch_id", *[c for c in rejected.columns
                                        if c not in ("reject_id", "attempt", "reason",
                                                     "batch_id")])


def load_audit(rejected: DataFrame, statuses: DataFrame) -> DataFrame:
    """``(attempt, status, batches, rows)``: each attempt reported on its own, so
    a successful retry never lowers an earlier attempt's count."""
    first = rejected.select("attempt", F.lit("quarantined").alias("status"), "batch_id")
    retry = statuses.select("attempt", "status", "batch_id")
    return first.unionByName(retry).groupBy("attempt", "status").agg(
        F.count_distinct("batch_id").alias("batches"), F.count(F.lit(1)).alias("rows"))


def integrity_check(country: DataFrame, department: DataFrame, town: DataFrame,
                    local_daily: DataFrame, national_daily: DataFrame) -> DataFrame:
    """``(check_name, violations)`` for eight key checks, 0 where clean:
    duplicate natural keys, orphaned rows and duplicate facts."""

    def beyond_first(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("violations"))

    def orphans(child: DataFrame, fk: str, parent: DataFrame) -> DataFrame:
        # Null keys are counted directly, so they never crowd one join partition.
        nulls = child.where(F.col(fk).isNull()).agg(F.count(F.lit(1)).alias("n"))
        ids = parent.select(F.col("id").alias(fk)).distinct()
        unknown = child.where(F.col(fk).isNotNull()).select(fk).join(ids, fk, "left_anti").agg(
            F.count(F.lit(1)).alias("n"))
        return nulls.unionByName(unknown).agg(F.sum("n").cast("bigint").alias("violations"))

    checks = [
        ("department_duplicate_name", beyond_first(department, ["name"])),
        ("town_duplicate_key", beyond_first(town, ["department_id", "name"])),
        ("town_orphan", orphans(town, "department_id", department)),
        ("department_orphan", orphans(department, "country_id", country)),
        ("local_orphan", orphans(local_daily, "town_id", town)),
        ("local_duplicate_key",
         beyond_first(local_daily.where(F.col("town_id").isNotNull()), ["date", "town_id"])),
        ("national_duplicate_date", beyond_first(national_daily, ["date", "country_id"])),
        ("national_orphan", orphans(national_daily, "country_id", country)),
    ]
    out = None
    for name, df in checks:
        part = df.select(F.lit(name).alias("check_name"), "violations")
        out = part if out is None else out.unionByName(part)
    return out
