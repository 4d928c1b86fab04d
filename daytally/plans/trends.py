"""How deaths develop over time: peaks per town, delays per department, a comparison of
the two sources, and a forecast for the coming month.

All of them first sum the facts per place and day.  What follows works on at most one row
per place and calendar day.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.operators.keys import many_rows
from daytally.operators.running import running_sum
from daytally.plans.cleaning import (
    CODE_COLUMNS,
    IDENTITY_COLUMNS,
    clean_national_feed,
    day_headers,
    kept_town_lines,
    later_lines,
    read_national_feed,
    town_days,
)
from daytally.sources.tables import persist_table

MAX_DELAY = 21


def town_peak_weeks(local_daily: DataFrame, town: DataFrame, department: DataFrame) -> DataFrame:
    """``(town_id, town, department, deaths, first_death, peak_end, peak_deaths,
    peak_share)`` per town with a fact: its worst seven consecutive days, by their last
    day, and the earliest of equal ones.  Counts are never negative, so a worst week
    always ends on a day with deaths or ties with an earlier one that does."""
    daily = local_daily.where("town_id is not null").groupBy("town_id", "date").agg(F.sum("number").alias("number"))
    week = Window.partitionBy("town_id").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    dead = F.col("number") > 0
    peaks = daily.withColumn("week", F.sum("number").over(week)).groupBy("town_id").agg(
        F.sum("number").alias("deaths"),
        F.min(F.when(dead, F.col("date"))).alias("first_death"),
        F.min(F.when(dead, F.struct((-F.col("week")).alias("order"), F.col("date").alias("end")))).alias("peak"),
    )
    towns = town.select(F.col("id").alias("town_id"), F.col("name").alias("town"), "department_id")
    names = department.select(F.col("id").alias("department_id"), F.col("name").alias("department"))
    peak_deaths = F.coalesce(-F.col("peak.order"), F.lit(0).cast("bigint"))
    return peaks.join(towns, "town_id").join(names, "department_id", "left").select(
        "town_id", "town", "department", "deaths", "first_death", F.col("peak.end").alias("peak_end"),
        peak_deaths.alias("peak_deaths"), (peak_deaths / F.nullif("deaths", F.lit(0))).alias("peak_share"))


def _correlation(x: str, y: str) -> Column:
    """Pearson correlation over the rows that have both; null if either is constant there."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    varies = [F.min(F.when(both, F.col(c))) < F.max(F.when(both, F.col(c))) for c in (x, y)]
    return F.when(varies[0] & varies[1], F.regr_sxy(y, x) / F.sqrt(F.regr_sxx(y, x)) / F.sqrt(F.regr_syy(y, x)))


def department_delay(local_daily: DataFrame, national_daily: DataFrame, country: DataFrame, town: DataFrame,
                     department: DataFrame, home_country: str, max_delay: int = MAX_DELAY) -> DataFrame:
    """``(department_id, delay, department, pairs, corr, best)``: how well each department's
    daily deaths follow the national ones of ``delay`` days earlier, for every delay up to
    ``max_delay`` days either way.  ``best`` marks the highest correlation at six decimals;
    among equals the delay nearest 0, then the negative one."""
    # Summed per town before the joins, so that they see one row per town and day.
    per_town = local_daily.groupBy("town_id", "date").agg(F.sum("number").alias("number"))
    places = town.select(F.col("id").alias("town_id"), "department_id").join(
        department.select(F.col("id").alias("department_id")), "department_id")
    daily = many_rows(per_town).join(places, "town_id").groupBy("department_id", "date").agg(F.sum("number").alias("deaths"))
    home = country.where(F.col("name") == home_country).select(F.col("id").alias("country_id"))
    national = national_daily.join(home, "country_id", "left_semi").groupBy("date").agg(F.max("number").alias("national"))
    shifted = daily.withColumn("delay", F.explode(F.sequence(F.lit(-max_delay), F.lit(max_delay)))).withColumn(
        "date", F.date_sub("date", F.col("delay")))
    # One row per calendar day.
    compared = shifted.join(F.broadcast(national), "date", "left").groupBy("department_id", "delay").agg(
        F.count("national").alias("pairs"), _correlation("national", "deaths").alias("corr"))
    order = Window.partitionBy("department_id").orderBy(F.desc_nulls_last(F.round("corr", 6)), F.abs("delay"), "delay")
    names = department.select(F.col("id").alias("department_id"), F.col("name").alias("department"))
    return compared.withColumn("best", (F.row_number().over(order) == 1) & F.col("corr").isNotNull()).join(
        names, "department_id").select("department_id", "delay", "department", "pairs", "corr", "best")


def _daily_counts(town_feed: DataFrame, headers: set[str], year: int, later: DataFrame) -> DataFrame:
    """``line_no``, ``date`` and ``count`` of kept lines in some of the day columns.  No other
    day column is read.  ``later`` has the lines that repeat a town."""
    wanted = {"line_no", *IDENTITY_COLUMNS, *CODE_COLUMNS, *headers}
    lines, days = kept_town_lines(
        town_feed.drop(*[c for c in town_feed.columns if c.lower() not in wanted]), str(year), packed=True,
        later=later)
    return town_days(lines, days, ["line_no"]).select("line_no", "date", "count")


def compare_sources(town_feed: DataFrame, country_feed: DataFrame, country: str, year: int = 2020) -> DataFrame:
    """``(date, local_count, national_count, gap, local_cumulative, national_cumulative,
    national_running, cumulative_error)`` per date that either source has.

    ``gap`` is how far the towns' deaths exceed the national figure; ``cumulative_error`` is
    how far the reported national total exceeds the sum of its daily figures.  Both are
    null on dates where a side is missing.  If two day columns name one date, each line
    counts with the larger of its two cells."""
    days = [day for day in day_headers(town_feed.columns, str(year)) if day.date]
    named = Counter(day.date for day in days)
    once, again = ({day.name for day in days if (named[day.date] > 1) == repeated} for repeated in (False, True))
    later = later_lines(town_feed)
    counts = _daily_counts(town_feed, once, year, later).select("date", "count")
    if again:
        larger = _daily_counts(town_feed, again, year, later).groupBy("line_no", "date").agg(F.max("count").alias("count"))
        counts = counts.unionByName(larger.select("date", "count"))
    local = counts.groupBy("date").agg(F.sum("count").alias("local_count"))
    national = clean_national_feed(read_national_feed(country_feed), country, year).select(
        F.col("date_reported").alias("date"), F.col("new_deaths").alias("national_count"),
        F.col("cumulative_deaths").alias("national_cumulative"))
    both = local.join(national, "date", "full").withColumns({
        "_local": F.coalesce("local_count", F.lit(0)), "_national": F.coalesce("national_count", F.lit(0))})
    summed = running_sum(running_sum(both, "date", "_local", "local_cumulative"), "date", "_national", "national_running")
    return summed.select(
        "date", "local_count", "national_count", (F.col("local_count") - F.col("national_count")).alias("gap"),
        "local_cumulative", "national_cumulative", "national_running",
        (F.col("national_cumulative") - F.col("national_running")).alias("cumulative_error"))


#: Days of history that a forecast looks at: three blocks of two weeks.
BLOCK_DAYS = 14
HISTORY_DAYS = 3 * BLOCK_DAYS
#: A day counts with at most this many times the department's median day (and as many
#: deaths more), so that a single absurd count has little effect.
USUAL_DAYS = 5
#: Largest change from one block to the next that a forecast assumes, either way.
LARGEST_CHANGE = 4.0
#: Share of the pace that lasts from one block to the next.  Unfading trends overshoot peaks.
LASTING_PACE = 0.8


def forecast_department_deaths(town_feed: DataFrame, year: int = 2020, first_month: int = 4) -> DataFrame:
    """``(department, month, deaths, previous, forecast)`` for each month from
    ``first_month`` on: what the feed reports for the month and the one before, and what
    the six weeks before the month let expect.

    A department goes on from its own last two weeks.  How fast deaths rise or fall, and
    how that pace changes, is taken from all departments together, as single ones have too
    few deaths to tell.  Both are continued over the month on a logarithmic scale, fading.
    """
    lines, days = kept_town_lines(town_feed, str(year))
    # Stored, as five steps below need it and each would read every cell of the feed again.
    daily = persist_table(town_feed.sparkSession, town_days(lines, [day for day in days if day.date], ["department"]).groupBy(
        "department", "date").agg(F.sum("count").alias("deaths")), "department-days")
    in_month = F.trunc("date", "month")
    monthly = daily.groupBy("department", in_month.alias("month")).agg(F.sum("deaths").alias("deaths"))
    before = monthly.select("department", F.add_months("month", 1).alias("month"), F.col("deaths").alias("previous"))

    # A day is in the history of the month after its own, and maybe of the next one.
    history = daily.withColumn("month", F.explode(F.array(F.add_months(in_month, 1), F.add_months(in_month, 2)))).withColumn(
        "block", F.floor((F.datediff("month", "date") - 1) / BLOCK_DAYS)).where(F.col("block") < HISTORY_DAYS // BLOCK_DAYS)
    usual = history.groupBy("department", "month").agg(F.median("deaths").alias("usual"))
    capped = F.least(F.col("deaths").cast("double"), USUAL_DAYS * (F.col("usual") + 1))
    levels = history.join(usual, ["department", "month"]).groupBy("department", "month").agg(*[
        F.sum(F.when(F.col("block") == k, capped).otherwise(0.0)).alias(f"block{k}") for k in range(3)])

    def bounded(change: Column) -> Column:
        most = F.log(F.lit(LARGEST_CHANGE))
        return F.least(F.greatest(change, -most), most)

    # One row per month.  One death more in each block keeps the logarithms finite.
    pace = levels.groupBy("month").agg(*[F.log(F.sum(f"block{k}") + 1).alias(f"log{k}") for k in range(3)]).select(
        "month", (F.col("log0") - F.col("log1")).alias("change"), (F.col("log0") - 2 * F.col("log1") + F.col("log2")).alias("bend"))
    first = LASTING_PACE * bounded(F.col("change") + F.col("bend"))
    second = LASTING_PACE**2 * bounded(F.col("change") + 2 * F.col("bend"))
    factor = (F.exp(first) + F.exp(first + second)) * F.dayofmonth(F.last_day("month")) / (2 * BLOCK_DAYS)
    expected = levels.join(F.broadcast(pace), "month").select("department", "month", (F.col("block0") * factor).alias("forecast"))
    return monthly.where(F.month("month") >= first_month).join(before, ["department", "month"], "left").join(
        expected, ["department", "month"], "left").select(
        "department", "month", "deaths", F.coalesce("previous", F.lit(0)).alias("previous"),
        F.coalesce("forecast", F.lit(0.0)).alias("forecast"))
