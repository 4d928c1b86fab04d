"""The analysis dataset and its outlier-trimmed subset.

The dataset is one row per stored town fact on a day that also has a national
fact, with both sources' counts, the running local total over all towns, and the
town's population.  Every analysis reads it or its trimmed subset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.operators.running import daily_totals
from daytally.operators.stats import iqr_filter, range_filter
from daytally.sources.tables import persist_table

MEASURES = ("local_count", "national_count", "local_cumulative", "national_cumulative",
            "population")
DATASET_COLUMNS = ("date", "department", "town", "local_count", "national_count",
                   "local_cumulative", "national_cumulative", "population")


def dataset_facts(local_daily: DataFrame, national_daily: DataFrame, town: DataFrame,
                  department: DataFrame) -> DataFrame:
    """Town facts inner-joined to the national facts of their day, their town and
    its department.

    A day stored twice nationally doubles its rows; facts with a null or unknown
    town drop out (Spark adds ``isnotnull(town_id)`` to the scan).  No side is
    forced into a broadcast: the planner broadcasts the national series, towns
    and departments while their scans are below
    ``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution re-checks with
    the sizes it measures) and otherwise shuffles the facts by key, splitting a
    hot town across tasks.
    """
    facts = local_daily.select("date", F.col("number").alias("local_count"), "town_id")
    national = national_daily.select(
        "date", F.col("number").alias("national_count"),
        F.col("cumulative").alias("national_cumulative"))
    towns = town.select(F.col("id").alias("town_id"), F.col("name").alias("town"),
                        "population", "department_id")
    departments = department.select(F.col("id").alias("department_id"),
                                    F.col("name").alias("department"))
    return (facts.join(national, "date")
            .join(towns, "town_id")
            .join(departments, "department_id"))


def analysis_dataset(local_daily: DataFrame, national_daily: DataFrame, town: DataFrame,
                     department: DataFrame) -> DataFrame:
    """``(date, department, town, local_count, national_count, local_cumulative,
    national_cumulative, population)``.

    local_cumulative is the sum of local_count over all rows dated on or before
    the row's date, across towns.  It is computed aggregate-first: partial sums
    by date (one small row per day and task), a running sum over the per-day
    table, and a broadcast join of that table back onto the rows.  The joined
    facts are planned twice, once for each side; that rescans three fact columns
    instead of shuffling or caching every fact row.
    """
    return _with_running_total(dataset_facts(local_daily, national_daily, town, department)).select(*DATASET_COLUMNS)


def _with_running_total(facts: DataFrame) -> DataFrame:
    running = daily_totals(facts, "date", "local_count", "_day_total", "local_cumulative").drop(
        "_day_total")
    return facts.join(F.broadcast(running), "date")


def dataset_measures(local_daily: DataFrame, national_daily: DataFrame, town: DataFrame,
                     department: DataFrame) -> DataFrame:
    """The dataset's date and measures, for statistics that pass over them several times:
    the facts are joined once and stored without names, which takes a few bytes a row."""
    facts = dataset_facts(local_daily, national_daily, town, department).select(
        "date", "local_count", "national_count", "national_cumulative", "population")
    return _with_running_total(persist_table(local_daily.sparkSession, facts, "measures")).select("date", *MEASURES)


def local_running_total(local_daily: DataFrame, national_daily: DataFrame, town: DataFrame,
                        department: DataFrame) -> DataFrame:
    """``(date, day_total, running_total)`` of the dataset's local counts."""
    facts = dataset_facts(local_daily, national_daily, town, department)
    return daily_totals(facts, "date", "local_count", "day_total", "running_total")


def department_incidence(local_daily: DataFrame, town: DataFrame, department: DataFrame) -> DataFrame:
    """Deaths per 100,000 inhabitants by department and calendar month, over all stored
    facts of known towns.  The population is that of all the department's towns.  The
    rate is null where the population is 0; departments with equal names stay apart."""
    # Summed per town before any join, so that the joins see one row per town and month.
    monthly = local_daily.groupBy(
        "town_id", F.trunc("date", "month").alias("month")
    ).agg(F.sum("number").alias("deaths"))
    places = town.select(F.col("id").alias("town_id"), "department_id")
    deaths = monthly.join(places, "town_id").groupBy("department_id", "month").agg(F.sum("deaths").alias("deaths"))
    inhabitants = town.groupBy("department_id").agg(F.sum("population").alias("population"))
    names = department.select(F.col("id").alias("department_id"), F.col("name").alias("department"))
    rate = F.col("deaths") / F.nullif("population", F.lit(0)) * 100000
    return deaths.join(inhabitants, "department_id").join(names, "department_id").select(
        "department_id", "department", "month", "deaths", "population", rate.alias("rate")
    )


def trim_outliers(dataset: DataFrame, count_range: tuple[int, int] = (5, 20),
                  k: float = 1.5) -> DataFrame:
    """Rows with local_count in ``count_range`` (inclusive), then population
    within ``k`` IQRs of its quartiles over those rows (one value per row).
    local_cumulative keeps its untrimmed value."""
    ranged = range_filter(dataset, "local_count", *count_range)
    return iqr_filter(ranged, "population", k)
