"""Running totals over dates, computed aggregate-first.

``SUM(x) OVER (ORDER BY date)`` over fact rows would pull every row into a single
partition.  Summing by date first leaves one row per calendar day, and only that
small table goes through the ordered window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_totals(
    df: DataFrame,
    date_col: str = "date",
    value_col: str = "local_count",
    total_name: str = "day_total",
    running_name: str = "running_total",
) -> DataFrame:
    """``(date, day_total, running_total)``: the sum per date and the sum over all
    dates on or before it.  Rows with a null date are left out."""
    per_day = (
        df.where(F.col(date_col).isNotNull())
        .groupBy(date_col)
        .agg(F.sum(value_col).cast("bigint").alias(total_name))
    )
    return running_sum(per_day, date_col, total_name, running_name)


def running_sum(per_day: DataFrame, date_col: str, total_name: str, running_name: str) -> DataFrame:
    """Adds the running sum of ``total_name`` ordered by ``date_col``.

    The input holds one row per date, so the unpartitioned window sees at most
    one row per calendar day.
    """
    w = Window.orderBy(date_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn(running_name, F.sum(total_name).over(w).cast("bigint"))
