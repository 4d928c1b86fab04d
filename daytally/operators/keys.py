"""Dimension keys: unique lookups, new-key detection and new surrogate ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.operators.ordering import with_positions


def unique_lookup(
    dim: DataFrame, natural_key: Sequence[tuple[str, str]], id_col: str, id_name: str,
    what: str,
) -> DataFrame:
    """The dimension as ``(natural key..., id)`` with one row per natural key.

    ``natural_key`` pairs a dimension column with the name it takes in the
    result.  A natural key held by several rows cannot resolve to one id, so
    the query fails with an error naming ``what`` when it meets one; grouping
    first also guarantees that joining the lookup never multiplies rows.
    """
    keyed = dim.select(*[F.col(src).alias(dst) for src, dst in natural_key],
                       F.col(id_col).alias(id_name))
    names = [dst for _, dst in natural_key]
    grouped = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("_n"),
                                        F.max(id_name).alias("_id"))
    return grouped.select(*names, F.when(
        F.col("_n") > 1,
        F.raise_error(F.lit(f"several {what} rows share one natural key")),
    ).otherwise(F.col("_id")).alias(id_name))


def single_id(dim: DataFrame, condition: Column, id_col: str, what: str) -> Column:
    """A scalar-subquery column: the id of the one row matching ``condition``.
    None or several matches fail the query."""
    agg = dim.where(condition).agg(F.count(F.lit(1)).alias("_n"), F.max(id_col).alias("_id"))
    return agg.select(F.when(F.col("_n") == 1, F.col("_id")).otherwise(
        F.raise_error(F.lit(f"expected exactly one {what}"))).alias("id")).scalar()


def many_rows(facts: DataFrame) -> DataFrame:
    """Facts as one side of a join that must not broadcast them.  Their Parquet files are
    small for the number of rows, so the planner would take them for a small table, and
    the driver would hold all of them in memory."""
    return facts.hint("merge")


def missing_keys(incoming: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows whose key is not yet in ``existing`` (a left anti join), so
    that appending them twice adds nothing the second time."""
    return incoming.join(existing.select(*keys), list(keys), "left_anti")


def next_ids(new_rows: DataFrame, existing: DataFrame, id_col: str,
             order: Sequence[str | Column], name: str = "id") -> DataFrame:
    """Numbers ``new_rows`` after the current maximum id of ``existing``: id =
    max + position in ``order``.  An empty ``existing`` starts at 1."""
    base = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("b")).scalar()
    ranked = with_positions(new_rows, order, name="_pos")
    return ranked.withColumn(name, (base + F.col("_pos")).cast("bigint")).drop("_pos")
