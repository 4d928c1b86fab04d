"""Order-dependent operators: first row per key and exact global positions.

Both avoid moving all rows into one partition: ``keep_first`` lets Spark apply a
partial group limit before the shuffle, and ``with_positions`` numbers rows through
a range shuffle plus a per-partition offset table whose size is bounded by the
number of partitions, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.sources.tables import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keeps the first row per key in the given order; null keys compare equal.

    ``row_number() == 1`` lets Catalyst insert a partial ``WindowGroupLimit`` on
    the map side, so a hot key sends at most one row per task into the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn("_first_rank", F.row_number().over(w)).where(
        F.col("_first_rank") == 1
    ).drop("_first_rank")


def first_order_value(df: DataFrame, keys: Sequence[str], order_col: str, name: str) -> DataFrame:
    """``(keys..., min(order_col))`` per key: the first row's position, computed
    with partial aggregation so a skewed key stays cheap."""
    return df.groupBy(*keys).agg(F.min(order_col).alias(name))


def with_positions(
    df: DataFrame,
    order: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds ``name`` (bigint) = 1, 2, ... in the given total order, restarting for each
    value of ``partition_by``.

    Meant for few, large groups (or none), where ``row_number`` over a window
    would put a whole group into one task.  Rows are range-partitioned and
    sorted; each row's index inside its partition comes from
    ``monotonically_increasing_id``; a table of per-partition counts (one row per
    partition and group present there) gives each partition its offset.  The
    numbered rows are checkpointed so the ids are fixed before they are used
    twice.  Ties in ``order`` are numbered in an arbitrary but fixed way.
    """
    ensure_checkpoint_dir(df.sparkSession)
    part_cols = list(partition_by)
    order_cols = _cols(order)
    sort_cols = [F.col(c) for c in part_cols] + order_cols
    ranged = (
        df.repartitionByRange(num_partitions, *sort_cols)
        if num_partitions
        else df.repartitionByRange(*sort_cols)
    )
    numbered = (
        ranged.sortWithinPartitions(*sort_cols)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_row_id"), _LOCAL_BITS))
        .withColumn("_local", F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .checkpoint()
    )
    counts = numbered.groupBy("_part", *part_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first_local")
    )
    before = Window.partitionBy(*part_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per (partition, group present in it): bounded by the partition count
    # plus the number of groups, so it is broadcast.
    joined = numbered.join(F.broadcast(offsets.drop("_n")), ["_part", *part_cols])
    return joined.withColumn(
        name, F.col("_offset") + F.col("_local") - F.col("_first_local") + 1
    ).drop("_row_id", "_part", "_local", "_offset", "_first_local")


def top_k(
    df: DataFrame, order: Sequence[str | Column], k: int, name: str = "position"
) -> DataFrame:
    """The first ``k`` rows in the given total order, numbered 1..k.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: each task keeps its
    own top k, so only k rows per task reach the final merge.  Numbering then
    runs over at most k rows.
    """
    order_cols = _cols(order)
    head = df.orderBy(*order_cols).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order_cols)))
