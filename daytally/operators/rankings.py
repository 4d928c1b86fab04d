"""Group counts, group means and their rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.text import concat_label
from daytally.operators.ordering import top_k, with_positions


def _non_null(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def group_size(df: DataFrame, keys: Sequence[str], name: str = "rows") -> DataFrame:
    """Rows per exact key combination; rows with a null key are left out."""
    return _non_null(df, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def ranked_counts(df: DataFrame, key: str, name: str = "rows") -> DataFrame:
    """``(key, rows, position)``: frequency per value, position 1 for the most
    rows, ties by key ascending (code-point order)."""
    counts = group_size(df, [key], name)
    ranked = with_positions(counts, [F.desc(name), F.asc(key)])
    return ranked.withColumn("position", F.col("position").cast("int"))


def top_groups(df: DataFrame, keys: Sequence[str], k: int, name: str = "rows") -> DataFrame:
    """``(position, keys..., rows)`` for the ``k`` largest groups, ties by keys
    ascending."""
    sizes = group_size(df, keys, name)
    return top_k(sizes, [F.desc(name), *[F.asc(c) for c in keys]], k).select(
        "position", *keys, name)


def group_means(df: DataFrame, key: str, measures: Sequence[str], prefix: str = "mean_") -> DataFrame:
    """Mean of each measure over non-null values per exact key; null keys left
    out.  One aggregation for all measures."""
    return _non_null(df, [key]).groupBy(key).agg(
        *[F.avg(m).alias(f"{prefix}{m}") for m in measures])


def mean_ranking(means: DataFrame, key: str, measures: Sequence[str], prefix: str = "mean_") -> DataFrame:
    """``(measure, key, mean, position)``: per measure, every key by mean
    descending, null means last, ties by key ascending; 1..k without gaps."""
    long = means.unpivot([key], [f"{prefix}{m}" for m in measures], "measure", "mean").withColumn(
        "measure", F.substring(F.col("measure"), len(prefix) + 1, 10_000))
    ranked = with_positions(long, [F.desc_nulls_last("mean"), F.asc(key)], partition_by=["measure"])
    return ranked.select("measure", key, "mean", F.col("position").cast("int").alias("position"))


def top_by_mean(means: DataFrame, key: str, measures: Sequence[str], k: int,
                prefix: str = "mean_") -> DataFrame:
    """``(measure, position, key, mean)``: the ``k`` keys with the highest mean of
    each measure, one top-k per measure."""
    parts = []
    for m in measures:
        col = f"{prefix}{m}"
        head = top_k(means.select(key, F.col(col).alias("mean")),
                     [F.desc_nulls_last("mean"), F.asc(key)], k)
        parts.append(head.select(F.lit(m).alias("measure"), "position", key, "mean"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_town_frequencies(df: DataFrame, k: int, town: str = "town",
                         department: str = "department") -> DataFrame:
    """``(label, rows, position)`` per 'town - department' label, for rows whose
    town name is among the ``k`` largest (town, department) groups.

    Membership is by name alone, so namesakes in other departments enter too.
    The name list has at most ``k`` rows and is broadcast for a semi join.
    """
    names = top_groups(df, [town, department], k).select(town).distinct()
    chosen = df.join(F.broadcast(names), town, "left_semi")
    labelled = chosen.select(concat_label(F.col(town), F.col(department)).alias("label"))
    return ranked_counts(labelled, "label").select("label", "rows", "position")
