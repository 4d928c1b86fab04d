"""Column statistics as DataFrames: profiles, moments, quantiles, histograms,
box plots, correlations and joint bin counts.

Every statistic is one global aggregation (partial per task, merged in one small
final step) whose single result row is then turned into one row per column with
``inline``.  Where a second pass needs the first pass's numbers (bin edges,
fences), they travel as a scalar subquery, which Spark evaluates once and ships
to every task, instead of a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daytally.sources.tables import ensure_checkpoint_dir

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)


def column_kind(dtype: T.DataType) -> str:
    """``quantitative`` for numbers, ``qualitative`` for everything else
    (strings and dates)."""
    return "quantitative" if isinstance(dtype, _NUMERIC) else "qualitative"


def _inline(one_row: DataFrame, structs: list[Column]) -> DataFrame:
    return one_row.select(F.inline(F.array(*structs)))


def _d(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


# ---------------------------------------------------------------- profiles


def column_profile(df: DataFrame, with_distinct: bool = True) -> DataFrame:
    """One row per column: position, column_name, data_type, kind, rows,
    non_null, distinct_count (exact, nulls excluded; null unless
    ``with_distinct``) and null_pct (0..100, null for an empty input)."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(c).alias(f"_nn{i}"))
        aggs.append((F.count_distinct(c) if with_distinct else F.lit(None).cast("bigint"))
                    .alias(f"_d{i}"))
    row = df.agg(*aggs)
    structs = []
    for i, f in enumerate(fields):
        nulls = F.col("_rows") - F.col(f"_nn{i}")
        structs.append(F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(column_kind(f.dataType)).alias("kind"),
            F.col("_rows").alias("rows"),
            F.col(f"_nn{i}").alias("non_null"),
            F.col(f"_d{i}").alias("distinct_count"),
            (F.try_divide(nulls.cast("double"), F.col("_rows")) * 100.0).alias("null_pct"),
        ))
    return _inline(row, structs)


def approx_distinct_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(column_name, distinct_estimate)`` from HyperLogLog++ sketches: one pass,
    fixed memory per column, merged across tasks.

    The columns are stacked into ``(column_name, 64-bit hash)`` pairs and
    sketched per column, so each aggregation buffer holds one sketch rather than
    one per column.  Hashing first keeps the sketched values fixed-width.
    """
    cols = df.columns
    args = ", ".join(f"'{c}', CASE WHEN `{c}` IS NOT NULL THEN xxhash64(`{c}`) END" for c in cols)
    long = df.select(F.expr(f"stack({len(cols)}, {args}) AS (column_name, h)"))
    sketched = long.groupBy("column_name").agg(
        F.approx_count_distinct("h", rsd=rsd).cast("double").alias("distinct_estimate"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(sketched, "column_name", "left").select(
        "column_name", F.coalesce("distinct_estimate", F.lit(0.0)).alias("distinct_estimate"))


# ---------------------------------------------------------------- moments and quantiles


def describe(df: DataFrame, measures: Sequence[str], day_columns: Sequence[str] = ()) -> DataFrame:
    """count, mean, std (sample), min, interpolated quartiles and max per column.

    ``day_columns`` are dates, described as days since 1970-01-01 with no
    deviation.  Quartiles are exact (:func:`exact_percentiles`).
    """
    specs = [(c, F.col(c).cast("double"), df.schema[c].dataType.simpleString(), True)
             for c in measures]
    specs += [(c, F.unix_date(F.col(c)).cast("double"), df.schema[c].dataType.simpleString(), False)
              for c in day_columns]
    aggs = []
    for i, (_, x, _, _) in enumerate(specs):
        aggs += [
            F.count(x).alias(f"_n{i}"), F.avg(x).alias(f"_m{i}"),
            F.stddev_samp(x).alias(f"_s{i}"), F.min(x).alias(f"_lo{i}"),
            F.max(x).alias(f"_hi{i}"),
        ]
    quartiles = exact_percentiles(df, [x for _, x, _, _ in specs], [0.25, 0.5, 0.75])
    row = df.agg(*aggs).withColumn("_quart", quartiles.select(F.struct("*")).scalar())
    structs = []
    for i, (name, _, dtype, has_std) in enumerate(specs):
        q = F.col(f"_quart._q{i}")
        structs.append(F.struct(
            F.lit(name).alias("column_name"), F.lit(dtype).alias("data_type"),
            F.col(f"_n{i}").alias("count"), F.col(f"_m{i}").alias("mean"),
            (F.col(f"_s{i}") if has_std else F.lit(None).cast("double")).alias("std"),
            F.col(f"_lo{i}").alias("min"), q[0].alias("q25"), q[1].alias("q50"),
            q[2].alias("q75"), F.col(f"_hi{i}").alias("max"),
        ))
    return _inline(row, structs)


def sample_skewness(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """``(column_name, n, skewness)`` with the bias-adjusted estimator
    G1 = g1 * sqrt(n(n - 1)) / (n - 2): null for n < 3, 0 for a constant column."""
    aggs = []
    for i, c in enumerate(measures):
        x = _d(c)
        aggs += [F.count(x).alias(f"_n{i}"), F.skewness(x).alias(f"_g{i}"),
                 F.min(x).alias(f"_lo{i}"), F.max(x).alias(f"_hi{i}")]
    row = df.agg(*aggs)
    structs = []
    for i, c in enumerate(measures):
        n = F.col(f"_n{i}").cast("double")
        adjusted = F.col(f"_g{i}") * F.sqrt(n * (n - 1.0)) / (n - 2.0)
        sk = (F.when(F.col(f"_n{i}") < 3, F.lit(None).cast("double"))
              .when(F.col(f"_lo{i}") == F.col(f"_hi{i}"), F.lit(0.0))
              .otherwise(adjusted))
        structs.append(F.struct(F.lit(c).alias("column_name"),
                                F.col(f"_n{i}").alias("n"), sk.alias("skewness")))
    return _inline(row, structs)


def exact_percentiles(df: DataFrame, values: Sequence[Column], shares: Sequence[float]) -> DataFrame:
    """One row with an array ``_q0``, ``_q1``, ... per value column: its percentiles at
    ``shares``, interpolated at 0-based position (n - 1)p; null without values.

    Rows are counted per distinct value, and the counts are summed along range
    partitions, so no task holds more than its share of the distinct values.
    """
    ensure_checkpoint_dir(df.sparkSession)
    pairs = ", ".join(f"{i}, _x{i}" for i in range(len(values)))
    long = df.select(*[x.cast("double").alias(f"_x{i}") for i, x in enumerate(values)]).select(
        F.expr(f"stack({len(values)}, {pairs}) AS (i, x)"))
    counted = long.where("x is not null").groupBy("i", "x").agg(F.count(F.lit(1)).alias("n"))
    ranged = counted.repartitionByRange("i", "x").withColumn(
        "part", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy("i").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per value column and partition.
    parts = ranged.groupBy("i", "part").agg(F.sum("n").alias("in_part")).select(
        "i", "part", F.coalesce(F.sum("in_part").over(earlier), F.lit(0)).alias("before"),
        F.sum("in_part").over(Window.partitionBy("i")).alias("total"))
    inside = Window.partitionBy("i", "part").orderBy("x")
    ranked = ranged.withColumn("upto", F.sum("n").over(inside)).join(
        F.broadcast(parts), ["i", "part"]).withColumn("upto", F.col("upto") + F.col("before"))
    found = []
    for p in shares:
        at = (F.col("total") - 1) * F.lit(float(p))
        found += [F.min(F.when(F.col("upto") > F.floor(at), F.col("x"))),
                  F.min(F.when(F.col("upto") > F.ceil(at), F.col("x"))),
                  F.first(at - F.floor(at))]
    per_column = ranked.groupBy("i").agg(*[c.alias(f"f{j}") for j, c in enumerate(found)])
    between = F.array(*[
        F.when(F.col(f"f{j}") == F.col(f"f{j + 1}"), F.col(f"f{j}")).otherwise(
            (1 - F.col(f"f{j + 2}")) * F.col(f"f{j}") + F.col(f"f{j + 2}") * F.col(f"f{j + 1}"))
        for j in range(0, len(found), 3)])
    return per_column.select("i", between.alias("q")).agg(*[
        F.max(F.when(F.col("i") == i, F.col("q"))).alias(f"_q{i}") for i in range(len(values))])


def _quartile_agg(df: DataFrame, measures: Sequence[str], approx: bool, accuracy: int) -> DataFrame:
    if approx:
        return df.agg(*[
            F.percentile_approx(_d(c), [0.25, 0.5, 0.75], accuracy).alias(f"_q{i}")
            for i, c in enumerate(measures)
        ])
    return exact_percentiles(df, [_d(c) for c in measures], [0.25, 0.5, 0.75])


def quartile_fences(
    df: DataFrame, measures: Sequence[str], k: float = 1.5,
    approx: bool = False, accuracy: int = 10000,
) -> DataFrame:
    """``(column_name, q1, q3, iqr, lower_fence, upper_fence)`` per measure.

    Exact quartiles interpolate between observed values; ``approx=True`` uses
    ``percentile_approx`` (an observed value within rank error n / accuracy, fixed
    memory) for inputs too large for the exact per-value counts.
    """
    row = _quartile_agg(df, measures, approx, accuracy)
    structs = []
    for i, c in enumerate(measures):
        q1, q3 = F.col(f"_q{i}")[0], F.col(f"_q{i}")[2]
        iqr = q3 - q1
        structs.append(F.struct(
            F.lit(c).alias("column_name"), q1.alias("q1"), q3.alias("q3"),
            iqr.alias("iqr"), (q1 - k * iqr).alias("lower_fence"),
            (q3 + k * iqr).alias("upper_fence"),
        ))
    return _inline(row, structs)


def boxplot_stats(df: DataFrame, measures: Sequence[str], k: float = 1.5) -> DataFrame:
    """``(column_name, q1, median, q3, lower_whisker, upper_whisker, outliers)``.

    Whiskers are the furthest observed values inside the fences; outliers are
    counted beyond them.  Measures with no values give no row.
    """
    quart_row = _quartile_agg(df, measures, False, 0)
    quart_scalar = quart_row.select(
        F.struct(*[F.col(f"_q{i}") for i in range(len(measures))]).alias("q")).scalar()
    # Quartiles bound once as a struct column: one scalar subquery in the plan.
    with_q = df.select(*[_d(c).alias(f"_x{i}") for i, c in enumerate(measures)],
                       quart_scalar.alias("_quart"))
    aggs = []
    for i, c in enumerate(measures):
        x = F.col(f"_x{i}")
        q = F.col(f"_quart._q{i}")
        q1, q3 = q[0], q[2]
        lo, hi = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
        aggs += [
            F.count(x).alias(f"_n{i}"),
            F.min(F.when(x >= lo, x)).alias(f"_lw{i}"),
            F.max(F.when(x <= hi, x)).alias(f"_uw{i}"),
            F.count_if((x < lo) | (x > hi)).alias(f"_o{i}"),
        ]
    aggs.append(F.first("_quart").alias("_quart"))
    row = with_q.agg(*aggs)
    structs = []
    for i, c in enumerate(measures):
        q = F.col(f"_quart._q{i}")
        structs.append(F.struct(
            F.lit(c).alias("column_name"), q[0].alias("q1"), q[1].alias("median"),
            q[2].alias("q3"), F.col(f"_lw{i}").alias("lower_whisker"),
            F.col(f"_uw{i}").alias("upper_whisker"), F.col(f"_o{i}").alias("outliers"),
            F.col(f"_n{i}").alias("_n"),
        ))
    return _inline(row, structs).where(F.col("_n") > 0).drop("_n")


# ---------------------------------------------------------------- filters


def range_filter(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Rows with ``lo <= column <= hi``."""
    return df.where(F.col(column).between(lo, hi))


def iqr_filter(df: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """Rows whose value lies within ``k`` IQRs of the quartiles, inclusive.

    The fences come from this same input, as one scalar subquery.  An empty
    input, or one with no values, keeps no rows.
    """
    q = exact_percentiles(df, [_d(column)], [0.25, 0.75]).withColumnRenamed("_q0", "q")
    fences = q.select(F.struct(
        (F.col("q")[0] - k * (F.col("q")[1] - F.col("q")[0])).alias("lo"),
        (F.col("q")[1] + k * (F.col("q")[1] - F.col("q")[0])).alias("hi"),
    )).scalar()
    cols = df.columns
    bound = df.select("*", fences.alias("_fences"))
    return bound.where(_d(column).between(F.col("_fences.lo"), F.col("_fences.hi"))).select(*cols)


# ---------------------------------------------------------------- histograms


def _bounds_row(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """One row of per-measure (lo, hi); a constant measure spans value +- 0.5."""
    raw = df.agg(*[agg for i, c in enumerate(measures)
                   for agg in (F.min(_d(c)).alias(f"_lo{i}"), F.max(_d(c)).alias(f"_hi{i}"))])
    cols = []
    for i in range(len(measures)):
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        cols += [F.when(lo == hi, lo - 0.5).otherwise(lo).alias(f"_lo{i}"),
                 F.when(lo == hi, hi + 0.5).otherwise(hi).alias(f"_hi{i}")]
    return raw.select(*cols)


def bin_guess(x: Column, lo: Column, w: Column, bins: int) -> Column:
    """``floor((x - lo) / w) + 1`` clipped to 1..bins; may be one off at an edge."""
    return F.least(F.greatest(F.floor((x - lo) / w).cast("int") + 1, F.lit(1)), F.lit(bins))


def bin_fix(x: Column, guess: Column, lo: Column, w: Column, bins: int) -> Column:
    """Moves a guess to the bin whose edges ``lo + i * w`` hold ``x``: bins are
    left-closed, the last also holds the maximum, and a value on an inner edge
    goes to the upper bin even where ``(x - lo) / w`` rounded below it."""
    return (F.when(x < lo + (guess - 1) * w, guess - 1)
            .when((guess < bins) & (x >= lo + guess * w), guess + 1)
            .otherwise(guess))


def _binned(df: DataFrame, measures: Sequence[str], bins: int) -> DataFrame:
    """Bin columns ``_b{i}`` plus the bounds struct ``_b`` (fields ``_lo{i}``,
    ``_hi{i}``).  The bounds are one scalar subquery bound once per row, so the
    plan evaluates it once however often an edge is used; the first guess of
    each bin is its own column, so the edge check reuses it."""
    bounds_row = _bounds_row(df, measures)
    n = len(measures)
    with_bounds = df.select(*[_d(c).alias(f"_x{i}") for i, c in enumerate(measures)],
                            bounds_row.select(F.struct(*bounds_row.columns)).scalar().alias("_b"))
    widths = with_bounds.select(
        "_b", *[F.col(f"_x{i}") for i in range(n)],
        *[((F.col(f"_b._hi{i}") - F.col(f"_b._lo{i}")) / bins).alias(f"_w{i}") for i in range(n)])
    guesses = widths.select(
        "_b", *[F.col(f"_x{i}") for i in range(n)], *[F.col(f"_w{i}") for i in range(n)],
        *[bin_guess(F.col(f"_x{i}"), F.col(f"_b._lo{i}"), F.col(f"_w{i}"), bins).alias(f"_g{i}")
          for i in range(n)])
    return guesses.select("_b", *[
        bin_fix(F.col(f"_x{i}"), F.col(f"_g{i}"), F.col(f"_b._lo{i}"), F.col(f"_w{i}"),
                bins).alias(f"_b{i}")
        for i in range(n)
    ])


def histogram(df: DataFrame, measures: Sequence[str], bins: int = 10) -> DataFrame:
    """``(column_name, bin, bin_lo, bin_hi, n)``: ``bins`` equal-width bins from
    each measure's min to max, all listed even when empty; nulls dropped; no rows
    for a measure without values.

    Two passes over the input: the bounds (one global aggregate) and the bin
    counts (partial aggregation, at most measures x bins groups per task).
    Empty bins are filled from the measures that have counts, on the same edges.
    """
    binned = _binned(df, measures, bins)
    long = binned.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("_i"), F.lit(c).alias("column_name"),
                 F.col(f"_b{i}").alias("bin"), F.col(f"_b._lo{i}").alias("_lo"),
                 F.col(f"_b._hi{i}").alias("_hi"))
        for i, c in enumerate(measures)
    ])))
    counts = (long.where(F.col("bin").isNotNull())
              .groupBy("_i", "column_name", "bin")
              .agg(F.count(F.lit(1)).alias("n"), F.first("_lo").alias("_lo"),
                   F.first("_hi").alias("_hi")))
    # At most measures x bins rows on either side of this join.
    present = counts.groupBy("_i", "column_name").agg(
        F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi"))
    grid = present.select("_i", "column_name", "_lo", "_hi",
                          F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    w = (F.col("_hi") - F.col("_lo")) / bins
    return grid.join(counts.select("_i", "bin", "n"), ["_i", "bin"], "left").select(
        "column_name", F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + (F.col("bin") - 1) * w).alias("bin_lo"),
        (F.col("_lo") + F.col("bin") * w).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).alias("n"),
    )


def pairwise_density(df: DataFrame, measures: Sequence[str], bins: int = 10) -> DataFrame:
    """``(col_x, col_y, bin_x, bin_y, n)`` for every ordered pair of different
    measures and every bin pair holding a row with both values, on the same bins
    as :func:`histogram`.  Partial aggregation keeps at most
    pairs * bins^2 groups per task before the shuffle."""
    binned = _binned(df, measures, bins)
    pairs = [(i, j) for i in range(len(measures)) for j in range(len(measures)) if i != j]
    long = binned.select(F.inline(F.array(*[
        F.struct(F.lit(measures[i]).alias("col_x"), F.lit(measures[j]).alias("col_y"),
                 F.col(f"_b{i}").alias("bin_x"), F.col(f"_b{j}").alias("bin_y"))
        for i, j in pairs
    ])))
    return (long.where(F.col("bin_x").isNotNull() & F.col("bin_y").isNotNull())
            .groupBy("col_x", "col_y", "bin_x", "bin_y")
            .agg(F.count(F.lit(1)).alias("n")))


# ---------------------------------------------------------------- correlation


def correlation_matrix(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """``(col_x, col_y, n, corr)``: Pearson correlation of every ordered pair over the
    ``n`` rows where both are non-null.  Null, never NaN or an error, for fewer than two
    such rows or a constant column.  Each unordered pair is computed once, so the
    table is exactly symmetric, and the diagonal is exactly 1 where defined."""
    idx = {c: i for i, c in enumerate(measures)}
    upper = [(a, b) for i, a in enumerate(measures) for b in measures[i:]]
    aggs = []
    for a, b in upper:
        tag = f"{idx[a]}_{idx[b]}"
        y, x = _d(b), _d(a)
        aggs += [F.regr_sxy(y, x).alias(f"_sxy{tag}"), F.regr_sxx(y, x).alias(f"_sxx{tag}"),
                 F.regr_syy(y, x).alias(f"_syy{tag}"), F.regr_count(y, x).alias(f"_n{tag}")]
    row = df.agg(*aggs)
    structs = []
    for a in measures:
        for b in measures:
            i, j = sorted((idx[a], idx[b]))
            tag = f"{i}_{j}"
            sxx, syy, sxy = F.col(f"_sxx{tag}"), F.col(f"_syy{tag}"), F.col(f"_sxy{tag}")
            if i == j:
                corr = F.when(sxx > 0, F.lit(1.0))
            else:
                corr = F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
            structs.append(F.struct(F.lit(a).alias("col_x"), F.lit(b).alias("col_y"),
                                    F.col(f"_n{tag}").alias("n"), corr.cast("double").alias("corr")))
    return _inline(row, structs)
