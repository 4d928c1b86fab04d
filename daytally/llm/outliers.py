"""Text statistics and robust outliers among them, in built-in functions only.

``text_statistics`` counts per document.  ``robust_distances`` compares each row's
vector of statistics with its own kind (language and source) by Mahalanobis distance,
with the minimum-covariance-determinant estimate of centre and covariance: starting
from medians, each step keeps the three quarters of rows nearest to the centre and
takes mean and covariance from them, until the determinant no longer falls.

Null and empty texts have no words and all counts 0.  Null languages and sources
count as a kind of their own.  Kinds with few rows are judged by the estimate for all
rows of their language, and those of languages with few rows by that for all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.sources.tables import persist_table

WINDOW = 5
SPACE = r"[\\x20\\x09-\\x0D]+"
SOLID = r"[^\\x20\\x09-\\x0D]"
SYMBOLS = r"[#*$%&|<>]"

MIN_ROWS = 200
NEAREST = 0.75
#: A step that lowers the logarithm of no kind's smallest determinant by more is the last.
#: Quantiles are approximate, so the determinant never settles entirely.
SETTLED = 0.01


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines
    with a word that equal an earlier line) and ``n_repeat_words`` (words inside
    five-word windows that occur more than once in the text).  Columns of these names
    are replaced; ``text`` is dropped.
    """
    text = "coalesce(text, '')"
    lines = f"filter(split({text}, '\\n'), line -> line rlike '{SOLID}')"
    counted = docs.withColumns({
        "n_symbols": F.expr(f"cast(length({text}) - length(regexp_replace({text}, '{SYMBOLS}', '')) as long)"),
        "n_dup_lines": F.expr(
            f"element_at(transform(array({lines}), l -> cast(size(l) - size(array_distinct(l)) as long)), 1)"
        ),
        "_words": F.expr(f"array_remove(split({text}, '{SPACE}'), '')"),
    }).drop("text")
    window = ", ".join(f"_words[i + {k}]" for k in range(WINDOW))
    hashed = counted.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "_windows": F.expr(
            f"if(size(_words) < {WINDOW}, array(), transform(sequence(0, size(_words) - {WINDOW}), i -> xxhash64({window})))"
        ),
    }).drop("_words")
    # Windows next to an equal one after sorting are repeated.  Most texts have none.
    ordered = hashed.withColumn("_sorted", F.expr(
        "if(size(array_distinct(_windows)) = size(_windows), null, "
        "array_sort(transform(_windows, (hash, place) -> struct(hash, place))))"
    )).drop("_windows")
    repeated = ordered.withColumn("_places", F.expr(
        "array_sort(transform(filter(transform(_sorted, (x, i) -> struct(x.place as place, "
        "(i > 0 and get(_sorted, i - 1).hash = x.hash) or coalesce(get(_sorted, i + 1).hash = x.hash, false) as again)), "
        "x -> x.again), x -> x.place))"
    )).drop("_sorted")
    return repeated.withColumn("n_repeat_words", F.expr(
        f"coalesce(aggregate(_places, struct(0L as n, -{WINDOW} as last), "
        f"(done, place) -> struct(done.n + least({WINDOW}, place - done.last) as n, place as last), done -> done.n), 0L)"
    )).drop("_places")


def _moments(rows: DataFrame, kind: str, columns: list[str], floors: list[float]) -> DataFrame:
    """Per kind: means ``m<i>`` and the Cholesky factor ``l<i>_<j>`` of the covariance,
    whose diagonal is raised by the squared floors so that it is never singular."""
    size = len(columns)
    sums = [F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)] + [
        F.covar_pop(columns[i], columns[j]).alias(f"c{i}_{j}") for i in range(size) for j in range(i + 1)
    ]
    out = rows.groupBy(kind).agg(*sums)
    for i in range(size):
        for j in range(i + 1):
            rest = F.col(f"c{i}_{j}") + (F.lit(floors[i] ** 2) if i == j else F.lit(0.0))
            for k in range(j):
                rest = rest - F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}")
            # Rounding must not bring the diagonal below its floor.
            factor = F.sqrt(F.greatest(rest, F.lit(floors[i] ** 2 / 2))) if i == j else rest / F.col(f"l{j}_{j}")
            out = out.withColumn(f"l{i}_{j}", factor)
    return out.drop(*[f"c{i}_{j}" for i in range(size) for j in range(i + 1)])


def _distances(rows: DataFrame, moments: DataFrame, kind: str, columns: list[str], name: str) -> DataFrame:
    """``rows`` with the squared Mahalanobis distance to the centre of their kind."""
    out = rows.drop(name).join(F.broadcast(moments), kind)
    for i, column in enumerate(columns):
        rest = F.col(column) - F.col(f"m{i}")
        for k in range(i):
            rest = rest - F.col(f"l{i}_{k}") * F.col(f"_z{k}")
        out = out.withColumn(f"_z{i}", rest / F.col(f"l{i}_{i}"))
    total = sum((F.col(f"_z{i}") * F.col(f"_z{i}") for i in range(1, len(columns))), F.col("_z0") * F.col("_z0"))
    return out.withColumn(name, total).select(*rows.drop(name).columns, name)


def robust_distances(
    rows: DataFrame, columns: list[str], floors: list[float], usual: float, min_rows: int = MIN_ROWS
) -> DataFrame:
    """``rows`` (with ``lang`` and ``source``) plus ``distance``: squared Mahalanobis
    distance by the estimate for the row's kind, scaled so that the median of all rows in
    the estimate is ``usual``, the median for normal data.  ``floors`` are the smallest standard deviations that
    count as real.  The columns must not be null."""
    kinds = rows.groupBy("lang", "source").agg(F.count("*").alias("_n"))
    # Nulls are written out, so that no kind has the name of its language.
    own, lang = (F.to_json(F.struct(*names), {"ignoreNullFields": "false"}) for names in (("lang", "source"), ("lang",)))
    judged_by = kinds.withColumn("_of_lang", F.sum("_n").over(Window.partitionBy("lang"))).withColumn(
        "_by", F.when(F.col("_n") >= min_rows, own).when(F.col("_of_lang") >= min_rows, lang).otherwise("")
    )
    # A row counts in every estimate that covers it and that some row is judged by.
    used = judged_by.select(F.col("_by").alias("_kind")).distinct()
    named = judged_by.select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), "_by",
        F.explode(F.array(own, lang, F.lit(""))).alias("_kind"),
    ).join(used, "_kind", "left_semi").withColumn("_judged", F.col("_kind") == F.col("_by")).drop("_by")
    placed = rows.join(
        named, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    ).drop("_lang", "_source")
    placed = persist_table(rows.sparkSession, placed, "outliers")

    # What is known per kind is broadcast, so that the rows of a large kind stay spread.
    middle = placed.groupBy("_kind").agg(
        *[F.percentile_approx(c, 0.5, 1000).alias(f"m{i}") for i, c in enumerate(columns)]
    )
    spread = placed.join(F.broadcast(middle), "_kind").groupBy("_kind").agg(
        *[F.first(f"m{i}").alias(f"m{i}") for i in range(len(columns))],
        *[(1.4826 * F.percentile_approx(F.abs(F.col(c) - F.col(f"m{i}")), 0.5, 1000) + floors[i]).alias(f"l{i}_{i}")
          for i, c in enumerate(columns)],
    ).withColumns({f"l{i}_{j}": F.lit(0.0) for i in range(len(columns)) for j in range(i)})
    near = _distances(placed, spread, "_kind", columns, "distance")
    log_determinant = 2 * sum((F.log(f"l{i}_{i}") for i in range(1, len(columns))), F.log("l0_0"))
    smallest = None
    falling = True
    while falling:
        limit = near.groupBy("_kind").agg(F.percentile_approx("distance", NEAREST, 1000).alias("_limit"))
        kept = near.join(F.broadcast(limit), "_kind").where("distance <= _limit").drop("_limit")
        # The moments have one row per kind; written down so that steps don't nest.
        moments = persist_table(rows.sparkSession, _moments(kept, "_kind", columns, floors), "moments")
        near = _distances(placed, moments, "_kind", columns, "distance")
        reached = moments.select("_kind", log_determinant.alias("_reached"))
        if smallest is None:
            falling = not moments.isEmpty()
            smallest = reached
        else:
            compared = reached.join(smallest.withColumnRenamed("_reached", "_before"), "_kind")
            falling = not compared.where(F.col("_reached") < F.col("_before") - SETTLED).isEmpty()
            smallest = persist_table(rows.sparkSession, compared.select(
                "_kind", F.least("_reached", "_before").alias("_reached")), "determinants")
    middle = near.groupBy("_kind").agg(F.percentile_approx("distance", 0.5, 1000).alias("_middle"))
    scale = F.greatest(F.col("_middle") / usual, F.lit(1.0))
    return near.where("_judged").join(F.broadcast(middle), "_kind").withColumn("distance", F.col("distance") / scale).drop(
        "_kind", "_judged", "_middle"
    )


#: Transformed statistics, the smallest deviation that counts as real in each, and the
#: median of a chi-squared variable with as many degrees of freedom.
VECTOR = {
    "_length": ("ln(1 + n_words)", 0.3),
    "_word_size": ("ln(word_chars / n_words)", 0.1),
    "_symbols": ("sqrt(n_symbols / word_chars)", 0.05),
    "_repeats": ("sqrt(n_repeat_words / n_words)", 0.1),
    "_dup_lines": ("sqrt(n_dup_lines / n_words)", 0.05),
}
USUAL = 4.351
#: Squared distance beyond which a document is an outlier: six deviations, far
#: outside what normal data of five dimensions reach.
CUTOFF = 36.0


def screen_documents(docs: DataFrame, cutoff: float = CUTOFF, min_rows: int = MIN_ROWS) -> DataFrame:
    """Per document: ``doc_id``, the statistics, ``base_failed`` (fewer than ten words, or
    more than a fifth of them repeated), ``distance`` (null where that rule decided) and
    ``kept``."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    counted = text_statistics(docs.select("doc_id", "lang", "source", "text")).withColumn(
        "base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    )
    stored = persist_table(docs.sparkSession, counted, "text-statistics")
    vectors = stored.where("not base_failed").withColumns({name: F.expr(f) for name, (f, _) in VECTOR.items()})
    judged = robust_distances(vectors, list(VECTOR), [floor for _, floor in VECTOR.values()], USUAL, min_rows)
    out = ["doc_id", *counts, "base_failed"]
    failed = stored.where("base_failed").select(*out, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    return judged.select(*out, "distance", (F.col("distance") <= cutoff).alias("kept")).unionByName(failed)
