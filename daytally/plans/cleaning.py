"""Cleaning of the two raw feeds.

Town feed: one wide row per town line, one text column per day.  National
feed: one long row per country and reported day.  Both arrive untidy; the rules
here decide which lines count and turn text counts into non-negative integers.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.dates import in_year, parse_date_text, parse_day_header
from daytally.functions.numbers import with_counts
from daytally.functions.text import (
    drop_columns,
    has_digit,
    is_na_token,
    MISDECODED_BOM,
    lowercase_columns,
    null_na_tokens,
)
from daytally.operators.ordering import first_order_value, keep_first, with_positions
from daytally.sources.feeds import normalize_feed
from daytally.sources.tables import persist_table

# Column names of the town feed after lower-casing.
DEPARTMENT, TOWN, POPULATION = "departamento", "municipio", "poblacion"
IDENTITY_COLUMNS = (DEPARTMENT, TOWN, POPULATION)
NATIONAL_FEED_COLUMNS = ("date_reported", "country_code", "country", "who_region", "new_cases",
                         "cumulative_cases", "new_deaths", "cumulative_deaths")
CODE_COLUMNS = ("codigo_departamento", "codigo_municipio")


@dataclass(frozen=True)
class DayHeader:
    """A day column of the town feed that cleaning keeps."""

    name: str          # header as it appears after lower-casing
    index: int         # 1-based place among kept day columns, in file order
    date: dt.date | None


@dataclass(frozen=True)
class HeaderInfo:
    position: int
    header: str
    header_lower: str
    kind: str
    date: dt.date | None
    kept: bool
    repeat_date: bool


def _valid_name(c: Column) -> Column:
    return c.isNotNull() & ~has_digit(c)


# ---------------------------------------------------------------- town feed: headers


def classify_headers(columns: list[str], year: str = "2020", order_col: str = "line_no") -> list[HeaderInfo]:
    """Classifies every town-feed column except the line number: identity, code,
    day, bad_date (contains the year but names no day) or other_year."""
    out, seen = [], set()
    position = 0
    for header in columns:
        low = header.lower()
        if low == order_col:
            continue
        position += 1
        date = None
        if low in IDENTITY_COLUMNS:
            kind = "identity"
        elif low in CODE_COLUMNS:
            kind = "code"
        elif year not in low:
            kind = "other_year"
        else:
            date = parse_day_header(low)
            kind = "day" if date is not None else "bad_date"
        kept = kind == "identity" or (kind not in ("code",) and year in low)
        repeat = date is not None and date in seen
        if date is not None:
            seen.add(date)
        out.append(HeaderInfo(position, header, low, kind, date, kept, repeat))
    return out


def day_headers(columns: list[str], year: str = "2020", order_col: str = "line_no") -> list[DayHeader]:
    """The kept day columns (every non-identity header containing the year), in
    file order, with the day each names (None if it names no real day)."""
    days = [h for h in classify_headers(columns, year, order_col)
            if h.kept and h.kind != "identity"]
    return [DayHeader(h.header_lower, i + 1, h.date) for i, h in enumerate(days)]


# ---------------------------------------------------------------- town feed: lines


def kept_town_lines(feed: DataFrame, year: str = "2020", order_col: str = "line_no", packed: bool = False,
                    later: DataFrame | None = None):
    """The town lines cleaning keeps, still wide and as text, and their day columns.

    Names are NA-nulled; the first line (lowest ``order_col``, which must be
    unique) per (department, town) wins, two nulls counting as equal; lines
    whose department or town is null or holds a digit are dropped.  The name
    test depends only on the key, so it runs before the deduplication and keeps
    bad keys out of the shuffle.
    Returns ``(lines, days)`` where lines has ``order_col, department, town,
    poblacion`` and one text column per kept day.  With ``packed`` the cells are one array
    as soon as they are read; for callers that need all days.  ``later`` is what
    :func:`later_lines` gives for the feed, for callers that have it already.
    """
    f = drop_columns(lowercase_columns(feed), *CODE_COLUMNS)
    days = day_headers(f.columns, year, order_col)
    lines = _named_lines(
        f, order_col, F.col(POPULATION), *([_packed_cells(days)] if packed and days else [h.name for h in days]))
    firsts = first_lines(lines, order_col) if later is None else lines.join(later, order_col, "left_anti")
    return _spread(firsts, feed, order_col), days


def _named_lines(feed: DataFrame, order_col: str, *others: Column | str) -> DataFrame:
    """The lines of a feed with lower-case headers whose names are valid, repeated towns included."""
    return feed.select(
        F.col(order_col), null_na_tokens(F.col(DEPARTMENT)).alias("department"),
        null_na_tokens(F.col(TOWN)).alias("town"), *others,
    ).where(_valid_name(F.col("department")) & _valid_name(F.col("town")))


def later_lines(feed: DataFrame, order_col: str = "line_no") -> DataFrame:
    """``order_col`` of the lines that repeat an earlier line's town, as a stored table."""
    return _later_lines(_named_lines(lowercase_columns(feed), order_col), order_col)


def first_lines(lines: DataFrame, *order: str) -> DataFrame:
    """The first line of each (department, town) by ``order``, which must tell all lines
    apart.  The wide lines stay where they are."""
    return lines.join(_later_lines(lines, *order), list(order), "left_anti")


def _later_lines(lines: DataFrame, *order: str) -> DataFrame:
    by_town = lines.groupBy("department", "town").agg(
        F.min(F.struct(*order)).alias("_first"), F.count(F.lit(1)).alias("_lines"))
    # Few lines repeat a town.  They are stored, so that the planner knows their size
    # and can broadcast them instead of shuffling the wide lines.
    repeated = by_town.where("_lines > 1").drop("_lines")
    return persist_table(lines.sparkSession, lines.join(repeated, ["department", "town"]).where(
        F.struct(*order) > F.col("_first")).select(*order), "repeated-towns")


def _spread(lines: DataFrame, feed: DataFrame, order_col: str) -> DataFrame:
    """A feed with files for all cores stays where it is read, as its lines are wide; one in
    fewer files is spread out before each line becomes one row per day column."""
    spark = feed.sparkSession
    if len(feed.inputFiles()) >= spark.sparkContext.defaultParallelism:
        return lines
    return lines.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), order_col)


def numbered_lines(feed: DataFrame, order_col: str = "line_no", fill: bool = True) -> DataFrame:
    """``(line_no, department, town, population, line_rank)`` of the lines cleaning
    keeps, ranked from 1 in file order, as a stored table.  No day cell is read.  A
    population that is no valid count is 0, or null without ``fill``."""
    keys = _named_lines(lowercase_columns(feed), order_col, F.col(POPULATION).alias("cell"))
    firsts = keys.groupBy("department", "town").agg(F.min(F.struct(order_col, "cell")).alias("first"))
    ranked = with_positions(firsts.select("department", "town", "first.*"), [order_col], name="line_rank")
    return persist_table(feed.sparkSession, with_counts(
        ranked, {"population": null_na_tokens(F.col("cell"))}, keep=[order_col, "department", "town", "line_rank"],
        fill=fill), "town-lines")


def line_days(feed: DataFrame, lines: DataFrame, days: list[DayHeader], order_col: str = "line_no",
              fill: bool = True) -> DataFrame:
    """One row per line of ``lines`` (a small table with ``order_col``) and day column:
    the columns of ``lines``, day_header, day_index, date and count.  Only the given day
    columns are read."""
    if days:
        cells = lowercase_columns(feed).select(order_col, _packed_cells(days))
        long = _spread_cells(join_packed(_spread(cells, feed, order_col), lines, order_col), days, lines.columns)
    else:
        long = unpivot_days(lines, days, lines.columns)
    return with_counts(long, {"count": null_na_tokens(F.col("raw"))},
                       keep=[*lines.columns, "day_header", "day_index", "date"], fill=fill)


def join_packed(packed: DataFrame, lines: DataFrame, order_col: str = "line_no") -> DataFrame:
    """Lines with packed cells, joined with a table of few columns by ``order_col``.

    The planner counts an array as one cell, so it would take hundreds of day columns for a
    small table and send the whole feed through the driver.  Here both sides are dealt out
    by line, and each task looks its lines up in its share of ``lines``."""
    return packed.join(lines.hint("shuffle_hash"), order_col)


def town_keys(feed: DataFrame, year: str = "2020", order_col: str = "line_no") -> DataFrame:
    """``(line_no, department, town, population)`` of the lines cleaning keeps."""
    lines, _ = kept_town_lines(feed, year, order_col)
    return with_counts(lines, {"population": null_na_tokens(F.col(POPULATION))},
                       keep=[order_col, "department", "town"])


def _sql_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _packed_cells(days: list[DayHeader]) -> Column:
    """The cells of the day columns as one array, ``_cells``."""
    return F.expr(f"array({', '.join(_sql_name(h.name) for h in days)})").alias("_cells")


def _spread_cells(packed: DataFrame, days: list[DayHeader], keep: list[str]) -> DataFrame:
    """:func:`unpivot_days` for lines whose cells are packed already."""
    dates = [f"DATE'{h.date.isoformat()}'" if h.date else "CAST(NULL AS DATE)" for h in days]
    columns = {"day_header": [_sql_text(h.name) for h in days], "day_index": [str(h.index) for h in days], "date": dates}
    return packed.select(*keep, F.posexplode("_cells").alias("_at", "raw")).select(
        *keep, *[F.expr(f"get(array({', '.join(values)}), _at)").alias(name) for name, values in columns.items()], "raw")


def unpivot_days(lines: DataFrame, days: list[DayHeader], keep: list[str]) -> DataFrame:
    """One row per line and kept day column: ``keep`` columns, day_header,
    day_index, date (null for a header naming no day) and raw (the cell text).

    The cells are packed into one array per line first.  Spark generates no code for
    steps on hundreds of columns; on the packed lines it does, which halves the time of
    this step.  A header, its index and its date are looked up by the cell's place in
    constant arrays.  The expressions are written as SQL strings, since hundreds of day
    columns built call by call from Python would cost a driver round trip each.
    """
    if not days:
        return lines.limit(0).selectExpr(*keep, "'' AS day_header", "0 AS day_index", "CAST(NULL AS DATE) AS date", "'' AS raw")
    return _spread_cells(lines if "_cells" in lines.columns else lines.select(*keep, _packed_cells(days)), days, keep)


def town_days(lines: DataFrame, days: list[DayHeader], keep: list[str]) -> DataFrame:
    """Kept lines as one row per day column with counts coerced: ``keep``
    columns, population, day_header, day_index, date and count.  Population is
    coerced once per line, before the fan-out to day rows."""
    with_pop = with_counts(lines, {"population": null_na_tokens(F.col(POPULATION))})
    long = unpivot_days(with_pop, days, [*keep, "population"])
    return with_counts(long, {"count": null_na_tokens(F.col("raw"))},
                       keep=[*keep, "population", "day_header", "day_index", "date"])


def clean_local_feed(feed: DataFrame, year: str = "2020", order_col: str = "line_no") -> DataFrame:
    """``(department, town, population, day_header, count)``: one row per kept
    line and kept day column, counts and population coerced to non-negative
    integers (invalid text and negatives become 0)."""
    lines, days = kept_town_lines(feed, year, order_col, packed=True)
    return town_days(lines, days, ["department", "town"]).select(
        "department", "town", "population", "day_header", "count")


def local_feed_rejects(feed: DataFrame, order_col: str = "line_no") -> DataFrame:
    """``(line_no, reason, department, town)`` for every line cleaning drops, with
    the first rule it fails: duplicate, null_key, digit_in_name.

    The first line per key comes from a partial aggregation joined back on the
    null-safe key, so a key holding many lines is no harder than any other.
    """
    f = lowercase_columns(feed)
    lines = f.select(F.col(order_col), null_na_tokens(F.col(DEPARTMENT)).alias("department"),
                     null_na_tokens(F.col(TOWN)).alias("town"))
    firsts = first_order_value(lines, ["department", "town"], order_col, "_first").select(
        F.col("department").alias("_d"), F.col("town").alias("_t"), "_first")
    joined = lines.join(firsts, lines["department"].eqNullSafe(firsts["_d"])
                        & lines["town"].eqNullSafe(firsts["_t"]))
    d, t = F.col("department"), F.col("town")
    reason = (F.when(F.col(order_col) > F.col("_first"), F.lit("duplicate"))
              .when(d.isNull() | t.isNull(), F.lit("null_key"))
              .when(has_digit(d) | has_digit(t), F.lit("digit_in_name")))
    return joined.select(F.col(order_col).alias("line_no"), reason.alias("reason"), d, t).where(
        F.col("reason").isNotNull())


def local_feed_cell_audit(feed: DataFrame, year: str = "2020", order_col: str = "line_no") -> DataFrame:
    """``(field, outcome, cells)``: how cleaning treats the population and day
    cells of kept lines (null, invalid, negative or valid)."""
    lines, days = kept_town_lines(feed, year, order_col)
    pop = with_counts(lines, {"outcome": null_na_tokens(F.col(POPULATION))}, keep=[],
                      outcomes=True).select(F.lit("population").alias("field"), "outcome")
    counts = with_counts(unpivot_days(lines, days, [order_col]),
                         {"outcome": null_na_tokens(F.col("raw"))}, keep=[],
                         outcomes=True).select(F.lit("count").alias("field"), "outcome")
    return pop.unionByName(counts).groupBy("field", "outcome").agg(
        F.count(F.lit(1)).alias("cells"))


def header_audit_rows(feed: DataFrame, year: str = "2020", order_col: str = "line_no") -> list[tuple]:
    """Header classification rows for :func:`classify_headers` (schema only)."""
    return [(h.position, h.header, h.header_lower, h.kind, h.date, h.kept, h.repeat_date)
            for h in classify_headers(feed.columns, year, order_col)]


HEADER_AUDIT_SCHEMA = ("position int, header string, header_lower string, kind string, "
                       "date date, kept boolean, repeat_date boolean")


# ---------------------------------------------------------------- national feed


def read_national_feed(feed: DataFrame) -> DataFrame:
    """The national feed as text: lower-cased headers, mis-decoded BOMs removed
    from every cell, missing-value tokens nulled."""
    return normalize_feed(feed, strip_bom=True)


def _national_rules(f: DataFrame, keys: list[str], year: int, order_col: str, fill: bool = True) -> DataFrame:
    f = keep_first(f, [*keys, "date_reported"], [order_col])
    f = f.where(F.col("date_reported").isNotNull())
    f = f.withColumn("_date", parse_date_text(F.col("date_reported")))
    f = f.where(F.col("_date").isNotNull() & in_year(F.col("_date"), year))
    f = keep_first(f, [*keys, "_date"], [order_col])
    picked = f.select(*keys, F.col("_date").alias("date_reported"), "country",
                      "new_deaths", "cumulative_deaths")
    return with_counts(picked, {"new_deaths": F.col("new_deaths"),
                                "cumulative_deaths": F.col("cumulative_deaths")},
                       keep=[*keys, "date_reported", "country"], fill=fill)


def same_country(country: str) -> Column:
    """Country equal to ``country`` ignoring case; no trimming or accent folding."""
    return F.lower(F.col("country")) == F.lower(F.lit(country))


def clean_national_feed(national: DataFrame, country: str, year: int = 2020,
                        order_col: str = "line_no") -> DataFrame:
    """``(date_reported, country, new_deaths, cumulative_deaths)``: one row per
    day of ``year`` for one country, from a feed read by
    :func:`read_national_feed`.  The first line per raw date text wins, then the
    first surviving line per parsed date, so two spellings of one day collapse."""
    return _national_rules(national.where(same_country(country)), [], year, order_col)


def clean_national_all_countries(national: DataFrame, year: int = 2020,
                                 order_col: str = "line_no", fill: bool = True) -> DataFrame:
    """The national rules applied per ``country_key`` (country lower-cased) for
    every country at once; each rule's window is partitioned by the key.  Without
    ``fill``, figures that are no valid counts stay null."""
    f = national.where(F.col("country").isNotNull()).withColumn(
        "country_key", F.lower(F.col("country")))
    return _national_rules(f, ["country_key"], year, order_col, fill)


def national_feed_rejects(national: DataFrame, country: str, year: int = 2020,
                          order_col: str = "line_no") -> DataFrame:
    """``(line_no, reason, date_reported)`` for every line of one country that
    cleaning drops: duplicate_text, null_key, bad_date, other_year or
    duplicate_date, the first rule that drops it."""
    f = national.where(same_country(country)).select(order_col, "date_reported")
    by_text = Window.partitionBy("date_reported").orderBy(order_col)
    parsed = parse_date_text(F.col("date_reported"))
    f = f.withColumn("_rn", F.row_number().over(by_text)).withColumn("_date", parsed)
    first_reason = (F.when(F.col("_rn") > 1, F.lit("duplicate_text"))
                    .when(F.col("date_reported").isNull(), F.lit("null_key"))
                    .when(F.col("_date").isNull(), F.lit("bad_date"))
                    .when(~in_year(F.col("_date"), year), F.lit("other_year")))
    f = f.withColumn("reason", first_reason)
    by_date = Window.partitionBy("_date").orderBy(order_col)
    survivors = f.where(F.col("reason").isNull()).withColumn(
        "_rn2", F.row_number().over(by_date)).where(F.col("_rn2") > 1).select(
        F.col(order_col).alias("line_no"), F.lit("duplicate_date").alias("reason"), "date_reported")
    dropped = f.where(F.col("reason").isNotNull()).select(
        F.col(order_col).alias("line_no"), "reason", "date_reported")
    return dropped.unionByName(survivors)


# ---------------------------------------------------------------- both feeds


def raw_feed_profile(tables: dict[str, DataFrame], strip_bom: dict[str, bool]) -> DataFrame:
    """``(table_name, column_name, rows, na_tokens, non_null, distinct_count)`` per
    column of each raw feed, with column names as stored.

    Each table is stacked into ``(column, text)`` pairs, counted per (column,
    value) and then per column, so no single task holds a column's values.
    """
    parts = []
    for name, df in tables.items():
        args = []
        for f in df.schema.fields:
            c = f"CAST({_sql_name(f.name)} AS STRING)"
            if strip_bom.get(name, False):
                c = f"replace({c}, {_sql_text(MISDECODED_BOM)}, '')"
            args += [_sql_text(f.name), c]
        # One stack generator per table, written as one SQL string: a single
        # driver call however many columns the feed has.
        long = df.select(F.expr(f"stack({len(df.columns)}, {', '.join(args)}) AS (column_name, v)"))
        # Two explicit levels: cells per (column, value) with partial
        # aggregation, then per column.  Distinct values are the non-null,
        # non-token groups of the first level, so no distinct-aggregate rewrite
        # doubles the rows.
        per_value = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
        na = is_na_token(F.col("v"))
        filled = F.col("v").isNotNull() & ~na
        stats = per_value.groupBy("column_name").agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.sum(F.when(na, F.col("n")).otherwise(0)).cast("bigint").alias("na_tokens"),
            F.sum(F.when(filled, F.col("n")).otherwise(0)).cast("bigint").alias("non_null"),
            F.count_if(filled).cast("bigint").alias("distinct_count"),
        )
        # A feed without rows has columns all the same.
        columns = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
        parts.append(columns.join(stats, "column_name", "left").select(
            F.lit(name).alias("table_name"), "column_name",
            *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "na_tokens", "non_null", "distinct_count")]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
