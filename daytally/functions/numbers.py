"""Coercion of count text to non-negative 64-bit integers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Plain decimal notation: optional sign, digits with an optional fraction, optional
# exponent.  Anything else ("inf", "1,000", "1d", " 5") is not a number here, even
# where Spark's cast would accept it.  \z is the very end; $ would allow a line break.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
NUMBER_PATTERN = r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\z"
_HAS_DIGIT = r"^[+-]?\.?[0-9]"

_LONG_DIGITS = 19


def _integer_of_number(c: Column) -> Column:
    """A number with a fraction or an exponent as a 64-bit integer, decided from its
    digits, so nothing is rounded; null if it is not whole or out of range."""
    part = [F.regexp_extract(c, NUMBER_PATTERN, k) for k in range(5)]
    digits = F.ltrim(F.concat(part[2], part[3]), F.lit("0"))
    short = F.rtrim(digits, F.lit("0"))
    # Null beyond 32 bits: such a number is neither whole nor in range, unless it is 0.
    exponent = F.when(part[4] == "", F.lit(0)).otherwise(part[4].try_cast("int")).cast("bigint")
    zeros = exponent - F.length(part[3]) + F.length(digits) - F.length(short)
    whole = F.concat(part[1], short, F.repeat(F.lit("0"), F.least(zeros, F.lit(_LONG_DIGITS)).try_cast("int")))
    return F.when(short == "", F.lit(0).cast("bigint")).when(
        zeros.between(0, _LONG_DIGITS), whole.try_cast("bigint"))


def integer_value(c: Column) -> Column:
    """The text as a 64-bit integer when it is a decimal number equal to one (``6.0`` and
    ``1e1`` qualify), else null.  Pass a column reference: ``c`` is used several times."""
    def other_text(text: Column) -> Column:
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint")).when(
            text.rlike(_HAS_DIGIT) & text.rlike(NUMBER_PATTERN), _integer_of_number(text))

    # Nearly all cells are a single digit.  The long rule for all others is a function of
    # its own: beside the fan-out to day rows it would make the code that Spark generates
    # for a row too long for the JVM to compile.
    return F.when(c.between("0", "9") & (F.length(c) == 1), (F.ascii(c) - 48).cast("bigint")).when(
        c.isNotNull(), F.get(F.transform(F.array(c), other_text), F.lit(0)))


def count_of_integer(v: Column) -> Column:
    """A parsed integer as a count: itself when non-negative, else 0 (null too)."""
    return F.when(v >= 0, v).otherwise(F.lit(0).cast("bigint"))


def outcome_of_integer(raw: Column, v: Column) -> Column:
    """``null``, ``invalid``, ``negative`` or ``valid`` from the cell and its integer."""
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(v.isNull(), F.lit("invalid"))
        .when(v < 0, F.lit("negative"))
        .otherwise(F.lit("valid"))
    )


def with_counts(df: DataFrame, cells: dict[str, Column], keep: list[str] | None = None,
                outcomes: bool = False, fill: bool = True) -> DataFrame:
    """Adds one coerced count per entry of ``cells`` (output name -> text cell).

    The cell is parsed once into an integer column, then clamped, in separate
    projections, so parsing runs once per cell (``CASE`` branches would otherwise
    repeat it).  With
    ``outcomes``, each output is the outcome label instead of the count.  Without
    ``fill``, cells that are not ``valid`` give null instead of 0.  With ``keep``, only
    those columns and the outputs are returned.
    """
    names = list(cells)
    staged = df.withColumns({f"_raw_{n}": cells[n] for n in names})
    staged = staged.withColumns(
        {f"_int_{n}": integer_value(F.col(f"_raw_{n}")) for n in names})
    if outcomes:
        final = {n: outcome_of_integer(F.col(f"_raw_{n}"), F.col(f"_int_{n}")) for n in names}
    elif fill:
        final = {n: count_of_integer(F.col(f"_int_{n}")) for n in names}
    else:
        final = {n: F.when(F.col(f"_int_{n}") >= 0, F.col(f"_int_{n}")) for n in names}
    out = staged.withColumns(final).drop(
        *[f"_{stage}_{n}" for n in names for stage in ("raw", "int")])
    return out if keep is None else out.select(*keep, *names)


def cast_strict(c: Column, dtype: str) -> Column:
    """Strict conversion, for columns already known to be clean: unlike
    ``try_cast``, a value that does not convert fails the query (Spark's ANSI
    cast).  Use it where bad input means a broken upstream, not dirty data."""
    return F.when(c.isNull(), F.lit(None).cast(dtype)).otherwise(
        F.coalesce(c.try_cast(dtype), F.raise_error(F.concat(
            F.lit(f"cannot convert to {dtype}: "), c.cast("string")))))
