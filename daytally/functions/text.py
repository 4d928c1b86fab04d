"""Column functions for raw text cells and headers."""

from __future__ import annotations

import functools
import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cell values that count as missing, compared exactly and case-sensitively.
# This is the default missing-value list of common CSV readers.
NA_TOKENS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# A UTF-8 byte-order mark that was decoded as Latin-1 and so survives as three
# visible characters.  Feeds that were concatenated carry it mid-file.
MISDECODED_BOM = "ï»¿"


def null_na_tokens(c: Column, tokens=NA_TOKENS) -> Column:
    """The cell, or null when it equals one of the missing-value tokens."""
    return F.when(~c.isin(list(tokens)), c)


def is_na_token(c: Column, tokens=NA_TOKENS) -> Column:
    """True for a non-null cell that equals a missing-value token."""
    return F.coalesce(c.isin(list(tokens)), F.lit(False))


def strip_misdecoded_bom(c: Column) -> Column:
    """Removes every occurrence of the mis-decoded byte-order mark."""
    return F.replace(c, F.lit(MISDECODED_BOM), F.lit(""))


@functools.lru_cache(maxsize=1)
def digit_char_class() -> str:
    """A Java regex character class of every character Python's ``str.isdigit``
    accepts: Unicode numeric type Decimal or Digit (``7``, ``٣``, ``²``) but not
    Numeric (``½``).  Java's ``\\d`` and ``\\p{Nd}`` each disagree with that set, so
    the class is built from Python's own Unicode table, once, on the driver.
    """
    ranges = []
    start = prev = None
    for cp in range(sys.maxunicode + 1):
        if chr(cp).isdigit():
            if start is None:
                start = prev = cp
            elif cp == prev + 1:
                prev = cp
            else:
                ranges.append((start, prev))
                start = prev = cp
    if start is not None:
        ranges.append((start, prev))
    parts = [
        f"\\x{{{a:X}}}" if a == b else f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in ranges
    ]
    return "[" + "".join(parts) + "]"


def has_digit(c: Column) -> Column:
    """True when the text holds at least one digit character (see
    :func:`digit_char_class`)."""
    return c.rlike(digit_char_class())


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-cases every column name, without trimming.  Two names that become
    equal are an error rather than a silent overwrite."""
    lowered = [c.lower() for c in df.columns]
    seen: dict[str, str] = {}
    for orig, low in zip(df.columns, lowered):
        if low in seen:
            raise ValueError(f"columns {seen[low]!r} and {orig!r} collide when lower-cased")
        seen[low] = orig
    return df.toDF(*lowered)


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drops the named columns; unlike ``DataFrame.drop`` a missing name is an error."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.drop(*names)


def concat_label(a: Column, b: Column, sep: str = " - ") -> Column:
    """``a || sep || b``; null when either side is null (``concat_ws`` would skip it)."""
    return F.concat(a, F.lit(sep), b)
