"""Date parsing for feed cells and day headers."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns tried in order on date cells; the whole text must match.  ``M`` and
# ``d`` accept one or two digits, so both 2020-3-5 and 2020-03-05 parse.
DEFAULT_DATE_PATTERNS = ("yyyy-M-d", "M/d/yyyy")


def parse_date_text(c: Column, patterns=DEFAULT_DATE_PATTERNS) -> Column:
    """The first pattern that parses the whole text; null for text that names no
    real day (``bad``, ``2020-02-30``)."""
    return F.coalesce(*[F.try_to_date(c, p) for p in patterns])


def in_year(c: Column, year: int) -> Column:
    """``year(c) == year`` written as a half-open range so it can reach the scan."""
    return (c >= F.lit(dt.date(year, 1, 1))) & (c < F.lit(dt.date(year + 1, 1, 1)))


_HEADER_MDY = re.compile(r"^d_(\d{1,2})_(\d{1,2})_(\d{4})$")
_HEADER_YMD = re.compile(r"^d_(\d{4})_(\d{1,2})_(\d{1,2})$")


def parse_day_header(header: str) -> dt.date | None:
    """The day a wide-feed column header names, read as ``d_M_D_YYYY`` or
    ``d_YYYY_M_D`` (case-insensitive); None when it names no real day.

    Headers are schema, not data, so this runs on the driver once per column.
    """
    h = header.lower()
    m = _HEADER_MDY.match(h)
    if m:
        month, day, year = (int(x) for x in m.groups())
    else:
        m = _HEADER_YMD.match(h)
        if not m:
            return None
        year, month, day = (int(x) for x in m.groups())
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None
