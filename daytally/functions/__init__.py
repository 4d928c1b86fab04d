"""Scalar column functions: missing-value tokens, text hygiene, counts and dates."""

from daytally.functions.dates import (
    DEFAULT_DATE_PATTERNS,
    in_year,
    parse_date_text,
    parse_day_header,
)
from daytally.functions.numbers import integer_value, with_counts
from daytally.functions.text import (
    MISDECODED_BOM,
    NA_TOKENS,
    concat_label,
    digit_char_class,
    drop_columns,
    has_digit,
    is_na_token,
    lowercase_columns,
    null_na_tokens,
    strip_misdecoded_bom,
)

__all__ = [
    "DEFAULT_DATE_PATTERNS", "MISDECODED_BOM", "NA_TOKENS",
    "concat_label", "digit_char_class", "drop_columns", "has_digit",
    "in_year", "integer_value", "is_na_token", "lowercase_columns", "null_na_tokens",
    "parse_date_text", "parse_day_header", "strip_misdecoded_bom",
]
