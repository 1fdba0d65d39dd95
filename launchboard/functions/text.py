"""Strict string parsing and cleanup.

Spark's casts are lenient: they trim whitespace and accept ``2025`` as a date. These parsers accept
a single format and return null for anything else, regardless of ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from launchboard.functions import ColumnOrName, as_column

_INTEGER_PATTERN = r"[+-]?\d+"
_NUMBER_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"T\d\d:\d\d:\d\d"
_TRIM_PATTERN = r"(?U)\A\s+|\s+\z"


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_strict_integer(text: ColumnOrName) -> Column:
    """Parse digits with an optional sign as a bigint."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "bigint")


def parse_strict_number(text: ColumnOrName) -> Column:
    """Parse a decimal number without thousands separators as a double."""
    return _cast_if_matches(text, _NUMBER_PATTERN, "double")


def parse_strict_date(text: ColumnOrName) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` format."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def parse_strict_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid timestamp in ``yyyy-MM-ddTHH:mm:ss`` format as TIMESTAMP_NTZ."""
    return _cast_if_matches(text, _TIMESTAMP_PATTERN, "timestamp_ntz")


def is_malformed_date(text: ColumnOrName) -> Column:
    """Check whether a string is non-empty and fails strict date parsing; null for null input."""
    return (as_column(text) != "") & F.isnull(parse_strict_date(text))


def empty_as_null(text: ColumnOrName) -> Column:
    """Replace the empty string with null."""
    return F.nullif(text, F.lit(""))


def split_comma_separated(text: ColumnOrName) -> Column:
    """Split on commas, trim Unicode whitespace and drop empty items."""
    items = F.transform(
        F.split(text, ","), lambda item: F.regexp_replace(item, _TRIM_PATTERN, "")
    )
    return F.array_remove(items, "")
