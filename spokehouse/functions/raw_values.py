"""Strict format validation for raw string values.

Spark's casts are lenient: they trim whitespace and parse ``2022`` as a timestamp or ``1e5`` as a number.
Such values indicate that the feed's format has changed, so only the published formats are accepted.
Every check returns null for null input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, replace, try_url_decode, when

from spokehouse.functions import ColumnOrName, as_column
from spokehouse.rules import FILE_PREFIX

# Date, timestamp and decimal formats used by the source feeds.
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_DECIMAL_PATTERN = r"-?\d+(?:\.\d+)?"


def empty_as_null(text: ColumnOrName) -> Column:
    return when(as_column(text) != "", as_column(text))


def is_date(text: ColumnOrName) -> Column:
    return _matches_pattern(text, _DATE_PATTERN) & _is_castable(text, "date")


def is_time(text: ColumnOrName) -> Column:
    return _matches_pattern(text, _TIMESTAMP_PATTERN) & _is_castable(text, "date")


def is_decimal(text: ColumnOrName) -> Column:
    return _matches_pattern(text, _DECIMAL_PATTERN)


def extract_file_month(file_name: ColumnOrName) -> Column:
    """Extract ``yyyyMM`` from a monthly file name, or return an empty string if there is no match."""
    return regexp_extract(file_name, FILE_PREFIX + r"(\d{6})", 1)


def percent_decode(text: ColumnOrName) -> Column:
    """Decode ``%XX`` escapes in a path. Unlike form decoding, this preserves plus signs."""
    return try_url_decode(replace(text, lit("+"), lit("%2B")))


def _matches_pattern(text: ColumnOrName, pattern: str) -> Column:
    return as_column(text).rlike(rf"\A{pattern}\z")


def _is_castable(text: ColumnOrName, data_type: str) -> Column:
    return as_column(text).isNull() | as_column(text).try_cast(data_type).isNotNull()
