"""Date and time functions for timezone-naive local timestamps.

Several of Spark's datetime functions convert through the session time zone, which shifts timestamps that
fall in a DST transition. These helpers avoid them, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    floor,
    hour,
    lit,
    make_dt_interval,
    month,
    rpad,
    trunc,
    unix_date,
    weekday,
    when,
    year,
)

from spokehouse.functions import ColumnOrName, as_column

# Range join bucket widths in days; the last is wide enough for any date range.
_SPAN_BUCKET_DAYS = (1, 16, 256, 2**24)


def local_timestamp_literal(text: str) -> Column:
    return lit(text).cast("timestamp_ntz")


def to_whole_seconds(timestamp: ColumnOrName) -> Column:
    """Return the number of seconds since 0001-01-01, truncating fractional seconds."""
    return (as_column(timestamp) - local_timestamp_literal("0001-01-01")).cast("long")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock minutes from ``start`` to ``end``, after truncating both to whole seconds."""
    return (to_whole_seconds(end) - to_whole_seconds(start)) / 60.0


def date_of(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def epoch_day(timestamp: ColumnOrName) -> Column:
    """Return the number of days since 1970-01-01."""
    return unix_date(date_of(timestamp))


def year_of(timestamp: ColumnOrName) -> Column:
    return year(timestamp).cast("long")


def month_start(timestamp: ColumnOrName) -> Column:
    return trunc(date_of(timestamp), "month")


def month_index(timestamp: ColumnOrName) -> Column:
    """Return a sequential month number that is continuous across years."""
    return year(date_of(timestamp)) * 12 + month(date_of(timestamp))


def format_year_month(timestamp: ColumnOrName) -> Column:
    """Format a timestamp, date or string starting with an ISO date as ``yyyyMM``."""
    text = as_column(timestamp).cast("string")
    return concat(text.substr(1, 4), text.substr(6, 2))


def midnight(timestamp: ColumnOrName) -> Column:
    return date_of(timestamp).cast("timestamp_ntz")


def hour_start(timestamp: ColumnOrName) -> Column:
    return midnight(timestamp) + make_dt_interval(lit(0), hour(timestamp))


def is_weekend(day: ColumnOrName) -> Column:
    return weekday(day) >= 5


def day_type(day: ColumnOrName) -> Column:
    return when(is_weekend(day), "Weekend").otherwise("Weekday")


def format_timestamp_micros(timestamp: ColumnOrName) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` for clients whose timestamp type cannot represent year 9999."""
    text = as_column(timestamp).cast("string")
    return concat(text.substr(1, 19), lit("."), rpad(text.substr(21, 6), 6, "0"))


def span_buckets(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return one or two join keys for a date range, using the smallest bucket width that fits its length.

    Any day in the range matches exactly one of these keys through :func:`day_buckets`, which turns a
    point-in-interval range join into an equi-join.
    """
    span_days = epoch_day(end) - epoch_day(start)
    return coalesce(
        *[
            when(
                span_days <= width,
                array_distinct(
                    array(_bucket_key(start, level), _bucket_key(end, level))
                ),
            )
            for level, width in enumerate(_SPAN_BUCKET_DAYS)
        ]
    )


def day_buckets(day: ColumnOrName) -> Column:
    """Return the join keys for ``day``, one per bucket width, to match against :func:`span_buckets`."""
    return array(*[_bucket_key(day, level) for level in range(len(_SPAN_BUCKET_DAYS))])


def _bucket_key(day: ColumnOrName, level: int) -> Column:
    return (
        floor(epoch_day(day) / _SPAN_BUCKET_DAYS[level]) * len(_SPAN_BUCKET_DAYS)
        + level
    )
