"""Operators on events and daily series: running balances, gaps, range sums and overlaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    hour,
    lag,
    lit,
    minute,
    sequence,
    stack,
    struct,
)

from spokehouse.functions.numbers import total
from spokehouse.functions.times import date_of, epoch_day
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.ordered import with_running_totals

_BLOCK_DAYS = 32


def daily_balances(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarise the running balance for each key and day, starting each day from zero.

    ``events`` has ``at``, ``added`` and ``removed``; events with the same timestamp apply together.
    Returns the totals per key and ``date_key``, and the ``low`` and ``high`` balance after any
    timestamp with the first times they occur, ``low_at`` and ``high_at``.

    Aggregates by minute and then by day, so even for a skewed key or day, no window sorts more than
    one minute's distinct timestamps or one day's minutes.
    """
    net = col("added") - col("removed")
    per_timestamp = (
        events.groupBy(*keys, "at")
        .agg(F.sum("added").alias("added"), F.sum("removed").alias("removed"))
        .withColumns(
            {"low": net, "high": net, "low_at": col("at"), "high_at": col("at")}
        )
        .withColumns(
            {"date_key": date_of("at"), "minute": hour("at") * 60 + minute("at")}
        )
    )
    per_minute = _merge_segments(per_timestamp, [*keys, "date_key", "minute"])
    return _merge_segments(per_minute, [*keys, "date_key"]).drop("at")


def _merge_segments(segments: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge each group's consecutive segments, carrying each closing balance into the next segment."""
    preceding = (
        Window.partitionBy(*group_cols)
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_balance = coalesce(
        F.sum(col("added") - col("removed")).over(preceding), lit(0)
    )
    lowest = F.min(struct((col("opening") + col("low")).alias("level"), "low_at"))
    highest = F.min(struct((-col("opening") - col("high")).alias("negated"), "high_at"))
    with_opening = segments.withColumn("opening", opening_balance)
    return with_opening.groupBy(*group_cols).agg(
        F.min("at").alias("at"),
        F.sum("added").alias("added"),
        F.sum("removed").alias("removed"),
        lowest.level.alias("low"),
        lowest.low_at.alias("low_at"),
        (-highest.negated).alias("high"),
        highest.high_at.alias("high_at"),
    )


def find_gaps(
    active_days: DataFrame, key: str, date_col: str, min_days: int
) -> DataFrame:
    """Find gaps of at least ``min_days`` days between each key's distinct active days.

    Returns ``first_day``, ``last_day`` and ``days``. Window partitions hold at most one row per calendar day.
    """
    first_missing = date_add(
        lag(date_col).over(Window.partitionBy(key).orderBy(date_col)), 1
    )
    gaps = active_days.select(
        key, first_missing.alias("first_day"), date_sub(date_col, 1).alias("last_day")
    )
    with_length = gaps.withColumn(
        "days", (datediff("last_day", "first_day") + 1).cast("long")
    )
    return with_length.filter(col("days") >= min_days)


def join_date_ranges(
    ranges: DataFrame,
    start: Column,
    end: Column,
    daily: DataFrame,
    key: str,
    date_col: str,
) -> DataFrame:
    """Join each range to its key's rows of ``daily`` from ``start`` to ``end`` inclusive.

    The join key includes a date bin of about a month, so a range never scans its key's whole series.
    """

    def date_bin(date: Column) -> Column:
        return floor(epoch_day(date) / _BLOCK_DAYS)

    binned_ranges = ranges.withColumn(
        "_block", explode(sequence(date_bin(start), date_bin(end)))
    )
    candidates = binned_ranges.join(
        daily.withColumn("_block", date_bin(col(date_col))), [key, "_block"]
    )
    return candidates.filter(col(date_col).between(start, end)).drop("_block")


def count_overlaps(intervals: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Count overlapping pairs of intervals with the same key, returning a single row with ``pairs``.

    Two intervals overlap if each starts before the other ends. A sweep line counts the intervals open
    at each start, which avoids enumerating pairs. Only invalid intervals (``start >= end``) need a
    join to their key's valid intervals.
    """
    intervals = intervals.filter(col(key).isNotNull())
    valid = intervals.filter(col(start) < col(end)).select(key, start, end)
    endpoints = valid.select(
        key, stack(lit(2), start, lit(1), end, lit(-1)).alias("at", "step")
    )
    open_counts = with_running_totals(
        endpoints, [key], ["at", "step"], open=col("step")
    )
    valid_overlaps = open_counts.filter(col("step") == 1).select(
        (col("open") - 1).alias("pairs")
    )

    invalid = (
        intervals.filter(col(start) >= col(end))
        .select(key, start, end)
        .toDF(key, "_start", "_end")
    )
    encloses = (col(start) < col("_end")) & (col("_start") < col(end))
    invalid_overlaps = (
        lookup_join(valid, invalid, [key], "inner")
        .filter(encloses)
        .select(lit(1).alias("pairs"))
    )
    return valid_overlaps.unionByName(invalid_overlaps).agg(
        total("pairs").alias("pairs")
    )
