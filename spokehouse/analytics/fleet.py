"""Per-bike utilisation and attrition. Only legacy files include a bike id."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    dayofmonth,
    greatest,
    lead,
    lit,
)

from spokehouse.functions.numbers import total
from spokehouse.functions.times import date_of, month_index, month_start
from spokehouse.models.facts import is_bad_duration
from spokehouse.rules import DEFAULT_RULES, LAST_LEGACY_MONTH, LEGACY, Rules


def fleet_utilisation(
    staged: DataFrame,
    rules: Rules = DEFAULT_RULES,
    last_month: date = LAST_LEGACY_MONTH,
    dropout_months: int = 3,
) -> DataFrame:
    """Compute trips, active days, riding minutes and subsequent idle months per bike and month.

    Every trip counts toward its start month, but only valid durations add to riding minutes.
    After its last trip a bike is idle until the feed's ``last_month``, and is flagged ``dropped_out``
    if that gap is at least ``dropout_months``.
    """
    legacy_trips = staged.filter(col("system") == LEGACY).dropna(
        subset=["bikeid", "started_at"]
    )
    # A day bitmask and integer seconds allow partial aggregation before the shuffle and are order-independent.
    day_bit = call_function(
        "shiftleft", lit(1).cast("long"), dayofmonth(date_of("started_at"))
    )
    duration_sec = F.round(col("duration_min") * 60).cast("long")
    monthly = legacy_trips.groupBy(
        "bikeid", month_start("started_at").alias("month_start")
    ).agg(
        count("*").alias("trips"),
        bit_count(bit_or(day_bit)).cast("long").alias("active_days"),
        (total(duration_sec, ~is_bad_duration(rules)) / 60).alias("riding_min"),
    )

    month = month_index("month_start")
    next_active_month = lead(month).over(
        Window.partitionBy("bikeid").orderBy("month_start")
    )
    months_to_feed_end = greatest(month_index(lit(last_month)) - month, lit(0))
    return monthly.select(
        "*",
        coalesce(next_active_month - month - 1, months_to_feed_end).alias(
            "idle_months_after"
        ),
        (next_active_month.isNull() & (months_to_feed_end >= dropout_months)).alias(
            "dropped_out"
        ),
    )
