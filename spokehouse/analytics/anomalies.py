"""Rolling-window anomaly detection for daily station demand."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    first,
    lead,
    least,
    lit,
    nth_value,
    sequence,
    sqrt,
    when,
)

from spokehouse.analytics.outages import daily_departures
from spokehouse.functions.times import epoch_day


def detect_demand_anomalies(
    trips: DataFrame, window_days: int = 28, z_threshold: int = 3, min_change: int = 2
) -> DataFrame:
    """Return station-days whose departures deviate from the mean of the preceding ``window_days``.

    The deviation must be at least ``min_change`` and exceed ``z_threshold`` standard deviations.
    Days without trips count as zero. The comparison uses exact integer arithmetic, so rounding
    error never flags a day that is exactly at the threshold.
    """
    if min_change < 1:
        raise ValueError("min_change must be at least 1")
    # Zeros increase the variance: once the window contains this many, another zero cannot be an outlier.
    # Only the first days of each gap are therefore zero-filled, which keeps the series sparse.
    max_fill_days = math.ceil(window_days / (z_threshold**2 + 1))

    station_window = Window.partitionBy("station_key").orderBy("day")
    active_days = daily_departures(trips).select(
        "station_key", epoch_day("date_key").alias("day"), "departures"
    )
    gap_days = coalesce(lead("day").over(station_window) - col("day") - 1, lit(0))
    series = (
        active_days.withColumn("zeros", least(gap_days, lit(max_fill_days)))
        .withColumn("offset", explode(sequence(lit(0), "zeros")))
        .select(
            "station_key",
            (col("day") + col("offset")).alias("day"),
            when(col("offset") == 0, col("departures"))
            .otherwise(0)
            .alias("departures"),
        )
    )

    trailing_window = station_window.rangeBetween(-window_days, -1)
    departures = col("departures").cast("decimal(12,0)")
    prior_sum_sq = (
        F.sum(departures * departures).over(station_window) - departures * departures
    )
    rolling_stats = {
        "history": col("day") - first("day").over(station_window),
        "sum": F.sum("departures").over(trailing_window).cast("decimal(15,0)"),
        "squares": col("earlier_squares")
        - nth_value("earlier_squares", 1).over(trailing_window),
    }
    with_stats = (
        series.withColumn("earlier_squares", prior_sum_sq)
        .withColumns(rolling_stats)
        .filter(col("history") >= window_days)
    )

    window_sum = coalesce("sum", lit(0))
    window_sum_sq = coalesce("squares", lit(0))
    scaled_diff = window_days * departures - window_sum
    scaled_var = window_days * window_sum_sq - window_sum * window_sum
    is_anomaly = (F.abs(scaled_diff) >= window_days * min_change) & (
        scaled_diff * scaled_diff > z_threshold**2 * scaled_var
    )
    return with_stats.filter(is_anomaly).select(
        "station_key",
        date_from_unix_date("day").alias("date_key"),
        "departures",
        (window_sum.cast("double") / window_days).alias(f"mean_{window_days}d"),
        (sqrt(scaled_var) / window_days).alias(f"stddev_{window_days}d"),
        when(scaled_diff > 0, "surge").otherwise("slump").alias("direction"),
    )
