"""Trip counts, durations and distances by rider type and bike type.

Medians are exact and computed from value counts. Valid trips have rounded, bounded durations and
distances, so the histogram size is bounded regardless of the number of trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    row_number,
    when,
)

from spokehouse.functions.numbers import (
    weighted_median,
    percent,
    round_half_away,
    total,
)
from spokehouse.functions.times import month_start
from spokehouse.operators.joins import join_null_safe
from spokehouse.operators.ordered import sort_in_single_partition

BIKE_TYPES = ("classic", "electric")
CUBE_DIMENSIONS = ("year", "start_area", "rider_type", "bike_type")


def ride_measures(trips: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot each trip's minutes and km into ``measure`` and ``value``, omitting km for round trips."""
    km = when(~col("is_round_trip"), col("dock_distance_km"))
    wide = trips.select(
        *id_columns, col("duration_min").alias("minutes"), km.alias("km")
    )
    return wide.unpivot(list(id_columns), ["minutes", "km"], "measure", "value").filter(
        col("value").isNotNull()
    )


def rider_mix(trips: DataFrame) -> DataFrame:
    """Compute yearly casual and e-bike trip shares, and median duration and distance by bike type."""
    flagged_trips = trips.withColumn("is_casual", col("rider_type") == "casual")
    measures = ride_measures(flagged_trips, "year", "bike_type", "is_casual")
    histogram = measures.groupBy(*measures.columns).count()

    def count_trips(condition: Column) -> Column:
        return total("count", (col("measure") == "minutes") & condition)

    def compute_share(condition: Column) -> Column:
        return round_half_away(
            percent(count_trips(condition), count_trips(lit(True))), 1
        )

    def compute_median(measure: str, bike_type: str, decimals: int) -> Column:
        value = when(
            (col("measure") == measure) & (col("bike_type") == bike_type), col("value")
        )
        return round_half_away(weighted_median(value, "count"), decimals)

    yearly_stats = histogram.groupBy("year").agg(
        count_trips(lit(True)).alias("trips"),
        compute_share(col("is_casual")).alias("pct_casual"),
        compute_share(col("bike_type") == "electric").alias("pct_electric"),
        *[
            compute_median("minutes", bike_type, 1).alias(f"median_min_{bike_type}")
            for bike_type in BIKE_TYPES
        ],
        *[
            compute_median("km", bike_type, 2).alias(f"median_km_{bike_type}")
            for bike_type in BIKE_TYPES
        ],
    )
    return sort_in_single_partition(yearly_stats, "year")


def ebike_label_shift(trips: DataFrame) -> DataFrame:
    """Compute the monthly e-bike share. Fleets change gradually, so the largest change indicates a relabelling."""
    monthly_counts = trips.groupBy(month_start("date_key").alias("month_start")).agg(
        count("*").alias("trips"),
        count_if(col("bike_type") == "electric").alias("electric_trips"),
    )
    month_window = Window.orderBy("month_start")
    is_consecutive_month = add_months(lag("month_start").over(month_window), 1) == col(
        "month_start"
    )
    share_change = when(
        is_consecutive_month,
        col("pct_electric") - lag("pct_electric").over(month_window),
    )
    change_rank = row_number().over(
        Window.orderBy(F.abs("change_points").desc_nulls_last(), "month_start")
    )
    return (
        monthly_counts.withColumn("pct_electric", percent("electric_trips", "trips"))
        .withColumn("change_points", share_change)
        .withColumn(
            "is_largest_step", (change_rank == 1) & col("change_points").isNotNull()
        )
    )


def trip_cube(trips: DataFrame) -> DataFrame:
    """Aggregate trips over every combination of dashboard dimensions; ``rolled_up`` holds the grouping ID.

    Distinct station counts and medians are non-additive, so each is cubed from its own small pre-aggregate.
    This avoids expanding the trip rows across all sixteen grouping sets.
    """
    grouping_id = F.grouping_id().cast("int").alias("rolled_up")
    by_station = trips.groupBy(*CUBE_DIMENSIONS, "start_station_key").agg(
        count("*").alias("trips"), count_if("is_round_trip").alias("round_trips")
    )
    count_cube = by_station.cube(*CUBE_DIMENSIONS).agg(
        grouping_id,
        F.sum("trips").alias("trips"),
        count_distinct("start_station_key").alias("stations"),
        F.sum("round_trips").alias("round_trips"),
    )
    by_duration = trips.groupBy(*CUBE_DIMENSIONS, "duration_min").count()
    exact_minutes = col("duration_min").cast("decimal(12,2)") * col("count")
    duration_cube = by_duration.cube(*CUBE_DIMENSIONS).agg(
        grouping_id,
        F.sum(exact_minutes).cast("double").alias("total_minutes"),
        weighted_median("duration_min", "count").alias("median_minutes"),
    )
    join_keys = ["rolled_up", *CUBE_DIMENSIONS]
    measures = ["trips", "stations", "round_trips", "total_minutes", "median_minutes"]
    return join_null_safe(count_cube, duration_cube, join_keys).select(
        *join_keys, *measures
    )
