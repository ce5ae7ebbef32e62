"""Approximate aggregations using fixed-size, mergeable sketches, for when exact results are too expensive."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    max_by,
    percentile_approx,
    split,
    when,
    xxhash64,
)

from spokehouse.analytics.riders import ride_measures
from spokehouse.functions.times import month_start
from spokehouse.models.sightings import COORDINATE_COLUMNS, explode_trip_endpoints

# The relative rank error of a quantile sketch is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# The frequent-items sketch overcounts by at most 3.5 / MAX_TRACKED_ROUTES of the total trip count.
MAX_TRACKED_ROUTES = 10_000


def approx_ride_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of trip minutes and kilometres per year and bike type."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("value", list(quantiles.values()), QUANTILE_ACCURACY)
    grouped = ride_measures(trips, "year", "bike_type").groupBy(
        "year", "bike_type", "measure"
    )
    return grouped.agg(
        count("*").alias("n"),
        *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
    )


def approx_dock_positions(staged: DataFrame) -> DataFrame:
    """Estimate each station ID's median position in a single pass, preferring dock coordinates over GPS fixes."""
    is_dock = col("coords_are_dock").eqNullSafe(True).alias("is_dock")
    by_coordinate_source = (
        explode_trip_endpoints(staged)
        .groupBy("source_id", is_dock)
        .agg(
            count("*").alias("events"),
            count("lat").alias("lat_values"),
            *[
                percentile_approx(axis, 0.5, QUANTILE_ACCURACY).alias(axis)
                for axis in COORDINATE_COLUMNS
            ],
        )
    )

    def get_preferred_value(column: str, axis: str) -> Column:
        return max_by(column, when(col(axis).isNotNull(), col("is_dock")))

    return by_coordinate_source.groupBy("source_id").agg(
        F.sum("events").alias("endpoint_events"),
        coalesce(get_preferred_value("lat_values", "lat"), lit(0)).alias("lat_values"),
        coalesce(get_preferred_value("is_dock", "lat"), lit(False)).alias(
            "lat_from_dock"
        ),
        *[get_preferred_value(axis, axis).alias(axis) for axis in COORDINATE_COLUMNS],
    )


def monthly_route_sketches(trips: DataFrame) -> DataFrame:
    """Build monthly trip counts and HyperLogLog sketches (a few kilobytes each) of start stations and routes."""
    route_hash = xxhash64("start_station_key", "end_station_key")
    return trips.groupBy(month_start("date_key").alias("month_start")).agg(
        count("*").alias("trips"),
        hll_sketch_agg("start_station_key", DISTINCT_SKETCH_BITS).alias("stations"),
        hll_sketch_agg(route_hash, DISTINCT_SKETCH_BITS).alias("routes"),
    )


def distinct_routes_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct stations and routes per month, per year and overall by merging the monthly sketches."""
    month = col("month_start").cast("string")
    periods = sketches.withColumn(
        "period", explode(array(month.substr(1, 7), month.substr(1, 4), lit("all")))
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("stations", "routes")
    ]
    return periods.groupBy("period").agg(F.sum("trips").alias("trips"), *estimates)


def approx_busiest_routes(trips: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return every route with at least ``min_share`` of its year's trips; may include routes just below it."""
    route_key = concat_ws(">", "start_station_key", "end_station_key")
    # The sketch never undercounts, so twice the number of routes that can reach min_share is a sufficient k.
    top_k = lit(2 * math.ceil(1 / min_share))
    yearly_top_routes = trips.groupBy("year").agg(
        call_function("approx_top_k", route_key, top_k, lit(MAX_TRACKED_ROUTES)).alias(
            "busiest"
        ),
        count("*").alias("year_trips"),
    )
    station_keys = split("item", ">").cast("array<bigint>")
    routes = yearly_top_routes.select("year", "year_trips", inline("busiest"))
    return routes.filter(col("count") / col("year_trips") >= min_share).select(
        "year",
        station_keys[0].alias("start_station_key"),
        station_keys[1].alias("end_station_key"),
        col("count").alias("estimated_trips"),
        "year_trips",
    )
