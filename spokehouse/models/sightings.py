"""Derive a profile for each station id from trip endpoints, since the feed has no station table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, struct, when

from spokehouse.operators.joins import lookup_join
from spokehouse.operators.quantiles import exact_quantiles, value_counts
from spokehouse.rules import (
    AREA_OF_ID_PREFIX,
    JERSEY_CITY,
    LEGACY,
    NEW_YORK,
    OPERATIONS_SITE_WORDS,
    RIVER_LONGITUDE,
)
from spokehouse.runtime.scratch import materialize

COORDINATE_COLUMNS = ("lat", "lng")


def explode_trip_endpoints(trips: DataFrame) -> DataFrame:
    """Explode staged trips into one row per endpoint that has a station id, in a single scan.

    Adds ``is_start``, ``source_id``, ``station_name``, ``seen_at``, ``lat`` and ``lng``.
    """

    def endpoint_value(start_col: str, end_col: str) -> Column:
        return when(col("is_start"), col(start_col)).otherwise(col(end_col))

    endpoints = trips.withColumn("is_start", explode(lit([True, False]))).withColumns(
        {
            "source_id": endpoint_value(
                "start_station_source_id", "end_station_source_id"
            ),
            "seen_at": endpoint_value("started_at", "ended_at"),
            **{
                name: endpoint_value(f"start_{name}", f"end_{name}")
                for name in ("station_name", *COORDINATE_COLUMNS)
            },
        }
    )
    return endpoints.filter(col("source_id").isNotNull())


def latest_name(time_col: str) -> Column:
    """Aggregate to the latest ``(seen_at, station_name)`` with both non-null, breaking ties by greatest name."""
    is_complete = col("station_name").isNotNull() & col(time_col).isNotNull()
    return F.max(
        when(is_complete, struct(col(time_col).alias("seen_at"), "station_name"))
    )


def station_sources(trips: DataFrame) -> DataFrame:
    """Return one row per station id with its active period, latest name, position and area."""
    # A dock repeats the same name and position, so map-side hash aggregation reduces even the hottest
    # key to a few rows before any shuffle or sort.
    variants = materialize(
        explode_trip_endpoints(trips)
        .groupBy(
            "source_id",
            "system",
            "station_name",
            *[
                when(col("coords_are_dock"), col(axis)).alias(axis)
                for axis in COORDINATE_COLUMNS
            ],
        )
        .agg(
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
            count("*").alias("events"),
        )
    )
    profiles = variants.groupBy("source_id").agg(
        F.min("system").alias("system"),
        latest_name("last_seen").station_name.alias("station_name"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("events").alias("endpoint_events"),
    )
    profiles_with_coords = profiles.join(
        _median_coordinates(trips, variants), "source_id", "left"
    )
    is_operations_site = col("station_name").rlike(
        "(?i)" + "|".join(OPERATIONS_SITE_WORDS)
    )
    return profiles_with_coords.withColumns(
        {"area": _classify_area(), "is_public": ~is_operations_site}
    )


def _median_coordinates(trips: DataFrame, variants: DataFrame) -> DataFrame:
    """Compute the median dock coordinate per id and axis, falling back to GPS readings where there is none.

    GPS readings are nearly all distinct, so they are only aggregated for the few ids that need the fallback.
    If no id does, Spark detects the empty join side and skips the second scan of the trips.
    """
    fallback_ids = (
        variants.groupBy("source_id")
        .agg(
            *[(count(axis) == 0).alias(f"needs_{axis}") for axis in COORDINATE_COLUMNS]
        )
        .filter(col("needs_lat") | col("needs_lng"))
    )
    gps_coords = explode_trip_endpoints(
        trips.filter(~col("coords_are_dock").eqNullSafe(True))
    ).select("source_id", *COORDINATE_COLUMNS)
    fallback_coords = lookup_join(
        gps_coords, fallback_ids, ["source_id"], "inner"
    ).select(
        "source_id",
        *[
            when(col(f"needs_{axis}"), col(axis)).alias(axis)
            for axis in COORDINATE_COLUMNS
        ],
        lit(1).alias("events"),
    )
    all_coords = variants.select(*fallback_coords.columns).unionByName(fallback_coords)
    keys = ["source_id", "axis"]
    by_axis = all_coords.unpivot(
        ["source_id", "events"], list(COORDINATE_COLUMNS), "axis", "degrees"
    )
    medians = exact_quantiles(
        value_counts(by_axis, keys, "degrees", weight="events"), keys, {"median": 0.5}
    )
    return medians.groupBy("source_id").agg(
        *[
            F.max(when(col("axis") == axis, col("median"))).alias(axis)
            for axis in COORDINATE_COLUMNS
        ]
    )


def _classify_area() -> Column:
    by_prefix = [
        when(col("source_id").startswith(prefix), area)
        for prefix, area in AREA_OF_ID_PREFIX.items()
    ]
    by_longitude = when(
        (col("system") == LEGACY) & (col("lng") < RIVER_LONGITUDE), JERSEY_CITY
    )
    return coalesce(*by_prefix, by_longitude, lit(NEW_YORK))
