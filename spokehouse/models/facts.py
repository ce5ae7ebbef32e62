"""Trip fact table: staged trips joined to station versions. Invalid trips are flagged, never dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when, year

from spokehouse.functions.geo import distance_km, position
from spokehouse.functions.numbers import round_half_away
from spokehouse.functions.times import date_of, year_of
from spokehouse.models.staging import LINEAGE_COLUMNS
from spokehouse.operators.joins import lookup_join
from spokehouse.rules import DEFAULT_RULES, Rules

ENDS = ("start", "end")


def build_trip_facts(
    trips: DataFrame, stations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one fact row per staged trip, with the lineage columns and start ``year`` last."""
    joined = join_point_in_time_versions(
        trips, stations, "station_sk", "station_key", "area", "lat", "lng"
    )
    start_unmatched, end_unmatched = (
        col(f"{end}_station_source_id").isNotNull()
        & col(f"{end}_version_station_sk").isNull()
        for end in ENDS
    )
    dock_distance = distance_km(position("start_version_"), position("end_version_"))
    return joined.select(
        "trip_id",
        "system",
        date_of("started_at").alias("date_key"),
        "started_at",
        "ended_at",
        round_half_away("duration_min", 2).alias("duration_min"),
        "rider_type",
        "bike_type",
        *[
            col(f"{end}_version_{key}").alias(f"{end}_{key}")
            for end in ENDS
            for key in ("station_sk", "station_key")
        ],
        *[col(f"{end}_version_area").alias(f"{end}_area") for end in ENDS],
        (col("start_version_station_key") == col("end_version_station_key")).alias(
            "is_round_trip"
        ),
        round_half_away(dock_distance, 3).alias("dock_distance_km"),
        is_dockless().alias("is_dockless"),
        (start_unmatched | end_unmatched).alias("is_unresolved_station"),
        is_bad_duration(rules).alias("is_bad_duration"),
        (~year("started_at").between(rules.first_year, rules.last_year)).alias(
            "is_out_of_window"
        ),
        *LINEAGE_COLUMNS,
        year_of("started_at").alias("year"),
    )


def join_point_in_time_versions(
    trips: DataFrame, stations: DataFrame, *columns: str
) -> DataFrame:
    """Add ``<end>_version_<column>`` for both endpoints, null unless the id's version was valid at trip start.

    Each id has exactly one version, so this point-in-time join is an equi-join on the id followed
    by a validity check. Both endpoints use the start time, with no fallback to the station's other versions.
    """
    joined = trips
    for end in ENDS:
        join_key, prefix = f"{end}_station_source_id", f"{end}_version_"
        versions = stations.select(
            col("source_id").alias(join_key),
            *[
                col(name).alias(prefix + name)
                for name in (*columns, "valid_from", "valid_to")
            ],
        )
        started_at = col("started_at")
        is_effective = (started_at >= col(f"{prefix}valid_from")) & (
            started_at < col(f"{prefix}valid_to")
        )
        joined = (
            lookup_join(joined, versions, [join_key], keys=trips)
            .withColumns(
                {
                    prefix + name: when(is_effective, col(prefix + name))
                    for name in columns
                }
            )
            .drop(f"{prefix}valid_from", f"{prefix}valid_to")
        )
    return joined


def is_dockless() -> Column:
    """Return whether a staged trip starts or ends without a station id."""
    return (
        col("start_station_source_id").isNull() | col("end_station_source_id").isNull()
    )


def is_bad_duration(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a staged trip's duration is outside the allowed range, or null if it is unknown."""
    return ~col("duration_min").between(rules.min_trip_minutes, rules.max_trip_minutes)


def is_valid() -> Column:
    """Return whether a trip fact has two resolved stations and a non-null duration in the allowed range."""
    return ~col("is_dockless") & ~col("is_unresolved_station") & ~col("is_bad_duration")


def valid_trips(facts: DataFrame) -> DataFrame:
    """Return the valid trip facts used for analysis, including those outside the reporting period."""
    return facts.filter(is_valid())
