"""Data quality reports on dropped rows, unresolved trip endpoints and coordinate accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, explode, struct, when

from spokehouse.functions.geo import distance_m, position
from spokehouse.functions.numbers import total
from spokehouse.functions.raw_values import (
    empty_as_null,
    extract_file_month,
    is_decimal,
)
from spokehouse.functions.times import (
    date_of,
    day_buckets,
    format_year_month,
    span_buckets,
    to_whole_seconds,
)
from spokehouse.models.facts import is_valid
from spokehouse.models.sightings import explode_trip_endpoints
from spokehouse.models.staging import filter_well_formed
from spokehouse.operators.joins import join_null_safe, lookup_join, select_prefixed
from spokehouse.operators.quantiles import exact_quantiles, value_counts
from spokehouse.operators.spatial import join_within_distance
from spokehouse.rules import DEFAULT_RULES, Rules
from spokehouse.sources.schemas import LEGACY_LAYOUT


def file_quality_profile(
    loaded_files: DataFrame, quarantined: DataFrame, facts: DataFrame
) -> DataFrame:
    """Reconcile each monthly file's raw row count into malformed rows, dropped duplicates and staged rows."""
    file_keys = ["system", "source_file"]
    malformed_counts = quarantined.groupBy(*file_keys).agg(
        count("*").alias("malformed_rows")
    )

    daily_counts = facts.groupBy(*file_keys, "date_key").agg(
        count("*").alias("rows"), count_if(is_valid()).alias("valid")
    )
    start_month = format_year_month("date_key")
    published_month = empty_as_null(extract_file_month("source_file"))
    staged_counts = daily_counts.groupBy(*file_keys).agg(
        total("rows").alias("staged_rows"),
        total("rows", start_month < published_month).alias("late_rows"),
        total("rows", start_month > published_month).alias("early_rows"),
        total("valid").alias("valid_rows"),
    )
    duplicate_count = (
        col("raw_rows") - col("malformed_rows") - col("staged_rows")
    ).alias("dropped_copies")
    file_counts = (
        loaded_files.join(malformed_counts, file_keys, "left")
        .join(staged_counts, file_keys, "left")
        .fillna(0)
    )
    return file_counts.select(
        *file_keys,
        "raw_rows",
        "malformed_rows",
        duplicate_count,
        *staged_counts.drop(*file_keys).columns,
    )


def find_duplicate_trips(staged: DataFrame) -> DataFrame:
    """Find groups of staged trips with the same start and end times, station IDs and bike ID.

    Legacy rows have no ID to deduplicate on, and a trip can be republished under a new ID.
    """
    match_columns = [
        "started_at",
        "ended_at",
        "start_station_source_id",
        "end_station_source_id",
    ]
    trip_counts = (
        staged.dropna(subset=match_columns)
        .groupBy("system", *match_columns, "bikeid")
        .agg(count("*").alias("trips"))
    )
    return trip_counts.filter(col("trips") > 1)


def legacy_duration_mismatches(legacy: DataFrame, tolerance_s: int = 1) -> DataFrame:
    """Count the rows in each legacy file whose reported duration disagrees with their timestamps.

    The warehouse derives durations from wall-clock times, so trips spanning a DST transition are an hour off.
    These are counted separately from ``other_mismatches``, where the duration or a timestamp is wrong.
    """
    started_at, ended_at = (
        col(name).try_cast("timestamp_ntz") for name in LEGACY_LAYOUT.times
    )
    reported_duration = when(
        is_decimal("tripduration"), col("tripduration").try_cast("double")
    )
    error = F.abs(
        reported_duration - (to_whole_seconds(ended_at) - to_whole_seconds(started_at))
    )
    duration_errors = filter_well_formed(legacy, LEGACY_LAYOUT).select(
        "source_file", error.alias("error")
    )
    is_dst_mismatch = F.abs(col("error") - 3600) <= tolerance_s
    return duration_errors.groupBy("source_file").agg(
        count("error").alias("compared"),
        count_if(is_dst_mismatch).alias("an_hour_off"),
        count_if((col("error") > tolerance_s) & ~is_dst_mismatch).alias(
            "other_mismatches"
        ),
        F.max("error").alias("max_error_s"),
    )


def count_unresolved_trip_ends(
    staged: DataFrame,
    sources: DataFrame,
    stations: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count trip ``starts`` and ``ends`` whose station ID matches no station version, by ID and cause."""
    exclusion_cause = when(
        col("endpoint_events") < rules.min_sightings, "too_rare"
    ).when(col("lat").isNull(), "no_position")
    station_lookup = sources.select(
        "source_id", exclusion_cause.alias("unplaced")
    ).join(stations.select("source_id", "valid_from", "valid_to"), "source_id", "left")
    started_at = col("started_at")
    timing_cause = (
        when(started_at.isNull(), "no_start_time")
        .when(started_at < col("valid_from"), "before_version")
        .when(started_at >= col("valid_to"), "after_version")
    )
    return (
        lookup_join(
            explode_trip_endpoints(staged).select(
                "source_id", "is_start", "started_at"
            ),
            station_lookup,
            ["source_id"],
            "inner",
        )
        .withColumn("cause", coalesce("unplaced", timing_cause))
        .filter(col("cause").isNotNull())
        .groupBy("source_id", "cause")
        .agg(
            count_if("is_start").alias("starts"),
            count_if(~col("is_start")).alias("ends"),
        )
    )


def ebike_gps_drift(
    staged: DataFrame, stations: DataFrame, threshold_m: int = 150
) -> DataFrame:
    """Summarize the distance between e-bike GPS fixes and their reported dock, per station ID."""
    gps_fixes = explode_trip_endpoints(
        staged.filter(col("bike_type") == "electric")
    ).select("source_id", "lat", "lng")
    docks = stations.select(
        "source_id", col("lat").alias("dock_lat"), col("lng").alias("dock_lng")
    )
    drift = distance_m(position("dock_"), position()).alias("drift_m")
    drift_distances = lookup_join(gps_fixes, docks, ["source_id"], "inner").select(
        "source_id", drift
    )

    histogram = value_counts(drift_distances, ["source_id"], "drift_m")
    totals = histogram.groupBy("source_id").agg(
        total("count").alias("sightings"),
        total("count", col("value") > threshold_m).alias(f"beyond_{threshold_m}m"),
        F.max("value").alias("max_m"),
    )
    quantiles = exact_quantiles(
        histogram, ["source_id"], {"median_m": 0.5, "p95_m": 0.95}
    )
    measures = ["sightings", f"beyond_{threshold_m}m", "median_m", "p95_m", "max_m"]
    return totals.join(quantiles, "source_id").select("source_id", *measures)


def dockless_nearest_station(
    staged: DataFrame, stations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Match each dockless trip end to the nearest public dock in service that day, if within walking distance."""
    trip_keys = ["system", "trip_id"]
    dockless_trips = (
        staged.filter(col("end_station_source_id").isNull())
        .filter(col("ended_at").isNotNull() & position("end_").is_known())
        .select(*trip_keys, "ended_at", "end_lat", "end_lng")
    )
    dock_columns = (
        "station_sk",
        "station_key",
        "lat",
        "lng",
        "first_seen",
        "last_seen",
    )
    docks = select_prefixed(stations.filter("is_public"), "dock_", *dock_columns)
    candidates = join_within_distance(
        dockless_trips.withColumn("days", explode(day_buckets("ended_at"))),
        position("end_"),
        docks.withColumn(
            "days", explode(span_buckets("dock_first_seen", "dock_last_seen"))
        ),
        position("dock_"),
        rules.walking_m,
        also_on=["days"],
    )
    in_service = candidates.filter(
        date_of("ended_at").between(
            date_of("dock_first_seen"), date_of("dock_last_seen")
        )
    )
    nearest_docks = in_service.groupBy(*trip_keys).agg(
        F.min(struct("distance_m", "dock_station_sk", "dock_station_key")).alias(
            "nearest"
        )
    )
    return join_null_safe(dockless_trips, nearest_docks, trip_keys, "left").select(
        *trip_keys,
        "ended_at",
        col("nearest.dock_station_sk").alias("station_sk"),
        col("nearest.dock_station_key").alias("station_key"),
        "nearest.distance_m",
    )
