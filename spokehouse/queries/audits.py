"""Warehouse audits and diagnostics for source data quality and station identity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokehouse.analytics import (
    audits,
    growth,
    identity_checks,
    quality,
    riders,
    weather,
)
from spokehouse.plans.warehouse import LOADED_FILES, QUARANTINED_TRIPS
from spokehouse.queries.shared import get_warehouse
from spokehouse.sources.schemas import read_input


def audit_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that trip counts reconcile, trips are unique, station versions do not overlap and orphans are flagged."""
    warehouse = get_warehouse(spark, data_dir)
    return audits.audit_warehouse(
        warehouse.stg_trips, warehouse.fct_trips, warehouse.dim_station
    )


def audit_name_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that most stations linked across the system migration keep their name."""
    return audits.audit_name_agreement(get_warehouse(spark, data_dir).dim_station)


def audit_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the growth gap and rain effect findings still hold."""
    warehouse = get_warehouse(spark, data_dir)
    trips = warehouse.valid_trips
    return audits.audit_findings(
        growth.like_for_like_growth(trips, warehouse.dim_station),
        weather.weather_effect(trips, warehouse.dim_date),
    )


def file_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each monthly file's raw rows by load outcome."""
    warehouse = get_warehouse(spark, data_dir)
    facts = warehouse.fct_trips
    return quality.file_quality_profile(
        warehouse.table(LOADED_FILES), warehouse.table(QUARANTINED_TRIPS), facts
    )


def unresolved_trip_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trip endpoints that have a station id but match no station version, by reason."""
    warehouse = get_warehouse(spark, data_dir)
    return quality.count_unresolved_trip_ends(
        warehouse.stg_trips, warehouse.station_sources, warehouse.dim_station
    )


def ebike_gps_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far e-bike GPS positions drift from their dock."""
    warehouse = get_warehouse(spark, data_dir)
    return quality.ebike_gps_drift(warehouse.stg_trips, warehouse.dim_station)


def ebike_label_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly e-bike share and flag its largest step change."""
    return riders.ebike_label_shift(get_warehouse(spark, data_dir).valid_trips)


def dockless_nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest station to each bike left outside a dock."""
    warehouse = get_warehouse(spark, data_dir)
    return quality.dockless_nearest_station(warehouse.stg_trips, warehouse.dim_station)


def concurrent_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearby station ids with overlapping activity periods."""
    return identity_checks.find_concurrent_station_ids(
        get_warehouse(spark, data_dir).station_sources
    )


def link_threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the station count varies with the linking thresholds."""
    return identity_checks.link_threshold_sensitivity(
        get_warehouse(spark, data_dir).station_sources
    )


def shared_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by multiple physical stations."""
    return identity_checks.find_shared_station_names(
        get_warehouse(spark, data_dir).dim_station
    )


def dock_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster station ids into sites using distance only."""
    warehouse = get_warehouse(spark, data_dir)
    return identity_checks.cluster_dock_sites(
        warehouse.station_sources, warehouse.dim_station
    )


def missed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearby stations that share a name but were not linked, and report the reason."""
    return identity_checks.find_missed_links(get_warehouse(spark, data_dir).dim_station)


def repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips staged under different trip ids."""
    return quality.find_duplicate_trips(get_warehouse(spark, data_dir).stg_trips)


def legacy_duration_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between reported durations and trip timestamps in each legacy file."""
    return quality.legacy_duration_mismatches(
        read_input(spark, data_dir, "trips_legacy")
    )
