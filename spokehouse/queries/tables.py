"""Queries for the warehouse tables and their intermediate transformations.

Each table query always rebuilds its table from the upstream tables and persists the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokehouse.functions.times import format_timestamp_micros
from spokehouse.models import identity, staging
from spokehouse.plans import refresh, withdrawal
from spokehouse.plans.warehouse import RawData, Warehouse, WarehouseBuild
from spokehouse.queries.shared import split_at_last_year, get_warehouse
from spokehouse.runtime.scratch import scratch_path
from spokehouse.sources.schemas import read_input
from spokehouse.sources.store import TableStore


def stg_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine both raw schemas into one typed table and deduplicate republished rides."""
    return _rebuild_table(spark, data_dir, "stg_trips").drop(*staging.LINEAGE_COLUMNS)


def stg_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed daily weather table."""
    return _rebuild_table(spark, data_dir, "stg_weather")


def station_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every station id in the feed."""
    return _rebuild_table(spark, data_dir, "station_sources")


def dim_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station dimension.

    Validity bounds are stored as timestamps but returned as strings, because pandas timestamps overflow in 2262.
    """
    validity_bounds = {
        name: format_timestamp_micros(name) for name in ("valid_from", "valid_to")
    }
    return _rebuild_table(spark, data_dir, "dim_station").withColumns(validity_bounds)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, including daily weather."""
    return _rebuild_table(spark, data_dir, "dim_date")


def fct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip fact table with station versions, distance and quality flags."""
    return _rebuild_table(spark, data_dir, "fct_trips").drop(
        *staging.LINEAGE_COLUMNS, "year"
    )


def validate_raw_trips(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report raw timestamps and coordinates that cannot be parsed. If ``strict``, raise when any are found."""
    raw = RawData.from_tables(spark, data_dir)
    malformed = staging.build_quarantine(raw.legacy, raw.current)
    if strict:
        staging.require_well_formed(malformed)
    return staging.count_malformed_values(malformed)


def legacy_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each legacy row's deterministic id with the raw columns that identify the trip."""
    trips_with_ids = staging.with_legacy_ids(
        read_input(spark, data_dir, "trips_legacy")
    )
    key_columns = (
        "source_file",
        "starttime",
        "stoptime",
        "bikeid",
        "start_station_id",
        "end_station_id",
    )
    return trips_with_ids.select("trip_id", *key_columns)


def dedupe_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the record that deduplication keeps for each ride, and the number of copies."""
    return staging.summarize_ride_duplicates(
        read_input(spark, data_dir, "trips_current")
    )


def succession_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of nearby station ids where one is first seen soon after the other is last seen."""
    return identity.find_succession_candidates(
        get_warehouse(spark, data_dir).station_sources
    )


def station_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the succession candidates that are mutual best matches."""
    matches = identity.find_best_matches(get_warehouse(spark, data_dir).station_sources)
    return identity.select_mutual_best_links(matches).select(*identity.LINK_COLUMNS)


def station_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root id and version number of each station id that can be located."""
    return identity.build_station_chains(get_warehouse(spark, data_dir).station_sources)


def dim_station_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old-to-new station key mapping after incrementally loading the last year's files."""
    return _refresh_with_last_year(spark, data_dir, "dim_station").table(
        refresh.STATION_KEY_MAP
    )


def fact_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical trips reassigned to another station by loading the last year's files."""
    return _refresh_with_last_year(spark, data_dir, "fct_trips").table(
        refresh.RESTATED_TRIPS
    )


def withdraw_trip_files(
    spark: SparkSession, data_dir: str, month_of_year: int = 5
) -> DataFrame:
    """Withdraw one calendar month's files (May by default) from every year and return each staged trip's outcome."""
    before = _publish_scratch_warehouse(
        RawData.from_tables(spark, data_dir), "stg_trips"
    )
    months = [
        month
        for month in withdrawal.loaded_months(before)
        if int(month[4:]) == month_of_year
    ]
    after = withdrawal.withdraw_files(spark, before.location, months)
    trip_columns = (
        "started_at",
        "ended_at",
        "start_station_source_id",
        "end_station_source_id",
    )
    outcomes = withdrawal.trip_outcomes(
        after.table("stg_trips"), withdrawal.withdrawal_log(after)
    )
    return outcomes.select(
        "system",
        "trip_id",
        "change",
        "old_source_file",
        "new_source_file",
        *trip_columns,
    )


def _rebuild_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    builder = get_warehouse(spark, data_dir)
    builder.rebuild(table)
    return builder.publish().table(table)


def _refresh_with_last_year(
    spark: SparkSession, data_dir: str, table: str
) -> Warehouse:
    """Build the warehouse up to ``table`` without the last year's files, then load them incrementally."""
    earlier, later = split_at_last_year(spark, data_dir)
    return refresh.refresh_warehouse(
        later, _publish_scratch_warehouse(earlier, table).location
    )


def _publish_scratch_warehouse(raw: RawData, table: str) -> TableStore:
    """Build and publish an isolated scratch warehouse up to ``table``."""
    builder = WarehouseBuild(raw, scratch_path(raw.legacy.sparkSession, "warehouse"))
    builder.rebuild(table)
    return builder.publish().store
