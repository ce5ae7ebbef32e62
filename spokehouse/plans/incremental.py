"""Incrementally update staged trips, daily weather and route sketches as deliveries arrive.

Each merge keeps the top-ranked row per key under a fixed precedence, so merges are idempotent and
independent of delivery order. The trip table is too large to scan for every delivery's ids, so each
delivery is deduplicated and appended, and duplicates across deliveries are removed on read.
Superseded rows stay stored, as they are needed if the file that superseded them is retracted.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, when

from spokehouse.analytics.sketches import monthly_route_sketches
from spokehouse.functions.raw_values import extract_file_month
from spokehouse.models import staging
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.ordered import first_per_key
from spokehouse.operators.repeated_keys import deduplicate_by_key
from spokehouse.plans.warehouse import (
    LEGACY_ROWS,
    LOADED_FILES,
    QUARANTINED_TRIPS,
    auxiliary_tables,
)
from spokehouse.rules import CURRENT, LEGACY
from spokehouse.runtime.scratch import materialize, short_lived_scratch
from spokehouse.runtime.threads import run_concurrently
from spokehouse.sources.schemas import WEATHER_MEASURES
from spokehouse.sources.store import TableStore
from spokehouse.sources.weather_responses import (
    validate_responses,
    explode_response_days,
)

TRIP_KEY = ("system", "trip_id")
DELIVERED_TRIPS = "delivered_trips"

DAILY_WEATHER = "daily_weather"
MERGED_RESPONSES = "merged_responses"

ROUTE_SKETCHES = "route_sketches"


def merge_delivery(
    legacy: DataFrame, current: DataFrame, location: str, strict: bool = False
) -> DataFrame:
    """Merge the raw rows of complete monthly files into the store, and return its :func:`merged_trips`."""
    store = TableStore(legacy.sparkSession, location)
    with short_lived_scratch(store.spark):
        if (
            trips := stage_delivery(store, DELIVERED_TRIPS, legacy, current, strict)
        ) is not None:
            store.append(DELIVERED_TRIPS, trips)
            store.commit()
    return merged_trips(store)


def merged_trips(store: TableStore) -> DataFrame:
    """Return the deduplicated staged trips of all deliveries so far, matching the result of a full build."""
    return deduplicate_by_key(
        store.table(DELIVERED_TRIPS), TRIP_KEY, staging.file_precedence()
    )


def stage_delivery(
    store: TableStore,
    table: str,
    legacy: DataFrame,
    current: DataFrame,
    strict: bool = False,
) -> DataFrame | None:
    """Record new files without committing, and return the trips to merge into ``table``.

    Returns None if no file is new. Duplicates across files are ranked using only staged columns, so
    previously loaded trips are not read. The exception is a file that adds to a loaded legacy month:
    that month is retracted from ``table`` and returned with its trips renumbered.
    """
    files_to_restage = None
    if LOADED_FILES in store:
        loaded = store.table(LOADED_FILES)
        new = materialize(
            staging.count_rows_by_file(legacy, current).join(
                loaded, ["system", "source_file"], "left_anti"
            )
        )
        if new.isEmpty():
            return None
        month = when(col("system") == LEGACY, extract_file_month("source_file")).alias(
            "month"
        )
        files_to_restage = loaded.select("system", "source_file", month).join(
            new.select(month), "month", "left_semi"
        )
        legacy, current = (
            lookup_join(
                df, loaded.filter(col("system") == system), ["source_file"], "left_anti"
            )
            for system, df in {LEGACY: legacy, CURRENT: current}.items()
        )

    def store_legacy_rows(df: DataFrame) -> DataFrame:
        store.append(LEGACY_ROWS, df)
        if files_to_restage is None or files_to_restage.isEmpty():
            return store.last_write(LEGACY_ROWS)
        for name in (table, QUARANTINED_TRIPS, LOADED_FILES):
            store.retract(name, files_to_restage.drop("month"))
        existing_rows = lookup_join(
            store.table(LEGACY_ROWS), files_to_restage, ["source_file"], "left_semi"
        )
        return store.last_write(LEGACY_ROWS).unionByName(existing_rows)

    staged = staging.stage_trips(legacy, current, store_legacy_rows)
    if strict:
        staging.require_well_formed(staged.quarantined)
    run_concurrently(
        store.spark,
        [
            partial(store.append, name, df)
            for name, df in auxiliary_tables(staged).items()
        ],
    )
    return staged.trips


def upsert_weather(responses: DataFrame, location: str) -> DataFrame:
    """Upsert weather responses into one stored row per day, and return all stored days.

    The latest fetch overwrites all of a day's measures, even with nulls. Every response is recorded,
    along with any validation error, and is skipped if it is redelivered.
    """
    store = TableStore(responses.sparkSession, location)
    if MERGED_RESPONSES in store:
        responses = responses.join(
            store.table(MERGED_RESPONSES), "response_id", "left_anti"
        )
    validated = materialize(validate_responses(responses))

    days = explode_response_days(validated).withColumnsRenamed(
        {"obs_date": "weather_date", **WEATHER_MEASURES}
    )
    deduplicated = first_per_key(
        days, ["weather_date", "response_id"], [desc("position")]
    )
    updates = _latest_fetches(deduplicated.withColumn("responses", lit(1)))
    store.merge(DAILY_WEATHER, updates, ["weather_date"], _latest_fetches)
    store.append(
        MERGED_RESPONSES, validated.select("response_id", "fetched_at", "problem")
    )
    store.commit()
    return store.table(DAILY_WEATHER).select(
        "weather_date", *WEATHER_MEASURES.values(), "response_id", "responses"
    )


def _latest_fetches(days: DataFrame) -> DataFrame:
    fetch = struct("fetched_at", "response_id", *WEATHER_MEASURES.values())
    merged = days.groupBy("weather_date").agg(
        F.max(fetch).alias("latest"), F.sum("responses").alias("responses")
    )
    return merged.select("weather_date", "latest.*", "responses")


def merge_route_sketches(trips: DataFrame, location: str) -> DataFrame:
    """Upsert route sketches for the complete months in ``trips``, and return all stored sketches."""
    store = TableStore(trips.sparkSession, location)
    store.merge(ROUTE_SKETCHES, monthly_route_sketches(trips), ["month_start"])
    store.commit()
    return store.table(ROUTE_SKETCHES)
