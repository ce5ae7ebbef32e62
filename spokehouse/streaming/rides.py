"""Maintain staged rides, trip facts and feed health metrics from a stream of raw current-schema rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    lit,
    struct,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from spokehouse.functions.numbers import percent
from spokehouse.functions.times import date_of
from spokehouse.models import facts, staging
from spokehouse.operators.repeated_keys import deduplicate_by_key
from spokehouse.plans.warehouse import QUARANTINED_TRIPS
from spokehouse.rules import DEFAULT_RULES, Rules
from spokehouse.runtime.session import writing_unsorted
from spokehouse.sources.schemas import CURRENT_LAYOUT
from spokehouse.sources.store import TableStore
from spokehouse.streaming.feeds import start_store_sink

RIDE_COPIES = "ride_copies"
KEYED_RIDES = "keyed_rides"
FEED_HEALTH = "feed_health"

# Raw columns whose values pass through staging unchanged, mapped to their staged names.
_PASSTHROUGH_COLUMNS = {
    "ride_id": "trip_id",
    "start_station_name": "start_station_name",
    "start_station_id": "start_station_source_id",
    "end_station_name": "end_station_name",
    "end_station_id": "end_station_source_id",
    "member_casual": "rider_type",
}


def cast_rides(raw: DataFrame) -> DataFrame:
    """Cast well-formed raw rows to the staging schema without deduplicating republished rides."""
    return staging.cast_current(staging.filter_well_formed(raw, CURRENT_LAYOUT))


def stage_rides(
    raw: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Stage the highest-precedence record per ride, however late it arrives, and quarantine malformed rows.

    Each micro-batch is cast and appended in one pass, so its cost is independent of the table size.
    Duplicates are removed during compaction, and on read in :func:`staged_rides`.

    A file's rows may span several batches, and duplicates from the same file are ranked by their raw
    text. Each ride therefore stores the original values of its cast columns in ``raw_text``.
    """
    raw_text = struct(
        *[name for name in CURRENT_LAYOUT.columns if name not in _PASSTHROUGH_COLUMNS]
    ).alias("raw_text")

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        store.append(
            RIDE_COPIES,
            staging.cast_and_flag_held(batch_df, lit(False), raw_text),
            combine=_deduplicate_rides,
        )
        malformed_df = staging.get_held_rows(store.last_write(RIDE_COPIES))
        store.append(
            QUARANTINED_TRIPS, staging.malformed_rows(malformed_df, CURRENT_LAYOUT)
        )

    return start_store_sink(raw, location, process_batch, every)


def staged_rides(store: TableStore) -> DataFrame:
    """Return the highest-precedence record for each ride written by :func:`stage_rides`."""
    return _deduplicate_rides(store.table(RIDE_COPIES))


def _deduplicate_rides(rides: DataFrame) -> DataFrame:
    tiebreakers = [
        asc_nulls_last(_PASSTHROUGH_COLUMNS.get(name, f"raw_text.{name}"))
        for name in CURRENT_LAYOUT.columns
    ]
    return deduplicate_by_key(
        rides, ["trip_id"], [*staging.file_precedence(), *tiebreakers]
    )


def stream_trip_facts(
    raw: DataFrame,
    stations_df: DataFrame,
    location: str,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Append incoming rows as trip facts, keyed to station versions in a static station dimension."""

    def process_batch(store: TableStore, rides: DataFrame) -> None:
        with writing_unsorted(rides.sparkSession):
            store.append(
                KEYED_RIDES,
                facts.build_trip_facts(rides, stations_df, rules),
                partition_by=["year"],
            )

    return start_store_sink(cast_rides(raw), location, process_batch, every)


def monitor_feed(
    raw: DataFrame,
    location: str,
    rules: Rules = DEFAULT_RULES,
    weeks: int = 4,
    every: str | None = None,
) -> StreamingQuery:
    """Track percentages that indicate feed drift, over sliding windows of ``weeks`` starting each Monday."""
    indicators = {
        "electric": col("bike_type") == "electric",
        "casual": col("rider_type") == "casual",
        "dockless": facts.is_dockless(),
        "bad_duration": facts.is_bad_duration(rules),
    }
    # Windows are aligned to 1970-01-01, so a four-day offset makes them start on Mondays.
    sliding_window = window("started_at", f"{7 * weeks} days", "7 days", "4 days")
    percentages = [
        percent(count_if(condition), count("*")).alias(f"pct_{name}")
        for name, condition in indicators.items()
    ]
    windowed_df = (
        cast_rides(raw)
        .groupBy(sliding_window)
        .agg(count("*").alias("feed_rows"), *percentages)
    )
    health_df = windowed_df.select(
        date_of("window.start").alias("period_start"),
        *windowed_df.drop("window").columns,
    )
    return start_store_sink(
        health_df,
        location,
        lambda store, batch_df: store.merge(FEED_HEALTH, batch_df, ["period_start"]),
        every,
    )
