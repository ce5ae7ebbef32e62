"""Maintain metrics per station id from a stream of raw current-schema rows.

Each micro-batch is pre-aggregated by id before it is combined with stored data, which avoids
skew from sending all of the busiest station's rides to one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    collect_set,
    count,
    datediff,
    explode,
    expr,
    flatten,
    get,
    lag,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from spokehouse.functions.times import date_of, hour_start, year_of
from spokehouse.models.sightings import latest_name, explode_trip_endpoints
from spokehouse.operators.joins import join_null_safe
from spokehouse.operators.ordered import first_per_key
from spokehouse.rules import DEFAULT_RULES, Rules
from spokehouse.runtime.scratch import materialize
from spokehouse.sources.store import TableStore
from spokehouse.streaming.feeds import start_store_sink
from spokehouse.streaming.rides import cast_rides

FLOW_CHANGES = "flow_changes"
COUNTED_EVENTS = "counted_events"
STATION_WATCHLIST = "station_watch"
SERVICE_SPELLS = "service_spells"


def track_hourly_flow(
    raw: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Track departures, arrivals and net flow per station id and clock hour, deduplicating republished rides.

    Each micro-batch appends hourly deltas instead of rewriting totals; :func:`read_hourly_flow` sums them.
    Events already counted are partitioned by year and sorted by day, so a batch can skip the data
    that does not cover its own days.
    """
    events_df = _timestamped_sightings(raw).select(
        "source_id", hour_start("seen_at").alias("hour_start"), "is_start", "trip_id"
    )

    def sort_by_day(df: DataFrame) -> DataFrame:
        return df.orderBy("year", "day", "trip_id")

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        new_events_df = batch_df.withColumns(
            {"day": date_of("hour_start"), "year": year_of("hour_start")}
        )
        new_events_df = materialize(new_events_df.distinct(), store.spark)
        if COUNTED_EVENTS in store:
            years, days = new_events_df.agg(
                collect_set("year"), collect_set("day")
            ).first()
            counted_df = store.table(COUNTED_EVENTS).filter(
                col("year").isin(years) & _is_in_days("day", days)
            )
            new_events_df = join_null_safe(
                new_events_df, counted_df, new_events_df.columns, "left_anti"
            )
        departure_flag = col("is_start").cast("long")
        deltas = {
            "departures": departure_flag,
            "arrivals": 1 - departure_flag,
            "net_flow": 1 - 2 * departure_flag,
        }
        store.append(COUNTED_EVENTS, sort_by_day(new_events_df), ["year"], sort_by_day)
        store.append(
            FLOW_CHANGES,
            _sum_hourly_counts(store.last_write(COUNTED_EVENTS).withColumns(deltas)),
            combine=_sum_hourly_counts,
        )

    return start_store_sink(events_df, location, process_batch, every)


def read_hourly_flow(store: TableStore) -> DataFrame:
    """Return departures, arrivals and net flow per station id and hour, as counted by :func:`track_hourly_flow`."""
    return _sum_hourly_counts(store.table(FLOW_CHANGES))


def _sum_hourly_counts(counts: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("departures", "arrivals", "net_flow")]
    return counts.groupBy("source_id", "hour_start").agg(*sums)


def _is_in_days(column: str, days: Sequence[date]) -> Column:
    """Build a SQL ``IN`` predicate; ``isin`` makes several JVM calls per value, and a replay spans many days."""
    date_literals = ", ".join(f"DATE'{day}'" for day in days)
    return expr(f"{column} IN ({date_literals or 'NULL'})")


def watch_stations(
    raw: DataFrame,
    location: str,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Track each station id's sighting count, time range, latest name and ``earliest`` timestamps.

    The first ``rules.min_sightings`` timestamps are retained, so a late ride can still update ``placeable_at``.
    """
    min_sightings = rules.min_sightings

    def summarize_sightings(sightings_df: DataFrame) -> DataFrame:
        name_totals_df = sightings_df.groupBy("source_id", "station_name").agg(
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
            count("*").alias("sightings"),
        )
        first_sightings_df = first_per_key(
            sightings_df.select("source_id", "seen_at"),
            ["source_id"],
            ["seen_at"],
            min_sightings,
        )
        earliest_df = first_sightings_df.groupBy("source_id").agg(
            array_sort(collect_list("seen_at")).alias("earliest")
        )
        station_totals_df = name_totals_df.groupBy("source_id").agg(
            latest_name("last_seen").alias("latest_name"), *_sighting_aggregates()
        )
        return station_totals_df.join(earliest_df, "source_id")

    def merge_summaries(summaries_df: DataFrame) -> DataFrame:
        earliest = F.slice(
            array_sort(flatten(collect_list("earliest"))), 1, min_sightings
        ).alias("earliest")
        return summaries_df.groupBy("source_id").agg(
            F.max("latest_name").alias("latest_name"), *_sighting_aggregates(), earliest
        )

    def process_batch(store: TableStore, sightings_df: DataFrame) -> None:
        store.merge(
            STATION_WATCHLIST,
            summarize_sightings(sightings_df),
            ["source_id"],
            merge_summaries,
        )

    return start_store_sink(
        _timestamped_sightings(raw).select("source_id", "station_name", "seen_at"),
        location,
        process_batch,
        every,
    )


def _sighting_aggregates() -> list[Column]:
    return [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"),
    ]


def read_station_watchlist(
    store: TableStore, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the watchlist with ``placeable_at``: when each id reached ``rules.min_sightings``, or null."""
    return store.table(STATION_WATCHLIST).select(
        "source_id",
        "latest_name.station_name",
        "first_seen",
        "last_seen",
        get("earliest", rules.min_sightings - 1).alias("placeable_at"),
        "sightings",
    )


def track_service_spells(
    raw: DataFrame,
    location: str,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Track each station id's service spells (active periods), which late rides can extend or merge.

    Spark's state store holds each id's set of active dates, which is bounded by the number of calendar
    days. Whenever the set changes, that id's spells are recomputed and replace the stored ones.
    """
    departures_df = cast_rides(raw).dropna(
        subset=["start_station_source_id", "started_at"]
    )
    active_dates_df = departures_df.groupBy(
        col("start_station_source_id").alias("source_id")
    ).agg(collect_set(date_of("started_at")).alias("days"))

    def process_batch(store: TableStore, updates_df: DataFrame) -> None:
        active_days_df = updates_df.select("source_id", explode("days").alias("day"))
        store.merge(
            SERVICE_SPELLS,
            compute_service_spells(active_days_df, rules.min_outage_days),
            ["source_id"],
        )

    return start_store_sink(active_dates_df, location, process_batch, every)


def compute_service_spells(
    active_days_df: DataFrame, min_outage_days: int
) -> DataFrame:
    """Sessionize each id's distinct active days, splitting on gaps of at least ``min_outage_days`` inactive days."""
    station_window = Window.partitionBy("source_id").orderBy("day")
    gap_days = datediff("day", lag("day").over(station_window)).cast("long") - 1
    flagged_df = active_days_df.withColumn(
        "outage", when(gap_days >= min_outage_days, gap_days)
    )
    spell_groups = flagged_df.withColumn(
        "spell", count("outage").over(station_window)
    ).groupBy("source_id", "spell")
    return spell_groups.agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        count("*").alias("active_days"),
        F.max("outage").alias("dark_days_before"),
    ).drop("spell")


def _timestamped_sightings(raw: DataFrame) -> DataFrame:
    return explode_trip_endpoints(cast_rides(raw)).filter(col("seen_at").isNotNull())
