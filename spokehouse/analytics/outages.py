"""Station outages: periods with no departures. Outages are detected per physical station, so an
ID change is never mistaken for an outage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    date_sub,
    desc,
    inline,
    lit,
    struct,
    try_divide,
)

from spokehouse.functions.geo import position
from spokehouse.functions.numbers import total
from spokehouse.models.identity import get_public_stations
from spokehouse.models.weather import build_date_spine
from spokehouse.operators.joins import select_prefixed, union_all
from spokehouse.operators.spatial import join_within_distance
from spokehouse.operators.timelines import join_date_ranges, find_gaps
from spokehouse.rules import DEFAULT_RULES, HOME_AREAS, Rules
from spokehouse.runtime.scratch import materialize


def daily_departures(trips: DataFrame) -> DataFrame:
    """Count ``departures`` per ``station_key`` and ``date_key``, omitting days with none."""
    station_key = col("start_station_key").alias("station_key")
    return trips.groupBy(station_key, "date_key").agg(count("*").alias("departures"))


def station_outages(
    trips: DataFrame, stations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return outages at public home-area stations that were in service before and after, longest first."""
    outages = _find_outages(_get_active_days(trips), rules).join(
        get_public_stations(stations), "station_key"
    )
    sorted_outages = outages.orderBy(desc("days_dark"), "station_key", "dark_from")
    return sorted_outages.select("station_name", "dark_from", "dark_to", "days_dark")


def outage_calendar(
    trips: DataFrame, stations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the public home-area stations that were in service, active and in an outage on each day.

    Each interval emits +1 on its first day and -1 on the day after its last. A running sum of these
    deltas avoids exploding intervals into one row per day.
    """
    active_days = materialize(
        _get_active_days(trips).join(
            get_public_stations(stations), "station_key", "left_semi"
        )
    )
    service_periods = active_days.groupBy("station_key").agg(
        F.min("date_key").alias("opens"), F.max("date_key").alias("closes")
    )
    service_deltas = [
        _build_counter_delta("in_service", col("opens"), 1),
        _build_counter_delta("in_service", date_add("closes", 1), -1),
    ]
    outage_deltas = [
        _build_counter_delta("went_dark", col("dark_from"), 1),
        _build_counter_delta("dark", col("dark_from"), 1),
        _build_counter_delta("dark", date_add("dark_to", 1), -1),
    ]
    deltas = union_all(
        df.select(inline(array(*delta_exprs)))
        for df, delta_exprs in [
            (
                build_date_spine(trips.sparkSession, rules),
                [_build_counter_delta("active", col("date_key"), 0)],
            ),
            (active_days, [_build_counter_delta("active", col("date_key"), 1)]),
            (service_periods, service_deltas),
            (_find_outages(active_days, rules), outage_deltas),
        ]
    )
    counters = ("in_service", "active", "dark", "went_dark")
    daily_deltas = deltas.groupBy("date_key").agg(
        *[total("step", col("counter") == name).alias(name) for name in counters]
    )
    running_totals = {
        name: F.sum(name).over(Window.orderBy("date_key"))
        for name in ("in_service", "dark")
    }
    daily_counts = daily_deltas.withColumns(running_totals).filter(
        col("date_key").between(rules.first_day, rules.last_day)
    )
    return daily_counts.withColumn("dark_share", try_divide("dark", "in_service"))


def _build_counter_delta(counter: str, day: Column, delta: int) -> Column:
    return struct(
        lit(counter).alias("counter"), day.alias("date_key"), lit(delta).alias("step")
    )


def outage_spillover(
    trips: DataFrame, stations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count departures at public stations within walking distance, before and during each outage."""
    outage_keys = ["station_key", "dark_from", "days_dark"]
    public_stations = get_public_stations(stations).select("station_key", "lat", "lng")
    outages = materialize(
        _find_outages(_get_active_days(trips), rules).join(
            public_stations, "station_key"
        )
    )
    other_stations = select_prefixed(
        public_stations, "other_", "station_key", "lat", "lng"
    )
    neighbours = join_within_distance(
        outages, position(), other_stations, position("other_"), rules.walking_m
    ).filter(col("station_key") != col("other_station_key"))

    baseline_start = date_sub("dark_from", col("days_dark").cast("int"))
    neighbour_departures = daily_departures(trips).withColumnRenamed(
        "station_key", "other_station_key"
    )
    is_during_outage = col("date_key") >= col("dark_from")
    departures = (
        join_date_ranges(
            neighbours,
            baseline_start,
            col("dark_to"),
            neighbour_departures,
            "other_station_key",
            "date_key",
        )
        .groupBy(*outage_keys)
        .agg(
            total("departures", ~is_during_outage).alias("trips_before"),
            total("departures", is_during_outage).alias("trips_during"),
        )
    )
    neighbour_counts = neighbours.groupBy(*outage_keys).agg(
        count("*").alias("neighbours")
    )
    return (
        outages.select(*outage_keys)
        .join(neighbour_counts, outage_keys, "left")
        .join(departures, outage_keys, "left")
        .fillna(0)
    )


def _get_active_days(trips: DataFrame) -> DataFrame:
    return daily_departures(trips.filter(col("start_area").isin(*HOME_AREAS))).drop(
        "departures"
    )


def _find_outages(active_days: DataFrame, rules: Rules) -> DataFrame:
    gaps = find_gaps(active_days, "station_key", "date_key", rules.min_outage_days)
    return gaps.withColumnsRenamed(
        {"first_day": "dark_from", "last_day": "dark_to", "days": "days_dark"}
    )
