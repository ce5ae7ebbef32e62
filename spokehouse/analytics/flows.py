"""Station net flows, rebalancing needs and concurrent bike usage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    greatest,
    hour,
    inline,
    lit,
    named_struct,
    posexplode,
    struct,
    when,
)

from spokehouse.functions.numbers import round_half_away
from spokehouse.functions.times import day_type, is_weekend, midnight
from spokehouse.models.identity import get_public_stations
from spokehouse.operators.ordered import first_per_key, with_lag
from spokehouse.operators.timelines import daily_balances
from spokehouse.rules import DEFAULT_RULES, HOME_AREAS, LEGACY, Rules


def filter_peak_trips(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return trips that start in the weekday morning peak during the period's last ``rules.peak_years`` years."""
    is_recent = col("year").between(
        rules.last_year - rules.peak_years + 1, rules.last_year
    )
    return trips.filter(
        is_recent
        & ~is_weekend("date_key")
        & hour("started_at").between(*rules.peak_hours)
    )


def count_days(trips: DataFrame) -> Column:
    """Return the number of distinct trip start dates as a scalar subquery."""
    return trips.agg(count_distinct("date_key")).scalar()


def station_flows(trips: DataFrame, *group_cols: Column) -> DataFrame:
    """Compute ``departures``, ``arrivals`` and ``net`` inflow per station and ``group_cols``.

    A round trip counts as both a departure and an arrival.
    """
    endpoints = trips.select(
        *group_cols,
        posexplode(array("start_station_key", "end_station_key")).alias(
            "end", "station_key"
        ),
    )
    counts = endpoints.groupBy(*endpoints.drop("end").columns).agg(
        count_if(col("end") == 0).alias("departures"),
        count_if(col("end") == 1).alias("arrivals"),
    )
    return counts.withColumn("net", col("arrivals") - col("departures"))


def commuter_flows(
    trips: DataFrame, stations: DataFrame, rules: Rules = DEFAULT_RULES, top_n: int = 6
) -> DataFrame:
    """Return the ``top_n`` public home-area stations in each direction by average weekday morning net flow."""
    peak_trips = filter_peak_trips(trips, rules)
    home_stations = get_public_stations(stations).filter(col("area").isin(*HOME_AREAS))
    pattern = when(col("net") > 0, "fills").otherwise("drains")
    flows = (
        station_flows(peak_trips)
        .join(home_stations, "station_key")
        .withColumn("morning_pattern", pattern)
    )
    top_stations = first_per_key(
        flows, ["morning_pattern"], [F.abs("net").desc(), "station_key"], top_n
    )
    averages = [
        round_half_away(col(name) / col("mornings"), 1).alias(f"{name}_per_weekday")
        for name in ("departures", "arrivals", "net")
    ]
    ordered = top_stations.withColumn("mornings", count_days(peak_trips)).orderBy(
        "net", "station_key"
    )
    return ordered.select("station_name", "area", *averages, "morning_pattern")


def station_hourly_flows(trips: DataFrame) -> DataFrame:
    """Compute station flows and average daily net inflow by year, day type and start hour."""
    day_type_col = day_type("date_key").alias("day_type")
    flows = station_flows(
        trips, col("year"), day_type_col, hour("started_at").cast("long").alias("hour")
    )
    # Safe to broadcast: only two rows per year.
    day_counts = broadcast(
        trips.groupBy("year", day_type_col).agg(
            count_distinct("date_key").alias("days")
        )
    )
    return flows.join(day_counts, ["year", "day_type"]).select(
        "station_key",
        "year",
        "day_type",
        "hour",
        "departures",
        "arrivals",
        (col("net") / col("days")).alias("net_per_day"),
    )


def station_daily_imbalance(trips: DataFrame) -> DataFrame:
    """Compute the bikes and free docks each station needs at midnight to avoid rebalancing that day."""
    events = array(
        _build_event_struct("started_at", removed=1).withField(
            "station_key", col("start_station_key")
        ),
        _build_event_struct("ended_at", added=1).withField(
            "station_key", col("end_station_key")
        ),
    )
    return daily_balances(trips.select(inline(events)), ["station_key"]).select(
        "station_key",
        "date_key",
        col("removed").alias("departures"),
        col("added").alias("arrivals"),
        greatest(-col("low"), lit(0)).alias("bikes_needed"),
        greatest("high", lit(0)).alias("docks_needed"),
        when(col("low") < 0, col("low_at")).alias("lowest_at"),
    )


def peak_bikes_in_use(trips: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent trips and the time it is first reached."""
    # A zero-delta event makes midnight a candidate, since trips carried over from the previous day may be the peak.
    events = array(
        _build_event_struct("started_at", added=1),
        _build_event_struct("ended_at", removed=1),
        _build_event_struct(midnight("started_at")),
    )
    balances = daily_balances(trips.select(inline(events)), [])
    prior_days_window = Window.orderBy("date_key").rowsBetween(
        Window.unboundedPreceding, -1
    )
    opening_balance = coalesce(
        F.sum(col("added") - col("removed")).over(prior_days_window), lit(0)
    )
    peaks = balances.select(
        "date_key",
        col("added").alias("trips_started"),
        (opening_balance + col("high")).alias("peak_bikes"),
        col("high_at").alias("peak_at"),
    )
    return peaks.filter(col("trips_started") > 0)


def _build_event_struct(
    event_time: Column | str, added: int = 0, removed: int = 0
) -> Column:
    return named_struct(
        lit("at"), event_time, lit("added"), lit(added), lit("removed"), lit(removed)
    )


def bike_repositioning(facts: DataFrame) -> DataFrame:
    """Infer rebalancing moves from legacy trips whose start station differs from the bike's previous end station."""
    legacy_trips = facts.filter(col("system") == LEGACY).dropna(
        subset=["bikeid", "started_at"]
    )
    legacy_trips = legacy_trips.select(
        "trip_id",
        "bikeid",
        "started_at",
        "ended_at",
        "start_station_key",
        "end_station_key",
    )
    arrival = struct("end_station_key", "ended_at")
    moves = with_lag(
        legacy_trips, ["bikeid"], ["started_at", "trip_id"], "previous", arrival
    ).select(
        "trip_id",
        "bikeid",
        col("previous.end_station_key").alias("from_station_key"),
        col("start_station_key").alias("to_station_key"),
        col("previous.ended_at").alias("left_at"),
        col("started_at").alias("found_at"),
    )
    has_moved = col("from_station_key") != col("to_station_key")
    return moves.filter(has_moved & (col("left_at") <= col("found_at")))
