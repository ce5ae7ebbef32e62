"""Dashboard extracts and the KPIs derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    avg,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    hour,
    struct,
    try_divide,
    when,
)

from spokehouse.functions.numbers import percent, round_half_away, total
from spokehouse.functions.times import day_type, month_start
from spokehouse.models.identity import get_latest_versions
from spokehouse.operators.ordered import sort_in_single_partition
from spokehouse.rules import DEFAULT_RULES, JERSEY_CITY, Rules


def monthly_trips(trips: DataFrame, dates: DataFrame) -> DataFrame:
    """Aggregate ridership by calendar month, with trip-weighted weather averages."""
    daily_counts = trips.groupBy("date_key").agg(
        count("*").alias("trips"),
        count_if(col("start_area") == JERSEY_CITY).alias("jersey_city"),
        count_if(col("rider_type") == "casual").alias("casual"),
    )

    def trip_weighted_avg(measure: str) -> Column:
        return try_divide(
            F.sum(col(measure) * col("trips")), total("trips", col(measure).isNotNull())
        )

    # Safe to broadcast: the date dimension has one row per reporting day, regardless of data volume.
    by_month = daily_counts.join(broadcast(dates), "date_key").groupBy(
        month_start("date_key").alias("month_start")
    )
    summary = by_month.agg(
        F.sum("trips").alias("all_trips"),
        F.sum("jersey_city").alias("jersey_city_trips"),
        round_half_away(percent(F.sum("casual"), F.sum("trips")), 1).alias(
            "pct_casual"
        ),
        round_half_away(trip_weighted_avg("temp_max_c"), 1).alias("avg_temp_max_c"),
        round_half_away(trip_weighted_avg("precip_mm"), 2).alias("avg_precip_mm"),
    )
    return sort_in_single_partition(summary, "month_start")


def hourly_profile(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count trips by year, day type and hour. Daily averages exclude days with no trips in that hour."""
    in_period = trips.filter(col("year").between(rules.first_year, rules.last_year))
    hourly_counts = in_period.groupBy(
        "year", "date_key", hour("started_at").cast("long").alias("hour")
    ).count()
    profile = hourly_counts.groupBy(
        "year", day_type("date_key").alias("day_type"), "hour"
    ).agg(
        F.sum("count").alias("trips"),
        round_half_away(avg("count"), 1).alias("trips_per_day"),
    )
    return sort_in_single_partition(profile, "year", "day_type", "hour")


def filter_hourly_profile_by_year(profile: DataFrame, year: int) -> DataFrame:
    """Filter :func:`hourly_profile` to one year and add the available years for the year picker."""
    years = array_sort(collect_set("year").over(Window.orderBy())).cast("array<string>")
    with_years = profile.withColumn("available_years", array_join(years, ","))
    return with_years.filter(col("year") == year).drop("year")


def station_totals(
    trips: DataFrame, stations: DataFrame, year: int = DEFAULT_RULES.last_year
) -> DataFrame:
    """Return one map point per physical station with departures summed across its ids, busiest first."""
    count_exprs = {
        "trips_all_years": count("*"),
        f"trips_{year}": count_if(col("year") == year),
    }
    departures = trips.groupBy(col("start_station_key").alias("station_key")).agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    points = get_latest_versions(stations).filter(col("lat").isNotNull())
    points = points.select(
        "station_key", "station_name", "area", "lat", "lng", "first_seen", "last_seen"
    )
    totals = points.join(departures, "station_key", "left").fillna(0, list(count_exprs))
    return totals.orderBy(desc("trips_all_years"), "station_key")


def headline_kpis(
    growth: DataFrame,
    monthly: DataFrame,
    totals: DataFrame,
    last_year: int = DEFAULT_RULES.last_year,
) -> DataFrame:
    """Compute the dashboard's KPI cards using only the growth, monthly and station extracts."""
    indices = struct("year", "all_trips_index", "same_stations_index")
    summary = growth.agg(
        total("all_trips").alias("valid_trips"),
        F.max(when(col("year") <= last_year, indices)).alias("latest"),
    )
    return summary.select(
        "valid_trips",
        (col("valid_trips") / 1e6).alias("valid_trips_millions"),
        monthly.agg(total("jersey_city_trips")).scalar().alias("jersey_city_trips"),
        col("latest.year").alias("latest_year"),
        (col("latest.all_trips_index") / 100).alias("naive_growth"),
        (col("latest.same_stations_index") / 100 - 1).alias("like_for_like_growth"),
        totals.agg(count_distinct("station_key")).scalar().alias("stations_tracked"),
    )
