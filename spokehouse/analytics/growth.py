"""Ridership growth, adjusted for network expansion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    format_string,
    inline,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from spokehouse.functions.numbers import percent, round_half_away, total
from spokehouse.functions.times import local_timestamp_literal, month_start
from spokehouse.rules import DEFAULT_RULES, HOBOKEN, JERSEY_CITY, NEW_YORK, Rules
from spokehouse.runtime.scratch import materialize

SEGMENT_BY_AREA = {
    JERSEY_CITY: "other_jersey_city",
    HOBOKEN: "hoboken",
    NEW_YORK: "new_york",
}

# Inclusive range of months since opening used to measure a station's steady-state ridership.
STEADY_STATE_MONTHS = (13, 24)


def same_station_cohort(stations: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return Jersey City stations whose activity, across all ids, spans the period's first through last month."""
    active_ranges = (
        stations.filter(col("area") == JERSEY_CITY)
        .groupBy("station_key")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            count("*").alias("versions"),
        )
    )
    is_active_at_start = col("first_seen") < local_timestamp_literal(
        f"{rules.first_year}-02-01"
    )
    is_active_at_end = col("last_seen") >= local_timestamp_literal(
        f"{rules.last_year}-12-01"
    )
    return active_ranges.filter(is_active_at_start & is_active_at_end)


def like_for_like_growth(
    trips: DataFrame, stations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count yearly trips overall, from Jersey City and from the cohort, and index each to the first year."""
    cohort = same_station_cohort(stations, rules)
    agg_exprs = {
        "all_trips": total("trips"),
        "jersey_city": total("trips", col("start_area") == JERSEY_CITY),
        "same_stations": total("trips", col("in_cohort")),
    }
    yearly = (
        _count_departures(trips, cohort)
        .groupBy("year")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    )
    indices = [
        round_half_away(
            percent(name, first(name).over(Window.orderBy("year"))), 0
        ).alias(f"{name}_index")
        for name in agg_exprs
    ]
    cohort_size = cohort.agg(count("*")).scalar()
    return yearly.select("*", cohort_size.alias("n_same_stations"), *indices).orderBy(
        "year"
    )


def unpivot_growth_indices(growth: DataFrame) -> DataFrame:
    """Unpivot :func:`like_for_like_growth` into one labelled series per index for a line chart."""
    labels = {
        "all_trips_index": lit("All trips in the files"),
        "jersey_city_index": lit(f"{JERSEY_CITY} stations"),
        "same_stations_index": format_string(
            "Same %d stations (like-for-like)", "n_same_stations"
        ),
    }
    points = [
        struct(label.alias("measure"), col(name).alias("index_value"))
        for name, label in labels.items()
    ]
    return growth.select("year", inline(array(*points)))


def growth_decomposition(
    trips: DataFrame, stations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Decompose each year's growth, in index points, into the cohort and the remaining stations of each area."""
    area_cases = [
        when(col("start_area") == area, segment)
        for area, segment in SEGMENT_BY_AREA.items()
    ]
    segment = coalesce(when(col("in_cohort"), "same_stations"), *area_cases)
    per_station = (
        _count_departures(trips, same_station_cohort(stations, rules))
        .groupBy("year", "station_key", segment.alias("segment"))
        .agg(F.sum("trips").alias("trips"))
    )
    segment_aggs = [
        struct(
            lit(name).alias("segment"),
            total("trips", col("segment") == name).alias("trips"),
            count_if(col("segment") == name).alias("stations"),
        )
        for name in ("same_stations", *SEGMENT_BY_AREA.values())
    ]
    yearly = per_station.groupBy("year").agg(
        array(*segment_aggs).alias("segments"), total("trips").alias("all")
    )

    segment_window = Window.partitionBy("segment").orderBy("year")
    added_trips = col("trips") - first("trips").over(segment_window)
    return yearly.select("year", "all", inline("segments")).select(
        "year",
        "segment",
        "trips",
        "stations",
        added_trips.alias("added_trips"),
        percent(added_trips, first("all").over(segment_window)).alias("growth_points"),
    )


def station_ramp_up(
    trips: DataFrame,
    stations: DataFrame,
    rules: Rules = DEFAULT_RULES,
    threshold_pct: int = 90,
) -> DataFrame:
    """Compute the months to steady state for each station that opened after the period's first month.

    A station's level is its departures divided by the cohort's, which adjusts for seasonality.
    ``settled_level`` is its second-year level, or null if the station closes or the period ends sooner.
    Ramp-up ends in the first month after opening that reaches ``threshold_pct`` of a positive ``settled_level``.
    """
    active_ranges = stations.groupBy("station_key").agg(
        month_start(F.min("first_seen")).alias("opened_month"),
        least(month_start(F.max("last_seen")), lit(rules.last_day)).alias(
            "observed_until"
        ),
    )
    month_spine = (
        active_ranges.filter(col("opened_month") > rules.first_day)
        .withColumn("age", explode(sequence(lit(1), lit(STEADY_STATE_MONTHS[1]))))
        .withColumn("month", add_months("opened_month", col("age")))
    )
    group_cols = [
        col("start_station_key").alias("station_key"),
        month_start("date_key").alias("month"),
    ]
    monthly = materialize(trips.groupBy(*group_cols).agg(count("*").alias("own")))
    cohort_monthly = monthly.join(
        same_station_cohort(stations, rules), "station_key", "left_semi"
    )
    baseline = cohort_monthly.groupBy("month").agg(F.sum("own").alias("cohort"))
    joined = month_spine.join(monthly, ["station_key", "month"], "left").join(
        broadcast(baseline), "month", "left"
    )

    def sum_steady_state(count_col: str) -> Column:
        is_observed = add_months("opened_month", STEADY_STATE_MONTHS[1]) <= col(
            "observed_until"
        )
        counts = when(
            is_observed & (col("age") >= STEADY_STATE_MONTHS[0]),
            coalesce(count_col, lit(0)),
        )
        return (
            F.sum(counts)
            .over(Window.partitionBy("station_key"))
            .alias(f"settled_{count_col}")
        )

    def multiply_exact(station_col: str, cohort_col: str) -> Column:
        return col(station_col).cast("decimal(17)") * col(cohort_col).cast(
            "decimal(17)"
        )

    meets_threshold = (
        multiply_exact("own", "settled_cohort") * 100
        >= multiply_exact("settled_own", "cohort") * threshold_pct
    )
    return (
        joined.select("*", sum_steady_state("own"), sum_steady_state("cohort"))
        .groupBy("station_key", "opened_month")
        .agg(
            F.max(try_divide("settled_own", "settled_cohort")).alias("settled_level"),
            F.min(when(meets_threshold & (col("settled_own") > 0), col("age"))).alias(
                "months_to_settle"
            ),
        )
        .withColumn(
            "settled_month", add_months("opened_month", col("months_to_settle"))
        )
    )


def _count_departures(trips: DataFrame, cohort: DataFrame) -> DataFrame:
    """Count trips per year, start station and area, and flag cohort stations with ``in_cohort``."""
    station_key = col("start_station_key").alias("station_key")
    counts = trips.groupBy("year", station_key, "start_area").agg(
        count("*").alias("trips")
    )
    return counts.join(
        cohort.select("station_key", lit(True).alias("in_cohort")),
        "station_key",
        "left",
    )
