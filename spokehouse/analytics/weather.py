"""Estimate the effect of weather on ridership.

Days are only compared within a *stratum* (same year, month and day type) to control for seasonality
and network growth. Effects are differences in log daily trips.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expm1,
    first,
    floor,
    format_string,
    least,
    lit,
    ln,
    percentile,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from spokehouse.functions.numbers import percent, round_half_away, total
from spokehouse.models.weather import DRIZZLE, DRY, WET
from spokehouse.operators.regression import fixed_effects_slopes
from spokehouse.rules import DEFAULT_RULES, Rules
from spokehouse.runtime.scratch import materialize

STRATUM_COLUMNS = ("year", "month", "is_weekend")
SEGMENT_DIMENSIONS = ("rider_type", "bike_type", "start_area", "start_station_key")
TEMPERATURE_BIN_C = 5

_MEASURES = ("temp_max_c", "precip_mm", "snowfall_cm", "wind_max_kmh")


def daily_trips(
    trips: DataFrame, dates: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Count trips with a non-null ID per day and ``group_keys``, and join the weather. Omit days with no trips."""
    # Subtracting the rare trips with a null ID lets Parquet statistics skip reading the widest column.
    count_deltas = trips.select(
        *group_keys, "date_key", lit(1).alias("trips")
    ).unionByName(
        trips.filter(col("trip_id").isNull()).select(
            *group_keys, "date_key", lit(-1).alias("trips")
        )
    )
    daily_counts = (
        count_deltas.groupBy(*group_keys, "date_key")
        .agg(F.sum("trips").alias("trips"))
        .filter(col("trips") > 0)
    )
    # Safe to broadcast: the date dimension has one row per day of the reporting period, regardless of data volume.
    with_weather = daily_counts.join(broadcast(dates), "date_key")
    return with_weather.select(
        *group_keys, "date_key", *STRATUM_COLUMNS, "precip_class", *_MEASURES, "trips"
    )


def get_matched_strata(
    daily_counts: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the strata that have both wet and dry days, weighted by the smaller of the two day counts."""
    is_wet = col("precip_class") == WET
    is_dry = col("precip_class") == DRY
    strata = daily_counts.groupBy(*group_keys, *STRATUM_COLUMNS).agg(
        count_if(is_wet).alias("n_wet"),
        count_if(is_dry).alias("n_dry"),
        avg(when(is_wet, ln("trips"))).alias("wet_log"),
        avg(when(is_dry, ln("trips"))).alias("dry_log"),
    )
    return strata.withColumn("weight", least("n_wet", "n_dry")).filter(
        col("weight") > 0
    )


def weather_effect(
    trips: DataFrame, dates: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the percentage change in trips on wet days, followed by dry days in each temperature band."""
    daily_counts = materialize(daily_trips(trips, dates))
    rain_effect = get_matched_strata(daily_counts).agg(
        lit(f"wet day (>= {rules.wet_mm:g} mm) vs dry day").alias("comparison"),
        _weighted_log_rain_effect().alias("effect"),
        count("*").alias("cells"),
        F.sum("n_wet").alias("days"),
    )
    # There are no more bands than days, so the result is small enough to sort in a single partition.
    effects = rain_effect.unionByName(
        _temperature_effects(daily_counts), allowMissingColumns=True
    ).coalesce(1)
    pct_change = round_half_away(_log_effect_to_percent(col("effect")), 1).alias(
        "pct_change_in_trips"
    )
    return effects.sortWithinPartitions(asc_nulls_first("band")).select(
        "comparison", pct_change, "cells", "days"
    )


def _temperature_effects(daily_counts: DataFrame) -> DataFrame:
    """Compare dry days with their stratum mean, by temperature band. Sub-zero and null temperatures share band -1."""
    temperature = col("temp_max_c")
    dry_days = daily_counts.filter(col("precip_class") == DRY).select(
        when(temperature >= 0, floor(temperature / TEMPERATURE_BIN_C))
        .otherwise(-1)
        .alias("band"),
        (
            ln("trips") - avg(ln("trips")).over(Window.partitionBy(*STRATUM_COLUMNS))
        ).alias("residual"),
    )
    lower_bound = col("band") * TEMPERATURE_BIN_C
    band_label = when(
        lower_bound >= 0,
        format_string("%d to %d", lower_bound, lower_bound + TEMPERATURE_BIN_C),
    ).otherwise("below 0")
    band_effects = dry_days.groupBy("band").agg(
        avg("residual").alias("effect"), count("*").alias("days")
    )
    return band_effects.withColumn(
        "comparison", format_string("dry day, max temp %s C, vs its month", band_label)
    )


def rain_adjusted_growth(trips: DataFrame, dates: DataFrame) -> DataFrame:
    """Return actual yearly trips and an estimate with no wet days, so a rainy year is not mistaken for a decline."""
    daily_counts = materialize(daily_trips(trips, dates))
    is_wet = col("precip_class") == WET
    yearly_counts = daily_counts.groupBy("year").agg(
        F.sum("trips").alias("trips"),
        count_if(is_wet).alias("wet_days"),
        total("trips", is_wet).alias("in_rain"),
    )
    lost_per_wet_trip = coalesce(
        get_matched_strata(daily_counts)
        .agg(expm1(-_weighted_log_rain_effect()))
        .scalar(),
        lit(0.0),
    )
    adjusted_counts = yearly_counts.withColumn(
        "dry_trips", col("trips") + col("in_rain") * lost_per_wet_trip
    ).drop("in_rain")
    year_window = Window.orderBy("year")
    growth_indices = {
        f"{name}_index": percent(name, first(name).over(year_window))
        for name in ("trips", "dry_trips")
    }
    return adjusted_counts.withColumns(growth_indices)


def rain_effect_by_segment(trips: DataFrame, dates: DataFrame) -> DataFrame:
    """Estimate the wet-to-dry trip ratio separately for each rider type, bike type, area and station."""
    with_string_dimensions = trips.withColumns(
        {name: col(name).cast("string") for name in SEGMENT_DIMENSIONS}
    )
    group_keys = ["dimension", "segment"]
    segmented = with_string_dimensions.unpivot(
        ["trip_id", "date_key"], list(SEGMENT_DIMENSIONS), *group_keys
    ).dropna(subset="segment")
    strata = get_matched_strata(daily_trips(segmented, dates, group_keys), group_keys)
    return strata.groupBy(*group_keys).agg(
        count("*").alias("cells"),
        F.sum("n_wet").alias("wet_days"),
        exp(_weighted_log_rain_effect()).alias("wet_to_dry_ratio"),
    )


def rain_effect_interval(
    trips: DataFrame,
    dates: DataFrame,
    confidence: float = 0.95,
    resamples: int = 5000,
    min_strata: int = 20,
) -> DataFrame:
    """Estimate the rain effect in percent, with a percentile bootstrap confidence interval over the matched strata.

    Sampling hashes the resample number and stratum index, so the bounds are deterministic. With
    fewer than ``min_strata`` strata the bootstrap is unreliable, and the bounds are null.
    """
    index_columns = {
        "slot": row_number().over(Window.orderBy(*STRATUM_COLUMNS)) - 1,
        "slots": count("*").over(Window.orderBy()),
    }
    strata = materialize(
        get_matched_strata(daily_trips(trips, dates)).withColumns(index_columns)
    )
    draws = (
        strata.filter(col("slots") >= min_strata)
        .withColumn("resample", explode(sequence(lit(1), lit(resamples))))
        .select(
            "resample", pmod(xxhash64("resample", "slot"), col("slots")).alias("slot")
        )
    )
    # Safe to broadcast: there are at most two strata per month of the reporting period.
    bootstrap_effects = (
        draws.join(broadcast(strata), "slot")
        .groupBy("resample")
        .agg(_weighted_log_rain_effect().alias("effect"))
    )
    tail_probability = (1 - confidence) / 2
    bounds = bootstrap_effects.agg(
        percentile(
            _log_effect_to_percent(col("effect")),
            [tail_probability, 1 - tail_probability],
        )
    ).scalar()
    estimate = strata.agg(
        count("*").alias("cells"),
        _log_effect_to_percent(_weighted_log_rain_effect()).alias(
            "pct_change_in_trips"
        ),
    )
    return estimate.withColumns({"pct_low": bounds[0], "pct_high": bounds[1]})


def weather_regression(trips: DataFrame, dates: DataFrame) -> DataFrame:
    """Estimate the joint effects of rain, temperature, snow and wind by least squares with stratum fixed effects."""
    regressors = {
        **{
            name: (col("precip_class") == name).cast("double")
            for name in (WET, DRIZZLE)
        },
        **{name: col(name) for name in ("temp_max_c", "snowfall_cm", "wind_max_kmh")},
    }
    daily_counts = daily_trips(trips, dates).dropna(subset=list(_MEASURES))
    return fixed_effects_slopes(
        daily_counts, ln("trips"), regressors, STRATUM_COLUMNS
    ).select(
        "term",
        "coefficient",
        _log_effect_to_percent(col("coefficient")).alias("pct_change_per_unit"),
        col("observations").alias("days"),
    )


def _weighted_log_rain_effect() -> Column:
    return F.sum(col("weight") * (col("wet_log") - col("dry_log"))) / F.sum("weight")


def _log_effect_to_percent(log_effect: Column) -> Column:
    return 100 * expm1(log_effect)
