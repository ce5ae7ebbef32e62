"""Forecast daily station departures top-down: the network forecast multiplied by each station's share.

Most stations have too few daily trips to estimate seasonal or weather effects, so these are modelled network-wide.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    datediff,
    desc,
    exp,
    explode,
    least,
    lit,
    log1p,
    sequence,
)

from spokehouse.analytics.outages import daily_departures
from spokehouse.functions.numbers import total
from spokehouse.learning.linear import bends, clamp, fit, indicators
from spokehouse.models.weather import DRIZZLE, WET
from spokehouse.rules import DEFAULT_RULES, Rules
from spokehouse.runtime.scratch import materialize

# Half-life of the exponential decay applied to past trips when computing station shares.
_SHARE_HALF_LIFE_DAYS = 240

# Enough regularisation to stabilise the coefficients of features that are collinear in a short history.
_REG_PARAM = 0.01


def forecast_station_demand(
    trips: DataFrame, dates: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Forecast each day of ``rules.last_year`` for every station with a departure in the previous December.

    The output also includes actual departures and a constant baseline, the previous year's daily mean.
    Training uses only trips before the forecast year; that year's weather is assumed to be known.
    """
    year = rules.last_year
    history = materialize(daily_departures(trips.filter(col("year") < year)))
    network_totals = materialize(
        history.groupBy("date_key").agg(F.sum("departures").alias("network_trips"))
    )

    forecast_dates = sequence(lit(date(year, 1, 1)), lit(date(year, 12, 31)))
    spine = _compute_station_shares(history, network_totals, year).withColumn(
        "date_key", explode(forecast_dates)
    )
    # Small enough to broadcast: one row per day of the year.
    network_forecast = broadcast(_forecast_network_demand(network_totals, dates, rules))
    actuals = daily_departures(trips.filter(col("year") == year))
    return (
        spine.join(network_forecast, "date_key")
        .join(actuals, ["station_key", "date_key"], "left")
        .select(
            "station_key",
            "date_key",
            coalesce("departures", lit(0)).alias("actual_trips"),
            "baseline_trips",
            (col("share") * col("expected_trips")).alias("predicted_trips"),
        )
    )


def _compute_station_shares(
    history: DataFrame, network_totals: DataFrame, year: int
) -> DataFrame:
    """Compute each active station's recency-weighted share of network trips since its first departure date."""
    decay_weight = F.pow(
        lit(0.5), datediff(lit(date(year, 1, 1)), "date_key") / _SHARE_HALF_LIFE_DAYS
    )
    days_in_prior_year = (date(year, 1, 1) - date(year - 1, 1, 1)).days
    station_stats = history.groupBy("station_key").agg(
        F.min("date_key").alias("date_key"),
        F.max("date_key").alias("last_day"),
        F.sum(decay_weight * col("departures")).alias("recent"),
        (
            total("departures", F.year("date_key") == year - 1) / days_in_prior_year
        ).alias("baseline_trips"),
    )
    reverse_cumsum = F.sum(decay_weight * col("network_trips")).over(
        Window.orderBy(desc("date_key"))
    )
    return (
        station_stats.filter(col("last_day") >= date(year - 1, 12, 1))
        .join(
            network_totals.select(
                "date_key", reverse_cumsum.alias("recent_everywhere")
            ),
            "date_key",
        )
        .select(
            "station_key",
            "baseline_trips",
            (col("recent") / col("recent_everywhere")).alias("share"),
        )
    )


def _forecast_network_demand(
    network_totals: DataFrame, dates: DataFrame, rules: Rules
) -> DataFrame:
    """Predict daily ``expected_trips`` with a Poisson regression on calendar and weather features.

    Training starts on the network's first day, and the forecast assumes the previous year's demand level.
    Each month has its own regularised coefficient, so months missing from the history default to the
    average. Predictions are capped at the highest observed daily total.
    """
    first_day, max_daily_trips = network_totals.agg(
        F.min("date_key"), F.max("network_trips")
    ).first()
    imputed_weather = {
        name: clamp(
            coalesce(name, avg(name).over(Window.partitionBy("month")), lit(0.0)),
            low,
            high,
        )
        for name, (low, high) in {
            "temp_max_c": (-20, 45),
            "snowfall_cm": (0, 20),
            "wind_max_kmh": (0, 100),
        }.items()
    }
    days = dates.withColumns(imputed_weather)
    features = [
        *indicators(col("year"), range(rules.first_year, rules.last_year - 1)),
        *indicators(col("month"), range(1, 13)),
        *indicators(col("iso_dow"), (6, 7)),
        *indicators(col("precip_class"), (WET, DRIZZLE)),
        *bends(col("temp_max_c") / 10, (0.5, 2.5)),
        log1p("snowfall_cm"),
        col("wind_max_kmh") / 10,
    ]
    in_training_period = (col("date_key") >= lit(first_day).cast("date")) & (
        col("year") < rules.last_year
    )
    observed = days.filter(in_training_period).join(network_totals, "date_key", "left")
    training_data = observed.withColumns(
        {"label": coalesce("network_trips", lit(0)), "weight": lit(1)}
    )
    log_trips = coalesce(fit(training_data, features, "poisson", _REG_PARAM), lit(0.0))
    expected_trips = exp(least(log_trips, lit(math.log(max_daily_trips or 1))))
    return days.filter(col("year") == rules.last_year).select(
        "date_key", expected_trips.alias("expected_trips")
    )
