"""Growth, weather and ridership composition queries beyond the standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokehouse.analytics import dashboard, fleet, flows, growth, riders, weather
from spokehouse.models.staging import cast_legacy
from spokehouse.queries.shared import get_warehouse
from spokehouse.rules import DEFAULT_RULES
from spokehouse.sources.schemas import read_input


def same_station_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations active from the start of the analysis period to its end."""
    return growth.same_station_cohort(get_warehouse(spark, data_dir).dim_station)


def growth_indices_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the three growth indices into labelled series in long format."""
    warehouse = get_warehouse(spark, data_dir)
    return growth.unpivot_growth_indices(
        growth.like_for_like_growth(warehouse.valid_trips, warehouse.dim_station)
    )


def growth_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute growth to the same-station cohort, other home-area stations and newly added areas."""
    warehouse = get_warehouse(spark, data_dir)
    return growth.growth_decomposition(warehouse.valid_trips, warehouse.dim_station)


def daily_trips_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily valid trip counts with calendar and weather attributes."""
    warehouse = get_warehouse(spark, data_dir)
    return weather.daily_trips(warehouse.valid_trips, warehouse.dim_date)


def rain_matched_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare wet and dry days, stratified by month and day type."""
    return weather.get_matched_strata(daily_trips_weather(spark, data_dir))


def rain_effect_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rain effect by rider type, bike type, area and station."""
    warehouse = get_warehouse(spark, data_dir)
    return weather.rain_effect_by_segment(warehouse.valid_trips, warehouse.dim_date)


def rain_effect_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rain effect with a 95% confidence interval."""
    warehouse = get_warehouse(spark, data_dir)
    return weather.rain_effect_interval(warehouse.valid_trips, warehouse.dim_date)


def weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the joint effects of rain, temperature, snow and wind."""
    warehouse = get_warehouse(spark, data_dir)
    return weather.weather_regression(warehouse.valid_trips, warehouse.dim_date)


def hourly_profile_year(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_RULES.last_year
) -> DataFrame:
    """Return the hourly profile for ``year``, along with the available years."""
    profile = dashboard.hourly_profile(get_warehouse(spark, data_dir).valid_trips)
    return dashboard.filter_hourly_profile_by_year(profile, year)


def trip_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips for every combination of year, area, rider type and bike type."""
    return riders.trip_cube(get_warehouse(spark, data_dir).valid_trips)


def peak_bikes_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of bikes in concurrent use per day."""
    return flows.peak_bikes_in_use(get_warehouse(spark, data_dir).valid_trips)


def rain_adjusted_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly growth adjusted for trips lost to rain."""
    warehouse = get_warehouse(spark, data_dir)
    return weather.rain_adjusted_growth(warehouse.valid_trips, warehouse.dim_date)


def station_ramp_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of months each new station takes to reach steady-state ridership."""
    warehouse = get_warehouse(spark, data_dir)
    return growth.station_ramp_up(warehouse.valid_trips, warehouse.dim_station)


def fleet_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly utilisation per legacy bike and identify bikes that drop out of service."""
    return fleet.fleet_utilisation(
        cast_legacy(read_input(spark, data_dir, "trips_legacy"))
    )
