"""Stage daily weather observations and build the date dimension that includes them."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_add, lit, month, weekday, when

from spokehouse.errors import DataQualityError
from spokehouse.functions.raw_values import empty_as_null, is_date, is_decimal
from spokehouse.functions.times import is_weekend, year_of
from spokehouse.rules import DEFAULT_RULES, Rules
from spokehouse.sources.schemas import WEATHER_MEASURES

WET, DRIZZLE, DRY = "wet", "drizzle", "dry"


def stage_weather(raw: DataFrame) -> DataFrame:
    """Cast well-formed daily rows to the staging schema. Missing measures stay null and never default to zero."""
    return raw.filter(_is_well_formed()).select(
        col("obs_date").try_cast("date").alias("weather_date"),
        *[
            empty_as_null(name).try_cast("double").alias(staged_name)
            for name, staged_name in WEATHER_MEASURES.items()
        ],
    )


def malformed_weather(raw: DataFrame) -> DataFrame:
    """Return the raw rows rejected by :func:`stage_weather`."""
    return raw.filter(~_is_well_formed())


def require_well_formed_weather(quarantined: DataFrame) -> None:
    """Raise :class:`DataQualityError` with an example row if any weather rows are quarantined."""
    example = quarantined.orderBy("obs_date").first()
    if example is not None:
        raise DataQualityError(f"malformed weather values, first in {example.asDict()}")


def _is_well_formed() -> Column:
    measure_checks = [
        coalesce(is_decimal(empty_as_null(name)), lit(True))
        for name in WEATHER_MEASURES
    ]
    return reduce(
        operator.and_, measure_checks, coalesce(is_date("obs_date"), lit(False))
    )


def build_date_spine(spark: SparkSession, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Generate one ``date_key`` per day of the reporting period."""
    days = spark.range(0, (rules.last_day - rules.first_day).days + 1, numPartitions=1)
    return days.select(
        date_add(lit(rules.first_day), col("id").cast("int")).alias("date_key")
    )


def build_date_dimension(weather: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Join each day of the reporting period to its weather. Days with null precipitation default to ``DRIZZLE``."""
    days = build_date_spine(weather.sparkSession, rules).join(
        weather, col("date_key") == col("weather_date"), "left"
    )
    precipitation = col("precip_mm")
    precip_class = when(precipitation >= rules.wet_mm, WET).when(
        precipitation < rules.dry_mm, DRY
    )
    return days.select(
        "date_key",
        year_of("date_key").alias("year"),
        month("date_key").cast("long").alias("month"),
        (weekday("date_key") + 1).cast("long").alias("iso_dow"),
        is_weekend("date_key").alias("is_weekend"),
        *WEATHER_MEASURES.values(),
        precip_class.otherwise(DRIZZLE).alias("precip_class"),
    )
