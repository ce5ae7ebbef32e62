"""Parse weather API responses: JSON whose ``daily`` object contains one parallel array per measure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    get,
    is_variant_null,
    lit,
    make_dt_interval,
    posexplode,
    schema_of_variant,
    sha2,
    unix_millis,
    when,
    xxhash64,
)

from spokehouse.functions.raw_values import is_date
from spokehouse.functions.times import local_timestamp_literal
from spokehouse.sources.schemas import WEATHER_MEASURES

# Series are declared as variants so that their JSON types can be checked before any coercion.
_DAILY = ", ".join(f"{name}: variant" for name in ("time", *WEATHER_MEASURES))
_WRAPPED_RESPONSE_SCHEMA = (
    f"items array<struct<daily: struct<{_DAILY}>>>, corrupt string"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_NUMERIC_ARRAY_PATTERN = r"\AARRAY<(VOID|BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))>\z"


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``.json`` file in ``folder`` as a response, using its UTC modification time as ``fetched_at``."""
    modified_at = col("_metadata.file_modification_time")
    since_epoch = make_dt_interval(
        secs=unix_millis(modified_at).cast("decimal(18,0)") / 1000
    )
    return spark.read.text(folder, wholetext=True, pathGlobFilter="*.json").select(
        xxhash64("_metadata.file_name", modified_at).alias("response_id"),
        (local_timestamp_literal("1970-01-01") + since_epoch).alias("fetched_at"),
        col("value").alias("body"),
    )


def validate_responses(responses_df: DataFrame) -> DataFrame:
    """Replace ``body`` with its typed arrays and a ``problem`` column that is null for valid responses."""
    # The JSON parser stops after one value. Wrapping the body between two sentinels verifies that it is
    # exactly one complete value. The sentinels contain the body's own hash, so it cannot forge them.
    digest = sha2("body", 256)
    sentinel = concat(lit('{"daily":{"time":"'), digest, lit('"}}'))
    wrapped_json = concat(
        lit('{"items":['), sentinel, lit(","), "body", lit(","), sentinel, lit("]}")
    )
    parsed_df = responses_df.withColumn(
        "_parsed",
        from_json(wrapped_json, _WRAPPED_RESPONSE_SCHEMA, _STRICT_JSON_OPTIONS),
    )
    items = col("_parsed.items")
    has_start_sentinel, has_end_sentinel = (
        get(items, index).daily["time"].try_cast("string") == digest for index in (0, 2)
    )
    is_complete = (
        col("_parsed.corrupt").isNull()
        & (array_size(items) == 3)
        & has_start_sentinel
        & has_end_sentinel
    )
    daily = get(items, 1).daily
    typed_df = parsed_df.withColumns(
        {
            "time": daily["time"].try_cast("array<string>"),
            **{
                name: daily[name].try_cast("array<double>") for name in WEATHER_MEASURES
            },
        }
    )

    has_valid_dates = forall("time", lambda day: is_date(day).eqNullSafe(True))
    validation_errors = [
        when(~is_complete.eqNullSafe(True), "not one whole JSON object"),
        when(~has_valid_dates.eqNullSafe(True), "no daily array of dates"),
        *[_validate_measure(name, daily[name]) for name in WEATHER_MEASURES],
    ]
    return typed_df.withColumn("problem", coalesce(*validation_errors)).drop(
        "body", "_parsed"
    )


def _validate_measure(name: str, series: Column) -> Column:
    is_numeric = is_variant_null(series) | schema_of_variant(series).rlike(
        _NUMERIC_ARRAY_PATTERN
    )
    is_too_short = array_size(name) < array_size("time")
    return when(~is_numeric, f"{name} is not an array of numbers").when(
        is_too_short, f"{name} is too short"
    )


def explode_response_days(validated_df: DataFrame) -> DataFrame:
    """Explode each valid response into one row per date entry, with its 1-based ``position``."""
    days_df = validated_df.filter(col("problem").isNull()).select(
        "*", posexplode("time").alias("index", "day")
    )
    return days_df.select(
        "response_id",
        "fetched_at",
        (col("index") + 1).cast("long").alias("position"),
        col("day").cast("date").alias("obs_date"),
        *[get(name, col("index")).alias(name) for name in WEATHER_MEASURES],
    )
