"""Schemas of the raw feeds. All trip and weather values arrive as strings and are cast in staging."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spokehouse.rules import CURRENT, LEGACY


@dataclass(frozen=True)
class TripLayout:
    """One of the two schemas in which monthly trip files are published.

    Attributes:
        system: The schema's name.
        columns: Column names in published order. The first column identifies the schema.
        times, coordinates: The timestamp and coordinate columns to cast in staging.
        word_separator: The separator that the CSV header uses in place of underscores.
    """

    system: str
    columns: tuple[str, ...]
    times: tuple[str, ...]
    coordinates: tuple[str, ...]
    word_separator: str

    @property
    def header(self) -> tuple[str, ...]:
        return tuple(name.replace("_", self.word_separator) for name in self.columns)


LEGACY_LAYOUT = TripLayout(
    system=LEGACY,
    columns=(
        "tripduration",
        "starttime",
        "stoptime",
        "start_station_id",
        "start_station_name",
        "start_station_latitude",
        "start_station_longitude",
        "end_station_id",
        "end_station_name",
        "end_station_latitude",
        "end_station_longitude",
        "bikeid",
        "usertype",
        "birth_year",
        "gender",
    ),
    times=("starttime", "stoptime"),
    coordinates=(
        "start_station_latitude",
        "start_station_longitude",
        "end_station_latitude",
        "end_station_longitude",
    ),
    word_separator=" ",
)

CURRENT_LAYOUT = TripLayout(
    system=CURRENT,
    columns=(
        "ride_id",
        "rideable_type",
        "started_at",
        "ended_at",
        "start_station_name",
        "start_station_id",
        "end_station_name",
        "end_station_id",
        "start_lat",
        "start_lng",
        "end_lat",
        "end_lng",
        "member_casual",
    ),
    times=("started_at", "ended_at"),
    coordinates=("start_lat", "start_lng", "end_lat", "end_lng"),
    word_separator="_",
)

TRIP_LAYOUTS = (LEGACY_LAYOUT, CURRENT_LAYOUT)

# Maps the weather API's daily measures to warehouse column names.
WEATHER_MEASURES = {
    "temperature_2m_max": "temp_max_c",
    "temperature_2m_min": "temp_min_c",
    "precipitation_sum": "precip_mm",
    "snowfall_sum": "snowfall_cm",
    "wind_speed_10m_max": "wind_max_kmh",
}


def _string_schema(names: Iterable[str]) -> str:
    return ", ".join(f"{name} string" for name in names)


INPUT_SCHEMAS = {
    "trips_legacy": _string_schema([*LEGACY_LAYOUT.columns, "source_file"]),
    "trips_current": _string_schema([*CURRENT_LAYOUT.columns, "source_file"]),
    "weather_daily": _string_schema(["obs_date", *WEATHER_MEASURES]),
    "weather_responses": "response_id bigint, fetched_at timestamp_ntz, body string",
    "bucket_listings": "bucket_id bigint, page_no bigint, body string",
    "trip_archives": "bucket_id bigint, object_key string, payload binary",
    "landed_files": "bucket_id bigint, file_path string, body string",
}


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table from ``data_dir`` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))
