"""Read the landed CSV files: monthly trips in two schemas, and daily weather.

A raw directory contains ``weather.csv`` and ``trips/<system>/<monthly file>.csv``, the latter optionally
under ``bucket_id=<n>`` partition directories. A file may also be a Spark output directory of part
files with headers, named either after the file or ``source_file=<name>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_intersect,
    array_join,
    array_size,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    substring_index,
    when,
)

from spokehouse.functions import csv_text
from spokehouse.functions.raw_values import percent_decode
from spokehouse.rules import CURRENT, LEGACY
from spokehouse.sources import csv_files
from spokehouse.sources.schemas import (
    CURRENT_LAYOUT,
    LEGACY_LAYOUT,
    WEATHER_MEASURES,
    TripLayout,
)

FILE_METADATA_COLUMNS = ("bucket_id", "file_path")
WEATHER_HEADER = {"obs_date": "time", **{name: name for name in WEATHER_MEASURES}}

_BUCKET_FOLDER_PATTERN = r"\A(?:bucket_id=(-?\d+)/)?"


def header_mapping(layout: TripLayout) -> dict[str, str]:
    return dict(zip(layout.columns, layout.header))


def read_trip_files(folder: csv_files.CsvFolder, layout: TripLayout) -> DataFrame:
    """Read all trip files for one schema, adding ``bucket_id``, ``file_path`` and ``source_file``."""
    return folder.read(
        rf"{_BUCKET_FOLDER_PATTERN}trips/{layout.system}/.*\.csv\z",
        header_mapping(layout),
        _extract_file_metadata,
    )


def read_weather_file(folder: csv_files.CsvFolder) -> DataFrame:
    """Read the weather file, renaming its ``time`` column to ``obs_date``."""
    return folder.read(
        r"\Aweather\.csv(/.*\.csv)?\z", WEATHER_HEADER, _extract_file_metadata
    )


def _extract_file_metadata(path: Column) -> dict[str, Column]:
    name = regexp_extract(path, r"trips/[^/]+/([^/]+)", 1)
    partition_value = percent_decode(substring_index(name, "=", -1))
    return {
        "bucket_id": regexp_extract(path, _BUCKET_FOLDER_PATTERN, 1).try_cast("long"),
        "file_path": regexp_replace(path, _BUCKET_FOLDER_PATTERN, ""),
        "source_file": when(name.startswith("source_file="), partition_value).otherwise(
            name
        ),
    }


def parse_landed_files(landed_files: DataFrame, layout: TripLayout) -> DataFrame:
    """Parse trips like :func:`read_trip_files`, from a DataFrame with each file's contents in ``body``."""
    files = landed_files.filter(col("file_path").startswith(f"trips/{layout.system}/"))
    with_source_file = files.withColumn(
        "source_file", substring_index("file_path", "/", -1)
    )
    return csv_files.parse_bodies(with_source_file, header_mapping(layout))


def schema_drift(landed_files: DataFrame) -> DataFrame:
    """Report each file's missing, extra and reordered columns, and its total and ragged record counts."""
    is_legacy = col("file_path").startswith(f"trips/{LEGACY}/")
    files = landed_files.select(
        *FILE_METADATA_COLUMNS,
        when(is_legacy, LEGACY).otherwise(CURRENT).alias("system"),
        when(is_legacy, lit(list(LEGACY_LAYOUT.header)))
        .otherwise(lit(list(CURRENT_LAYOUT.header)))
        .alias("expected"),
        csv_text.parse_header(csv_text.first_line("body")).alias("found"),
        F.filter(
            csv_text.split_lines("body"), lambda line, index: (index > 0) & (line != "")
        ).alias("lines"),
    )

    def is_ragged(line: Column) -> Column:
        return ~array_size(csv_text.split_fields(line)).eqNullSafe(size("found"))

    extra_columns = F.filter("found", lambda name: ~array_contains("expected", name))
    return files.select(
        *FILE_METADATA_COLUMNS,
        "system",
        array_join(array_except("expected", "found"), ",").alias("missing_columns"),
        array_join(extra_columns, ",").alias("extra_columns"),
        (
            array_intersect("found", "expected") != array_intersect("expected", "found")
        ).alias("is_reordered"),
        size("lines").cast("long").alias("records"),
        size(F.filter("lines", is_ragged)).cast("long").alias("ragged_records"),
    )
