"""Builders for small test tables. All rides, docks and names are synthetic."""

from __future__ import annotations

import csv
import io
import math
import zipfile
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokehouse.sources.schemas import INPUT_SCHEMAS, TripLayout

DEGREES_PER_METRE = math.degrees(1 / 6_371_000)


class Dock(NamedTuple):
    source_id: str | None
    name: str | None = "Quay"
    lat: float | None = 40.8
    lng: float | None = -74.1


QUAY_DOCK = Dock("JC1")
MILL_DOCK = Dock("JC2", "Mill", 40.81)


def distance_metres(lat1: float, lng1: float, lat2: float, lng2: float) -> float:
    def to_unit_vector(lat: float, lng: float) -> tuple[float, ...]:
        lat, lng = math.radians(lat), math.radians(lng)
        return (
            math.cos(lat) * math.cos(lng),
            math.cos(lat) * math.sin(lng),
            math.sin(lat),
        )

    return (
        2
        * 6_371_000
        * math.asin(
            min(
                1, math.dist(to_unit_vector(lat1, lng1), to_unit_vector(lat2, lng2)) / 2
            )
        )
    )


def make_arrow_table(schema_ddl: str, rows: Iterable[tuple | Mapping]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema_ddl, rows), StructType.fromDDL(schema_ddl)
    )


def make_raw_df(
    spark: SparkSession, name: str, rows: Iterable[tuple | Mapping] = ()
) -> DataFrame:
    return make_df(spark, INPUT_SCHEMAS[name], rows)


def write_tables(folder: Path, **tables: Iterable[tuple | Mapping]) -> str:
    """Write all raw tables to ``folder`` and return its path. Unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema_ddl in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema_ddl, tables.get(name, ())),
            folder / f"{name}.parquet",
        )
    return str(folder)


def ride(
    ride_id: str | None,
    start: str,
    a: Dock = QUAY_DOCK,
    b: Dock = MILL_DOCK,
    seconds: float = 600,
    **other,
) -> dict:
    """Build a current-schema row whose source file matches its start month."""
    row = {
        "ride_id": ride_id,
        "rideable_type": "classic_bike",
        "member_casual": "member",
    }
    return {
        **row,
        "started_at": start,
        "ended_at": _add_seconds(start, seconds),
        **_endpoint_columns(start, a, b, "lat", "lng"),
        **other,
    }


def legacy_trip(
    start: str, a: Dock = QUAY_DOCK, b: Dock = MILL_DOCK, seconds: float = 600, **other
) -> dict:
    """Build a legacy-schema row whose source file matches its start month."""
    row = {
        "tripduration": str(seconds),
        "bikeid": "1",
        "usertype": "Subscriber",
        "birth_year": "1980",
        "gender": "0",
    }
    endpoints = _endpoint_columns(start, a, b, "station_latitude", "station_longitude")
    return {
        **row,
        "starttime": start,
        "stoptime": _add_seconds(start, seconds),
        **endpoints,
        **other,
    }


def _add_seconds(start: str, seconds: float) -> str:
    return str(datetime.fromisoformat(start) + timedelta(seconds=seconds))


def _endpoint_columns(
    start: str, a: Dock, b: Dock, lat_suffix: str, lng_suffix: str
) -> dict:
    columns = {"source_file": f"JC-{start[:4]}{start[5:7]}.csv"}
    for endpoint, dock in (("start", a), ("end", b)):
        for suffix, value in zip(
            ("station_id", "station_name", lat_suffix, lng_suffix), dock
        ):
            columns[f"{endpoint}_{suffix}"] = None if value is None else str(value)
    return columns


def make_csv_text(layout: TripLayout, rows: Iterable[Mapping]) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator="\n")
    writer.writerows(
        [layout.header, *([row[name] for name in layout.columns] for row in rows)]
    )
    return buffer.getvalue()


def make_zip(members: Mapping[str, str]) -> bytes:
    payload = io.BytesIO()
    with zipfile.ZipFile(payload, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return payload.getvalue()


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def collect_column(df: DataFrame, name: str) -> list:
    return [row[0] for row in df.select(name).collect()]


def collect_dict(df: DataFrame, key: str, *value_columns: str) -> dict:
    """Collect ``df`` into a dict by ``key``. Values are tuples if several value columns are given."""
    return {
        row[0]: row[1] if len(value_columns) == 1 else tuple(row[1:])
        for row in df.select(key, *value_columns).collect()
    }
