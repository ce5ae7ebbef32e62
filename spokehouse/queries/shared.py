"""A cached warehouse shared by a session's queries to avoid rebuilding it for each one."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from spokehouse.plans.warehouse import RawData, WarehouseBuild
from spokehouse.rules import DEFAULT_RULES, FILE_PREFIX
from spokehouse.runtime.filesystem import Location
from spokehouse.runtime.scratch import scratch_path
from spokehouse.sources.schemas import input_path

_RAW_TABLES = ("trips_legacy", "trips_current", "weather_daily")


def get_warehouse(spark: SparkSession, data_dir: str) -> WarehouseBuild:
    """Return this session's cached warehouse for ``data_dir``.

    Tables are built lazily on first access. A new warehouse is created if the raw files have
    changed or the shared scratch folder has been deleted.
    """
    input_paths = [Location(spark, input_path(data_dir, name)) for name in _RAW_TABLES]
    cache_key = (
        spark,
        str(data_dir),
        tuple(path.fingerprint() for path in input_paths if path.exists()),
    )
    store = _create_warehouse(*cache_key).store
    if store.names and not Location(spark, store.location).exists():
        _create_warehouse.cache_clear()
    return _create_warehouse(*cache_key)


def split_at_last_year(spark: SparkSession, data_dir: str) -> tuple[RawData, RawData]:
    """Return two batches: trip files before the period's final year (with all weather), and the other trip files."""
    raw = RawData.from_tables(spark, data_dir)
    is_historical = col("source_file") < f"{FILE_PREFIX}{DEFAULT_RULES.last_year}01"
    initial_batch = RawData(
        raw.legacy.filter(is_historical), raw.current.filter(is_historical), raw.weather
    )
    return initial_batch, RawData(
        raw.legacy.filter(~is_historical), raw.current.filter(~is_historical)
    )


@lru_cache(maxsize=8)
def _create_warehouse(
    spark: SparkSession, data_dir: str, fingerprints: tuple
) -> WarehouseBuild:
    return WarehouseBuild(
        RawData.from_tables(spark, data_dir), scratch_path(spark, "warehouse")
    )
