"""Ingestion queries that turn bucket listings, archives and weather API responses into landed data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokehouse.plans import ingest
from spokehouse.rules import DEFAULT_RULES
from spokehouse.runtime.scratch import scratch_path
from spokehouse.sources import archives, listings, raw_files
from spokehouse.sources.schemas import read_input


def pending_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed monthly archives that have not been landed yet."""
    buckets = ingest.Buckets.from_tables(spark, data_dir)
    landed_months = listings.landed_months(buckets.landed_files)
    return listings.pending_archives(
        buckets.listings, landed_months, DEFAULT_RULES.years
    )


def archive_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive's status, schema and record count."""
    return archives.inspect_archives(read_input(spark, data_dir, "trip_archives"))


def landed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift for each landed file."""
    return raw_files.schema_drift(read_input(spark, data_dir, "landed_files"))


def ingest_trip_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the pending archives and return the ingestion result for each."""
    buckets = ingest.Buckets.from_tables(spark, data_dir)
    return ingest.land_archives(
        buckets, scratch_path(spark, "landing"), DEFAULT_RULES.years
    )


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the valid weather responses as CSV and read back the daily rows."""
    return ingest.land_weather(
        read_input(spark, data_dir, "weather_responses"), scratch_path(spark, "weather")
    )


def archives_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all inputs, build a warehouse from them and return its reconciliation report."""
    return ingest.archives_to_warehouse(
        ingest.Buckets.from_tables(spark, data_dir),
        read_input(spark, data_dir, "weather_responses"),
        scratch_path(spark, "landing"),
        scratch_path(spark, "warehouse"),
    )
