"""Land monthly trip archives and weather responses, and build a warehouse from them."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, format_string, lit

from spokehouse.analytics.audits import reconcile_trip_counts
from spokehouse.errors import DataQualityError
from spokehouse.functions.raw_values import percent_decode
from spokehouse.operators.joins import lookup_join
from spokehouse.plans.incremental import upsert_weather
from spokehouse.plans.warehouse import RAGGED_RECORDS, RawData, WarehouseBuild
from spokehouse.rules import DEFAULT_RULES, FILE_PREFIX, Rules
from spokehouse.runtime.scratch import materialize
from spokehouse.runtime.threads import run_concurrently
from spokehouse.sources import csv_files, raw_files
from spokehouse.sources.archives import OK, inspect_archives, unpack_archives
from spokehouse.sources.listings import (
    ARCHIVE_KEY,
    MONTH_KEY,
    landed_months,
    pending_archives,
)
from spokehouse.sources.schemas import (
    INPUT_SCHEMAS,
    TRIP_LAYOUTS,
    WEATHER_MEASURES,
    TripLayout,
    read_input,
)
from spokehouse.sources.store import TableStore
from spokehouse.sources.weather_responses import (
    validate_responses,
    explode_response_days,
)

# Tables in the trip landing zone: the raw CSV lines, and each month's ingestion status.
RECORDS = "records"
RECEIPTS = "receipts"
RECEIPT_COLUMNS = ("bucket_id", "month", "object_key", "status", "system", "data_rows")

# Tables in the weather landing zone.
WEATHER_DAYS = "days"
UNUSABLE_RESPONSES = "unusable_responses"

_MAX_FILTER_KEYS = 1000


@dataclass(frozen=True)
class Buckets:
    """Listings and archives from the source buckets, and the files landed by a previous ingest."""

    listings: DataFrame
    archives: DataFrame
    landed_files: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> Buckets:
        """Read the three raw Parquet tables in ``data_dir``."""
        table_names = ("bucket_listings", "trip_archives", "landed_files")
        return cls(*[read_input(spark, data_dir, name) for name in table_names])

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, bucket_id: int = 0
    ) -> Buckets:
        """Read a single bucket that Spark can list directly, or a folder of archives downloaded from one."""
        archives = spark.read.load(folder, "binaryFile", pathGlobFilter="*.zip").select(
            lit(bucket_id).cast("long").alias("bucket_id"),
            percent_decode("_metadata.file_name").alias("object_key"),
            col("content").alias("payload"),
        )
        listings = archives.select(
            "bucket_id", format_string("<Key>%s</Key>", "object_key").alias("body")
        )
        return cls(
            listings, archives, spark.createDataFrame([], INPUT_SCHEMAS["landed_files"])
        )


def land_archives(
    buckets: Buckets, landing: str, years: Iterable[int], strict: bool = False
) -> DataFrame:
    """Land every listed month of ``years`` that is not landed yet, and return a receipt for each.

    An archive that is missing or fails validation is skipped and retried on the next run.
    A ``strict`` run raises :class:`DataQualityError` instead, before it lands anything.
    """
    store = TableStore(buckets.listings.sparkSession, landing)
    landed = landed_months(buckets.landed_files)
    if RECEIPTS in store:
        landed = landed.unionByName(
            store.table(RECEIPTS).filter(col("status") == OK).select(*MONTH_KEY)
        )
    pending = materialize(pending_archives(buckets.listings, landed, years))

    archives = _filter_pending_archives(buckets.archives, pending)
    inspected = inspect_archives(
        lookup_join(archives, pending.select(*ARCHIVE_KEY), ARCHIVE_KEY, "left_semi")
    )
    statuses = pending.join(inspected, ARCHIVE_KEY, "left").fillna(
        {"status": "missing"}
    )
    receipts = materialize(statuses.select(*RECEIPT_COLUMNS))
    if strict and (
        failed := receipts.filter(col("status") != OK).orderBy(*MONTH_KEY).first()
    ):
        raise DataQualityError(
            f"archive {failed.object_key} of bucket {failed.bucket_id}: {failed.status}"
        )

    store_records(store, archives, receipts)
    store.merge(RECEIPTS, receipts, MONTH_KEY, cheap_to_repeat=True)
    store.commit()
    return receipts


def _filter_pending_archives(archives: DataFrame, pending: DataFrame) -> DataFrame:
    """Filter by pending key when there are few, as in a monthly run, so predicate pushdown skips old archives."""
    keys = [
        row[0]
        for row in pending.select("object_key").distinct().take(_MAX_FILTER_KEYS + 1)
    ]
    return (
        archives
        if len(keys) > _MAX_FILTER_KEYS
        else archives.filter(col("object_key").isin(keys))
    )


def store_records(store: TableStore, archives: DataFrame, receipts: DataFrame) -> None:
    """Append the lines of archives with an ok receipt, partitioned by system and month and sorted by bucket.

    Archives are shuffled while they are still compressed. ``bucket_id`` is a sort key rather than
    a partition column to avoid writing one small file per archive.
    """
    accepted = receipts.filter(col("status") == OK).select(
        *ARCHIVE_KEY, "system", "month"
    )
    sort_cols = ["system", "month", "bucket_id"]
    repartitioned = lookup_join(
        archives, accepted, ARCHIVE_KEY, "inner"
    ).repartitionByRange(*sort_cols)
    records = unpack_archives(repartitioned).sortWithinPartitions(*sort_cols, "line_no")
    store.append(RECORDS, records, partition_by=["system", "month"])


def landed_records(landing: TableStore, layout: TripLayout) -> DataFrame:
    """Parse the landed lines of one schema into its columns, as if they were read from monthly files."""
    file_name = concat(lit(FILE_PREFIX), "month", lit(".csv"))
    lines = landing.table(RECORDS).filter(col("system") == layout.system)
    with_file_metadata = lines.select(
        "bucket_id",
        concat(lit(f"trips/{layout.system}/"), file_name).alias("file_path"),
        file_name.alias("source_file"),
        "header",
        "line",
    )
    return csv_files.parse_lines(with_file_metadata, raw_files.header_mapping(layout))


def load_trip_files(
    spark: SparkSession, raw_folder: str, layout: TripLayout, report_to: str
) -> DataFrame:
    """Return one schema's valid CSV records, and write ragged ones with their file metadata to ``report_to``."""
    records = raw_files.read_trip_files(csv_files.CsvFolder(spark, raw_folder), layout)
    store = TableStore(spark, report_to)
    store.replace(
        RAGGED_RECORDS,
        csv_files.ragged_records(records, *raw_files.FILE_METADATA_COLUMNS),
    )
    store.commit()
    return csv_files.valid_records(records)


def land_weather(responses: DataFrame, landing: str) -> DataFrame:
    """Write each valid response as a CSV file with a header, record the invalid ones, and return the stored days."""
    store = TableStore(responses.sparkSession, landing)
    validated = materialize(validate_responses(responses))
    days = (
        explode_response_days(validated)
        .drop("fetched_at")
        .withColumnRenamed("obs_date", "time")
    )
    invalid = validated.filter(col("problem").isNotNull()).select(
        "response_id", "fetched_at", "problem"
    )
    store.replace(WEATHER_DAYS, days, partition_by=["response_id"], file_format="csv")
    store.replace(UNUSABLE_RESPONSES, invalid, file_format="csv")
    store.commit()
    return store.table(WEATHER_DAYS).withColumnRenamed("time", "obs_date")


def archives_to_warehouse(
    buckets: Buckets,
    responses: DataFrame,
    landing: str,
    location: str,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Land new data under ``landing``, build one warehouse from all buckets' files, and reconcile trip counts."""
    spark = responses.sparkSession

    def land_trips() -> RawData:
        land_archives(buckets, f"{landing}/trips", rules.years, strict)
        store = TableStore(spark, f"{landing}/trips")
        return RawData.from_records(
            *run_concurrently(
                spark, [partial(parse, store, layout) for layout in TRIP_LAYOUTS]
            )
        )

    def parse(store: TableStore, layout: TripLayout) -> DataFrame:
        previously_landed = raw_files.parse_landed_files(buckets.landed_files, layout)
        return previously_landed.unionByName(landed_records(store, layout))

    raw, daily_weather, _ = run_concurrently(
        spark,
        [
            land_trips,
            partial(upsert_weather, responses, f"{landing}/weather"),
            partial(land_weather, responses, f"{landing}/weather_responses"),
        ],
    )
    builder = WarehouseBuild(raw, location, rules, strict)
    builder.store.replace(
        "stg_weather", daily_weather.select("weather_date", *WEATHER_MEASURES.values())
    )
    builder.adopt("stg_weather")
    warehouse = builder.run()
    return reconcile_trip_counts(warehouse.stg_trips, warehouse.fct_trips)
