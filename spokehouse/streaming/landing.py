"""Ingest archives as they arrive in the buckets, without waiting for a bucket listing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.streaming import StreamingQuery

from spokehouse.plans.ingest import RECEIPT_COLUMNS, RECORDS, store_records
from spokehouse.runtime.scratch import materialize
from spokehouse.sources.archives import OK, inspect_archives
from spokehouse.sources.listings import ARCHIVE_KEY, MONTH_KEY, filter_trip_archives
from spokehouse.sources.store import TableStore
from spokehouse.streaming.feeds import start_store_sink

INSPECTIONS = "inspections"


def land_arriving_archives(
    archives: DataFrame,
    landing_path: str,
    years: Iterable[int],
    every: str | None = None,
) -> StreamingQuery:
    """For each bucket and month, ingest the eligible archive with the lowest object key seen so far.

    An archive with a lower key supersedes the month's records even if it fails inspection, matching
    batch ingestion. All inspection results are stored, so failures are reported without stopping the stream.
    """
    return start_store_sink(
        filter_trip_archives(archives, years), landing_path, _land_batch, every
    )


def month_receipts(landing_store: TableStore) -> DataFrame:
    """Return the selected archive's inspection result and the eligible ``archives`` count per bucket and month."""
    return _select_archive_per_month(landing_store.table(INSPECTIONS))


def _land_batch(store: TableStore, archives: DataFrame) -> None:
    inspections_df = inspect_archives(archives)
    existing_df = (
        store.table(INSPECTIONS) if INSPECTIONS in store else inspections_df.limit(0)
    )
    store.append(
        INSPECTIONS,
        inspections_df.join(existing_df.select(*ARCHIVE_KEY), ARCHIVE_KEY, "left_anti"),
    )
    new_df = store.last_write(INSPECTIONS)

    previous_selection_df = _select_archive_per_month(
        existing_df.join(new_df, MONTH_KEY, "left_semi")
    ).select(
        *MONTH_KEY,
        col("object_key").alias("held_key"),
        col("status").alias("held_status"),
    )
    has_lowest_key = col("held_key").isNull() | (col("object_key") < col("held_key"))
    selected_df = materialize(
        _select_archive_per_month(new_df)
        .join(previous_selection_df, MONTH_KEY, "left")
        .filter(has_lowest_key)
    )

    superseded_months_df = selected_df.filter(col("held_status") == OK).select(
        *MONTH_KEY
    )
    if not superseded_months_df.isEmpty():
        store.retract(RECORDS, superseded_months_df)
    store_records(store, archives.drop("month"), selected_df)


def _select_archive_per_month(inspections_df: DataFrame) -> DataFrame:
    inspection_result = struct(
        *[name for name in RECEIPT_COLUMNS if name not in MONTH_KEY]
    )
    monthly_df = inspections_df.groupBy(*MONTH_KEY).agg(
        F.min(inspection_result).alias("lowest"), count("*").alias("archives")
    )
    return monthly_df.select(*MONTH_KEY, "lowest.*", "archives")
