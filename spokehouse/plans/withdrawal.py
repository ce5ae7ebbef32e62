"""Roll back faulty monthly files from the stored trips, as if they had never been loaded.

No raw files are read. Staging retains the copies superseded during cross-file deduplication, so a
trip whose file is withdrawn falls back to the highest-precedence remaining copy. Legacy trip ids are
assigned within each file month, so withdrawing whole months does not change any other ids.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from spokehouse.functions.raw_values import extract_file_month
from spokehouse.models.staging import file_precedence
from spokehouse.operators.joins import join_null_safe, lookup_join
from spokehouse.operators.ordered import first_per_key
from spokehouse.plans.incremental import DELIVERED_TRIPS, TRIP_KEY, merged_trips
from spokehouse.plans.refresh import record_changes
from spokehouse.plans.warehouse import (
    LEGACY_ROWS,
    LOADED_FILES,
    QUARANTINED_TRIPS,
    RAGGED_RECORDS,
    SUPERSEDED_COPIES,
    RawData,
    Warehouse,
    WarehouseBuild,
)
from spokehouse.runtime.scratch import materialize, short_lived_scratch
from spokehouse.runtime.threads import run_concurrently
from spokehouse.sources.store import TableStore

WITHDRAWAL_LOG = "withdrawal_log"
_LOG_COLUMNS = "system string, trip_id string, old_source_file string, new_source_file string, change string, version int"


def withdraw_files(
    spark: SparkSession, location: str, months: Sequence[str]
) -> TableStore:
    """Withdraw all files for the given ``yyyyMM`` months, in both systems, and return the updated store.

    ``location`` holds either merged deliveries or a warehouse, whose downstream tables are updated as
    in a refresh. The trips, the log and the list of loaded files change in one commit, after
    which corrected files can be delivered under the same names. Months that are not loaded are
    ignored, so the job is idempotent.
    """
    if invalid_months := [
        month for month in months if not re.fullmatch("[0-9]{6}", month)
    ]:
        raise ValueError(f"months are written as yyyyMM, unlike {invalid_months}")
    store = TableStore(spark, location)
    if LOADED_FILES not in store:
        raise FileNotFoundError(f"no staged trips have been published at {location}")
    if SUPERSEDED_COPIES not in store:
        raise FileNotFoundError(
            f"{location} was built without {SUPERSEDED_COPIES}; build it again first"
        )
    if not (months := sorted(set(months) & set(loaded_months(store)))):
        return store

    with short_lived_scratch(spark):
        if DELIVERED_TRIPS in store:
            copies = store.table(SUPERSEDED_COPIES).unionByName(
                store.table(DELIVERED_TRIPS)
            )
            _withdraw(store, DELIVERED_TRIPS, merged_trips(store), copies, months)
            store.commit()
        else:
            _withdraw_from_warehouse(Warehouse.open(spark, location), months)
    return TableStore(spark, location)


def loaded_months(store: TableStore) -> list[str]:
    """Return a sorted list of the months with at least one loaded file."""
    months = (
        store.table(LOADED_FILES).select(extract_file_month("source_file")).distinct()
    )
    return sorted(month for (month,) in months.collect() if month)


def withdrawal_log(store: TableStore) -> DataFrame:
    """Return the trips removed or replaced by withdrawals, with the store ``version`` of each change."""
    return (
        store.table(WITHDRAWAL_LOG)
        if WITHDRAWAL_LOG in store
        else store.spark.createDataFrame([], _LOG_COLUMNS)
    )


def trip_outcomes(trips: DataFrame, change_log: DataFrame) -> DataFrame:
    """Label each pre-withdrawal trip with its ``change``, given the remaining ``trips`` and the ``change_log``.

    A trip is ``kept``, ``replaced`` by another file's copy, or ``removed``, in which case its attributes are null.
    """
    join_key = struct(*TRIP_KEY).alias("trip")
    replaced = change_log.filter(col("change") == "replaced").select(
        join_key, "change", "old_source_file"
    )
    remaining = lookup_join(
        trips.select("*", join_key), replaced, ["trip"]
    ).withColumns(
        {
            "change": coalesce("change", lit("kept")),
            "old_source_file": coalesce("old_source_file", "source_file"),
            "new_source_file": col("source_file"),
        }
    )
    removed = change_log.filter(col("change") == "removed").drop("version")
    return remaining.drop("trip", "source_file").unionByName(
        removed, allowMissingColumns=True
    )


def _withdraw_from_warehouse(previous: Warehouse, months: Sequence[str]) -> None:
    builder = WarehouseBuild(
        RawData.empty(previous.spark), previous.store.location, previous.rules
    )
    affected_keys = _withdraw(
        builder.store,
        "stg_trips",
        previous.stg_trips,
        previous.table(SUPERSEDED_COPIES),
        months,
    )
    builder.adopt("stg_trips")
    if "dim_station" in previous.store:
        record_changes(previous, builder, affected_keys)
    elif "station_sources" in previous.store:
        builder.rebuild("station_sources")
    builder.publish()


def _withdraw(
    store: TableStore,
    table: str,
    trips: DataFrame,
    copies: DataFrame,
    months: Sequence[str],
) -> DataFrame:
    """Apply and log the withdrawal without committing, and return the keys of the removed or replaced ``trips``."""
    is_withdrawn = extract_file_month("source_file").isin(*months)
    withdrawn_files = materialize(
        store.table(LOADED_FILES).filter(is_withdrawn).select("source_file").distinct()
    )
    affected = materialize(
        trips.filter(is_withdrawn).select(
            *TRIP_KEY, col("source_file").alias("old_source_file")
        )
    )
    candidates = join_null_safe(
        copies.filter(~is_withdrawn), affected, TRIP_KEY, "left_semi"
    )
    replacements = materialize(first_per_key(candidates, TRIP_KEY, file_precedence()))

    replacement_sources = replacements.select(
        *TRIP_KEY, col("source_file").alias("new_source_file")
    )
    change_log = join_null_safe(affected, replacement_sources, TRIP_KEY, "left").select(
        "*",
        when(col("new_source_file").isNull(), "removed")
        .otherwise("replaced")
        .alias("change"),
        lit(store.version + 1).alias("version"),
    )

    def replace_trips() -> None:
        store.retract(table, withdrawn_files)
        store.append(table, replacements)

    tasks = [replace_trips, partial(store.append, WITHDRAWAL_LOG, change_log)]
    aux_tables = (SUPERSEDED_COPIES, LEGACY_ROWS, QUARANTINED_TRIPS, LOADED_FILES)
    tasks += [partial(store.retract, name, withdrawn_files) for name in aux_tables]
    if RAGGED_RECORDS in store:
        ragged = store.table(RAGGED_RECORDS).filter(
            extract_file_month("file_path").isin(*months)
        )
        tasks.append(
            partial(
                store.retract, RAGGED_RECORDS, ragged.select("file_path").distinct()
            )
        )
    run_concurrently(store.spark, tasks)
    return affected.select(*TRIP_KEY)
