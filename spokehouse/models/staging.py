"""Unify the two raw trip schemas into one typed table in which every trip has an id."""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    greatest,
    length,
    lit,
    lpad,
    map_from_entries,
    struct,
    to_json,
    when,
)

from spokehouse.errors import DataQualityError
from spokehouse.functions.raw_values import (
    empty_as_null,
    extract_file_month,
    is_decimal,
    is_time,
)
from spokehouse.functions.times import minutes_between, format_year_month
from spokehouse.operators.joins import union_all
from spokehouse.operators.ordered import first_per_key, with_row_number
from spokehouse.operators.repeated_keys import flag_possible_duplicates
from spokehouse.rules import CURRENT, LEGACY
from spokehouse.runtime.scratch import materialize
from spokehouse.runtime.threads import run_concurrently
from spokehouse.sources.schemas import CURRENT_LAYOUT, LEGACY_LAYOUT, TripLayout
from spokehouse.sources.store import HELD_COLUMN

# Carried on each staged trip and fact to trace it to its source file and, for legacy trips, its bike.
LINEAGE_COLUMNS = ("source_file", "bikeid")

# The feeds' labels for rider types and for e-bikes.
RIDER_TYPE_OF_USERTYPE = {"Subscriber": "member", "Customer": "casual"}
ELECTRIC_BIKE = "electric_bike"

_MAX_ERROR_EXAMPLES = 5


class StagingResult(NamedTuple):
    """Staged trips, split across two DataFrames, plus audit data on their source rows.

    Attributes:
        plain: Well-formed, unique rides that were fully staged in the single pass over the raw rows.
        settled: Legacy trips, plus the rides held back by that pass, after deduplication.
        spares: Each file's preferred record for the held rides, as a fallback if the selected file is removed.
        quarantined: Rejected rows, from :func:`malformed_rows`.
        files: Raw row counts, from :func:`count_rows_by_file`.
    """

    plain: DataFrame
    settled: DataFrame
    spares: DataFrame
    quarantined: DataFrame
    files: DataFrame

    @property
    def trips(self) -> DataFrame:
        return self.plain.unionByName(self.settled)


PersistFn = Callable[[DataFrame], DataFrame]


def stage_trips(
    legacy: DataFrame,
    current: DataFrame,
    persist_legacy: PersistFn = materialize,
    persist_prestaged: PersistFn = materialize,
) -> StagingResult:
    """Cast well-formed legacy and current rows to the staging schema, deduplicating the current rides.

    Raw rows are decoded once, after a scan of only the ride ids. Everything else is derived from that pass's
    persisted output, so a caller that writes it to its final location never has to rewrite the ``plain`` rides.

    Args:
        persist_legacy: Writes the raw legacy rows and reads them back.
        persist_prestaged: Writes the output of :func:`prestage_rides` and reads it back.
    """

    def persist_and_stage_legacy() -> tuple[DataFrame, DataFrame]:
        persisted = persist_legacy(legacy.select(*LEGACY_LAYOUT.columns, "source_file"))
        return persisted, stage_legacy(persisted)

    steps = [
        persist_and_stage_legacy,
        lambda: persist_prestaged(prestage_rides(current)),
    ]
    (legacy_rows, legacy_trips), prestaged = run_concurrently(
        legacy.sparkSession, steps
    )
    held_rows = get_held_rows(prestaged)
    tie_breakers = [asc_nulls_last(name) for name in CURRENT_LAYOUT.columns[1:]]
    possible_duplicates = filter_well_formed(held_rows, CURRENT_LAYOUT)
    deduplicated, deduplicated_per_file = (
        cast_current(
            first_per_key(possible_duplicates, key, [*file_precedence(), *tie_breakers])
        )
        for key in (["ride_id"], ["ride_id", "source_file"])
    )
    return StagingResult(
        prestaged.filter(col(HELD_COLUMN).isNull()).drop(HELD_COLUMN, "_raw"),
        legacy_trips.unionByName(deduplicated),
        deduplicated_per_file,
        build_quarantine(legacy_rows, held_rows),
        count_rows_by_file(legacy_rows, prestaged),
    )


def prestage_rides(current: DataFrame) -> DataFrame:
    """Cast every raw current-schema row to the staging schema without a shuffle.

    The few rows that are malformed or possible duplicates are flagged as held.
    Rows without an id are treated as duplicates of a single ride.
    """
    return cast_and_flag_held(
        flag_possible_duplicates(current, [empty_as_null("ride_id")], "repeats"),
        col("repeats"),
    )


def cast_and_flag_held(
    current: DataFrame, hold_condition: Column, *extra_cols: Column
) -> DataFrame:
    """Apply :func:`cast_current` to every row.

    Rows that are malformed or match ``hold_condition`` are flagged as held and keep their raw values in ``_raw``.
    """
    flagged = current.withColumn(
        HELD_COLUMN, when(hold_condition | is_malformed(CURRENT_LAYOUT), True)
    )
    with_raw = flagged.withColumn(
        "_raw", when(col(HELD_COLUMN), struct(*CURRENT_LAYOUT.columns))
    )
    return cast_current(
        _empties_as_null(with_raw, CURRENT_LAYOUT),
        *extra_cols,
        col(HELD_COLUMN),
        col("_raw"),
    )


def get_held_rows(prestaged: DataFrame) -> DataFrame:
    """Return the raw rows flagged by :func:`cast_and_flag_held`."""
    return prestaged.filter(HELD_COLUMN).select("_raw.*", "source_file")


def count_rows_by_file(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """Count the ``raw_rows`` per ``system`` and ``source_file``."""
    rows = union_all(
        raw.select(lit(system).alias("system"), "source_file")
        for system, raw in {LEGACY: legacy, CURRENT: current}.items()
    )
    return rows.groupBy("system", "source_file").agg(count("*").alias("raw_rows"))


def stage_legacy(raw: DataFrame) -> DataFrame:
    """Assign ids to legacy trips and cast them. Malformed rows get ids too, so quarantining shifts no other ids."""
    return cast_legacy(with_legacy_ids(raw), "trip_id")


def cast_legacy(raw: DataFrame, *leading_cols: str) -> DataFrame:
    """Cast well-formed legacy rows to the staging schema, with any ``leading_cols`` first.

    This does not assign ids, so it needs no sort.
    """
    rider_types = [
        when(col("usertype") == old, new) for old, new in RIDER_TYPE_OF_USERTYPE.items()
    ]
    return filter_well_formed(raw, LEGACY_LAYOUT).select(
        *leading_cols,
        lit(LEGACY).alias("system"),
        *_cast_time_and_station_columns(LEGACY_LAYOUT),
        coalesce(*rider_types).alias("rider_type"),
        lit("classic").alias("bike_type"),
        lit(True).alias("coords_are_dock"),
        _duration(LEGACY_LAYOUT),
        *LINEAGE_COLUMNS,
    )


def cast_current(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Cast well-formed current-schema rows to the staging schema, appending any ``extra_cols``."""
    is_electric = col("rideable_type") == ELECTRIC_BIKE
    return df.select(
        col("ride_id").alias("trip_id"),
        lit(CURRENT).alias("system"),
        *_cast_time_and_station_columns(CURRENT_LAYOUT),
        col("member_casual").alias("rider_type"),
        when(is_electric, "electric").otherwise("classic").alias("bike_type"),
        # E-bikes report their own GPS coordinates. The flag is null when the bike type is missing.
        (~is_electric).alias("coords_are_dock"),
        _duration(CURRENT_LAYOUT),
        "source_file",
        lit(None).cast("string").alias("bikeid"),
        *extra_cols,
    )


def _cast_time_and_station_columns(layout: TripLayout) -> list[Column]:
    started_at, ended_at = (
        col(name).try_cast("timestamp_ntz") for name in layout.times
    )
    columns = [started_at.alias("started_at"), ended_at.alias("ended_at")]
    for end, (lat, lng) in {
        "start": layout.coordinates[:2],
        "end": layout.coordinates[2:],
    }.items():
        columns += [
            col(f"{end}_station_id").alias(f"{end}_station_source_id"),
            col(f"{end}_station_name"),
            col(lat).try_cast("double").alias(f"{end}_lat"),
            col(lng).try_cast("double").alias(f"{end}_lng"),
        ]
    return columns


def _duration(layout: TripLayout) -> Column:
    return minutes_between(
        *[col(name).try_cast("timestamp_ntz") for name in layout.times]
    ).alias("duration_min")


def with_legacy_ids(raw: DataFrame) -> DataFrame:
    """Assign each legacy row a ``trip_id`` of the form ``L-<file month>-<rank in that month>``.

    Rows are ordered by the raw values of every column, so ids do not depend on input order.
    Each month is ranked across multiple tasks, since file sizes can be arbitrarily skewed.
    """
    leading_cols = ["starttime", "bikeid", "start_station_id"]
    sort_cols = [
        *leading_cols,
        *[name for name in LEGACY_LAYOUT.columns if name not in leading_cols],
        "source_file",
    ]
    rows = _empties_as_null(raw, LEGACY_LAYOUT).withColumn(
        "month", extract_file_month("source_file")
    )
    ranked = with_row_number(
        rows, "rank", [asc_nulls_last(name) for name in sort_cols], restart_on=["month"]
    )
    rank_str = col("rank").cast("string")
    padded = lpad(rank_str, greatest(length(rank_str), lit(6)), "0")
    return ranked.withColumn(
        "trip_id", concat(lit("L-"), "month", lit("-"), padded)
    ).drop("month", "rank")


def file_precedence() -> list[Column]:
    """Return the ascending sort keys for deduplicating a ride across files, for both raw and typed rows.

    A ride near a month boundary is published in two files. Prefer the record in the file for its start
    month, then any record with a start time, then the lowest file name.
    """
    in_start_month = extract_file_month("source_file") == format_year_month(
        "started_at"
    )
    priority = (
        when(in_start_month, 0).when(col("started_at").isNotNull(), 1).otherwise(2)
    )
    return [priority, col("source_file")]


def _copy_precedence() -> Column:
    """Build a struct sort key for ``min``: :func:`file_precedence`, then the raw values with nulls last."""
    priority, source_file = file_precedence()
    tie_breakers = []
    for name in CURRENT_LAYOUT.columns[1:]:
        tie_breakers += [col(name).isNull().alias(f"lacks_{name}"), col(name)]
    return struct(priority.alias("copy_class"), source_file, *tie_breakers)


def summarize_ride_duplicates(current: DataFrame) -> DataFrame:
    """Return each ride's record and file counts, with the source file and raw timestamps of its retained record."""
    flagged = filter_well_formed(
        flag_possible_duplicates(current, [empty_as_null("ride_id")], "repeats"),
        CURRENT_LAYOUT,
    )
    unique_rides = flagged.filter(~col("repeats"))
    possible_duplicates = flagged.filter("repeats")
    one = lit(1).cast("long")
    deduplicated = possible_duplicates.groupBy("ride_id").agg(
        F.min(_copy_precedence()).alias("kept"),
        count("*").alias("copies"),
        count_distinct("source_file").alias("files"),
    )
    ride_dfs = [
        unique_rides.withColumns({"copies": one, "files": one}),
        deduplicated.select("*", "kept.*"),
    ]
    return union_all(
        df.select("ride_id", "source_file", *CURRENT_LAYOUT.times, "copies", "files")
        for df in ride_dfs
    )


def filter_well_formed(raw: DataFrame, layout: TripLayout) -> DataFrame:
    """Drop rows with unparseable timestamps or coordinates, and convert empty strings to null."""
    return _empties_as_null(raw.filter(~is_malformed(layout)), layout)


def is_malformed(layout: TripLayout) -> Column:
    return reduce(operator.or_, _invalid_value_conditions(layout).values())


def malformed_rows(raw: DataFrame, layout: TripLayout) -> DataFrame:
    """Return quarantine records: each malformed row as JSON, with its source file and ``bad_values`` by column."""
    entries = [
        when(is_invalid, struct(lit(name).alias("key"), col(name).alias("value")))
        for name, is_invalid in _invalid_value_conditions(layout).items()
    ]
    return raw.filter(is_malformed(layout)).select(
        lit(layout.system).alias("system"),
        "source_file",
        map_from_entries(array_compact(array(*entries))).alias("bad_values"),
        to_json(struct(*layout.columns)).alias("raw_row"),
    )


def build_quarantine(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """Union the :func:`malformed_rows` of both schemas."""
    return malformed_rows(legacy, LEGACY_LAYOUT).unionByName(
        malformed_rows(current, CURRENT_LAYOUT)
    )


def count_malformed_values(quarantined: DataFrame) -> DataFrame:
    """Count the occurrences of each malformed value by system, file and column."""
    values = quarantined.select(
        "system", "source_file", explode("bad_values").alias("column_name", "bad_value")
    )
    return values.groupBy(*values.columns).agg(count("*").alias("occurrences"))


def require_well_formed(quarantined: DataFrame) -> None:
    """Raise :class:`DataQualityError` with example files, columns and values if any rows are quarantined."""
    values = count_malformed_values(quarantined).orderBy(
        "source_file", "column_name", "bad_value"
    )
    examples = [
        f"{row.source_file} {row.column_name}={row.bad_value!r}"
        for row in values.take(_MAX_ERROR_EXAMPLES)
    ]
    if examples:
        raise DataQualityError(
            f"malformed trip values, among them: {'; '.join(examples)}"
        )


def _invalid_value_conditions(layout: TripLayout) -> dict[str, Column]:
    checks = {
        **dict.fromkeys(layout.times, is_time),
        **dict.fromkeys(layout.coordinates, is_decimal),
    }
    return {
        name: col(name).isNotNull() & (col(name) != "") & ~check(name)
        for name, check in checks.items()
    }


def _empties_as_null(raw: DataFrame, layout: TripLayout) -> DataFrame:
    return raw.withColumns({name: empty_as_null(name) for name in layout.columns})
