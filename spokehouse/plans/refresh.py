"""Refresh a stored warehouse with new files, and record the changes for downstream consumers.

Only the new files are staged. Station entity resolution is not incremental, though: one late-arriving
observation can invalidate a link, and surrogate keys are assigned by rank. The dimension and fact
tables are therefore rebuilt together, and published in one commit with a mapping from old keys to
new ones and the list of trips that changed station.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from spokehouse.models.facts import ENDS, join_point_in_time_versions
from spokehouse.models.staging import file_precedence
from spokehouse.operators.joins import join_null_safe, lookup_join
from spokehouse.operators.ordered import first_per_key
from spokehouse.plans.incremental import TRIP_KEY, stage_delivery
from spokehouse.plans.warehouse import (
    RAGGED_RECORDS,
    RESTATED_TRIPS,
    SUPERSEDED_COPIES,
    STATION_KEY_MAP,
    RawData,
    Warehouse,
    WarehouseBuild,
)
from spokehouse.rules import CURRENT
from spokehouse.runtime.scratch import materialize, short_lived_scratch
from spokehouse.runtime.threads import run_concurrently
from spokehouse.sources.raw_files import FILE_METADATA_COLUMNS
from spokehouse.sources.store import TableStore

# Attributes whose change marks a version as updated.
_TRACKED_COLUMNS = (
    "station_name",
    "lat",
    "lng",
    "first_seen",
    "last_seen",
    "endpoint_events",
    "valid_to",
)


def refresh_warehouse(raw: RawData, location: str, strict: bool = False) -> Warehouse:
    """Load the new files in ``raw`` into the warehouse at ``location``, using the rules it was built with.

    The fact table is only rebuilt if it already exists. If no file is new the trip tables are unchanged,
    so a retry cannot overwrite the key map by comparing the new build with itself. Any weather in
    ``raw`` replaces the stored weather.
    """
    old = Warehouse.open(raw.legacy.sparkSession, location)
    new = WarehouseBuild(raw, location, old.rules, strict)
    if strict:
        raw.require_sound_records()
    with short_lived_scratch(old.spark):
        _update_tables(old, new, raw, strict)
    return new.publish()


def _update_tables(
    old: Warehouse, new: WarehouseBuild, raw: RawData, strict: bool
) -> None:
    if (
        incoming := stage_delivery(
            new.store, "stg_trips", raw.legacy, raw.current, strict
        )
    ) is not None:
        redelivered_keys = materialize(_find_redelivered_keys(old.stg_trips, incoming))
        updates = materialize(_filter_by_keys(incoming, redelivered_keys, "left_semi"))
        duplicates = _filter_by_keys(
            old.stg_trips, redelivered_keys, "left_semi"
        ).unionByName(updates)
        steps = [
            lambda: _upsert_trips(
                new.store,
                updates,
                _filter_by_keys(incoming, redelivered_keys, "left_anti"),
            ),
            lambda: new.store.append(
                SUPERSEDED_COPIES, duplicates.filter(col("system") == CURRENT)
            ),
        ]
        run_concurrently(old.spark, steps)
        new.adopt("stg_trips")
        record_changes(old, new, redelivered_keys)
    elif STATION_KEY_MAP not in old.store:
        new.adopt("stg_trips", "dim_station", "fct_trips")
        record_changes(old, new, old.stg_trips.limit(0))
    if raw.ragged is not None:
        new.store.merge(RAGGED_RECORDS, raw.ragged, FILE_METADATA_COLUMNS)
    if raw.weather is not None:
        new.rebuild("dim_date")


def _upsert_trips(store: TableStore, updates: DataFrame, inserts: DataFrame) -> None:
    """Merge ``updates`` by file precedence. ``inserts`` match no stored key, so they are simply appended."""
    deduplicate = partial(first_per_key, key=TRIP_KEY, order=file_precedence())
    store.merge("stg_trips", updates, TRIP_KEY, deduplicate, cheap_to_repeat=True)
    store.append("stg_trips", inserts)


def _find_redelivered_keys(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the trip keys present in both inputs. Keys are unique on each side, so the join has no skew."""
    return join_null_safe(
        existing.select(*TRIP_KEY), incoming.select(*TRIP_KEY), TRIP_KEY, "left_semi"
    )


def _filter_by_keys(trips: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter ``trips`` with a null-safe semi or anti join on the trip key."""
    trip_key = struct(*TRIP_KEY).alias("trip")
    return lookup_join(
        trips.select("*", trip_key), keys.select(trip_key), ["trip"], how
    ).drop("trip")


def record_changes(
    old: Warehouse, new: WarehouseBuild, redelivered_keys: DataFrame
) -> None:
    """Rebuild the tables downstream of staged trips, plus the key map and restated trips, without committing.

    ``redelivered_keys`` identifies the trips whose staged row may differ between the builds.
    """
    version_tasks = [
        partial(materialize, with_root_ids(build.dim_station)) for build in (old, new)
    ]
    old_versions, new_versions = run_concurrently(old.spark, version_tasks)

    def write_restated_trips() -> None:
        restated = restated_trips(
            old.stg_trips, old_versions, new.stg_trips, new_versions, redelivered_keys
        )
        new.store.replace(RESTATED_TRIPS, restated)

    steps = [
        lambda: new.store.replace(
            STATION_KEY_MAP, station_key_map(old_versions, new_versions)
        )
    ]
    if "fct_trips" in old.store:
        steps += [lambda: new.fct_trips, write_restated_trips]
    run_concurrently(old.spark, steps)


def with_root_ids(stations: DataFrame) -> DataFrame:
    """Add each station's first source id as ``root_id``, which identifies it across builds."""
    roots = stations.filter(col("version_no") == 1).select(
        "station_key", col("source_id").alias("root_id")
    )
    return lookup_join(stations, roots, ["station_key"])


def station_key_map(old_versions: DataFrame, new_versions: DataFrame) -> DataFrame:
    """Map each source id in either dimension to its old and new identity and its ``change`` type."""
    old, new = col("old"), col("new")

    def has_changed(*columns: str) -> Column:
        return struct(*[old[name] for name in columns]) != struct(
            *[new[name] for name in columns]
        )

    joined = old_versions.select("source_id", struct("*").alias("old")).join(
        new_versions.select("source_id", struct("*").alias("new")), "source_id", "full"
    )
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(has_changed("root_id", "version_no"), "relinked")
        .when(old.is_latest_version & ~new.is_latest_version, "superseded")
        .when(has_changed(*_TRACKED_COLUMNS), "updated")
        .otherwise("unchanged")
    )
    identity_cols = [
        col(build)[name].alias(f"{build}_{name}")
        for name in ("station_key", "root_id", "version_no")
        for build in ("old", "new")
    ]
    return joined.select("source_id", *identity_cols, change_type.alias("change"))


def restated_trips(
    old_trips: DataFrame,
    old_versions: DataFrame,
    new_trips: DataFrame,
    new_versions: DataFrame,
    redelivered_keys: DataFrame,
) -> DataFrame:
    """Return trips staged in both builds whose start or end station changed, including to or from unresolved.

    That can happen only if the root or validity period of one of a trip's station ids changed, or if the
    trip is in ``redelivered_keys``. In the first case the existing row is resolved against both dimensions.
    Only redelivered trips are looked up in the new build, which avoids joining the two trip tables in full.
    """
    id_cols = [f"{end}_station_source_id" for end in ENDS]
    trip_key = struct(*TRIP_KEY).alias("trip")
    old, new = (
        df.select(trip_key, struct("started_at", *id_cols).alias("old"))
        for df in (old_trips, new_trips)
    )

    remapped_ids = _find_remapped_source_ids(old_versions, new_versions)
    flagged = lookup_join(
        old, redelivered_keys.select(trip_key, lit(True).alias("came_again")), ["trip"]
    )
    for end, id_col in zip(ENDS, id_cols):
        flags = remapped_ids.select(
            col("source_id").alias(id_col), lit(True).alias(f"{end}_changed")
        )
        flagged = lookup_join(
            flagged.withColumn(id_col, col("old")[id_col]),
            flags,
            [id_col],
            keys=old_trips,
        )
    flagged = flagged.filter("came_again OR start_changed OR end_changed")
    candidates = materialize(flagged.select("trip", "old", "came_again"))

    remapped_only = candidates.filter("came_again IS NULL").withColumn(
        "new", col("old")
    )
    redelivered = lookup_join(
        new.toDF("trip", "new"), candidates.filter("came_again"), ["trip"], "inner"
    )
    paired = materialize(remapped_only.unionByName(redelivered))
    for build, versions in {"old": old_versions, "new": new_versions}.items():
        resolved = join_point_in_time_versions(
            paired.select("*", f"{build}.*"), versions, "root_id"
        ).drop("started_at", *id_cols)
        paired = resolved.withColumnsRenamed(
            {f"{end}_version_root_id": f"{build}_{end}_root" for end in ENDS}
        )
    same_start, same_end = (
        col(f"old_{end}_root").eqNullSafe(col(f"new_{end}_root")) for end in ENDS
    )
    root_cols = [f"{build}_{end}_root" for end in ENDS for build in ("old", "new")]
    return paired.filter(~(same_start & same_end)).select(
        "trip.*", "new.started_at", *root_cols
    )


def _find_remapped_source_ids(
    old_versions: DataFrame, new_versions: DataFrame
) -> DataFrame:
    counts = (
        old_versions.unionByName(new_versions)
        .groupBy("source_id", "root_id", "valid_from", "valid_to")
        .count()
    )
    return materialize(counts.filter(col("count") == 1).select("source_id").distinct())
