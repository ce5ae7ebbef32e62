"""Tests that an incremental refresh avoids unnecessary work. All rides are synthetic."""

import pytest

from spokehouse.plans import refresh
from spokehouse.plans.warehouse import SUPERSEDED_COPIES, RawData, WarehouseBuild
from spokehouse.sources.store import TableStore
from tests.builders import (
    MILL_DOCK,
    QUAY_DOCK,
    collect_column,
    collect_dict,
    make_raw_df,
    ride,
)


def raw(spark, rides):
    return RawData(
        make_raw_df(spark, "trips_legacy"), make_raw_df(spark, "trips_current", rides)
    )


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    """Return a warehouse refreshed with 20 new and 2 corrected rides, and the trip IDs passed to each spied step."""
    misfiled_rides = [
        ride(ride_id, "2024-01-01 00:01:00", source_file="JC-202312.csv")
        for ride_id in ("twice", None)
    ]
    existing_rides = [
        ride(f"old{n}", "2023-12-05 08:00:00") for n in range(12)
    ] + misfiled_rides
    corrected_rides = [
        ride(ride_id, "2024-01-01 00:01:00", MILL_DOCK, QUAY_DOCK)
        for ride_id in ("twice", None)
    ]
    incoming_rides = [
        ride(f"new{n}", "2024-01-05 08:00:00") for n in range(20)
    ] + corrected_rides
    location = str(tmp_path_factory.mktemp("warehouse"))
    trip_ids_by_step = {}
    builder = WarehouseBuild(raw(spark, existing_rides), location)
    builder.rebuild("fct_trips")
    builder.publish()

    def spy_on(target, name, arg_index):
        original = getattr(target, name)

        def wrapper(*args, **kwargs):
            trip_ids_by_step[name] = set(collect_column(args[arg_index], "trip_id"))
            return original(*args, **kwargs)

        patch.setattr(target, name, wrapper)

    with pytest.MonkeyPatch.context() as patch:
        spy_on(refresh, "restated_trips", 4)
        spy_on(TableStore, "merge", 2)
        return (
            refresh.refresh_warehouse(raw(spark, incoming_rides), location),
            trip_ids_by_step,
        )


def test_only_redelivered_trips_are_checked_for_restatement(refreshed):
    warehouse, trip_ids_by_step = refreshed
    assert trip_ids_by_step["restated_trips"] == {"twice", None}
    restated = collect_dict(
        warehouse.table(refresh.RESTATED_TRIPS),
        "trip_id",
        "old_start_root",
        "new_start_root",
    )
    assert restated == {"twice": ("JC1", "JC2"), None: ("JC1", "JC2")}
    assert sorted(
        map(str, collect_column(warehouse.table(SUPERSEDED_COPIES), "trip_id"))
    ) == ["None", "None", "twice", "twice"]


def test_new_trips_are_appended_without_merge(refreshed):
    warehouse, trip_ids_by_step = refreshed
    assert trip_ids_by_step["merge"] == {"twice", None}
    counts_by_file = collect_dict(
        warehouse.stg_trips.groupBy("source_file").count(), "source_file", "count"
    )
    assert counts_by_file == {"JC-202312.csv": 12, "JC-202401.csv": 22}
