"""Tests that withdrawing files gives the same result as building without them. All rides are synthetic."""

import pytest

from spokehouse.__main__ import main
from spokehouse.plans import incremental, refresh, withdrawal
from spokehouse.plans import warehouse as builds
from spokehouse.plans.warehouse import RawData, Warehouse, WarehouseBuild
from spokehouse.sources.schemas import CURRENT_LAYOUT, LEGACY_LAYOUT
from spokehouse.sources.store import TableStore
from tests.builders import (
    Dock,
    collect_column,
    make_csv_text,
    collect_dict,
    legacy_trip,
    make_raw_df,
    ride,
    write_files,
)
from tests.expected import assert_same_rows

APRIL, MAY, JUNE, JULY = (f"JC-2021{month:02d}.csv" for month in (4, 5, 6, 7))


def copies(ride_id: str | None, *files: str) -> list[dict]:
    return [ride(ride_id, "2021-05-31 23:55:00", source_file=file) for file in files]


def raw(spark, current_rows, legacy_rows=()) -> RawData:
    return RawData(
        make_raw_df(spark, "trips_legacy", legacy_rows),
        make_raw_df(spark, "trips_current", current_rows),
    )


def publish_warehouse(
    raw_data: RawData, location, table: str = "stg_trips"
) -> Warehouse:
    builder = WarehouseBuild(raw_data, str(location))
    builder.rebuild(table)
    return builder.publish()


def test_withdrawal_restores_superseded_duplicates_idempotently(
    spark, tmp_path, stopped_before_commit, at_both_scales
):
    legacy_rows = [legacy_trip(f"2020-0{month}-01 08:00:00") for month in (5, 6)]
    current_rows = [
        *copies("thrice", MAY, JUNE, JULY),
        ride("thrice", "2021-05-31 23:56:00", source_file=JUNE),
        *copies(None, MAY, "undated.csv"),
        *copies("twice", MAY, MAY),
        ride("twice", "2021-05-31 23:55:00", source_file=JUNE, end_lat="n/a"),
        ride("early", "2021-04-30 23:55:00"),
        ride("early", "2021-04-30 23:55:00", source_file=MAY),
        ride("malformed", "2021-05-01 08:00:00", end_lat="n/a"),
    ]
    snapshot = publish_warehouse(
        raw(spark, current_rows, legacy_rows), tmp_path / "all"
    )
    months = ["202105", "202005", "199905"]
    with stopped_before_commit():
        withdrawal.withdraw_files(spark, snapshot.store.location, months)
    assert TableStore(spark, snapshot.store.location).table("stg_trips").count() == 6
    for _ in range(2):
        store = withdrawal.withdraw_files(spark, snapshot.store.location, months)

    assert_same_rows(
        withdrawal.withdrawal_log(store).collect(),
        [
            ("current", "thrice", MAY, JUNE, "replaced", 2),
            ("current", None, MAY, "undated.csv", "replaced", 2),
            ("current", "twice", MAY, None, "removed", 2),
            ("legacy", "L-202005-000001", "JC-202005.csv", None, "removed", 2),
        ],
    )
    expected = publish_warehouse(
        raw(
            spark,
            [row for row in current_rows if row["source_file"] != MAY],
            legacy_rows[1:],
        ),
        tmp_path / "rest",
    )
    for name in (
        "stg_trips",
        builds.LOADED_FILES,
        builds.QUARANTINED_TRIPS,
        builds.LEGACY_ROWS,
    ):
        assert_same_rows(store.table(name).collect(), expected.table(name).collect())
    assert (store.version, snapshot.stg_trips.count()) == (2, 6)


@pytest.mark.parametrize("months", [("202105", "202106"), ("202106", "202105")])
def test_deliveries_can_be_withdrawn_in_any_order_and_reloaded(spark, tmp_path, months):
    def merge_rows(rows):
        delivery = raw(spark, rows)
        return incremental.merge_delivery(
            delivery.legacy, delivery.current, str(tmp_path)
        )

    merge_rows(copies("a", MAY, JULY) + copies("b", MAY))
    merge_rows(copies("a", JUNE) + copies("b", APRIL))
    for month in months:
        store = withdrawal.withdraw_files(spark, str(tmp_path), [month])
    remaining_df = incremental.merged_trips(store).select("trip_id", "source_file")
    assert sorted(remaining_df.collect()) == [("a", JULY), ("b", APRIL)]
    assert collect_dict(merge_rows(copies("a", MAY)), "trip_id", "source_file") == {
        "a": MAY,
        "b": APRIL,
    }


def test_withdrawing_refresh_restores_previous_warehouse_state(spark, tmp_path):
    def make_raw_data(name, file, rows, trailing_text=""):
        files = {
            "trips/legacy/JC-202101.csv": make_csv_text(
                LEGACY_LAYOUT, [legacy_trip("2021-01-01 08:00:00")]
            )
        }
        files[f"trips/current/{file}"] = (
            make_csv_text(CURRENT_LAYOUT, rows) + trailing_text
        )
        return RawData.from_folder(spark, write_files(tmp_path / name, files))

    june_rows = [ride(f"r{day}", f"2021-05-{day} 08:00:00") for day in range(11, 23)]
    faulty_rows = [
        ride(f"r{day}", f"2021-05-{day} 08:00:00", Dock("JC9", "Typo", 41.0))
        for day in range(11, 25)
    ]
    before = publish_warehouse(
        make_raw_data("june", JUNE, june_rows), tmp_path / "warehouse", "fct_trips"
    )
    refresh.refresh_warehouse(
        make_raw_data("may", MAY, faulty_rows, "cut,off"), before.store.location
    )

    assert main(["withdraw", before.store.location, "202105"]) == 0
    after = Warehouse.open(spark, before.store.location)
    for name in (
        "stg_trips",
        "station_sources",
        "dim_station",
        "fct_trips",
        builds.RAGGED_RECORDS,
    ):
        assert_same_rows(after.table(name).collect(), before.table(name).collect())
    assert (
        collect_dict(after.table(builds.STATION_KEY_MAP), "source_id", "change")["JC9"]
        == "removed"
    )
    # The faulty file left Quay (JC1) too few observations to qualify as a station, so its legacy trip is restated too.
    restated = collect_dict(
        after.table(builds.RESTATED_TRIPS),
        "trip_id",
        "old_start_root",
        "new_start_root",
    )
    assert restated == {"L-202101-000001": (None, "JC1")} | {
        row["ride_id"]: ("JC9", "JC1") for row in june_rows
    }


def test_withdrawing_invalid_or_unloaded_month_changes_nothing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        withdrawal.withdraw_files(spark, str(tmp_path), ["202105"])
    publish_warehouse(raw(spark, copies("a", JUNE)), tmp_path)
    with pytest.raises(ValueError, match="yyyyMM"):
        withdrawal.withdraw_files(spark, str(tmp_path), ["2021-06"])
    store = withdrawal.withdraw_files(spark, str(tmp_path), ["202105"])
    outcomes_df = withdrawal.trip_outcomes(
        store.table("stg_trips"), withdrawal.withdrawal_log(store)
    )
    assert (store.version, collect_column(outcomes_df, "change")) == (1, ["kept"])
