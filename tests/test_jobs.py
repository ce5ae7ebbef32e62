"""End-to-end tests for the batch jobs: building from CSV, reporting, merging batches and refreshing."""

import csv
from datetime import datetime
from pathlib import Path

import pandas as pd
import pytest

from spokehouse.__main__ import main
from spokehouse.errors import DataQualityError
from spokehouse.plans import refresh, reports
from spokehouse.plans import warehouse as builds
from spokehouse.plans.warehouse import RawData, Warehouse, WarehouseBuild
from spokehouse.queries import tables
from spokehouse.queries.shared import get_warehouse
from spokehouse.rules import Rules
from spokehouse.sources.schemas import CURRENT_LAYOUT, LEGACY_LAYOUT
from tests.builders import (
    MILL_DOCK,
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

SPECIAL_CHARS_NAME = ' Café "Nord", Pier 🚲'
OLD_DOCK = Dock("77", SPECIAL_CHARS_NAME)
NEW_DOCK = Dock("JC010", SPECIAL_CHARS_NAME)
JANUARY_TRIPS = [
    legacy_trip(f"2021-01-{day} 08:00:00", OLD_DOCK) for day in range(11, 23)
]
FEBRUARY_RIDES = [
    ride(f"r{day}", f"2021-02-{day} 08:00:00", NEW_DOCK) for day in range(11, 23)
]


def test_cli_runs_pipeline_from_csv_to_reports(spark, tmp_path, capsys):
    # Synthetic files with one malformed and one truncated record.
    malformed_csv = (
        make_csv_text(
            CURRENT_LAYOUT,
            [*FEBRUARY_RIDES, ride("bad", "2021-02-01 08:00:00", end_lat="n/a")],
        )
        + "cut,off"
    )
    files = {
        "trips/legacy/JC-202101.csv": make_csv_text(LEGACY_LAYOUT, JANUARY_TRIPS),
        "trips/current/JC-202102.csv": malformed_csv,
        "weather.csv": "precipitation_sum,time\n8.5,2021-01-11\n",
    }
    raw_dir = write_files(tmp_path / "raw", files)
    location = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "out")

    assert main(["audit", location]) == 1
    assert main(["build", raw_dir, location, "--years", "2021", "2021"]) == 0
    assert main(["build", raw_dir, location, "--strict"]) == 1
    assert "JC-202102.csv" in capsys.readouterr().err

    warehouse = Warehouse.open(spark, location)
    assert (warehouse.store.version, warehouse.rules) == (1, Rules(2021, 2021))
    assert collect_dict(
        warehouse.summary(), "table_name", "row_count", "distinct_keys"
    ) == {
        "stg_trips": (24, 24),
        "stg_weather": (1, 1),
        "station_sources": (3, 3),
        "dim_station": (3, 2),
        "dim_date": (365, 365),
        "fct_trips": (24, 24),
    }
    assert collect_column(warehouse.table(builds.RAGGED_RECORDS), "ragged_line") == [
        "cut,off"
    ]
    assert collect_column(warehouse.table(builds.QUARANTINED_TRIPS), "bad_values") == [
        {"end_lat": "n/a"}
    ]

    assert (
        main(["audit", location])
        == main(["station", location, "--name", SPECIAL_CHARS_NAME])
        == 0
    )
    assert "77>JC010" in capsys.readouterr().out
    assert (
        main(
            [
                "analyse",
                location,
                output_dir,
                "--only",
                "station_outages",
                "station_history",
            ]
        )
        == 0
    )
    assert main(["export", location, output_dir]) == 0
    published = reports.ReportFolder(spark, output_dir)
    assert read_csv_rows(published, "station_outages")[1:] == [
        [SPECIAL_CHARS_NAME, "2021-01-23", "2021-02-10", "19"]
    ]
    assert read_csv_rows(published, "station_history") == [
        published.read("station_history").columns
    ]
    assert collect_dict(
        published.read("station_totals"), "station_name", "trips_2021"
    ) == {SPECIAL_CHARS_NAME: 24, "Mill": 0}


def read_csv_rows(folder: reports.ReportFolder, name: str) -> list[list[str]]:
    with Path(folder.file(name).removeprefix("file:")).open(
        newline="", encoding="utf-8"
    ) as csv_file:
        return list(csv.reader(csv_file))


@pytest.mark.parametrize("table", ["stg_trips", "stg_weather"])
def test_strict_build_fails_before_writing_table(spark, tmp_path, table):
    raw_data = RawData(
        make_raw_df(
            spark, "trips_legacy", [legacy_trip("2021-01-01 08:00:00", stoptime="soon")]
        ),
        make_raw_df(spark, "trips_current"),
        make_raw_df(
            spark,
            "weather_daily",
            [{"obs_date": "2021-01-01", "snowfall_sum": "trace"}],
        ),
    )
    builder = WarehouseBuild(raw_data, str(tmp_path), strict=True)
    with pytest.raises(DataQualityError, match="soon|trace"):
        builder.table(table)
    assert builder.store.names == []


def test_reports_are_sorted_and_replaced_on_rerun(spark, data_dir, tmp_path, request):
    warehouse = get_warehouse(spark, data_dir).run()
    output_dir = str(tmp_path)
    first_run = reports.publish_reports(
        warehouse, output_dir, ["station_outages", "commuter_flows", "weather_effect"]
    )
    net_flows = [
        float(row[4]) for row in read_csv_rows(first_run, "commuter_flows")[1:]
    ]
    assert net_flows == sorted(net_flows)
    rain, frost, *bands = [
        row[0].split() for row in read_csv_rows(first_run, "weather_effect")[1:]
    ]
    assert (rain[0], frost[4]) == ("wet", "below") and bands == sorted(
        bands, key=lambda words: int(words[4])
    )

    request.getfixturevalue("as_if_huge")
    second_run = reports.publish_reports(warehouse, output_dir, ["station_outages"])
    outages = second_run.read("station_outages").collect()
    latest_dir = max(tmp_path.iterdir())
    assert sorted(file.stem for file in latest_dir.glob("*.csv")) == [
        "commuter_flows",
        "station_outages",
        "weather_effect",
    ]
    assert pd.read_csv(latest_dir / "station_outages.csv").days_dark.tolist() == [
        row.days_dark for row in outages
    ]
    assert (
        outages
        == first_run.read("station_outages").collect()
        == sorted(outages, key=lambda row: -row.days_dark)
    )
    assert second_run.preview("station_outages").collect() == outages[:15]
    with pytest.raises(ValueError, match="unknown reports"):
        reports.publish_reports(warehouse, output_dir, ["nonsense"])


def test_refresh_with_late_arriving_legacy_file_matches_full_build(
    spark, tmp_path, at_both_scales
):
    def make_raw_data(legacy, current):
        return RawData(
            make_raw_df(spark, "trips_legacy", legacy),
            make_raw_df(spark, "trips_current", current),
        )

    initial_trips = [
        *JANUARY_TRIPS,
        legacy_trip("2021-01-30 08:00:00", stoptime="soon"),
        legacy_trip("2020-12-01 08:00:00"),
    ]
    initial_rides = [
        *FEBRUARY_RIDES[1:],
        {**FEBRUARY_RIDES[0], "source_file": "JC-202103.csv"},
    ]
    late_trips = [
        legacy_trip("2021-01-21 09:00:00", MILL_DOCK, source_file="redo-JC-202101.csv")
    ]
    corrected_rides = [
        ride(
            "r11",
            "2021-02-11 08:00:00",
            NEW_DOCK,
            NEW_DOCK,
            source_file="redo-JC-202102.csv",
        )
    ]

    builder = WarehouseBuild(
        make_raw_data(initial_trips, initial_rides), str(tmp_path / "refreshed")
    )
    builder.rebuild("fct_trips")
    refreshed = refresh.refresh_warehouse(
        make_raw_data(late_trips, corrected_rides), builder.publish().store.location
    )
    full_build = WarehouseBuild(
        make_raw_data(initial_trips + late_trips, initial_rides + corrected_rides),
        str(tmp_path / "full"),
    )
    for name in ("stg_trips", builds.LOADED_FILES, builds.QUARANTINED_TRIPS):
        assert_same_rows(
            refreshed.table(name).collect(), full_build.table(name).collect()
        )
    # The late-arriving trip is assigned sequence number 12, and the corrected ride has a different end station.
    assert sorted(refreshed.table(refresh.RESTATED_TRIPS).collect()) == [
        ("current", "r11", datetime(2021, 2, 11, 8), "77", "77", "JC2", "77"),
        (
            "legacy",
            "L-202101-000012",
            datetime(2021, 1, 21, 9),
            "77",
            "JC2",
            "JC2",
            "JC2",
        ),
    ]


def test_late_arriving_ride_unlinks_stations_and_retry_preserves_key_map(
    spark, tmp_path
):
    def make_raw_data(legacy, current):
        return RawData(
            make_raw_df(spark, "trips_legacy", legacy),
            make_raw_df(spark, "trips_current", current),
        )

    builder = WarehouseBuild(
        make_raw_data(JANUARY_TRIPS, FEBRUARY_RIDES), str(tmp_path)
    )
    builder.rebuild("fct_trips")
    snapshot = builder.publish()
    for _ in range(2):
        refreshed = refresh.refresh_warehouse(
            make_raw_data([], [ride("late", "2021-03-01 08:00:00", OLD_DOCK)]),
            str(tmp_path),
        )
        changes = collect_dict(
            refreshed.table(refresh.STATION_KEY_MAP), "source_id", "change"
        )
        assert changes == {"77": "updated", "JC010": "relinked", "JC2": "updated"}
    restated = collect_dict(
        refreshed.table(refresh.RESTATED_TRIPS),
        "trip_id",
        "old_start_root",
        "new_start_root",
    )
    assert restated == {trip["ride_id"]: ("77", "JC010") for trip in FEBRUARY_RIDES}
    assert (snapshot.fct_trips.count(), refreshed.fct_trips.count()) == (24, 25)
