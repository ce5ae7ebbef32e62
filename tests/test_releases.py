"""Tests that releases are atomic, immutable and readable as plain CSV files."""

import csv

import pytest

from spokehouse.__main__ import main
from spokehouse.plans import releases
from spokehouse.plans.warehouse import RawData, WarehouseBuild
from spokehouse.queries.reports import publish_reports
from spokehouse.runtime.filesystem import Location
from tests.builders import Dock, ride, write_tables

REPORT_BY_FILENAME = {
    "01_reconciliation.csv": "reconciliation",
    "02_station_history.csv": "station_history",
    "03_like_for_like_growth.csv": "like_for_like_growth",
    "04_weather_effect.csv": "weather_effect",
    "05_commuter_flows.csv": "commuter_flows",
    "06_station_outages.csv": "station_outages",
    "07_rider_mix.csv": "rider_mix",
    "hourly_profile.csv": "hourly_profile",
    "monthly_trips.csv": "monthly_trips",
    "stations.csv": "station_totals",
}


def test_releases_are_published_atomically_as_plain_csv(spark, tmp_path, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError("stopped for the test")

    def read_release(release):
        return {
            file.name: file.read_bytes() for file in (releases_dir / release).iterdir()
        }

    # A synthetic dock whose name requires CSV quoting.
    dock = Dock("JC7", ' Café "Nord", Pier 🚲 ')
    rides = [ride(f"r{day}", f"2024-05-{day} 08:00:00", dock) for day in range(11, 23)]
    location = str(tmp_path / "warehouse")
    releases_dir = tmp_path / "releases"
    WarehouseBuild(
        RawData.from_tables(spark, write_tables(tmp_path / "raw", trips_current=rides)),
        location,
    ).run()

    releases.publish_release(spark, location, str(releases_dir))
    first_release = read_release("00000001")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "rename_if_free", raise_interrupted)
        releases.publish_release(spark, location, str(releases_dir))
    assert [release.name for release in releases_dir.iterdir()] == ["00000001"]

    assert main(["publish", location, str(releases_dir)]) == 0
    assert sorted(first_release) == list(
        REPORT_BY_FILENAME
    ) and first_release == read_release("00000001") == read_release("00000002")
    with (max(releases_dir.iterdir()) / "stations.csv").open(
        newline="", encoding="utf-8"
    ) as csv_file:
        totals = {
            row["station_name"]: row["trips_all_years"]
            for row in csv.DictReader(csv_file)
        }
    assert totals == {dock.name: "12", "Mill": "0"}
    metadata_df = releases.describe_releases(spark, str(releases_dir)).filter(
        "file_name = '02_station_history.csv'"
    )
    assert sorted(
        metadata_df.select("release_no", "row_count", "is_current").collect()
    ) == [(1, 0, False), (2, 0, True)]
