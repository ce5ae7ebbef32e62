"""Streaming job tests: each job fails before committing its first file, restarts, then receives late-arriving rows."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spokehouse.plans.ingest import RECORDS
from spokehouse.plans.warehouse import QUARANTINED_TRIPS
from spokehouse.sources.schemas import INPUT_SCHEMAS
from spokehouse.sources.store import TableStore
from spokehouse.streaming import landing, rides, stations
from spokehouse.streaming.feeds import read_feed
from tests.builders import (
    MILL_DOCK,
    QUAY_DOCK,
    Dock,
    make_arrow_table,
    collect_column,
    make_df,
    collect_dict,
    ride,
    make_zip,
)
from tests.expected import assert_same_rows

MORNING_TIMESTAMP = "2024-03-11 08:55:00"


@pytest.fixture
def follow(spark, tmp_path: Path, monkeypatch, stopped_before_commit, at_both_scales):
    """Run a streaming job on two files, injecting a failure before its first commit and right after its second."""
    input_dir = tmp_path / "inbox"
    location = str(tmp_path / "store")
    original_commit = TableStore.commit
    input_dir.mkdir()

    def commit_then_fail(store, **metadata):
        original_commit(store, **metadata)
        raise InterruptedError("stopped for the test")

    def run(job, first_batch, second_batch, table="trips_current") -> TableStore:
        def process_available_files():
            job(read_feed(spark, str(input_dir), table), location).awaitTermination()

        pq.write_table(
            make_arrow_table(INPUT_SCHEMAS[table], first_batch),
            input_dir / "first.parquet",
        )
        with stopped_before_commit():
            process_available_files()
        process_available_files()
        pq.write_table(
            make_arrow_table(INPUT_SCHEMAS[table], second_batch),
            input_dir / "second.parquet",
        )
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(TableStore, "commit", commit_then_fail)
            process_available_files()
        process_available_files()
        return TableStore(spark, location)

    return run


def test_higher_priority_duplicate_replaces_staged_ride(follow):
    first_batch = [
        ride("a", MORNING_TIMESTAMP, source_file="JC-202404.csv"),
        ride("b", MORNING_TIMESTAMP),
        ride(None, MORNING_TIMESTAMP, seconds=900),
    ]
    second_batch = [
        ride("a", MORNING_TIMESTAMP),
        ride("b", MORNING_TIMESTAMP, seconds=900),
        ride("", MORNING_TIMESTAMP),
        ride("c", MORNING_TIMESTAMP, end_lat="?"),
    ]
    store = follow(rides.stage_rides, first_batch, second_batch)
    staged_rows = (
        rides.staged_rides(store)
        .select("trip_id", "source_file", "duration_min")
        .collect()
    )
    assert_same_rows(
        staged_rows, [(trip_id, "JC-202403.csv", 10.0) for trip_id in ("a", "b", None)]
    )
    assert collect_column(store.table(QUARANTINED_TRIPS), "bad_values") == [
        {"end_lat": "?"}
    ]


def test_trip_facts_keep_duplicates_and_join_station_version_valid_at_start(
    spark, follow
):
    schema = (
        "station_sk bigint, station_key bigint, source_id string, area string, lat double, lng double, "
        "valid_from timestamp_ntz, valid_to timestamp_ntz"
    )
    first_quarter = datetime(2024, 1, 1), datetime(2024, 4, 1)
    versions_df = make_df(
        spark, schema, [(5, 2, "JC1", "Hoboken", 40.8, -74.1, *first_quarter)]
    )
    second_batch = [
        ride("a", MORNING_TIMESTAMP),
        ride("too late", "2024-04-01 00:00:00"),
    ]
    store = follow(
        lambda raw_df, location: rides.stream_trip_facts(raw_df, versions_df, location),
        [ride("a", MORNING_TIMESTAMP)],
        second_batch,
    )
    facts = (
        store.table(rides.KEYED_RIDES).select("trip_id", "start_station_sk").collect()
    )
    assert_same_rows(facts, [("a", 5), ("a", 5), ("too late", None)])


def test_hourly_flow_deduplicates_republished_rides(follow):
    first_batch = [ride("a", MORNING_TIMESTAMP), ride(None, MORNING_TIMESTAMP)]
    second_batch = [
        *first_batch,
        ride("late", "2024-03-11 08:00:00", MILL_DOCK, QUAY_DOCK),
    ]
    flow_df = stations.read_hourly_flow(
        follow(stations.track_hourly_flow, first_batch, second_batch)
    )
    eight_am = datetime(2024, 3, 11, 8)
    nine_am = datetime(2024, 3, 11, 9)
    assert_same_rows(
        flow_df.collect(),
        [
            ("JC1", eight_am, 2, 1, -1),
            ("JC2", eight_am, 1, 0, -1),
            ("JC2", nine_am, 0, 2, 2),
        ],
    )


@pytest.mark.parametrize(
    "job", [rides.stage_rides, stations.track_hourly_flow], ids=lambda job: job.__name__
)
def test_small_batch_appends_only_its_rows_without_rewriting_files(
    spark, tmp_path, job
):
    history = [
        ride(f"r{n}", f"2024-{1 + n % 12:02d}-{1 + n % 28:02d} 08:00:00")
        for n in range(300)
    ]
    (input_dir := tmp_path / "inbox").mkdir()
    stores = []
    for batch_id, rows in enumerate(
        [history, [history[0], ride("new", MORNING_TIMESTAMP)]]
    ):
        pq.write_table(
            make_arrow_table(INPUT_SCHEMAS["trips_current"], rows),
            input_dir / f"{batch_id}.parquet",
        )
        job(
            read_feed(spark, str(input_dir), "trips_current"), str(tmp_path / "store")
        ).awaitTermination()
        stores.append(TableStore(spark, str(tmp_path / "store")))
    before, after = stores
    for name in before.names:
        assert set(before.files(name)) <= set(after.files(name))
        assert after.last_write(name).count() <= 2


def test_late_observation_updates_watchlist_placeable_at(follow):
    first_batch = [
        ride("a", f"2024-03-{day} 08:00:00", b=Dock(None)) for day in range(11, 21)
    ]
    second_batch = [
        ride(
            "b",
            "2023-01-01 08:00:00",
            QUAY_DOCK._replace(name="Old Quay"),
            MILL_DOCK._replace(name=None),
        )
    ]
    watchlist_df = stations.read_station_watchlist(
        follow(stations.watch_stations, first_batch, second_batch)
    )
    assert collect_dict(
        watchlist_df,
        "source_id",
        "station_name",
        "first_seen",
        "placeable_at",
        "sightings",
    ) == {
        "JC1": ("Quay", datetime(2023, 1, 1, 8), datetime(2024, 3, 19, 8), 11),
        "JC2": (None, datetime(2023, 1, 1, 8, 10), None, 1),
    }


def test_late_ride_merges_two_service_spells(follow):
    first_batch = [
        ride("a", f"2024-{day} 08:00:00") for day in ("01-01", "01-20", "02-04")
    ]
    store = follow(
        stations.track_service_spells,
        first_batch,
        [ride("b", "2024-01-06 08:00:00"), first_batch[0]],
    )
    expected = [
        ("JC1", date(2024, 1, 1), date(2024, 1, 20), 3, None),
        ("JC1", date(2024, 2, 4), date(2024, 2, 4), 1, 14),
    ]
    assert_same_rows(store.table(stations.SERVICE_SPELLS).collect(), expected)


def test_late_ride_updates_its_four_sliding_windows(follow):
    sunday_ride = ride(
        "b",
        "2024-03-10 23:59:59",
        b=Dock(None),
        seconds=5,
        rideable_type="electric_bike",
    )
    store = follow(
        rides.monitor_feed,
        [ride("a", "2024-03-11 00:00:00")],
        [sunday_ride, ride("c", MORNING_TIMESTAMP, started_at="")],
    )
    two_ride_windows = [
        (monday, 2, 50.0, 0.0, 50.0, 50.0)
        for monday in (date(2024, 2, 19), date(2024, 2, 26), date(2024, 3, 4))
    ]
    one_ride_windows = [
        (date(2024, 2, 12), 1, 100.0, 0.0, 100.0, 100.0),
        (date(2024, 3, 11), 1, 0.0, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(
        store.table(rides.FEED_HEALTH).collect(), two_ride_windows + one_ride_windows
    )


def test_archive_with_lower_object_key_replaces_month_even_if_invalid(follow):
    def make_archive(key, header="ride_id", bucket=1):
        return (
            bucket,
            f"JC-2020{key}.zip",
            make_zip({"a.csv": f"{header}\n{key} in {bucket}"}),
        )

    first_batch = [
        make_archive("01-m"),
        make_archive("02-m"),
        make_archive("03-m"),
        make_archive("01-m", bucket=2),
    ]
    second_batch = [
        make_archive("01-a", "tripduration"),
        make_archive("02-a", "unknown"),
        make_archive("03-z"),
        make_archive("03-m"),
    ]
    store = follow(
        lambda raw_df, location: landing.land_arriving_archives(
            raw_df, location, [2020]
        ),
        first_batch,
        second_batch,
        "trip_archives",
    )
    records = collect_dict(store.table(RECORDS), "line", "system")
    assert records == {
        "01-a in 1": "legacy",
        "03-m in 1": "current",
        "01-m in 2": "current",
    }
    assert collect_dict(
        landing.month_receipts(store).filter("bucket_id = 1"),
        "object_key",
        "status",
        "archives",
    ) == {
        "JC-202001-a.zip": ("ok", 2),
        "JC-202002-a.zip": ("unknown_header", 2),
        "JC-202003-m.zip": ("ok", 2),
    }
