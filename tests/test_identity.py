"""Tests for station identity resolution on a small synthetic network with one scenario per dock."""

import random
from datetime import datetime, timedelta

import pytest

from spokehouse.analytics import stations
from spokehouse.models import identity
from spokehouse.plans.warehouse import RawData, WarehouseBuild
from tests.builders import (
    DEGREES_PER_METRE,
    Dock,
    collect_column,
    make_df,
    collect_dict,
    legacy_trip,
    make_raw_df,
    ride,
)

CENTRE_DOCK = Dock("JC900", "Centre", 40.9)
FERRY_DOCKS = [
    Dock("77", "Ferry"),
    Dock("JC010", "Ferry"),
    Dock("JC110", "Ferry North", 40.8 + 30 * DEGREES_PER_METRE),
]
OLD_PARK = Dock("8", "Park", 40.82, -74.02)
NEW_PARK = Dock("HB020", "Park", 40.83, -74.02)
DEPOT_DOCK = Dock("JC030", "East DEPOT", 40.84)

SOURCES_SCHEMA = (
    "source_id string, station_name string, endpoint_events bigint, lat double, lng double, "
    "first_seen timestamp_ntz, last_seen timestamp_ntz"
)


def daily(
    trip_factory, dock: Dock, month: str, num_days: int = 10, **overrides
) -> list[dict]:
    start_times = [f"{month}-{day:02d} 08:00:00" for day in range(1, num_days + 1)]
    if trip_factory is legacy_trip:
        return [
            legacy_trip(start, dock, CENTRE_DOCK, **overrides) for start in start_times
        ]
    return [
        ride(f"{dock.source_id} {start}", start, dock, CENTRE_DOCK, **overrides)
        for start in start_times
    ]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    legacy_rows = [
        *daily(legacy_trip, FERRY_DOCKS[0], "2021-01"),
        *daily(legacy_trip, OLD_PARK, "2021-01"),
    ]
    current_rows = [
        *daily(ride, FERRY_DOCKS[1], "2021-02"),
        ride("reveals the move", "2021-02-28 23:55:00", CENTRE_DOCK, FERRY_DOCKS[2]),
        ride("at the move", "2021-03-01 00:05:00", FERRY_DOCKS[2], FERRY_DOCKS[2]),
        *daily(ride, FERRY_DOCKS[2], "2021-03"),
        *daily(ride, NEW_PARK, "2021-02"),
        *daily(ride, DEPOT_DOCK, "2021-02", 3),
        *daily(
            ride,
            DEPOT_DOCK._replace(name=None, lat=40.85),
            "2021-03",
            20,
            rideable_type="electric_bike",
        ),
        *daily(
            ride,
            Dock("gps only", lat=40.86),
            "2021-02",
            5,
            rideable_type="electric_bike",
        ),
        *daily(
            ride,
            Dock("gps only", lat=40.860001),
            "2021-03",
            5,
            rideable_type="electric_bike",
        ),
        *daily(ride, Dock("rare", lat=40.87), "2021-02", 9),
        *daily(ride, Dock("nowhere", lat=None), "2021-02"),
        ride("dockless", "2021-04-01 08:00:00", CENTRE_DOCK, Dock(None)),
        *[
            ride(
                f"{seconds} s", "2025-01-01 08:00:00", CENTRE_DOCK, CENTRE_DOCK, seconds
            )
            for seconds in (59, 60, 86400, 86401)
        ],
        ride("no end", "2021-04-01 08:00:00", CENTRE_DOCK, CENTRE_DOCK, ended_at=None),
        ride(
            "no start", "2021-04-01 08:00:00", CENTRE_DOCK, CENTRE_DOCK, started_at=None
        ),
    ]
    raw = RawData(
        make_raw_df(spark, "trips_legacy", legacy_rows),
        make_raw_df(spark, "trips_current", current_rows),
    )
    return WarehouseBuild(raw, str(tmp_path_factory.mktemp("warehouse")))


def test_station_key_is_stable_across_id_change_and_relocation(warehouse):
    history_columns = ("station_key", "moved_m_from_previous", "valid_from", "valid_to")
    versions = collect_dict(warehouse.dim_station, "source_id", *history_columns)
    renumbered_at = datetime(2021, 2, 1, 8)
    moved_at = datetime(2021, 3, 1, 0, 5)
    assert [versions[dock.source_id] for dock in FERRY_DOCKS] == [
        (1, None, datetime(1900, 1, 1), renumbered_at),
        (1, 0.0, renumbered_at, moved_at),
        (1, 30.0, moved_at, datetime(9999, 12, 31)),
    ]


def test_does_not_link_by_name_and_excludes_rare_or_unlocated_ids(warehouse):
    first_versions_df = warehouse.dim_station.filter("version_no = 1")
    assert collect_dict(
        first_versions_df, "source_id", "station_sk", "station_key", "area", "is_public"
    ) == {
        "77": (1, 1, "Jersey City", True),
        "8": (4, 2, "New York", True),
        "HB020": (5, 3, "Hoboken", True),
        "JC030": (6, 4, "Jersey City", False),
        "JC900": (7, 5, "Jersey City", True),
        "gps only": (8, 6, "New York", True),
    }


def test_location_falls_back_to_gps_only_without_dock_coordinates(warehouse):
    latitudes = collect_dict(warehouse.dim_station, "source_id", "lat")
    assert (latitudes["JC030"], latitudes["gps only"]) == (40.84, 40.860001)


def test_trips_with_quality_issues_are_flagged_and_retained(warehouse):
    flag_columns = (
        "is_dockless",
        "is_unresolved_station",
        "is_bad_duration",
        "is_out_of_window",
        "is_round_trip",
    )
    flags_by_trip = collect_dict(warehouse.fct_trips, "trip_id", *flag_columns)
    expected = {
        "reveals the move": (False, True, False, False, None),
        "at the move": (False, False, False, False, True),
        "dockless": (True, False, False, False, None),
        "59 s": (False, False, True, True, True),
        "60 s": (False, False, False, True, True),
        "86400 s": (False, False, False, True, True),
        "86401 s": (False, False, True, True, True),
        "no end": (False, False, None, False, True),
        "no start": (False, True, None, None, None),
    }
    assert {trip_id: flags_by_trip[trip_id] for trip_id in expected} == expected
    assert set(collect_column(warehouse.valid_trips, "trip_id")) & set(expected) == {
        "at the move",
        "60 s",
        "86400 s",
    }
    assert len(flags_by_trip) == warehouse.stg_trips.count()


def test_lineage_lookup_matches_any_source_id_or_latest_name(warehouse):
    def get_lineages(**filters):
        return set(
            collect_column(
                stations.station_lineage(warehouse.dim_station, **filters), "lineage"
            )
        )

    assert (
        get_lineages(source_id="JC010")
        == get_lineages(name="Ferry North")
        == {"77>JC010>JC110"}
    )
    assert get_lineages(name="Ferry") == set()
    assert get_lineages(name="Park") == {"8", "HB020"}


def test_succession_candidates_respect_gap_and_distance_thresholds(spark):
    last_seen = datetime(2021, 1, 31, 12)
    one_second = timedelta(seconds=1)
    sixty_days = timedelta(days=60)
    cases = {
        "sixty days": (sixty_days, 0),
        "a second more": (sixty_days + one_second, 0),
        "no gap": (timedelta(), 0),
        "149 m": (one_second, 149),
        "151 m": (one_second, 151),
    }
    rows = []
    for i, (name, (gap, metres)) in enumerate(cases.items()):
        rows.append((name, None, 10, 40.0 + i, -74.0, last_seen, last_seen))
        rows.append(
            (
                f"after {name}",
                None,
                10,
                40.0 + i + metres * DEGREES_PER_METRE,
                -74.0,
                last_seen + gap,
                last_seen + gap,
            )
        )
    candidates_df = identity.find_succession_candidates(
        make_df(spark, SOURCES_SCHEMA, rows)
    )
    assert collect_dict(candidates_df, "pred_id", "gap_days") == {
        "sixty days": 60,
        "149 m": 0,
    }


def make_source_row(
    source_id: str,
    offset_metres: float,
    first_seen: datetime,
    last_seen: datetime | None = None,
) -> tuple:
    return (
        source_id,
        None,
        10,
        40.0 + offset_metres * DEGREES_PER_METRE,
        -74.0,
        first_seen,
        last_seen or first_seen,
    )


def collect_best_links(spark, rows) -> dict:
    return collect_dict(
        identity.select_mutual_best_links(
            identity.find_best_matches(make_df(spark, SOURCES_SCHEMA, rows))
        ),
        "pred_id",
        "succ_id",
    )


def test_unmatched_id_does_not_fall_back_to_second_best_match(spark):
    predecessors = [
        make_source_row(name, metres, datetime(2021, 1, 1))
        for name, metres in dict(A=0, B=30, C=900, D=900).items()
    ]
    successors = [
        make_source_row(name, metres, datetime(2021, 2, 1))
        for name, metres in dict(X=10, Y=60, Z=905).items()
    ]
    assert collect_best_links(spark, predecessors + successors) == {"A": "X", "C": "Z"}


def test_dense_cluster_links_and_counts_match_all_pairs_comparison(
    spark, at_both_scales
):
    rng = random.Random(2)
    start = datetime(2021, 1, 1)
    timestamps = [
        start + timedelta(days=rng.choice([0, 60, 120, 121]), hours=rng.randrange(12))
        for _ in range(150)
    ]
    rows = [
        make_source_row(f"{rng.random():.6f}", 1000 * (n % 5) + rng.choice([0, 40]), ts)
        for n, ts in enumerate(timestamps)
    ]
    pairs = sorted(
        row[2:] + row[:2]
        for row in identity.find_succession_candidates(
            make_df(spark, SOURCES_SCHEMA, rows)
        ).collect()
    )
    best_succ = {pred: succ for *_, pred, succ in reversed(pairs)}
    best_pred = {succ: pred for *_, pred, succ in reversed(pairs)}
    assert collect_best_links(spark, rows) == {
        pred: succ for pred, succ in best_succ.items() if best_pred[succ] == pred
    }
    assert sum(
        collect_column(
            identity.find_best_matches(make_df(spark, SOURCES_SCHEMA, rows)),
            "candidates",
        )
    ) == 2 * len(pairs)


def test_match_row_count_is_linear_for_colocated_ids(spark):
    opened_at = datetime(2019, 1, 1)
    migrated_at = datetime(2021, 2, 1)
    closed_at = datetime(2024, 1, 1)
    predecessors = [
        make_source_row(
            f"old {n:04d}", 0, opened_at, migrated_at + timedelta(seconds=2 * n)
        )
        for n in range(2000)
    ]
    successors = [
        make_source_row(
            f"new {n:04d}", 0, migrated_at + timedelta(seconds=2 * n + 1), closed_at
        )
        for n in range(2000)
    ]
    matches_df = identity.find_best_matches(
        make_df(spark, SOURCES_SCHEMA, predecessors + successors)
    )
    assert matches_df.count() == 4000
    assert collect_dict(
        identity.select_mutual_best_links(matches_df), "pred_id", "succ_id"
    ) == {"old 0000": "new 0000"}
