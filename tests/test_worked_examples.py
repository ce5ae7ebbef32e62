"""Tests for reports and analyses on small synthetic datasets, with expected results calculated by hand."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from spokehouse.analytics import (
    audits,
    dashboard,
    fleet,
    flows,
    growth,
    identity_checks,
    outages,
    quality,
    riders,
    stations,
    weather,
)
from spokehouse.models.weather import build_date_dimension, stage_weather
from spokehouse.rules import Rules
from tests.builders import DEGREES_PER_METRE, make_df, legacy_trip, make_raw_df
from tests.expected import assert_same_rows

parse_timestamp = datetime.fromisoformat

TRIPS_SCHEMA = (
    "trip_id string, system string, bikeid string, started_at timestamp_ntz, ended_at timestamp_ntz, date_key date, "
    "year bigint, duration_min double, rider_type string, bike_type string, start_area string, "
    "start_station_key bigint, end_station_key bigint, is_round_trip boolean, dock_distance_km double, "
    "start_station_source_id string, end_station_source_id string, start_station_name string, "
    "end_station_name string, start_lat double, start_lng double, end_lat double, end_lng double"
)
VERSIONS_SCHEMA = (
    "station_sk bigint, station_key bigint, version_no int, source_id string, system string, station_name string, "
    "area string, is_public boolean, lat double, lng double, moved_m_from_previous double, endpoint_events bigint, "
    "first_seen timestamp_ntz, last_seen timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    "is_latest_version boolean"
)
GROWTH_SCHEMA = "year bigint, all_trips bigint, all_trips_index double, jersey_city_index double, same_stations_index double"


def make_trip(
    start: str, a: int | None = 1, b: int | None = 2, minutes: float = 10.0, **other
) -> dict:
    """Build a trip row from station ``a`` to ``b``, usable as either a staged trip or a fact row."""
    times = {
        "started_at": parse_timestamp(start),
        "ended_at": parse_timestamp(start) + timedelta(minutes=minutes),
        "duration_min": minutes,
    }
    date_fields = {
        "date_key": parse_timestamp(start).date(),
        "year": parse_timestamp(start).year,
    }
    attributes = {
        "trip_id": "t",
        "system": "legacy",
        "rider_type": "member",
        "bike_type": "classic",
    }
    station_fields = {
        "start_station_key": a,
        "end_station_key": b,
        "is_round_trip": a == b,
        "start_area": "Jersey City",
    }
    source_ids = {
        "start_station_source_id": a and f"S{a}",
        "end_station_source_id": b and f"S{b}",
    }
    return times | date_fields | attributes | station_fields | source_ids | other


def version(
    key: int,
    first: str = "2019-01-01",
    last: str = "2024-12-31",
    metres: float = 0,
    **other,
) -> dict:
    """Build a row usable as a source id profile or a station's only version, ``metres`` north of a fixed origin."""
    identity = {
        "station_sk": key,
        "station_key": key,
        "version_no": 1,
        "source_id": f"S{key}",
        "system": "legacy",
    }
    location = {
        "station_name": f"Dock {key}",
        "area": "Jersey City",
        "lat": 40 + metres * DEGREES_PER_METRE,
        "lng": -74.0,
    }
    activity = {
        "first_seen": parse_timestamp(first),
        "last_seen": parse_timestamp(last),
        "endpoint_events": 10,
    }
    return (
        identity
        | location
        | activity
        | {"is_public": True, "is_latest_version": True}
        | other
    )


def make_renumbered_versions(
    key: int, old_last_seen: str, new_first_seen: str, **overrides
) -> list[dict]:
    successor_fields = {
        "version_no": 2,
        "source_id": f"N{key}",
        "system": "current",
        **overrides,
    }
    return [
        version(key, last=old_last_seen, is_latest_version=False),
        version(key, new_first_seen, **successor_fields),
    ]


@pytest.fixture
def trips(spark):
    return lambda *rows: make_df(spark, TRIPS_SCHEMA, rows)


@pytest.fixture
def versions(spark):
    return lambda *rows: make_df(spark, VERSIONS_SCHEMA, rows)


@pytest.fixture
def days(spark):
    """Return a factory that builds the date dimension from (date, precipitation, temperature) observations."""
    columns = ("obs_date", "precipitation_sum", "temperature_2m_max")
    return lambda *rows: build_date_dimension(
        stage_weather(
            make_raw_df(
                spark, "weather_daily", [dict(zip(columns, row)) for row in rows]
            )
        )
    )


def test_rider_mix_keeps_unknown_riders_and_excludes_round_trips_from_distances(trips):
    trips_df = trips(
        make_trip("2023-05-01", minutes=6.1, dock_distance_km=1.0, rider_type="casual"),
        make_trip(
            "2023-05-01", b=1, minutes=6.6, dock_distance_km=0.0, rider_type="Casual"
        ),
        make_trip("2023-05-01", bike_type="electric", rider_type=None),
        make_trip("2025-01-01", dock_distance_km=1.005),
    )
    assert riders.rider_mix(trips_df).collect() == [
        (2023, 3, 33.3, 33.3, 6.4, 10.0, 1.0, None),
        (2025, 1, 0.0, 0.0, 10.0, None, 1.01, None),
    ]


def test_monthly_weather_is_weighted_by_trips(trips, days):
    busy_day_trips = [make_trip("2024-07-01")] * 3
    quiet_day_trip = make_trip("2024-07-02", start_area="Hoboken", rider_type="casual")
    trips_df = trips(
        *busy_day_trips,
        quiet_day_trip,
        make_trip("2024-07-31 23:59:59"),
        make_trip("2024-08-01"),
        make_trip("2025-01-01"),
    )
    assert dashboard.monthly_trips(
        trips_df, days(("2024-07-01", "0.1", "20"), ("2024-07-02", "0", "25"))
    ).collect() == [
        (date(2024, 7, 1), 5, 4, 20.0, 21.3, 0.08),
        (date(2024, 8, 1), 1, 1, 0.0, None, None),
    ]


def test_hourly_profile_averages_over_days_with_trips_in_that_hour(trips):
    weekday_trips = [make_trip(f"2024-07-0{day} 08:59:59") for day in (1, 1, 2, 3, 4)]
    trips_df = trips(
        *weekday_trips,
        make_trip("2024-07-05 09:00"),
        make_trip("2024-07-06 08:00"),
        make_trip("2018-12-31 08:00"),
    )
    expected = [
        (2024, "Weekday", 8, 5, 1.3),
        (2024, "Weekday", 9, 1, 1.0),
        (2024, "Weekend", 8, 1, 1.0),
    ]
    assert dashboard.hourly_profile(trips_df).collect() == expected


def test_headline_kpis_use_last_year_of_reporting_period(spark):
    growth_df = make_df(
        spark,
        GROWTH_SCHEMA,
        [
            (2023, 100, 100, 100, 100),
            (2024, 250, 250, 150, None),
            (2025, 150, 150, 9, 9),
        ],
    )
    monthly_df = make_df(spark, "jersey_city_trips long", [(7,), (8,)])
    totals_df = make_df(spark, "station_key long", [(1,)] * 2)
    assert dashboard.headline_kpis(growth_df, monthly_df, totals_df).collect() == [
        (500, 0.0005, 15, 2024, 2.5, None, 1)
    ]
    empty_input_kpis_df = dashboard.headline_kpis(
        growth_df.limit(0), monthly_df.limit(0), totals_df.limit(0)
    )
    assert empty_input_kpis_df.collect() == [(0, 0.0, 0, None, None, None, 0)]


def test_name_agreement_counts_only_exact_matches_across_migration(versions):
    successors = [
        {},
        {"station_name": "dock 2"},
        {"station_name": None},
        {},
        {"system": "legacy"},
    ]
    rows = [
        row
        for key, overrides in enumerate(successors, 1)
        for row in make_renumbered_versions(
            key, "2021-01-31", "2021-02-01", **overrides
        )
    ]
    assert audits.audit_name_agreement(versions(*rows), 4, 0.5).collect() == [
        (4, 2, 0.5, True)
    ]
    assert audits.audit_name_agreement(versions()).collect() == [(0, 0, None, False)]


@pytest.mark.parametrize(
    ("year", "naive", "rain", "verdicts"),
    [
        (2024, 161, -20.1, (True, True)),
        (2024, 160, -20, (False, False)),
        (2023, 161, None, (False, False)),
    ],
)
def test_findings_audit_uses_strict_thresholds_and_fails_on_nulls(
    spark, year, naive, rain, verdicts
):
    effects_df = make_df(
        spark, "pct_change_in_trips double, cells bigint", [(rain, 3), (-30, None)]
    )
    actual = audits.audit_findings(
        make_df(spark, GROWTH_SCHEMA, [(year, 1, naive, 130, 120)]), effects_df
    ).collect()
    assert actual == [
        (*((naive, 130, 120) if year == 2024 else [None] * 3), rain, *verdicts)
    ]


def test_snapshots_count_station_in_latest_area_from_opening_to_closing(versions):
    versions_df = versions(
        version(1, "2024-10-31", "2024-11-01"),
        *make_renumbered_versions(2, "2024-10-20", "2024-12-02", area="Hoboken"),
    )
    snapshots_df = stations.network_snapshots(versions_df, Rules(2024, 2024))
    assert snapshots_df.count() == 36
    assert sorted(
        snapshots_df.filter(
            "month_start >= '2024-10-01' AND area != 'New York'"
        ).collect()
    ) == [
        (date(2024, 10, 1), "Hoboken", 1, 0, 0, 0),
        (date(2024, 10, 1), "Jersey City", 1, 1, 0, 0),
        (date(2024, 11, 1), "Hoboken", 1, 0, 0, 0),
        (date(2024, 11, 1), "Jersey City", 1, 0, 1, 0),
        (date(2024, 12, 1), "Hoboken", 1, 0, 0, 1),
        (date(2024, 12, 1), "Jersey City", 0, 0, 0, 0),
    ]


def test_growth_contributions_sum_to_index_change(trips, versions):
    base_year_trips = [make_trip("2019-06-01", key) for key in (1, 1, 1, 2)]
    next_year_trips = [
        make_trip("2020-06-01", 1),
        *[
            make_trip("2020-06-01", key, start_area="Hoboken")
            for key in (3, 3, 4, 4, 4)
        ],
    ]
    versions_df = versions(
        version(1, "2019-01-31 23:59", "2024-12-01"), version(2, "2019-02-01")
    )
    assert sorted(
        growth.growth_decomposition(
            trips(*base_year_trips, *next_year_trips), versions_df
        )
        .filter("year = 2020")
        .collect()
    ) == [
        (2020, "hoboken", 5, 2, 5, 125.0),
        (2020, "new_york", 0, 0, 0, 0.0),
        (2020, "other_jersey_city", 0, 0, -1, -25.0),
        (2020, "same_stations", 1, 1, -2, -50.0),
    ]


def test_trip_cube_distinguishes_null_rider_type_from_total(trips):
    cube_df = riders.trip_cube(
        trips(
            make_trip("2024-01-01", 1, 1, 1.1, rider_type=None),
            make_trip("2024-01-01", 2, 1, 2.2),
        )
    )
    assert cube_df.count() == 24
    expected = [
        (13, None, None, None, None, 1, 1, 1, 1.1, 1.1),
        (13, None, None, "member", None, 1, 1, 0, 2.2, 2.2),
        (15, None, None, None, None, 2, 2, 1, 3.3, 1.65),
    ]
    assert_same_rows(cube_df.filter("rolled_up IN (13, 15)").collect(), expected)


def test_relocation_impact_counts_28_days_before_and_after_gap(trips, versions):
    dates = [
        "01-31",
        "02-01",
        "02-28",
        "03-01",
        "03-03",
        "03-04",
        "03-31",
        "03-31",
        "04-01",
    ]
    relocated_versions = make_renumbered_versions(
        1,
        "2023-03-01 23:00",
        "2023-03-03 01:00",
        station_name=None,
        moved_m_from_previous=30,
    )
    versions_df = versions(
        *relocated_versions, *make_renumbered_versions(2, "2021-01-31", "2021-02-01")
    )
    assert sorted(
        stations.relocation_impact(
            trips(*[make_trip(f"2023-{day}") for day in dates]), versions_df
        ).collect()
    ) == [
        (1, 2, "S1", "N1", 30.0, 2, True, 2, 3),
        (2, 2, "S2", "N2", None, 1, False, 0, 0),
    ]


def test_bike_repositioning_requires_known_stations_and_non_overlapping_rides(trips):
    rides = [
        ("08:00", 1, 2),
        ("08:10", 3, 4),
        ("08:19", 5, None),
        ("09:00", 6, 7),
        ("10:00", 7, 8),
    ]
    rows = [
        make_trip(f"2019-01-01 {time}", start_key, end_key, bikeid="9", trip_id=time)
        for time, start_key, end_key in rides
    ]
    moves_df = flows.bike_repositioning(
        trips(*rows, make_trip("2019-01-02", bikeid="09"), make_trip("2019-01-03"))
    )
    assert moves_df.collect() == [
        (
            "08:10",
            "9",
            2,
            3,
            parse_timestamp("2019-01-01 08:10"),
            parse_timestamp("2019-01-01 08:10"),
        )
    ]


def test_dockless_trip_matches_nearest_public_station_open_that_day(trips, versions):
    def make_dockless_trip(trip_id, day, metres):
        return make_trip(
            day,
            b=None,
            trip_id=trip_id,
            end_lat=40 + metres * DEGREES_PER_METRE,
            end_lng=-74.0,
        )

    docks = [version(1, is_public=False), version(2, last="2024-06-01", metres=50)]
    docks += [version(4, metres=100), version(3, metres=100)]
    rows = [
        make_dockless_trip("last day", "2024-06-01 20:00", 0),
        make_dockless_trip("tie", "2024-06-02", 0),
        make_dockless_trip("far", "2024-06-02", 601),
    ]
    nearest_df = quality.dockless_nearest_station(
        trips(*rows, make_trip("2024-06-02", b=None)), versions(*docks)
    )
    actual = nearest_df.select("trip_id", "station_sk", "distance_m").collect()
    assert_same_rows(
        actual, [("last day", 2, 50.0), ("tie", 3, 100.0), ("far", None, None)]
    )


def test_outage_requires_at_least_14_inactive_days(trips, versions):
    active_days = {1: ("01", "16"), 2: ("01", "15"), 3: ("01", "31")}
    trips_df = trips(
        *[
            make_trip(f"2024-01-{day}", key)
            for key, dates in active_days.items()
            for day in dates
        ]
    )
    calendar = outages.outage_calendar(
        trips_df, versions(version(1), version(2), version(3, is_public=False))
    ).collect()
    by_day = {row.date_key: row[1:] for row in calendar}
    assert [by_day[date(2024, 1, day)] for day in (1, 2, 15, 16, 17)] == [
        (2, 2, 0, 0, 0.0),
        (2, 0, 1, 1, 0.5),
        (2, 1, 1, 0, 0.5),
        (1, 1, 0, 0, 0.0),
        (0, 0, 0, 0, None),
    ]


def test_spillover_compares_equal_length_periods_at_public_neighbours(trips, versions):
    outage_station_trips = [
        make_trip(day, key) for key in (1, 5) for day in ("2024-01-20", "2024-02-04")
    ]
    dates = ("01-06", "01-07", "01-21", "02-03", "02-04")
    other_station_trips = [
        make_trip(f"2024-{day}", key) for key in (2, 3, 4) for day in dates
    ]
    version_rows = [
        version(1),
        version(2, metres=499),
        version(3, metres=-501),
        version(4, is_public=False),
    ]
    spillover_df = outages.outage_spillover(
        trips(*outage_station_trips, *other_station_trips),
        versions(*version_rows, version(5, lng=None)),
    )
    assert sorted(spillover_df.collect()) == [
        (1, date(2024, 1, 21), 14, 1, 1, 2),
        (5, date(2024, 1, 21), 14, 0, 0, 0),
    ]


def test_unresolved_trip_end_is_assigned_first_matching_cause(trips, versions):
    resolved_version = version(
        1,
        valid_from=parse_timestamp("2021-02-01"),
        valid_to=parse_timestamp("2022-01-01"),
    )
    profiles_df = versions(
        resolved_version, version(2, endpoint_events=9, lat=None), version(3, lat=None)
    )
    rows = [
        make_trip("2021-02-01", 1, 2),
        make_trip("2021-01-31 23:59", 3, 1),
        make_trip("2022-01-01", 1, 1),
    ]
    rows.append(make_trip("2021-06-01", b=None, started_at=None))
    unresolved_df = quality.count_unresolved_trip_ends(
        trips(*rows), profiles_df, versions(resolved_version)
    )
    assert sorted(unresolved_df.collect()) == [
        ("S1", "after_version", 1, 1),
        ("S1", "before_version", 0, 1),
        ("S1", "no_start_time", 1, 0),
        ("S2", "too_rare", 0, 1),
        ("S3", "no_position", 1, 0),
    ]


def test_ebike_label_shift_breaks_ties_by_earliest_month_and_is_null_after_gaps(trips):
    bike_types = [
        ("01", "classic"),
        ("02", "electric"),
        ("02", "classic"),
        ("03", "classic"),
        ("05", "electric"),
    ]
    trips_df = trips(
        *[
            make_trip(f"2024-{month}-09", bike_type=bike_type)
            for month, bike_type in bike_types
        ]
    )
    assert sorted(riders.ebike_label_shift(trips_df).collect()) == [
        (date(2024, 1, 1), 1, 0, 0.0, None, False),
        (date(2024, 2, 1), 2, 1, 50.0, 50.0, True),
        (date(2024, 3, 1), 1, 0, 0.0, -50.0, False),
        (date(2024, 5, 1), 1, 1, 100.0, None, False),
    ]


def test_looser_thresholds_add_candidates_and_can_change_links(versions):
    early_distant_candidate = version(
        2, "2021-01-31", metres=250, station_name="Dock 1"
    )
    profiles_df = versions(
        version(1, last="2021-01-01"),
        early_distant_candidate,
        version(3, "2021-03-02 00:00:01", metres=-100),
    )
    actual = {
        row[:2]: row[2:]
        for row in identity_checks.link_threshold_sensitivity(profiles_df).collect()
    }
    expected_linked = {
        (30, 300): (1, 1, 2, 1),
        (60, 300): (1, 1, 2, 1),
        (120, 150): (1, 1, 2, 0),
        (120, 300): (2, 1, 2, 0),
    }
    assert (
        actual
        == {
            (days, metres): (0, 0, 3, 0)
            for days in (30, 60, 120)
            for metres in (50, 150, 300)
        }
        | expected_linked
    )


def test_rain_effect_requires_wet_and_dry_days_per_segment(trips, days):
    wet_day_trips = [make_trip("2024-07-01")]
    dry_day_trips = [make_trip("2024-07-02")] * 2 + [
        make_trip("2024-07-02", 7, rider_type=None)
    ] * 2
    effects_df = weather.rain_effect_by_segment(
        trips(*wet_day_trips, *dry_day_trips),
        days(("2024-07-01", "5"), ("2024-07-02", "0")),
    )
    ratios = {"rider_type": ("member", 0.5), "start_station_key": ("1", 0.5)}
    ratios |= {"bike_type": ("classic", 0.25), "start_area": ("Jersey City", 0.25)}
    assert_same_rows(
        effects_df.collect(),
        [
            (dimension, segment, 1, 1, ratio)
            for dimension, (segment, ratio) in ratios.items()
        ],
    )


def test_rain_adjustment_adds_back_trips_lost_to_rain(trips, days):
    trips_df = trips(
        make_trip("2023-07-03"),
        *[make_trip("2023-07-04")] * 3,
        *[make_trip("2024-07-01")] * 6,
    )
    adjusted_df = weather.rain_adjusted_growth(
        trips_df, days(("2023-07-03", "9"), ("2023-07-04", "0"))
    )
    assert_same_rows(
        adjusted_df.collect(),
        [(2023, 4, 1, 6.0, 100.0, 100.0), (2024, 6, 0, 6.0, 150.0, 100.0)],
    )


def test_missed_links_returns_best_name_match_per_unlinked_id(versions):
    predecessors = [
        version(key, last="2021-01-01", metres=2000 * key) for key in (1, 2, 3, 4)
    ]
    name_matches = [
        (1, "2021-01-01", 10),
        (1, "2021-01-02", 20),
        (2, "2021-03-03", 0),
        (2, "2021-03-04", 0),
    ]
    name_matches += [(3, "2021-03-02", 151), (4, "2021-01-02", 501)]
    successors = [
        version(
            10 + n,
            first_seen,
            metres=2000 * key + metres,
            station_name=f" DOCK  {key}",
            is_latest_version=False,
        )
        for n, (key, first_seen, metres) in enumerate(name_matches)
    ]
    missed_links_df = identity_checks.find_missed_links(
        versions(*predecessors, *successors)
    ).select("pred_id", "succ_id", "gap_days", "obstacle")
    expected = [
        ("S1", "S10", 0, "overlap"),
        ("S2", "S12", 61, "long_gap"),
        ("S3", "S14", 60, "too_far"),
    ]
    assert sorted(missed_links_df.collect()) == expected


def test_duplicate_trips_require_both_stations_and_same_bike(trips):
    trips_df = trips(
        *[make_trip("2019-01-01")] * 2,
        make_trip("2019-01-01", bikeid="7"),
        *[make_trip("2019-01-01", b=None)] * 2,
    )
    times = parse_timestamp("2019-01-01"), parse_timestamp("2019-01-01 00:10")
    assert quality.find_duplicate_trips(trips_df).collect() == [
        ("legacy", *times, "S1", "S2", None, 2)
    ]


def test_duration_check_tolerates_one_second_and_dst_differences(spark):
    reported_durations = ["601", "602", "4199", "4202", "", "ten"]
    raw_df = make_raw_df(
        spark,
        "trips_legacy",
        [
            legacy_trip("2019-11-03 01:55:00", tripduration=duration)
            for duration in reported_durations
        ],
    )
    assert quality.legacy_duration_mismatches(raw_df).collect() == [
        ("JC-201911.csv", 4, 1, 2, 3602.0)
    ]


def test_name_history_includes_only_ids_with_multiple_names(trips, versions):
    names = {
        "2019-01-01": "Old",
        "2019-02-01": "Old",
        "2019-03-01": "Dock 1",
        "2019-04-01": None,
    }
    trips_df = trips(
        *[
            make_trip(day, start_station_name=name, end_station_name="Dock 2")
            for day, name in names.items()
        ]
    )
    assert sorted(
        stations.station_name_history(
            trips_df, versions(version(1), version(2))
        ).collect()
    ) == [
        (
            "S1",
            "Dock 1",
            parse_timestamp("2019-03-01"),
            parse_timestamp("2019-03-01"),
            1,
            True,
        ),
        (
            "S1",
            "Old",
            parse_timestamp("2019-01-01"),
            parse_timestamp("2019-02-01"),
            2,
            False,
        ),
    ]


def test_ramp_up_ends_in_first_month_at_90_percent_of_second_year_level(
    trips, versions
):
    versions_df = versions(
        version(1, "2019-01-31 23:59:59"),
        version(2, "2019-02-01"),
        *make_renumbered_versions(3, "2019-06-01", "2019-06-02"),
        version(4, "2019-02-28", "2021-01-31"),
        version(5, "2019-02-10", "2021-02-01"),
        version(6, "2022-12-31"),
        version(7, "2023-01-01", "2025-01-02"),
    )
    cohort_counts = {
        "2019-02-01": 1,
        "2019-03-01": 10,
        "2019-05-01": 10,
        "2020-03-01": 2,
        "2021-02-28": 1,
        "2025-01-01": 1,
    }
    # The new station's opening month and month 25 are excluded, as is April, when the cohort had no trips.
    new_station_counts = {
        "2019-02-01": 5,
        "2019-03-01": 2,
        "2019-04-01": 9,
        "2019-05-31": 3,
        "2020-03-01": 1,
        "2021-03-01": 7,
    }
    rows = [
        make_trip(day, key)
        for key, counts in {1: cohort_counts, 2: new_station_counts}.items()
        for day in Counter(counts).elements()
    ]
    assert sorted(growth.station_ramp_up(trips(*rows), versions_df).collect()) == [
        (2, date(2019, 2, 1), 1 / 3, 3, date(2019, 5, 1)),
        (4, date(2019, 2, 1), None, None, None),
        (5, date(2019, 2, 1), 0.0, None, None),
        (6, date(2022, 12, 1), None, None, None),
        (7, date(2023, 1, 1), None, None, None),
    ]


def test_fleet_utilisation_flags_bike_idle_for_three_months_at_end_of_feed(trips):
    trips_df = trips(
        *[
            make_trip("2020-01-31 23:59", minutes=minutes, bikeid="7")
            for minutes in (0.5, 1.0, 1440.0, 1440.5)
        ],
        make_trip("2020-01-01", minutes=1.5, bikeid="7"),
        make_trip("2020-10-01", bikeid="7", duration_min=None),
        make_trip("2020-11-01", bikeid="07"),
        make_trip("2021-03-01", bikeid="8"),
        make_trip("2020-05-01"),
        make_trip("2020-05-01", bikeid="9", started_at=None),
        make_trip("2020-05-01", bikeid="9", system="current"),
    )
    assert sorted(fleet.fleet_utilisation(trips_df).collect()) == [
        ("07", date(2020, 11, 1), 1, 1, 10.0, 2, False),
        ("7", date(2020, 1, 1), 5, 2, 1442.5, 8, False),
        ("7", date(2020, 10, 1), 1, 1, 0.0, 3, True),
        ("8", date(2021, 3, 1), 1, 1, 10.0, 0, False),
    ]
