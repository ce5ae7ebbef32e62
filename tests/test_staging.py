from datetime import date, datetime

import pytest

from spokehouse.errors import DataQualityError
from spokehouse.models import staging, weather
from spokehouse.rules import Rules
from tests.builders import (
    Dock,
    collect_column,
    collect_dict,
    legacy_trip,
    make_raw_df,
    ride,
)
from tests.expected import assert_same_rows

END_OF_MAY = "2024-05-31 23:58:00"


def run_staging(spark, legacy=(), current=()):
    return staging.stage_trips(
        make_raw_df(spark, "trips_legacy", legacy),
        make_raw_df(spark, "trips_current", current),
    )


def test_deduplication_keeps_highest_priority_record_per_ride(spark, at_both_scales):
    rides = [
        ride("own month", END_OF_MAY, source_file="JC-202404.csv"),
        ride("own month", END_OF_MAY),
        ride("own month", END_OF_MAY + ".123", source_file="JC-202406.csv"),
        ride("has a start", END_OF_MAY, started_at="", source_file="JC-202401.csv"),
        ride("has a start", END_OF_MAY, source_file="JC-202408.csv"),
        ride("has a start", END_OF_MAY, source_file="JC-202407.csv"),
        ride("well-formed", END_OF_MAY, start_lat="40,8"),
        ride("well-formed", END_OF_MAY, source_file="JC-202406.csv"),
        ride("nulls last", END_OF_MAY, member_casual=None),
        *[ride("nulls last", END_OF_MAY, member_casual="casual")] * 2,
        ride(None, END_OF_MAY, source_file="JC-202406.csv"),
        ride("", END_OF_MAY),
        ride("alone", END_OF_MAY),
        ride("only malformed", END_OF_MAY, ended_at="2024"),
    ]
    staged = run_staging(spark, current=rides)
    expected = [
        ("own month", "JC-202405.csv", "member"),
        ("has a start", "JC-202407.csv", "member"),
        ("well-formed", "JC-202406.csv", "member"),
        ("nulls last", "JC-202405.csv", "casual"),
        (None, "JC-202405.csv", "member"),
        ("alone", "JC-202405.csv", "member"),
    ]
    assert_same_rows(
        staged.trips.select("trip_id", "source_file", "rider_type").collect(), expected
    )
    assert sorted(collect_column(staged.quarantined, "bad_values"), key=str) == [
        {"ended_at": "2024"},
        {"start_lat": "40,8"},
    ]
    with pytest.raises(DataQualityError, match="JC-202405.csv ended_at='2024'"):
        staging.require_well_formed(staged.quarantined)


def test_legacy_id_sequence_uses_raw_string_order_and_includes_malformed_rows(spark):
    noon = "2019-01-05 12:00:00"
    rows = [
        legacy_trip(noon, bikeid=""),
        *[legacy_trip(noon, bikeid="9")] * 2,
        legacy_trip(noon, bikeid="10"),
        legacy_trip(noon, starttime="########"),
        legacy_trip(noon, bikeid="next month", source_file="JC-201902.csv"),
        legacy_trip(noon, bikeid="no month", source_file="trips.csv"),
    ]
    assert collect_dict(run_staging(spark, legacy=rows).trips, "trip_id", "bikeid") == {
        "L-201901-000002": "10",
        "L-201901-000003": "9",
        "L-201901-000004": "9",
        "L-201901-000005": None,
        "L-201902-000001": "next month",
        "L--000001": "no month",
    }


def test_legacy_and_current_trips_are_normalized_to_same_schema(spark):
    user_types = ["Subscriber", "Customer", "customer"]
    no_dock = Dock("", "", None, None)
    legacy = [
        legacy_trip(END_OF_MAY, usertype=user_type, bikeid=str(n))
        for n, user_type in enumerate(user_types)
    ]
    current = [
        ride(
            "electric",
            END_OF_MAY + ".75",
            b=no_dock,
            rideable_type="electric_bike",
            member_casual="Casual",
        ),
        ride("docked", END_OF_MAY, a=Dock("JC1 "), rideable_type="docked_bike"),
        ride("unknown", END_OF_MAY, rideable_type="", ended_at=None),
    ]
    trips = {
        row.trip_id: row for row in run_staging(spark, legacy, current).trips.collect()
    }
    assert {
        trip_id: (t.rider_type, t.bike_type, t.coords_are_dock, t.duration_min)
        for trip_id, t in trips.items()
    } == {
        "L-202405-000001": ("member", "classic", True, 10.0),
        "L-202405-000002": ("casual", "classic", True, 10.0),
        "L-202405-000003": (None, "classic", True, 10.0),
        "electric": ("Casual", "electric", False, 10.0),
        "docked": ("member", "classic", True, 10.0),
        "unknown": ("member", "classic", None, None),
    }
    assert trips["electric"].started_at == datetime(2024, 5, 31, 23, 58, 0, 750_000)
    assert (
        trips["electric"].end_station_source_id,
        trips["docked"].start_station_source_id,
    ) == (None, "JC1 ")


def test_date_dimension_classifies_precipitation(spark):
    precip_values = ["0.49", "0.5", "4.99", "5", "", "trace"]
    observations = [
        (f"2020-01-0{n}", None, None, mm, "1", None)
        for n, mm in enumerate(precip_values, 1)
    ]
    raw_df = make_raw_df(
        spark,
        "weather_daily",
        [*observations, {"obs_date": "2020-02-30"}, {"obs_date": "2019-12-31"}],
    )
    dates = (
        weather.build_date_dimension(weather.stage_weather(raw_df), Rules(2020, 2020))
        .orderBy("date_key")
        .collect()
    )

    assert [day.precip_class for day in dates[:7]] == [
        "dry",
        "drizzle",
        "drizzle",
        "wet",
        *["drizzle"] * 3,
    ]
    assert [(day.precip_mm, day.snowfall_cm) for day in dates[4:6]] == [
        (None, 1.0),
        (None, None),
    ]
    assert (len(dates), dates[4][:5]) == (366, (date(2020, 1, 5), 2020, 1, 7, True))
    assert sorted(collect_column(weather.malformed_weather(raw_df), "obs_date")) == [
        "2020-01-06",
        "2020-02-30",
    ]
