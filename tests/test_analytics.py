"""Edge case tests for the analytics modules, using small synthetic fact tables."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from spokehouse.analytics import anomalies, audits, flows, growth, weather
from spokehouse.models.weather import build_date_dimension, stage_weather
from spokehouse.queries.shared import get_warehouse
from tests.builders import make_df, collect_dict, make_raw_df


def make_trip_facts(spark, *trips):
    """Build a DataFrame of valid trip facts from (start time, minutes, start station, end station) tuples."""
    rows = [
        (
            "id",
            ts,
            ts + timedelta(minutes=minutes),
            ts.date(),
            ts.year,
            src,
            dst,
            "Hoboken",
        )
        for ts, minutes, src, dst in trips
    ]
    schema = (
        "trip_id string, started_at timestamp_ntz, ended_at timestamp_ntz, date_key date, year bigint, "
        "start_station_key bigint, end_station_key bigint, start_area string"
    )
    return make_df(spark, schema, rows)


def make_daily_trips(
    first_day: datetime, counts: list[int], station_key: int = 1
) -> list[tuple]:
    return [
        (first_day + timedelta(day), 10, station_key, 0)
        for day, count in enumerate(counts)
        for _ in range(count)
    ]


def make_date_dimension(spark, precipitation: list[str]):
    weather_rows = [
        {"obs_date": f"2024-07-0{day}", "precipitation_sum": mm}
        for day, mm in enumerate(precipitation, 1)
    ]
    return build_date_dimension(
        stage_weather(make_raw_df(spark, "weather_daily", weather_rows))
    )


def test_rain_effect_is_stratified_by_month_and_day_type(spark):
    monday_to_saturday_df = make_trip_facts(
        spark, *make_daily_trips(datetime(2024, 7, 1), [5, 10, 10, 99, 0, 1])
    )
    effects_df = weather.weather_effect(
        monday_to_saturday_df,
        make_date_dimension(spark, ["9", "0", "0", "2", "9", "9"]),
    )
    assert effects_df.collect() == [
        ("wet day (>= 5 mm) vs dry day", -50.0, 1, 1),
        ("dry day, max temp below 0 C, vs its month", 0.0, None, 2),
    ]


def test_too_few_strata_yield_estimate_with_null_interval(spark):
    trips_df = make_trip_facts(spark, *make_daily_trips(datetime(2024, 7, 1), [1, 1]))
    assert weather.rain_effect_interval(
        trips_df, make_date_dimension(spark, ["9", "0"])
    ).collect() == [(1, 0.0, None, None)]


def test_morning_peak_filter_boundaries(spark):
    included = [datetime(2023, 1, 2, 7), datetime(2024, 6, 7, 9, 59, 59)]
    excluded = [
        datetime(2022, 6, 1, 8),
        datetime(2024, 6, 7, 6, 59),
        datetime(2024, 6, 7, 10),
        datetime(2024, 6, 8, 8),
    ]
    peak_df = flows.filter_peak_trips(
        make_trip_facts(spark, *[(ts, 10, 1, 2) for ts in included + excluded])
    )
    assert [trip.started_at for trip in peak_df.collect()] == included


def test_overnight_trips_count_toward_midnight_peak(spark):
    evening = datetime(2024, 6, 1, 23)
    morning = datetime(2024, 6, 2, 8)
    overnight = [(evening, 60, 1, 2), (evening, 90, 1, 2), (evening, 90, 1, 2)]
    back_to_back = [
        (morning + timedelta(minutes=10 * n), 10, 1, 2) for n in (0, 0, 1, 1)
    ]
    peaks_df = flows.peak_bikes_in_use(
        make_trip_facts(spark, *overnight, *back_to_back)
    )
    assert collect_dict(
        peaks_df, "date_key", "trips_started", "peak_bikes", "peak_at"
    ) == {
        date(2024, 6, 1): (3, 3, evening),
        date(2024, 6, 2): (4, 2, datetime(2024, 6, 2)),
    }


def test_anomalies_include_zero_trip_days_and_exclude_exact_threshold(spark):
    start = datetime(2024, 1, 1)
    series = {
        1: [9] * 28 + [0] * 6 + [1],
        2: [1, 3] * 14 + [5],
        3: [1, 3] * 14 + [6],
        4: [1] * 27 + [50],
    }
    trips_df = make_trip_facts(
        spark,
        *[
            trip
            for key, counts in series.items()
            for trip in make_daily_trips(start, counts, key)
        ],
    )
    anomalies_df = anomalies.detect_demand_anomalies(trips_df).select(
        "station_key", F.day("date_key"), "direction"
    )
    assert sorted(anomalies_df.collect()) == [
        (1, 29, "slump"),
        (1, 30, "slump"),
        (1, 31, "slump"),
        (3, 29, "surge"),
    ]


def test_growth_index_is_null_without_baseline(spark):
    trips_df = make_trip_facts(spark, *make_daily_trips(datetime(2020, 12, 31), [8, 1]))
    empty_stations_df = make_df(
        spark,
        "station_key bigint, area string, first_seen timestamp_ntz, last_seen timestamp_ntz",
        [],
    )
    assert growth.like_for_like_growth(trips_df, empty_stations_df).collect() == [
        (2020, 8, 0, 0, 0, 100.0, None, None),
        (2021, 1, 0, 0, 0, 13.0, None, None),
    ]


def test_audit_detects_injected_violations(spark, data_dir):
    warehouse = get_warehouse(spark, data_dir)
    baseline_audit_df = audits.audit_warehouse(
        warehouse.stg_trips, warehouse.fct_trips, warehouse.dim_station
    )
    baseline_counts = collect_dict(baseline_audit_df, "check_name", "violations")

    unflagged_duplicate_df = warehouse.valid_trips.limit(1).withColumn(
        "start_station_sk", lit(None).cast("long")
    )
    duplicate_version_df = warehouse.dim_station.filter("station_sk = 1")
    audit_df = audits.audit_warehouse(
        warehouse.stg_trips,
        warehouse.fct_trips.union(unflagged_duplicate_df),
        warehouse.dim_station.union(duplicate_version_df),
    )
    assert collect_dict(audit_df, "check_name", "violations", "passed") == {
        name: (n + 1, False) for name, n in baseline_counts.items()
    }
