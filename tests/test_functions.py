from datetime import date, datetime, timedelta
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import array_intersect, col, explode, lit, sequence, size

from spokehouse.functions import csv_text, geo, raw_values, times
from spokehouse.functions.numbers import percent, round_half_away
from tests.builders import make_df, collect_dict, distance_metres


def evaluate(spark, column_fn, data_type, values):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return collect_dict(df.withColumn("result", column_fn("value")), "value", "result")


def test_decimal_halves_round_away_from_zero(spark):
    cases = {
        (6.1 + 6.6) / 2: 6.4,
        0.25: 0.3,
        -0.25: -0.3,
        0.2499999: 0.2,
        1.15: 1.2,
        -0.04: 0.0,
        None: None,
    }
    rounded = evaluate(spark, lambda value: round_half_away(value, 1), "double", cases)
    assert rounded == cases
    assert str(rounded[-0.04]) == "0.0"


def test_percent_is_null_for_zero_denominator(spark):
    assert evaluate(spark, lambda total: percent(lit(1), total), "bigint", [0, 8]) == {
        0: None,
        8: 12.5,
    }


@pytest.mark.parametrize(
    ("check", "accepted", "rejected"),
    [
        (
            raw_values.is_time,
            [
                "2024-02-29 23:59:59",
                "0001-01-01 00:00:00.1",
                "2023-03-12 02:30:00.123456",
            ],
            [
                *(
                    "2022",
                    "2023-02-30 10:15:00",
                    "0000-01-01 00:00:00",
                    "2023-01-01 24:00:00",
                    "2023-01-01T10:00:00",
                ),
                *(
                    "2023-01-01 10:00:60",
                    "2023-01-01 10:00:00.",
                    "2023-01-01 10:00:00.1234567",
                ),
                *(" 2023-01-01 10:00:00", "2023-01-01 10:00:00\n"),
            ],
        ),
        (
            raw_values.is_decimal,
            ["0", "-74.05", "999"],
            ["40,9", "1e5", "+1", ".5", "5.", "NaN", " 1", "1\n", "٤٠"],
        ),
        (
            raw_values.is_date,
            ["2020-02-29"],
            ["2021-02-29", "2021-2-1", "2021-02-01 00:00:00"],
        ),
    ],
)
def test_validators_accept_only_published_formats(spark, check, accepted, rejected):
    cases = {
        **dict.fromkeys(accepted, True),
        **dict.fromkeys(rejected, False),
        None: None,
    }
    assert evaluate(spark, check, "string", cases) == cases


def test_durations_truncate_fractional_seconds_and_ignore_dst(spark):
    cases = [
        ("2023-06-01 10:00:00.9", "2023-06-01 10:01:00.1", 1.0),
        ("2023-03-12 01:30:00", "2023-03-12 03:30:00", 120.0),
        ("2023-03-12 02:15:00", "2023-03-12 03:00:00", 45.0),
        ("1969-12-31 23:59:59.5", "1970-01-01 00:00:29.5", 0.5),
        ("2023-06-01 10:01:00", "2023-06-01 10:00:00", -1.0),
        ("2023-06-01 10:02:00", None, None),
    ]
    df = make_df(spark, "a string, b string, minutes double", cases)
    duration = times.minutes_between(
        col("a").cast("timestamp_ntz"), col("b").cast("timestamp_ntz")
    )
    assert df.withColumn("minutes", duration).collect() == cases


def test_timestamp_in_session_timezone_dst_gap_is_preserved(spark):
    timestamp = times.local_timestamp_literal("2023-03-12 02:30:00.25")
    formatted_cols = [
        times.format_timestamp_micros(value)
        for value in (timestamp, times.hour_start(timestamp))
    ]
    assert spark.range(1).select(formatted_cols).first() == (
        "2023-03-12 02:30:00.250000",
        "2023-03-12 02:00:00.000000",
    )


def test_date_shares_exactly_one_bucket_with_enclosing_range(spark):
    start_dates = (date(1969, 12, 20), date(2021, 2, 1))
    date_ranges = [
        (start, start + timedelta(days))
        for start, days in product(start_dates, (0, 1, 2, 16, 17, 256, 257, 900))
    ]
    days_df = make_df(spark, "first date, last date", date_ranges).withColumn(
        "day", explode(sequence("first", "last"))
    )
    shared_buckets = array_intersect(
        times.span_buckets("first", "last"), times.day_buckets("day")
    )
    assert days_df.select(size(shared_buckets)).distinct().collect() == [(1,)]


def test_day_type_classifies_weekdays_and_weekends(spark):
    cases = {
        datetime(2024, 6, 7): "Weekday",
        datetime(2024, 6, 8): "Weekend",
        datetime(2024, 6, 9): "Weekend",
    }
    assert evaluate(spark, times.day_type, "timestamp_ntz", cases) == cases


def test_fields_are_split_at_commas_outside_quotes(spark):
    long_name = 'a ""b"", ' * 5000
    cases = {
        "a,,c,": ["a", "", "c", ""],
        '"a,b","say ""hi""","", x ': ["a,b", 'say "hi"', "", " x "],
        'Old "Gate",🚲': ['Old "Gate"', "🚲"],
        'a,"cut off': None,
        'a,"ends in a doubled quote""': None,
        f'"{long_name}"': [long_name.replace('""', '"')],
    }
    assert evaluate(spark, csv_text.split_fields, "string", cases) == cases


def test_distance_matches_reference_implementation(spark):
    pairs = [
        (40.7, -74.0, 40.71, -74.02),
        (0.0, 179.9, 0.0, -179.9),
        (10.0, 20.0, -10.0, -160.0),
    ]
    schema = "a_lat double, a_lng double, b_lat double, b_lng double"
    df = make_df(spark, schema, [*pairs, (1, 2, 1, 2), (1, None, 1, 2)])
    actual = [
        row[0]
        for row in df.select(
            geo.distance_m(geo.position("a_"), geo.position("b_"))
        ).collect()
    ]
    assert actual == [
        *(pytest.approx(distance_metres(*pair)) for pair in pairs),
        0.0,
        None,
    ]


def test_consecutive_hilbert_cells_are_adjacent(spark):
    cell_size = 360 / 2**12
    cells_df = make_df(spark, "x int, y int", product(range(8), repeat=2))
    centre = geo.Position((col("y") + 0.5) * cell_size, (col("x") + 0.5) * cell_size)
    ordered_cells = cells_df.orderBy(geo.hilbert_index(centre)).collect()
    assert {abs(a.x - b.x) + abs(a.y - b.y) for a, b in pairwise(ordered_cells)} == {1}
