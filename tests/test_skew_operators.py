"""Compare joins, ordered scans and quantiles with their single-task equivalents on skewed data with one hot key."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    lit,
    nullif,
    row_number,
    spark_partition_id,
)

from spokehouse.operators import joins, ordered, quantiles, timelines
from spokehouse.runtime.session import BROADCAST_BYTES
from tests.builders import collect_column, make_df
from tests.expected import assert_same_rows


@pytest.fixture
def skewed(spark):
    rng = random.Random(1)
    keys = [
        rng.choice(["hot"] * 6 + [None, None, "a", "b", "c", f"rare{n}"])
        for n in range(400)
    ]
    rows = [(key, n, rng.randrange(90) / 4) for n, key in enumerate(keys)]
    return make_df(spark, "key string, n int, value double", rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, skewed, at_both_scales, how):
    lookup_df = make_df(
        spark,
        "key string, label int",
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)],
    )
    assert_same_rows(
        joins.lookup_join(skewed, lookup_df, ["key"], how).collect(),
        skewed.join(lookup_df, "key", how).collect(),
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark, as_if_huge):
    df = spark.range(0, 1000, numPartitions=16).withColumn(
        "key", (col("id") < 0).cast("int")
    )
    joined_df = joins.lookup_join(
        df, make_df(spark, "key int, label int", [(0, 1)]), ["key"]
    )
    assert (
        len(
            set(
                collect_column(
                    joined_df.withColumn("task", spark_partition_id()), "task"
                )
            )
        )
        > 1
    )


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    spark.conf.set(BROADCAST_BYTES, "1000")
    try:
        assert joins.fits_broadcast(make_df(spark, "name string", [("x",)] * 10))
        assert not joins.fits_broadcast(
            make_df(spark, "name string", [("x" * 600,)] * 2)
        )
    finally:
        spark.conf.unset(BROADCAST_BYTES)


def test_partitioned_scans_match_window_functions(skewed, as_if_huge):
    order_by = [desc("value"), "n"]
    window = Window.partitionBy("key").orderBy(*order_by)
    actual_df = ordered.with_row_number(
        skewed, "position", order_by, restart_on=["key"]
    )
    actual_df = ordered.with_running_totals(
        actual_df, ["key"], order_by, so_far=col("n")
    )
    actual_df = ordered.with_lag(
        actual_df, ["key"], order_by, "before", nullif(col("n") % 3, lit(0))
    )
    expected_df = skewed.select(
        "*",
        row_number().over(window),
        F.sum("n").over(window),
        nullif(lag("n").over(window) % 3, lit(0)),
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_duplicate_rows_are_numbered_consecutively_across_partitions(spark, as_if_huge):
    duplicates_df = spark.range(0, 200, numPartitions=8).select(
        lit("same").alias("text")
    )
    numbered_df = ordered.with_row_number(duplicates_df, "position", ["text"])
    assert sorted(collect_column(numbered_df, "position")) == list(range(1, 201))
    assert len(numbered_df.inputFiles()) > 1


def test_first_per_key_applies_limit_before_shuffle(skewed, capsys):
    ordered.first_per_key(skewed, ["key"], ["n"], 3).explain()
    assert "row_number(), 3, Partial" in capsys.readouterr().out


def test_quantiles_are_exact(skewed, at_both_scales):
    df = skewed.dropna()
    values_by_key = defaultdict(list)
    for row in df.collect():
        values_by_key[row.key].append(row.value)
    probabilities = {"least": 0.0, "median": 0.5, "high": 0.95, "most": 1.0}
    actual_df = quantiles.exact_quantiles(
        quantiles.value_counts(df, ["key"], "value"), ["key"], probabilities
    )
    expected = [
        (key, *np.quantile(values, list(probabilities.values())).tolist())
        for key, values in values_by_key.items()
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_daily_balances_match_event_replay(spark):
    rng = random.Random(2)
    timestamps = [
        datetime(2023, 3, 11, 23, 55) + timedelta(seconds=20 * rng.randrange(30))
        for _ in range(200)
    ]
    events = [
        (rng.choice("ab"), ts, rng.randrange(2), rng.randrange(2)) for ts in timestamps
    ]
    daily_deltas = defaultdict(Counter)
    for key, ts, added, removed in events:
        daily_deltas[key, ts.date()][ts] += added - removed
    expected = []
    for (key, day), deltas in daily_deltas.items():
        balances = dict(
            zip(sorted(deltas), accumulate(deltas[ts] for ts in sorted(deltas)))
        )
        low_ts = min(balances, key=balances.get)
        high_ts = max(balances, key=balances.get)
        expected.append(
            (key, day, balances[low_ts], low_ts, balances[high_ts], high_ts)
        )

    events_df = make_df(
        spark, "key string, at timestamp_ntz, added int, removed int", events
    )
    actual_df = timelines.daily_balances(events_df, ["key"])
    assert_same_rows(actual_df.drop("added", "removed").collect(), expected)


def test_gap_length_excludes_active_days(spark):
    active_days_df = make_df(
        spark, "key int, day date", [(1, date(2022, 1, day)) for day in (1, 15, 30)]
    )
    assert timelines.find_gaps(active_days_df, "key", "day", 14).collect() == [
        (1, date(2022, 1, 16), date(2022, 1, 29), 14)
    ]


def test_overlap_count_matches_brute_force(spark, as_if_huge):
    rng = random.Random(3)
    intervals = [
        (rng.randrange(3), rng.randrange(12), rng.randrange(12)) for _ in range(90)
    ]
    expected = sum(
        a[0] == b[0] and a[1] < b[2] and b[1] < a[2]
        for a, b in combinations(intervals, 2)
    )
    intervals_df = make_df(
        spark,
        "key int, since int, until int",
        [*intervals, (0, None, 5), (None, 1, 9), (None, 2, 8)],
    )
    assert (
        timelines.count_overlaps(intervals_df, "key", "since", "until").first().pairs
        == expected
    )
