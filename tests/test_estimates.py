"""Tests for queries with no single correct result, checked against an error bound, optimum or baseline."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from spokehouse.analytics import sketches
from spokehouse.learning import demand
from spokehouse.queries.shared import get_warehouse

ROUTE_KEYS = ["start_station_key", "end_station_key"]
STRATUM_KEYS = ["year", "month", "is_weekend"]


@pytest.fixture(scope="module")
def edges(valid_trips):
    return [
        (src, dst, trip_count)
        for (src, dst), trip_count in valid_trips.groupby(ROUTE_KEYS).size().items()
        if src != dst
    ]


@pytest.fixture(scope="module")
def peak_nets(expected):
    flows = [
        row for row in expected.records("peak_flows") if row["coming"] != row["leaving"]
    ]
    return [
        (row["station_key"], row["coming"] - row["leaving"], row["lat"], row["lng"])
        for row in flows
    ]


def test_finds_heavy_hitter_routes_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    origin = when(row_id % 200 == 0, -1).when(row_id % 260 == 1, -2).otherwise(row_id)
    trips_df = (
        spark.range(260_000).select(lit(2024), origin, lit(7)).toDF("year", *ROUTE_KEYS)
    )
    (row,) = sketches.approx_busiest_routes(trips_df).collect()
    assert row[:3] == (2024, -1, 7) and row.estimated_trips == pytest.approx(
        1300, abs=260
    )


def assert_valid_tours(plan_df, peak_nets, num_mornings, truck_capacity):
    plan_df = plan_df.toPandas().sort_values(["tour_id", "stop_no"])
    plan_df["loaded"] = plan_df.bikes.where(plan_df.action == "collect", -plan_df.bikes)
    by_station = plan_df.groupby("station_key")
    assert (by_station.remainder_per_morning.first().abs() < 1).all()
    net_by_station = by_station.loaded.sum() + by_station.remainder_per_morning.first()
    assert net_by_station.to_dict() == pytest.approx(
        {key: net / num_mornings for key, net, *_ in peak_nets}
    )

    stops = plan_df[plan_df.action != "skip"]
    num_bikes = round(sum(max(net, 0) for _, net, *_ in peak_nets) / num_mornings)
    by_tour = stops.groupby("tour_id")
    assert (
        stops.bikes.min() >= 1
        and stops.bikes.sum() == 2 * num_bikes
        and len(by_tour) == -(-num_bikes // truck_capacity)
    )
    assert (by_tour.cumcount() + 1 == stops.stop_no).all() and (
        by_tour.loaded.cumsum() == stops.truck_load
    ).all()
    assert (
        stops.truck_load.between(0, truck_capacity).all()
        and (by_tour.truck_load.last() == 0).all()
    )


@pytest.mark.parametrize("first_month", [1, 7, 10])
def test_forecast_with_short_history_is_plausible_and_beats_baseline(
    spark, data_dir, first_month
):
    warehouse = get_warehouse(spark, data_dir)
    trips_df = warehouse.valid_trips.where(
        col("date_key") >= date(2023, first_month, 1)
    )
    forecast_pdf = demand.forecast_station_demand(
        trips_df, warehouse.dim_date
    ).toPandas()
    assert (
        0.5 < forecast_pdf.predicted_trips.sum() / forecast_pdf.actual_trips.sum() < 2
    )
    squared_errors = (
        forecast_pdf[["predicted_trips", "baseline_trips"]]
        .sub(forecast_pdf.actual_trips, axis=0)
        .pow(2)
        .sum()
    )
    assert squared_errors.predicted_trips < squared_errors.baseline_trips
