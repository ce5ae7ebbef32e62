"""Plan the bike transfers and truck tours that rebalance stations after the morning peak."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    sequence,
    signum,
    when,
)

from spokehouse.analytics.flows import count_days, filter_peak_trips, station_flows
from spokehouse.functions.geo import (
    Position,
    hilbert_index,
    distance_km,
    midpoint,
    position,
)
from spokehouse.models.identity import get_latest_versions
from spokehouse.operators.blocks import solve_blocks
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.ordered import with_row_number, with_running_totals
from spokehouse.operators.transport import angular_distance_matrix, plan_shipments
from spokehouse.rules import DEFAULT_RULES, Rules
from spokehouse.runtime.scratch import materialize
from spokehouse.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_STOP_SCHEMA = "tour_id bigint, stop_no int, station_key bigint, loaded bigint"


def plan_rebalancing_transfers(
    trips: DataFrame, stations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Plan transfers that offset each station's net inflow over all morning peaks, keeping transport distance low."""
    sites = _get_site_imbalances(filter_peak_trips(trips, rules), stations).drop(
        "station_name"
    )
    shipments = plan_shipments(sites).select(
        "from_site", "to_site", "amount", "distance_km"
    )
    return shipments.toDF("from_station_key", "to_station_key", "bikes", "distance_km")


def plan_truck_routes(
    trips: DataFrame,
    stations: DataFrame,
    rules: Rules = DEFAULT_RULES,
    truck_capacity: int = 20,
) -> DataFrame:
    """Plan recurring tours that rebalance an average weekday morning in whole bikes, and report the residual.

    Nearby transfers are packed into trucks sequentially, so every tour but the last moves exactly
    ``truck_capacity`` bikes. All tours start and end empty. Returns one row per stop with the action (``collect``
    or ``deliver``), the number of ``bikes``, the load after the stop, and the distance from the previous stop.

    ``net_per_morning`` is the station's average net inflow and ``remainder_per_morning`` is the residual
    after all tours, always less than one bike. A station whose imbalance is too small for a daily stop
    gets one row with no tour and the action ``skip``, so that occasional visits can be planned.
    """
    peak_trips = filter_peak_trips(trips, rules)
    sites = _round_to_whole_bikes(
        materialize(
            _get_site_imbalances(peak_trips, stations).withColumn(
                "mornings", count_days(peak_trips)
            )
        )
    )
    loads = materialize(
        _split_into_truck_loads(
            plan_shipments(sites.select("site", "net", "lat", "lng")), truck_capacity
        )
    )
    num_tours = loads.agg(F.max("block")).first()[0] or 1
    station_lookup = sites.withColumnRenamed("site", "station_key")
    stops = lookup_join(
        materialize(solve_blocks(loads, _order_tour_stops, _STOP_SCHEMA, num_tours)),
        station_lookup,
        ["station_key"],
    )

    tour_window = Window.partitionBy("tour_id").orderBy("stop_no")
    load_delta = col("loaded")
    previous_stop = Position(*[lag(axis).over(tour_window) for axis in position()])
    leg_km = coalesce(distance_km(previous_stop, position()), lit(0.0))
    route_stops = stops.withColumns(
        {"truck_load": F.sum(load_delta).over(tour_window), "leg_km": leg_km}
    )
    return route_stops.unionByName(
        station_lookup.where(col("net") == 0), allowMissingColumns=True
    ).select(
        "tour_id",
        "stop_no",
        "station_key",
        "station_name",
        when(load_delta > 0, "collect")
        .when(load_delta < 0, "deliver")
        .otherwise("skip")
        .alias("action"),
        coalesce(F.abs(load_delta), lit(0)).alias("bikes"),
        "truck_load",
        "leg_km",
        "net_per_morning",
        (col("net_per_morning") - col("net")).alias("remainder_per_morning"),
    )


def _get_site_imbalances(peak_trips: DataFrame, stations: DataFrame) -> DataFrame:
    imbalances = (
        station_flows(peak_trips)
        .where(col("net") != 0)
        .join(get_latest_versions(stations), "station_key")
    )
    return imbalances.select(
        col("station_key").alias("site"), "station_name", "net", "lat", "lng"
    )


def _round_to_whole_bikes(sites: DataFrame) -> DataFrame:
    """Round ``net`` to whole bikes per morning by the largest remainder method, keeping surplus and deficit equal."""
    bikes, mornings = F.abs("net"), col("mornings")
    with_remainders = sites.withColumns(
        {"side": signum("net").cast("int"), "rest": bikes % mornings}
    )
    unallocated_bikes = F.round(F.sum(bikes) / F.max(mornings)) - F.sum(
        floor(bikes / mornings)
    )
    # Safe to broadcast: one row per side (surplus or deficit).
    unallocated_by_side = broadcast(
        with_remainders.groupBy("side").agg(unallocated_bikes.alias("spare"))
    )
    ranked = with_row_number(
        with_remainders, "claim", [desc("rest"), "site"], restart_on=["side"]
    ).join(unallocated_by_side, "side")
    rounded_net = col("side") * (
        floor(bikes / mornings) + (col("claim") <= col("spare")).cast("int")
    )
    average_net = (col("net") / mornings).alias("net_per_morning")
    return materialize(
        ranked.select(
            "site", "station_name", "lat", "lng", average_net, rounded_net.alias("net")
        )
    )


def _split_into_truck_loads(shipments: DataFrame, truck_capacity: int) -> DataFrame:
    """Order shipments by the Hilbert index of their midpoints and split them into one ``block`` per truckload."""
    indexed_shipments = shipments.withColumn(
        "place", hilbert_index(midpoint(position("from_"), position("to_")))
    )
    with_offsets = with_running_totals(
        indexed_shipments, [], ["place", "from_site", "to_site"], end=col("amount")
    )
    start = col("end") - col("amount")
    end = col("end")
    block = col("block")
    block_ids = sequence(
        floor(start / truck_capacity) + 1, ceil(end / truck_capacity)
    ).cast("array<int>")
    block_amount = least(end, block * truck_capacity) - greatest(
        start, (block - 1) * truck_capacity
    )
    return with_offsets.withColumn("block", explode(block_ids)).withColumn(
        "amount", block_amount
    )


def _order_tour_stops(tour: pd.DataFrame) -> pd.DataFrame:
    """Order a tour's stops with a nearest-neighbour heuristic, visiting each pickup before its delivery."""
    loads = tour.sort_values("end")
    sites = np.concatenate([loads["from_site"], loads["to_site"]])
    load_deltas = np.concatenate([loads["amount"], -loads["amount"]])
    coordinates = np.concatenate(
        [loads[["from_lat", "from_lng"]], loads[["to_lat", "to_lng"]]]
    )
    distances = angular_distance_matrix(coordinates, coordinates)

    is_eligible, stops = load_deltas > 0, []
    current_idx = distances[: len(loads)].sum(axis=1).argmax()
    while is_eligible.any():
        current_idx = np.where(is_eligible, distances[current_idx], np.inf).argmin()
        is_eligible[current_idx] = False
        if current_idx < len(loads):
            is_eligible[current_idx + len(loads)] = True
        if not stops or stops[-1]["station_key"] != sites[current_idx]:
            stops.append(
                {
                    "stop_no": len(stops) + 1,
                    "station_key": sites[current_idx],
                    "loaded": 0,
                }
            )
        stops[-1]["loaded"] += load_deltas[current_idx]
    return pd.DataFrame(stops).assign(tour_id=loads["block"].iloc[0])
