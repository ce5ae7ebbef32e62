"""Solve the transportation problem by decomposition, matching supply to demand over short distances.

An initial plan pairs supply and demand in Hilbert curve order. It is then improved in passes: the
shipments are partitioned into small blocks, and each block is solved optimally for the amounts it
holds. This preserves every total and never increases cost. Each pass partitions differently. The
stopping criterion uses a lower bound on the optimal cost, computed from dual prices for all sites.

A pass only optimises within blocks, so the number of passes this initial plan needs grows with the
network. Large networks are therefore solved coarse-to-fine. Each resolution level inherits its
long-distance shipments from the previous one, leaving only local improvements to the passes.
"""

from __future__ import annotations

import math
import warnings
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    floor,
    greatest,
    least,
    lit,
    log2,
    pandas_udf,
    percentile_approx,
    posexplode,
    shiftright,
    struct,
    when,
    xxhash64,
)

from spokehouse.functions.geo import (
    HILBERT_BITS,
    EARTH_RADIUS_M,
    hilbert_index,
    distance_km,
    midpoint,
    position,
)
from spokehouse.functions.numbers import total
from spokehouse.operators.blocks import solve_blocks, with_blocks
from spokehouse.operators.joins import select_prefixed
from spokehouse.operators.ordered import with_lag, with_running_totals
from spokehouse.operators.spatial import join_within_distance
from spokehouse.runtime.scratch import (
    LoopState,
    materialize_and_cleanup,
    materialize,
    short_lived_scratch,
)
from spokehouse.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SHIPMENTS_PER_BLOCK = 64

# Ratios of plan cost to the lower bound: the target approximation ratio, and the early stopping threshold.
PROMISED_RATIO, CLOSE_ENOUGH_RATIO = 1.25, 1.03

# Up to this many blocks, a few passes mix all shipments and no coarsening is needed.
_COARSENING_THRESHOLD_BLOCKS = 8

# Each resolution level reduces the cell count of the next finer level by at least this factor.
_COARSENING_FACTOR = 3

# Distance exponent for coarse-to-fine planning. It favours a chain of short shipments over a long one,
# which could pass shipments in the opposite direction without ever sharing a block with them.
_CHAINING_EXPONENT = 1.2

# Sites are aggregated into cells for pricing. Only the cells are collected to the driver.
_MAX_PRICING_CELLS = 600
_PRICING_BATCH_SIZE = 1000

# Sender search radius, in median gaps between sites, and price damping. Any values give a valid bound.
_REACH_IN_GAPS, _FLATTENING = 12, 0.07

_KM_PER_RADIAN = EARTH_RADIUS_M / 1000

# About 1.5 km, and not a multiple of the Hilbert cell size, so every pass has new block boundaries.
_CURVE_SHIFT_DEGREES = 0.0137

_AXES = ("lat", "lng")
_SITE_COLUMNS = ("site", *_AXES)
_SHIPMENT_COLUMNS = [
    *(f"{side}_{name}" for side in ("from", "to") for name in _SITE_COLUMNS),
    "amount",
]


def plan_shipments(
    sites: DataFrame, block_shipments: int = SHIPMENTS_PER_BLOCK, min_gain: float = 0.02
) -> DataFrame:
    """Plan shipments that balance every ``site``'s integer ``net``, which must sum to zero over all sites.

    Returns ``site``, ``lat`` and ``lng`` prefixed ``from_`` and ``to_``, ``amount`` and
    ``distance_km``. A site with a missing coordinate is at distance zero from all others. Optimisation
    stops when a cycle of passes saves less than the fraction ``min_gain`` and the cost is provably within
    ``PROMISED_RATIO`` of the optimum. Warns if progress stalls before that ratio is proved.
    """
    return materialize_and_cleanup(
        sites.sparkSession, lambda: _plan_shipments(sites, block_shipments, min_gain)
    )


def transport_cost_lower_bound(sites: DataFrame) -> float:
    """Compute a lower bound on the cost of any plan, in bike-kilometres.

    Uses weak duality: if no receiver's price exceeds a sender's by more than their distance, each unit
    shipped costs at least its price difference, so any plan costs at least the sum of those differences.
    Prices from a coarse solution capture the long-distance shipments. Damping them leaves slack to raise
    each receiver's price as far as nearby senders allow, which captures the short-distance ones.
    """
    indexed = materialize(
        sites.where(col("net") != 0).withColumn("place", hilbert_index(position()))
    )
    price, max_price = _coarse_prices(indexed)
    priced = materialize(indexed.withColumn("price", (1 - _FLATTENING) * price))

    points = (
        priced.where(position().is_known()).select("place", "lat", "lng").distinct()
    )
    gap_km = distance_km(position(), position("previous."))
    with_previous = with_lag(
        points, [], points.columns, "previous", struct("lat", "lng")
    )
    radius_km = _REACH_IN_GAPS * (
        with_previous.agg(percentile_approx(gap_km, 0.5)).first()[0] or 0.001
    )

    senders = select_prefixed(
        priced.where(col("net") > 0), "from_", "lat", "lng", "price"
    ).distinct()
    nearby = join_within_distance(
        priced.where(col("net") < 0),
        position(),
        senders,
        position("from_"),
        1000 * radius_km,
    )
    price_caps = nearby.groupBy("site").agg(
        F.min(col("from_price") + col("distance_m") / 1000).alias("offer")
    )
    raised_price = least(
        "offer",
        col("price") + _FLATTENING * radius_km,
        lit((1 - _FLATTENING) * max_price),
    )
    final_price = when(
        (col("net") < 0) & position().is_known(), raised_price
    ).otherwise(col("price"))
    return (
        priced.join(price_caps, "site", "left")
        .agg(total(-col("net") * final_price))
        .first()[0]
    )


def _coarse_prices(sites: DataFrame) -> tuple[Column, float]:
    """Solve the problem on aggregated cells and return each site's dual price in kilometres, plus a price cap."""
    net = col("net")
    has_coords = position().is_known()
    sites_per_cell = max(2, math.ceil(sites.count() / _MAX_PRICING_CELLS))
    region = when(
        has_coords,
        struct("block", floor(col("lat") % 360 / 20), floor(col("lng") % 360 / 20)),
    )
    centroid = [
        F.sum(F.abs(net) * when(has_coords, axis)) / F.sum(F.abs(net))
        for axis in position()
    ]
    grouped = with_blocks(sites, ["place", "site"], sites_per_cell).groupBy(
        region, ~has_coords & (net > 0)
    )
    cells = np.array(
        [row[2:] for row in grouped.agg(*centroid, F.sum(net)).collect() if row[-1]],
        float,
    )
    if not len(cells):
        return lit(0.0), math.inf

    cells = cells[np.lexsort(cells.T)][::-1]
    coords = cells[:, :2]
    nets = cells[:, 2].astype(np.int64)
    _, prices = _simplex(
        _KM_PER_RADIAN * angular_distance_matrix(coords[nets > 0], coords[nets < 0]),
        nets[nets > 0],
        -nets[nets < 0],
    )
    # Sites without coordinates are at distance zero from all others, so they take the maximum or minimum price.
    no_coords = np.isnan(coords[:, 0])
    max_price = float(min(prices[no_coords & (nets > 0)], default=np.inf))
    min_price = float(max(prices[no_coords & (nets < 0)], default=-np.inf))
    price_udf = pandas_udf(
        lambda lat, lng: _interpolate_prices(
            coords[~no_coords], prices[~no_coords], lat, lng
        ),
        "double",
    )
    clamped_price = greatest(
        least(price_udf("lat", "lng"), lit(max_price)), lit(min_price)
    )
    return (
        when(has_coords, clamped_price).when(net > 0, max_price).otherwise(min_price),
        max_price,
    )


def _interpolate_prices(
    centroids: np.ndarray, prices: np.ndarray, lat: pd.Series, lng: pd.Series
) -> pd.Series:
    """Return the midpoint of each site's feasible price range, given the prices at ``centroids``."""
    sites = np.column_stack([lat, lng])
    site_prices = np.zeros(len(lat))
    for offset in range(0, len(sites) if len(centroids) else 0, _PRICING_BATCH_SIZE):
        km = _KM_PER_RADIAN * angular_distance_matrix(
            sites[offset : offset + _PRICING_BATCH_SIZE], centroids
        )
        site_prices[offset : offset + len(km)] = (
            (prices + km).min(axis=1) + (prices - km).max(axis=1)
        ) / 2
    return pd.Series(site_prices)


def _plan_shipments(
    sites: DataFrame, block_shipments: int, min_gain: float
) -> DataFrame:
    sites = materialize(sites.where(col("net") != 0))
    lower_bound = transport_cost_lower_bound(sites)
    n_sites = sites.count()
    with LoopState() as state:
        if n_sites <= _COARSENING_THRESHOLD_BLOCKS * block_shipments:
            plan = state.replace(
                _match_supply_to_demand(
                    _with_cumulative_ranges(sites, hilbert_index(position()))
                )
            )
        else:
            plan = _coarse_to_fine(state, sites, n_sites, block_shipments)
        cost = _haulage(plan)
        for cycle in count():
            previous_cost = cost
            for order in _block_orders(cycle):
                if cost > CLOSE_ENOUGH_RATIO * lower_bound:
                    plan = _improve_plan(state, plan, order, n_sites, block_shipments)
                    cost = _haulage(plan)
            meets_target = cost <= PROMISED_RATIO * lower_bound + 1e-9
            if (
                cost
                >= (1 - (min_gain if meets_target else min_gain / 10)) * previous_cost
            ):
                break
        if not meets_target:
            message = f"the plan hauls {cost:.6g} bike-km; the least is only known to exceed {lower_bound:.6g}"
            warnings.warn(message, stacklevel=2)
        merged = plan.groupBy(*_SHIPMENT_COLUMNS[:-1]).agg(
            F.sum("amount").alias("amount")
        )
        return materialize(merged.withColumn("distance_km", _length_km()))


def _improve_plan(
    state: LoopState,
    plan: DataFrame,
    order: list[Column],
    n_sites: int,
    block_shipments: int,
    power: float = 1,
) -> DataFrame:
    """Run one pass: partition the shipments into blocks by ``order`` and store each block's optimal plan."""
    with short_lived_scratch(plan.sparkSession):
        blocks = with_blocks(
            plan, [*order, "from_site", "to_site", "amount"], block_shipments
        )
        replan = partial(_replan_block, power=power)
        return state.replace(
            solve_blocks(blocks, replan, plan.schema, n_sites // block_shipments + 1)
        )


def _coarse_to_fine(
    state: LoopState, sites: DataFrame, n_sites: int, block_shipments: int
) -> DataFrame:
    """Build an initial plan with long-distance shipments resolved, using up to two passes per resolution level."""
    ranges = materialize(
        _with_cumulative_ranges(
            sites, when(position().is_known(), hilbert_index(position()))
        )
    )
    plan = None
    for level, (cells, n_cells) in enumerate(
        _build_resolution_levels(ranges, n_sites, block_shipments)
    ):
        with short_lived_scratch(sites.sparkSession):
            plan = state.replace(
                _match_supply_to_demand(cells)
                if plan is None
                else _disaggregate_plan(plan, cells)
            )
        for prefix in ("from_", "to_") if n_cells > block_shipments else ("from_",):
            order = [
                hilbert_index(position(prefix), -_CURVE_SHIFT_DEGREES * (level + 1))
            ]
            plan = _improve_plan(
                state, plan, order, n_cells, block_shipments, _CHAINING_EXPONENT
            )
    return plan


def _build_resolution_levels(
    ranges: DataFrame, n_sites: int, block_shipments: int
) -> list[tuple[DataFrame, int]]:
    """Return the cells and cell count of each resolution level, from a single block to individual sites.

    ``ranges`` comes from :func:`_with_cumulative_ranges`. A cell aggregates either the senders or the
    receivers of one grid square. The Hilbert curve covers each square contiguously, so a cell's units
    also form a single range, whose start serves as the cell id.
    """
    squares = [shiftright("place", bits) for bits in range(0, 2 * HILBERT_BITS + 1, 2)]
    occupied = ranges.select(
        "supplies", posexplode(array(*squares)).alias("level", "square")
    ).distinct()
    units = col("end") - col("start")
    start = F.min("start")
    end = F.max("end")
    centroid = [
        (F.sum(units * when(position().is_known(), col(axis))) / F.sum(units)).alias(
            axis
        )
        for axis in _AXES
    ]
    levels = [(ranges, n_sites)]
    for level, n_cells in sorted(occupied.groupBy("level").count().collect()):
        n_finer = levels[-1][1]
        if n_finer > block_shipments and n_cells <= max(
            block_shipments, n_finer / _COARSENING_FACTOR
        ):
            cells = ranges.groupBy("supplies", squares[level].alias("square"))
            levels.append(
                (
                    cells.agg(
                        start.alias("site"),
                        *centroid,
                        start.alias("start"),
                        end.alias("end"),
                    ),
                    n_cells,
                )
            )
    return levels[::-1]


def _disaggregate_plan(plan: DataFrame, finer_cells: DataFrame) -> DataFrame:
    """Split shipments between coarse cells across the ``finer_cells`` (or sites) they contain."""
    for prefix, other_prefix, supplies in (
        ("from_", "to_", True),
        ("to_", "from_", False),
    ):
        cumulative = with_running_totals(
            plan,
            [],
            [f"{prefix}site", f"{other_prefix}site", "amount"],
            end=col("amount"),
        )
        start = (col("end") - col("amount")).alias("start")
        shipment_ranges = cumulative.select(
            "end", start, *[other_prefix + name for name in _SITE_COLUMNS]
        )
        plan = _intersect_ranges(
            shipment_ranges, _select_side(finer_cells, prefix, supplies)
        )
    return plan


def _block_orders(cycle: int) -> list[list[Column]]:
    """Return a cycle's sort orders: random (to improve long shipments), by length and location, and by each endpoint."""
    shift = _CURVE_SHIFT_DEGREES * (cycle + 1)
    length_bin = floor((log2(_length_km() + 0.001) + cycle) / 2)
    return [
        [xxhash64("from_site", "to_site", lit(cycle))],
        [
            length_bin,
            hilbert_index(midpoint(position("from_"), position("to_")), shift),
        ],
        [hilbert_index(position("from_"), 2 * shift)],
        [hilbert_index(position("to_"), 3 * shift)],
    ]


def _length_km() -> Column:
    return coalesce(distance_km(position("from_"), position("to_")), lit(0.0))


def _haulage(plan: DataFrame) -> float:
    return plan.agg(total(col("amount") * _length_km())).first()[0]


def _with_cumulative_ranges(sites: DataFrame, place: Column) -> DataFrame:
    """Add each site's ``start`` and ``end`` offsets in the cumulative supply or demand, ordered by ``place``."""
    labelled = sites.withColumns({"supplies": col("net") > 0, "place": place})
    cumulative = with_running_totals(
        labelled, ["supplies"], ["place", "site"], end=F.abs("net")
    )
    return cumulative.withColumn("start", col("end") - F.abs("net"))


def _select_side(ranges: DataFrame, prefix: str, supplies: bool) -> DataFrame:
    site_cols = [col(name).alias(prefix + name) for name in _SITE_COLUMNS]
    return ranges.where(col("supplies") == supplies).select("end", "start", *site_cols)


def _match_supply_to_demand(ranges: DataFrame) -> DataFrame:
    """Match the n-th unit of supply to the n-th unit of demand (the northwest corner rule)."""
    return _intersect_ranges(
        _select_side(ranges, "from_", True), _select_side(ranges, "to_", False)
    )


def _intersect_ranges(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return one shipment per overlap between two sets of ranges that partition the same interval.

    The first column of both inputs must be ``end``. In a descending sweep, the minimum end seen so
    far on each side identifies that side's active range.
    """
    a, b = (
        ranges.select("end", struct("*").alias(name))
        for name, ranges in {"a": a, "b": b}.items()
    )
    endpoints = a.unionByName(b, allowMissingColumns=True)
    active = with_running_totals(
        endpoints, [], [desc("end")], ["in_a", "in_b"], in_a=col("a"), in_b=col("b")
    )
    amount = col("end") - greatest("in_a.start", "in_b.start")
    overlaps = active.where(
        col("in_a").isNotNull() & col("in_b").isNotNull() & (amount > 0)
    )
    return overlaps.select("in_a.*", "in_b.*", amount.alias("amount")).select(
        _SHIPMENT_COLUMNS
    )


def _replan_block(shipments: pd.DataFrame, power: float) -> pd.DataFrame:
    senders, receivers = (
        shipments.groupby(
            [f"{side}_{name}" for name in _SITE_COLUMNS], dropna=False, as_index=False
        )["amount"].sum()
        for side in ("from", "to")
    )
    cost = angular_distance_matrix(
        senders[["from_lat", "from_lng"]].to_numpy(),
        receivers[["to_lat", "to_lng"]].to_numpy(),
    )
    flow = min_cost_flow(
        cost**power,
        senders.pop("amount").to_numpy(),
        receivers.pop("amount").to_numpy(),
    )
    rows, columns = np.nonzero(flow)
    endpoints = [
        senders.iloc[rows].reset_index(drop=True),
        receivers.iloc[columns].reset_index(drop=True),
    ]
    return pd.concat(endpoints, axis=1).assign(amount=flow[rows, columns])


def angular_distance_matrix(
    origins: np.ndarray, destinations: np.ndarray
) -> np.ndarray:
    """Return pairwise distances in radians between (lat, lng) points in degrees; zero if a coordinate is missing."""
    a = np.radians(origins)[:, None, :]
    b = np.radians(destinations)[None, :, :]
    sin_squared = np.sin((b - a) / 2) ** 2
    haversine = (
        sin_squared[..., 0]
        + np.cos(a[..., 0]) * np.cos(b[..., 0]) * sin_squared[..., 1]
    )
    return np.nan_to_num(2 * np.arcsin(np.sqrt(np.clip(haversine, 0, 1))))


def min_cost_flow(
    cost: np.ndarray, supply: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Return the minimum-cost integer flow from each sender to each receiver."""
    flow = np.zeros(cost.shape, np.int64)
    has_demand = demand > 0
    if has_demand.any():
        flow[:, has_demand] = _simplex(cost[:, has_demand], supply, demand[has_demand])[
            0
        ]
    return flow


def _simplex(
    cost: np.ndarray, supply: np.ndarray, demand: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute optimal flows and dual prices with the transportation simplex. All demands must be positive.

    The basis is a spanning tree over the sites, with senders numbered first. Prices are set so that each
    tree edge's cost equals its price difference; an edge with negative reduced cost enters the basis.
    """
    n_senders = len(supply)
    # Perturb every supply to avoid degeneracy, which could cause cycling.
    scale = 2 * n_senders + 1
    tree = _greedy_tree(
        cost,
        supply * scale + 1,
        np.append(demand[:-1] * scale, demand[-1] * scale + n_senders),
    )
    parent = [-1] * len(tree)
    price = np.zeros(len(tree))
    for node in _attach_subtree(tree, parent, 0, -1)[1:]:
        pred = parent[node]
        price[node] = price[pred] + (
            cost[pred, node - n_senders]
            if node > pred
            else -cost[node, pred - n_senders]
        )

    tolerance = 1e-9 * cost.max()
    while len(
        candidates := np.flatnonzero(
            (price[n_senders:] - cost).max(axis=1) - price[:n_senders] > tolerance
        )
    ):
        for sender in candidates.tolist():
            savings = price[n_senders:] - cost[sender] - price[sender]
            receiver = int(savings.argmax())
            if savings[receiver] > tolerance:
                detached, new_parent = _simplex_pivot(
                    tree, parent, sender, n_senders + receiver
                )
                price[_attach_subtree(tree, parent, detached, new_parent)] += savings[
                    receiver
                ] * (1 if detached == sender else -1)

    flow = np.zeros(cost.shape, np.int64)
    for sender in range(n_senders):
        for node, amount in tree[sender].items():
            flow[sender, node - n_senders] = (amount + n_senders) // scale
    return flow, price


def _greedy_tree(
    cost: np.ndarray, supply: np.ndarray, unmet_demand: np.ndarray
) -> list[dict[int, int]]:
    """Build an initial basis as an adjacency list of flows, assigning senders to their nearest unmet demand."""
    tree: list[dict[int, int]] = [{} for _ in range(sum(cost.shape))]
    for sender, remaining in enumerate(supply):
        while remaining:
            receiver = int(np.where(unmet_demand > 0, cost[sender], np.inf).argmin())
            amount = int(min(remaining, unmet_demand[receiver]))
            tree[sender][len(supply) + receiver] = tree[len(supply) + receiver][
                sender
            ] = amount
            remaining, unmet_demand[receiver] = (
                remaining - amount,
                unmet_demand[receiver] - amount,
            )
    return tree


def _simplex_pivot(
    tree: list[dict[int, int]], parent: list[int], sender: int, receiver: int
) -> tuple[int, int]:
    """Add the entering edge, push flow around the resulting cycle, and remove the edge whose flow reaches zero.

    Returns the entering edge's endpoints, starting with the one that the removal detached from the root.
    """
    paths = [[sender], [receiver]]
    for path in paths:
        while path[-1] >= 0:
            path.append(parent[path[-1]])
    common_ancestors = set(paths[0]).intersection(paths[1])
    paths = [path[: -len(common_ancestors)] for path in paths]

    delta, leaving_node = min(
        (tree[node][parent[node]], node) for path in paths for node in path[::2]
    )
    for path in paths:
        for i, node in enumerate(path):
            amount = tree[node][parent[node]] + (delta if i % 2 else -delta)
            tree[node][parent[node]] = tree[parent[node]][node] = amount
    del (
        tree[leaving_node][parent[leaving_node]],
        tree[parent[leaving_node]][leaving_node],
    )
    tree[sender][receiver] = tree[receiver][sender] = delta
    return (sender, receiver) if leaving_node in paths[0] else (receiver, sender)


def _attach_subtree(
    tree: list[dict[int, int]], parent: list[int], subtree_root: int, new_parent: int
) -> list[int]:
    """Attach ``subtree_root`` to ``new_parent`` and return the subtree's nodes in breadth-first order."""
    parent[subtree_root], subtree = new_parent, [subtree_root]
    for node in subtree:
        for neighbour in tree[node]:
            if neighbour != parent[node]:
                parent[neighbour] = node
                subtree.append(neighbour)
    return subtree
