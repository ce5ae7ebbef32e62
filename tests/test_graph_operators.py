import random
from collections import Counter
from itertools import pairwise, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from spokehouse.operators import graphs, linking, transport
from spokehouse.operators.joins import prepare_lookup_join
from spokehouse.operators.kmeans import fit_centroids
from spokehouse.operators.regression import fixed_effects_slopes
from tests.builders import collect_column, make_df, collect_dict
from tests.by_hand import exact_pagerank, optimal_bike_km

EDGES_SCHEMA = "src bigint, dst bigint, weight bigint"


def test_find_roots_resolves_chains_of_any_length(spark, at_both_scales):
    chain = random.Random(6).sample(range(1000), 260)
    roots_df = linking.find_roots(
        make_df(spark, "a int, b int", [*pairwise(chain), (-1, -2)]), "a", "b"
    )
    expected = {node: (chain[0], depth) for depth, node in enumerate(chain) if depth}
    assert collect_dict(roots_df, "node", "root", "depth") == {**expected, -2: (-1, 1)}


def test_connected_components_use_min_node_id_as_label(spark):
    path = random.Random(7).sample(range(30), 30)
    edges_df = make_df(
        spark, "a int, b int", [*pairwise(path), (41, 40), (40, 41), (50, 50)]
    )
    actual = collect_dict(
        linking.connected_components(edges_df, "a", "b"), "node", "component"
    )
    assert actual == {**dict.fromkeys(range(1, 30), 0), 41: 40}


def test_pagerank_handles_cycle_dangling_node_and_disconnected_component(spark):
    edges = [
        (1, 2, 3),
        (2, 3, 1),
        (3, 1, 5),
        (3, 4, 1),
        (5, 1, 2),
        (8, 9, 1),
        (9, 8, 1),
    ]
    actual = collect_dict(
        graphs.pagerank(make_df(spark, EDGES_SCHEMA, edges)), "node", "score"
    )
    assert actual == pytest.approx(exact_pagerank(edges), abs=1e-9)


def test_shortest_paths_minimize_cost_and_hops_independently(spark):
    edges = [
        *((src, dst, 1) for src, dst in pairwise(range(11))),
        (0, 9, 50),
        (20, 0, 1),
    ]
    paths_df = graphs.shortest_paths(
        make_df(spark, EDGES_SCHEMA, edges), make_df(spark, "node bigint", [(0,)])
    )
    assert collect_dict(paths_df, "node", "cost", "hops") == {
        **{n: (n, n) for n in range(9)},
        9: (9, 1),
        10: (10, 2),
    }


def test_lookup_join_spreads_skewed_key_across_partitions(spark, as_if_huge):
    edges_df = spark.range(0, 400, numPartitions=8).select(
        lit(0).alias("node"), col("id").alias("dst")
    )
    state_df = make_df(spark, "node int, score double", [(0, 1.0)])
    joined_df = prepare_lookup_join(edges_df, ["node"], like=state_df)(state_df)
    partition_sizes = Counter(
        collect_column(joined_df.select(spark_partition_id().alias("task")), "task")
    )
    assert partition_sizes.total() == 400 and max(partition_sizes.values()) <= 200


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3)), min_size=1, max_size=6),
    st.randoms(),
)
def test_min_cost_flow_matches_brute_force_optimum(unit_shipments, rng):
    sources, sinks = zip(*unit_shipments)
    cost = np.array([[rng.randrange(6) for _ in range(4)] for _ in range(4)])
    supply = np.bincount(sources, minlength=4)
    demand = np.bincount(sinks, minlength=4)
    flow = transport.min_cost_flow(cost, supply, demand)
    assert (
        flow.min() >= 0
        and (flow.sum(axis=1) == supply).all()
        and (flow.sum(axis=0) == demand).all()
    )
    assert (flow * cost).sum() == min(
        cost[sources, assignment].sum() for assignment in permutations(sinks)
    )


def test_blockwise_shipment_plan_balances_all_sites_at_near_optimal_cost(spark):
    rng = random.Random(8)
    net_supplies = [rng.randint(-9, 12) for _ in range(149)]
    sites = [
        (n, net, rng.uniform(40.7, 40.8), rng.uniform(-74.1, -74))
        for n, net in enumerate([*net_supplies, -sum(net_supplies)])
    ]
    sites[0] = (*sites[0][:3], None)
    sites_df = make_df(spark, "site bigint, net bigint, lat double, lng double", sites)
    plan = transport.plan_shipments(
        sites_df, block_shipments=40, min_gain=0.1
    ).collect()

    net_outflow = Counter()
    for shipment in plan:
        net_outflow.update(
            {shipment.from_site: shipment.amount, shipment.to_site: -shipment.amount}
        )
    assert net_outflow == {site: net for site, net, _, _ in sites if net}
    assert sum(
        shipment.amount * shipment.distance_km for shipment in plan
    ) <= 1.1 * optimal_bike_km(sites)
    assert (
        0.85
        <= transport.transport_cost_lower_bound(sites_df) / optimal_bike_km(sites)
        <= 1 + 1e-9
    )


def test_shipment_cost_for_1500_sites_is_near_lower_bound(spark):
    rng = random.Random(9)
    net_supplies = [sign * rng.randint(1, 30) for sign in (1, -1) * 750][1:]
    sites = [
        (n, net, rng.uniform(40.6, 40.9), rng.uniform(-74.3, -74))
        for n, net in enumerate([*net_supplies, -sum(net_supplies)])
    ]
    sites_df = make_df(spark, "site bigint, net bigint, lat double, lng double", sites)
    total_cost = sum(
        shipment.amount * shipment.distance_km
        for shipment in transport.plan_shipments(sites_df).collect()
    )
    assert 1 <= total_cost / transport.transport_cost_lower_bound(sites_df) <= 1.25


def test_kmeans_finds_rare_cluster(spark):
    labels = np.array([0, 1] * 1798 + [0, 2, 2, 2])
    points = np.eye(48)[[8, 17, 38]][labels] * 0.1
    points[labels == 2] *= 10
    points += np.random.default_rng(0).normal(0, 0.002, points.shape)
    points_df = make_df(
        spark, "profile array<double>", [(point,) for point in points.tolist()]
    )
    assignments = np.linalg.norm(
        points[:, None] - np.array(fit_centroids(points_df, "profile", 3)), axis=2
    ).argmin(axis=1)
    assert sorted(Counter(zip(labels, assignments)).values()) == [3, 1798, 1799]
    assert sorted(
        fit_centroids(
            make_df(spark, "x array<double>", [([1.0],), ([2.0],)] * 2), "x", 3
        )
    ) == [[1.0], [2.0]]
    assert fit_centroids(points_df.limit(0), "profile", 3) == []


@pytest.mark.parametrize("second_term", ["2 * x + 1", "cell / 10 + 0.1", "0"])
def test_slopes_are_null_for_rank_deficient_design(spark, second_term):
    df = make_df(
        spark,
        "cell int, x double, y double",
        [(n % 3, n**0.5, n % 5) for n in range(20)],
    )
    slopes_df = fixed_effects_slopes(
        df, col("y"), {"first": col("x"), "second": expr(second_term)}, ["cell"]
    )
    assert collect_column(slopes_df, "coefficient") == [None, None]
