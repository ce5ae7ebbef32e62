"""Compare grid and bounding-box searches with brute-force pairwise results."""

import math
import random
from itertools import combinations, product

import pytest

from spokehouse.functions.geo import position
from spokehouse.operators.farthest import farthest_pairs
from spokehouse.operators.spatial import proximity_clusters, join_within_distance
from tests.builders import make_df, collect_dict, distance_metres
from tests.expected import assert_same_rows

POINTS_SCHEMA = "id int, lat double, lng double"


def generate_points(count: int) -> list[tuple[int, float, float]]:
    """Generate `count` points in a city, plus antimeridian, polar and duplicate-coordinate edge cases."""
    uniform = random.Random(4).uniform
    coords = [(40.7 + uniform(0, 0.012), -74 + uniform(0, 0.016)) for _ in range(count)]
    coords += [
        (uniform(-0.002, 0.002), (uniform(-0.003, 0.003) + 360) % 360 - 180)
        for _ in range(15)
    ]
    coords += [(90 - uniform(0, 0.003), uniform(-180, 180)) for _ in range(15)]
    return [
        (point_id, *coord) for point_id, coord in enumerate(coords + [(0.0, 0.0)] * 25)
    ]


def test_distance_join_returns_each_pair_exactly_once(spark, at_both_scales):
    points = generate_points(150)
    points_df = make_df(spark, POINTS_SCHEMA, [*points, (-1, 40.7, None)])
    actual_df = join_within_distance(
        points_df,
        position(),
        points_df.toDF("b_id", "b_lat", "b_lng"),
        position("b_"),
        150,
    )
    expected = [
        (a[0], b[0])
        for a, b in product(points, repeat=2)
        if distance_metres(*a[1:], *b[1:]) <= 150
    ]
    assert_same_rows(actual_df.select("id", "b_id").collect(), expected)


def test_proximity_clusters_match_connected_components(spark):
    points = generate_points(110)
    expected = {point_id: point_id for point_id, _, _ in points} | {-1: -1}
    for a, b in combinations(points, 2):
        if distance_metres(*a[1:], *b[1:]) <= 150:
            low, high = sorted([expected[a[0]], expected[b[0]]])
            expected = {
                point_id: low if cluster == high else cluster
                for point_id, cluster in expected.items()
            }
    actual_df = proximity_clusters(
        make_df(spark, POINTS_SCHEMA, [*points, (-1, 40.7, None)]),
        "id",
        position(),
        150,
    )
    assert collect_dict(actual_df, "id", "cluster") == expected


def test_farthest_pairs_with_different_labels(spark):
    rng = random.Random(5)
    groups = {
        "ring": [
            (n, 40 + math.sin(n) / 50, -74 + math.cos(n) / 38) for n in range(300)
        ],
        "globe": [
            (n % 7, rng.uniform(-90, 90), rng.uniform(-180, 180)) for n in range(40)
        ],
        "extremes share a label": [
            (1, 40.0, -74.0),
            (2, 40.4, -74.0),
            (1, 41.0, -74.0),
        ],
        "one spot": [(1, 40.0, -74.0), (2, 40.0, -74.0)],
    }
    expected = {
        name: pytest.approx(
            max(
                distance_metres(*a[1:], *b[1:])
                for a, b in combinations(points, 2)
                if a[0] != b[0]
            )
        )
        for name, points in groups.items()
    }
    groups["one label"] = [(1, 40.0, -74.0), (1, 41.0, -74.0)]
    groups["one position"] = [(1, 40.0, -74.0), (2, 41.0, None)]
    points_df = make_df(
        spark,
        f"name string, {POINTS_SCHEMA}",
        [(name, *point) for name in groups for point in groups[name]],
    )
    assert (
        collect_dict(
            farthest_pairs(points_df, "name", position(), differing="id"),
            "name",
            "distance_m",
        )
        == expected
    )
