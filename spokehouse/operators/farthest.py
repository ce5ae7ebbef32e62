"""Compute the exact maximum distance within each group of points without comparing all pairs."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, shiftright, sqrt

from spokehouse.functions.geo import (
    Position,
    cartesian_m,
    chord_to_distance_m,
    hilbert_index,
)
from spokehouse.operators.ordered import with_running_totals
from spokehouse.runtime.scratch import materialize

_AXES = ("x", "y", "z")

# Each bounding box splits into 2**4 child boxes.
_BITS_PER_LEVEL = 4


def farthest_pairs(
    points: DataFrame, group_col: str, point_position: Position, differing: str
) -> DataFrame:
    """Return each group's maximum ``distance_m`` between two points with different values of ``differing``.

    Points are numbered along a Hilbert curve, so consecutive ranges form nested bounding boxes. A
    branch-and-bound search descends from large boxes to single points, pruning box pairs whose upper
    bound is below another pair's lower bound. Groups with no qualifying pair of points are omitted.
    """
    coordinates = [
        axis.alias(name) for name, axis in zip(_AXES, cartesian_m(point_position))
    ]
    locations = (
        points.filter(point_position.is_known())
        .select(
            group_col,
            differing,
            *coordinates,
            hilbert_index(point_position).alias("place"),
        )
        .groupBy(group_col, "place", *_AXES)
        .agg(F.min(differing).alias("min_label"), F.max(differing).alias("max_label"))
    )
    locations = materialize(
        with_running_totals(locations, [group_col], ["place", *_AXES], number=lit(1))
    )
    max_group_size = locations.agg(F.max("number")).first()[0] or 1
    num_levels = max(1, math.ceil((max_group_size - 1).bit_length() / _BITS_PER_LEVEL))

    pairs = locations.filter(col("number") == 1).select(
        group_col, lit(0).alias("a_box"), lit(0).alias("b_box")
    )
    for level in reversed(range(num_levels)):
        pairs = _expand_box_pairs(
            pairs, _bounding_boxes(locations, group_col, level), group_col
        )
        if level:
            pairs = materialize(pairs)
            lower_bounds = pairs.groupBy(group_col).agg(
                F.max("at_least").alias("assured")
            )
            pairs = pairs.join(lower_bounds, group_col).filter(
                col("at_most") >= col("assured")
            )
    return pairs.groupBy(group_col).agg(
        chord_to_distance_m(F.max("at_most")).alias("distance_m")
    )


def _bounding_boxes(locations: DataFrame, group_col: str, level: int) -> DataFrame:
    box_id = shiftright(col("number") - 1, level * _BITS_PER_LEVEL).alias("box")
    extents = locations.groupBy(group_col, box_id).agg(
        F.min("min_label").alias("min_label"),
        F.max("max_label").alias("max_label"),
        *[F.min(axis).alias(f"min_{axis}") for axis in _AXES],
        *[F.max(axis).alias(f"max_{axis}") for axis in _AXES],
    )
    return extents.withColumn("parent", shiftright("box", _BITS_PER_LEVEL))


def _expand_box_pairs(pairs: DataFrame, boxes: DataFrame, group_col: str) -> DataFrame:
    """Return the child box pairs that contain different labels, with lower and upper bounds on chord length."""
    child_pairs = pairs.select(
        group_col, col("a_box").alias("a_parent"), col("b_box").alias("b_parent")
    )
    for side in ("a", "b"):
        side_boxes = boxes.withColumnsRenamed(
            {name: f"{side}_{name}" for name in boxes.columns if name != group_col}
        )
        child_pairs = child_pairs.join(side_boxes, [group_col, f"{side}_parent"])

    def euclidean_norm(deltas: list[Column]) -> Column:
        return sqrt(sum(delta * delta for delta in deltas))

    def axis_distance(axis: str, start: str, end: str) -> Column:
        a_to_b = col(f"b_{end}_{axis}") - col(f"a_{start}_{axis}")
        b_to_a = col(f"a_{end}_{axis}") - col(f"b_{start}_{axis}")
        return greatest(a_to_b, b_to_a, lit(0.0))

    labels_differ = least("a_min_label", "b_min_label") != greatest(
        "a_max_label", "b_max_label"
    )
    return child_pairs.filter((col("a_box") <= col("b_box")) & labels_differ).select(
        group_col,
        "a_box",
        "b_box",
        euclidean_norm([axis_distance(axis, "max", "min") for axis in _AXES]).alias(
            "at_least"
        ),
        euclidean_norm([axis_distance(axis, "min", "max") for axis in _AXES]).alias(
            "at_most"
        ),
    )
