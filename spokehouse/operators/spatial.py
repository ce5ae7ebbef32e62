"""Find nearby rows with an equi-join on grid cells instead of comparing every pair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, floor, struct

from spokehouse.functions.geo import Position, cartesian_m, distance_m, position
from spokehouse.operators.joins import lookup_join, select_prefixed, union_all
from spokehouse.operators.linking import connected_components
from spokehouse.runtime.scratch import materialize_and_cleanup, materialize

_CELL_COLUMNS = ("_cell_x", "_cell_y", "_cell_z")

# Cells are subdivided by this factor along each axis; a cell of the minimum size is treated as a point.
_SUBDIVISION_FACTOR = 4
_MIN_CELL_SIZE_M = 1e-6


def join_within_distance(
    points: DataFrame,
    point_position: Position,
    sites: DataFrame,
    site_position: Position,
    radius_m: float,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Return each point-site pair at most ``radius_m`` apart exactly once, with its ``distance_m``.

    Space is divided into cubic cells two radii wide. A point lies in one cell and a site's radius overlaps
    at most eight, so only sites are replicated: pass the larger table as ``points``. Unlike a
    latitude/longitude grid, a 3D grid works the same at every latitude and across the date line.

    ``also_on`` lists additional equi-join keys. The two DataFrames must not share any other column names.
    """
    padded_radius = radius_m + 0.001
    cell_size = 2 * padded_radius
    points = points.filter(point_position.is_known()).withColumns(
        {
            cell_col: floor(axis / cell_size)
            for cell_col, axis in zip(_CELL_COLUMNS, cartesian_m(point_position))
        }
    )
    sites = sites.filter(site_position.is_known())
    for cell_col, axis in zip(_CELL_COLUMNS, cartesian_m(site_position)):
        lower_cell = floor((axis - padded_radius) / cell_size)
        sites = sites.withColumn(cell_col, explode(array(lower_cell, lower_cell + 1)))

    pairs = lookup_join(points, sites, [*_CELL_COLUMNS, *also_on], "inner").drop(
        *_CELL_COLUMNS
    )
    return pairs.withColumn(
        "distance_m", distance_m(site_position, point_position)
    ).filter(col("distance_m") <= radius_m)


def proximity_clusters(
    points: DataFrame, key: str, point_position: Position, radius_m: float
) -> DataFrame:
    """Label each ``key`` with its ``cluster``: the minimum key reachable in hops of at most ``radius_m``.

    All points in a small enough grid cell are within the radius of each other, so each cell becomes one
    node, which avoids pairwise comparisons inside dense cells. Two cells are connected if their leaders
    (the points with the minimum key) are within the radius. If they are not, but the cells' extents still
    allow a match, the cells are recursively subdivided and compared until the first match. A point without
    a position is its own cluster.
    """
    cell_size = 0.57 * radius_m
    valid_points = points.filter(point_position.is_known()).select(
        col(key).alias("id"),
        point_position.lat.alias("lat"),
        point_position.lng.alias("lng"),
    )
    members = _with_cell_leaders(valid_points, cell_size)

    edges = materialize_and_cleanup(
        points.sparkSession, lambda: _find_connected_cells(members, cell_size, radius_m)
    )
    components = connected_components(edges, "a_cube", "b_cube")
    clusters = lookup_join(
        members, components.withColumnRenamed("node", "leader"), ["leader"]
    ).withColumnRenamed("id", key)
    labelled_df = points.select(key).join(clusters, key, "left")
    return labelled_df.select(
        key, coalesce("component", "leader", key).alias("cluster")
    )


def _with_cell_leaders(
    points: DataFrame, cell_size: float, *group_cols: str
) -> DataFrame:
    """Add the id and position of the ``leader`` of each point's cell. Dense cells are salted as hot keys."""
    cell_key = struct(
        *group_cols,
        *[
            floor(axis / cell_size).alias(name)
            for name, axis in zip(_CELL_COLUMNS, cartesian_m(position()))
        ],
    )
    indexed_df = points.withColumn("cube", cell_key)
    leaders = indexed_df.groupBy("cube").agg(
        F.min(struct("id", "lat", "lng")).alias("leader")
    )
    leaders = leaders.select("cube", "leader.*").toDF(
        "cube", "leader", "leader_lat", "leader_lng"
    )
    return materialize(
        lookup_join(indexed_df, materialize(leaders), ["cube"], "inner").drop("cube")
    )


def _find_connected_cells(
    members: DataFrame, cell_size: float, radius_m: float
) -> DataFrame:
    """Return the leader pairs (``a_cube``, ``b_cube``) of cells with points within ``radius_m`` of each other."""

    def build_join_sides(members_df: DataFrame, *extra_cols: str) -> list[DataFrame]:
        extent = F.max(distance_m(position("leader_"), position())).alias("extent")
        cells = materialize(
            members_df.groupBy("leader", "leader_lat", "leader_lng", *extra_cols).agg(
                extent
            )
        )
        return [
            select_prefixed(cells, prefix, *cells.columns) for prefix in ("a_", "b_")
        ]

    pair_cols = ["a_cube", "b_cube"]
    total_extent = col("a_extent") + col("b_extent")
    is_match, is_candidate = (
        col("distance_m") <= limit
        for limit in (radius_m, radius_m + total_extent + _MIN_CELL_SIZE_M)
    )
    a_cells, b_cells = build_join_sides(members)
    candidates = (
        join_within_distance(
            a_cells, position("a_leader_"), b_cells, position("b_leader_"), 3 * radius_m
        )
        .filter(col("a_leader") < col("b_leader"))
        .withColumns({"a_cube": col("a_leader"), "b_cube": col("b_leader")})
    )
    matched_dfs = []
    while True:
        candidates = materialize(candidates.filter(is_candidate))
        matched_dfs.append(candidates.filter(is_match).select(*pair_cols).distinct())
        unmatched_df = lookup_join(
            candidates.filter(total_extent > _MIN_CELL_SIZE_M),
            matched_dfs[-1],
            pair_cols,
            "left_anti",
        )
        parent_pairs = materialize(
            unmatched_df.select(*pair_cols, "a_leader", "b_leader").toDF(
                *pair_cols, "a_parent", "b_parent"
            )
        )
        if parent_pairs.isEmpty():
            return union_all(matched_dfs)

        parents = parent_pairs.select(
            explode(array("a_parent", "b_parent")).alias("parent")
        ).distinct()
        points = members.select("id", "lat", "lng", col("leader").alias("parent"))
        cell_size /= _SUBDIVISION_FACTOR
        members = _with_cell_leaders(
            lookup_join(points, parents, ["parent"], "left_semi"), cell_size, "parent"
        )
        a_cells, b_cells = build_join_sides(members, "parent")
        child_pairs = lookup_join(
            lookup_join(parent_pairs, a_cells, ["a_parent"], "inner"),
            b_cells,
            ["b_parent"],
            "inner",
            keys=parent_pairs,
        )
        candidates = child_pairs.withColumn(
            "distance_m", distance_m(position("a_leader_"), position("b_leader_"))
        )
