"""PageRank and shortest paths as joins over an edge table with ``src``, ``dst`` and ``weight``.

Several iterations run in one Spark job. Every node gets a self-loop that carries its state forward,
so each iteration reads the previous one only once and query plans grow linearly. The state is broadcast
if it is small enough; otherwise the edges of high-degree nodes are salted to avoid skew.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from spokehouse.functions.numbers import total
from spokehouse.operators.joins import lookup_join, prepare_lookup_join
from spokehouse.operators.regression import cross_products
from spokehouse.runtime.scratch import LoopState, materialize_and_cleanup, materialize

_RANK_STEPS_PER_PASS = 8
_PATH_STEPS_PER_PASS = 4


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, with a total absolute error of at most ``tolerance``.

    Every node starts with one unit of rank, accumulates what it receives and propagates the ``damping``
    fraction of it. The normalised totals equal PageRank with dangling nodes' scores redistributed uniformly.
    The residual (``pending``) bounds the error and provides the stopping criterion.
    """
    return materialize_and_cleanup(
        edges.sparkSession, lambda: _pagerank(edges, damping, tolerance)
    )


def _pagerank(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    transitions = lookup_join(edges, out_weights, ["src"]).withColumn(
        "weight", damping * col("weight") / col("outflow")
    )
    augmented_edges = _with_self_loops(transitions)
    join_edges = _make_edge_joiner(
        augmented_edges, state_columns=_RANK_STEPS_PER_PASS + 1
    )
    state = augmented_edges.filter("is_carrier").select(
        "node", lit(0.0).alias("score"), lit(1.0).alias("pending")
    )

    with LoopState() as loop_state:
        while True:
            residuals = loop_state.replace(_propagate(state, join_edges))
            candidates = [
                _apply_rank_updates(np.ones(_RANK_STEPS_PER_PASS)),
                _apply_rank_updates(_extrapolation_weights(residuals)),
            ]
            totals = residuals.agg(
                *[
                    struct(total(F.abs(residual)), total(score))
                    for score, residual in candidates
                ]
            ).first()
            best_index = int(np.argmin([row[0] for row in totals]))
            state = residuals.select("node", *candidates[best_index]).toDF(
                "node", "score", "pending"
            )
            residual_norm, total_score = totals[best_index]
            if 2 * residual_norm <= tolerance * (1 - damping) * total_score:
                return materialize(
                    state.select(
                        "node", try_divide("score", lit(total_score)).alias("score")
                    )
                )


def _propagate(
    state: DataFrame, join_edges: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Propagate the residual for several steps; ``wave<k>`` is the residual after ``k`` steps."""
    residuals = state.withColumnRenamed("pending", "wave0")
    for step in range(_RANK_STEPS_PER_PASS):
        carried_cols = [
            F.max(when(col("is_carrier"), col(name))).alias(name)
            for name in residuals.columns[1:]
        ]
        next_residual = F.sum(col(f"wave{step}") * col("weight")).alias(
            f"wave{step + 1}"
        )
        residuals = (
            join_edges(residuals)
            .groupBy(col("dst").alias("node"))
            .agg(*carried_cols, next_residual)
        )
    return residuals


def _apply_rank_updates(weights: np.ndarray) -> tuple[Column, Column]:
    """Return the score and residual after applying each step's weighted update; unit weights give power iteration."""
    score = sum(
        (float(weight) * col(f"wave{k}") for k, weight in enumerate(weights)),
        col("score"),
    )
    residual = sum(
        (-float(weight) * _residual_reduction(k) for k, weight in enumerate(weights)),
        col("wave0"),
    )
    return score, residual


def _extrapolation_weights(residuals: DataFrame) -> np.ndarray:
    """Find the weights that minimise the residual by least squares (restarted GMRES, Saad and Schultz 1986).

    Road-like graphs mix slowly, and this saves about 75% of their iterations.
    """
    gram = cross_products(
        residuals,
        [*map(_residual_reduction, range(_RANK_STEPS_PER_PASS)), col("wave0")],
    )
    norms = np.sqrt(np.maximum(gram.diagonal()[:-1], np.finfo(float).tiny))
    return (
        np.linalg.lstsq(
            gram[:-1, :-1] / norms / norms[:, None], gram[:-1, -1] / norms, rcond=1e-13
        )[0]
        / norms
    )


def _residual_reduction(step: int) -> Column:
    return col(f"wave{step}") - col(f"wave{step + 1}")


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``sources``, with its minimum ``cost`` and minimum ``hops``.

    Weights must be non-negative. Each pass expands only the frontier: the nodes improved by the previous pass.
    """
    return materialize_and_cleanup(
        edges.sparkSession, lambda: _shortest_paths(edges, sources)
    )


def _shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    join_edges = _make_edge_joiner(_with_self_loops(edges), state_columns=2)
    initial_state = {"cost": lit(0.0), "hops": lit(0), "improved": lit(True)}
    with LoopState() as loop_state:
        distances = loop_state.replace(sources.toDF("node").withColumns(initial_state))
        while not (frontier := distances.filter("improved")).isEmpty():
            for _ in range(_PATH_STEPS_PER_PASS):
                grouped_by_dst = join_edges(frontier).groupBy(col("dst").alias("node"))
                frontier = grouped_by_dst.agg(
                    F.min(col("cost") + col("weight")).alias("cost"),
                    F.min(col("hops") + (~col("is_carrier")).cast("int")).alias("hops"),
                )
            is_improved = (col("new_cost") < col("cost")) | (
                col("new_hops") < col("hops")
            )
            merged_df = distances.join(
                frontier.toDF("node", "new_cost", "new_hops"), "node", "full"
            ).select(
                "node",
                least("cost", "new_cost").alias("cost"),
                least("hops", "new_hops").alias("hops"),
                (col("cost").isNull() | is_improved).alias("improved"),
            )
            distances = loop_state.replace(merged_df)
        return materialize(distances.drop("improved"))


def _make_edge_joiner(
    edges: DataFrame, state_columns: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins ``edges`` to a state table with ``state_columns`` numeric columns per node."""
    placeholder_cols = [
        lit(0.0).alias(f"number{index}") for index in range(state_columns)
    ]
    return prepare_lookup_join(
        edges,
        ["node"],
        like=edges.filter("is_carrier").select("node", *placeholder_cols),
    )


def _with_self_loops(edges: DataFrame) -> DataFrame:
    """Return the edges keyed by ``node``, plus a zero-weight self-loop for every node."""
    nodes = edges.select(explode(array("src", "dst")).alias("node")).distinct()
    self_loops = nodes.select("node", col("node").alias("dst"), lit(0.0), lit(True))
    augmented_edges = edges.select("src", "dst", "weight", lit(False)).union(self_loops)
    return materialize(augmented_edges.toDF("node", "dst", "weight", "is_carrier"))
