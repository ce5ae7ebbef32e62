"""Multi-start k-means that trains all runs together.

A single run often converges to a poor local optimum, and MLlib rescans the data for every run.
Here one scan advances all runs by one iteration: tasks compute partial sums per run and cluster, Spark
aggregates them, and only the new centroids are collected. Seeds are sampled from all rows in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    lit,
    min_by,
    xxhash64,
    zip_with,
)

from spokehouse.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_EPSILON = 1e-9


def fit_centroids(
    points: DataFrame,
    vector_col: str,
    num_clusters: int,
    starts: int = 100,
    tolerance: float = 0.001,
) -> list[list[float]]:
    """Return the centroids with the lowest sum of squared errors across all runs; no cluster is empty.

    Fewer than ``num_clusters`` are returned only if there are fewer distinct vectors. The best run continues
    until it converges; the others stop once an iteration's relative cost reduction falls below ``tolerance``.
    """
    vectors = points.select(vector_col)
    centres = _init_centroids(vectors, num_clusters, starts)
    if centres.shape[1] < num_clusters:
        return centres[0].tolist()

    costs = np.full(starts, np.inf)
    active_runs = np.arange(starts)
    best_centres = centres[0].copy()
    best_cost = np.inf
    while len(active_runs):
        counts, sum_squares, sums = _cluster_totals(vectors, centres[active_runs])
        means = sums / np.maximum(counts, 1)[..., None]
        new_costs = np.where(
            counts.all(axis=1),
            (sum_squares - (sums * means).sum(axis=2)).sum(axis=1),
            np.inf,
        )
        if new_costs.min() < best_cost:
            best_centres = centres[active_runs[new_costs.argmin()]].copy()
            best_cost = new_costs.min()
        run_tolerances = np.where(new_costs <= best_cost, _EPSILON, tolerance)
        is_improving = (
            np.maximum(new_costs, 0) < (1 - run_tolerances) * costs[active_runs]
        )
        centres[active_runs], costs[active_runs] = means, new_costs
        active_runs = active_runs[is_improving]
    return best_centres.tolist()


def squared_distance(a: Column, b: Column) -> Column:
    return aggregate(
        zip_with(a, b, lambda x, y: (x - y) ** 2), lit(0.0), lambda acc, x: acc + x
    )


def nearest_centroid(vector: Column, centres: list[list[float]]) -> Column:
    """Return the 1-based index of the centroid nearest to ``vector``."""
    distances = array(
        *[squared_distance(vector, lit(centre)) for centre in centres]
    ).cast("array<double>")
    return array_position(distances, array_min(distances))


def _init_centroids(vectors: DataFrame, num_clusters: int, starts: int) -> np.ndarray:
    """Initialise all runs with k-means++ (Arthur and Vassilvitskii 2007), using one scan per seed.

    Each row draws an exponentially distributed key per run, divided by its squared distance to that run's
    nearest seed. Taking the minimum key samples a row with probability proportional to that squared distance.
    """
    seeds: list[np.ndarray] = []
    while len(seeds) < num_clusters:
        hashed_df = vectors.select("*", xxhash64(vectors[0], lit(len(seeds))))
        candidates = hashed_df.mapInArrow(
            partial(_sample_partition, seeds, starts),
            "start long, key double, point array<double>",
        )
        samples = candidates.groupBy("start").agg(min_by("point", "key")).collect()
        if not samples:
            break
        seeds.append(np.array([point for _, point in sorted(samples)]))
    return np.stack(seeds, axis=1) if seeds else np.empty((starts, 0, 0))


def _sample_partition(
    seeds: list[np.ndarray], starts: int, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        points = batch[0].flatten().to_numpy().reshape(batch.num_rows, -1)
        rng_seeds = batch[1].to_numpy().view(np.uint64)
        keys = np.array(
            [
                np.random.default_rng(rng_seed).exponential(size=starts)
                for rng_seed in rng_seeds
            ]
        )
        for run in range(starts):
            weights = np.min(
                [((points - seed[run]) ** 2).sum(axis=1) for seed in seeds]
                or [np.ones(len(points))],
                0,
            )
            keys[:, run] = np.divide(
                keys[:, run],
                weights,
                out=np.full(len(weights), np.inf),
                where=weights > 0,
            )
        min_keys = keys.min(axis=0)
        candidates = {
            "start": np.arange(starts),
            "key": min_keys,
            "point": list(points[keys.argmin(axis=0)]),
        }
        yield pa.record_batch(candidates).filter(np.isfinite(min_keys))


def _cluster_totals(
    vectors: DataFrame, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the point count, sum of squared norms and vector sum for each run and cluster."""
    partial_sums = vectors.mapInArrow(
        partial(_sum_partition, centres), "slot bigint, value double"
    )
    flat_totals = (
        partial_sums.groupBy("slot")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("slot")
    )
    totals = flat_totals["value"].to_numpy().reshape(*centres.shape[:2], -1)
    return totals[..., 0], totals[..., 1], totals[..., 2:]


def _sum_partition(
    centres: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    _, num_clusters, num_features = centres.shape
    totals = np.zeros((*centres.shape[:2], num_features + 2))
    for batch in batches:
        points = batch[0].flatten().to_numpy().reshape(-1, num_features)
        point_stats = np.column_stack(
            [np.ones(len(points)), (points**2).sum(axis=1), points]
        )
        for run, run_centres in enumerate(centres):
            assignments = (
                (run_centres**2).sum(axis=1) - 2 * points @ run_centres.T
            ).argmin(axis=1)
            totals[run] += np.eye(num_clusters)[assignments].T @ point_stats
    yield pa.record_batch({"slot": np.arange(totals.size), "value": totals.ravel()})
