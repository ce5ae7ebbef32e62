"""Cluster stations into usage types, such as residential, transit and leisure, by their departure times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    hour,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    sequence,
    sqrt,
    struct,
    transform,
)

from spokehouse.functions.times import is_weekend
from spokehouse.operators.kmeans import (
    fit_centroids,
    nearest_centroid,
    squared_distance,
)
from spokehouse.runtime.scratch import materialize

# 24 hourly weekday slots followed by 24 hourly weekend slots.
PROFILE_SLOTS = 48


def build_departure_profiles(trips: DataFrame, min_departures: int = 30) -> DataFrame:
    """Build a ``profile`` vector of departure shares per slot for each station with at least ``min_departures``."""
    slot = (hour("started_at") + 24 * is_weekend("date_key").cast("int")).alias("slot")
    station_counts = (
        trips.groupBy(col("start_station_key").alias("station_key"), slot)
        .count()
        .groupBy("station_key")
        .agg(
            F.sum("count").alias("departures"),
            map_from_entries(collect_list(struct("slot", "count"))).alias("counts"),
        )
        .filter(col("departures") >= min_departures)
    )
    shares = transform(
        sequence(lit(0), lit(PROFILE_SLOTS - 1)),
        lambda slot_index: coalesce(col("counts")[slot_index], lit(0))
        / col("departures"),
    )
    return station_counts.select("station_key", "departures", shares.alias("profile"))


def cluster_stations_by_usage(trips: DataFrame, n_clusters: int = 3) -> DataFrame:
    """Assign each station a k-means ``cluster`` and compute its ``distance`` from the cluster centroid.

    Clusters are numbered from 1, ordered by their minimum station key.
    """
    profiles = materialize(build_departure_profiles(trips))
    profile = col("profile")
    assigned = profiles.withColumn(
        "nearest",
        nearest_centroid(profile, fit_centroids(profiles, "profile", n_clusters)),
    )

    # Small enough to broadcast: one row per cluster.
    centroids = broadcast(
        assigned.select(
            "nearest", "station_key", posexplode(profile).alias("slot", "share")
        )
        .groupBy("nearest", "slot")
        .agg(F.min("station_key").alias("station_key"), avg("share").alias("share"))
        .groupBy("nearest")
        .agg(
            row_number().over(Window.orderBy(F.min("station_key"))).alias("cluster"),
            array_sort(collect_list(struct("slot", "share"))).share.alias(
                "mean_profile"
            ),
        )
    )
    distance = sqrt(squared_distance(profile, col("mean_profile"))).alias("distance")
    return assigned.join(centroids, "nearest", "left").select(
        "station_key", "departures", "cluster", distance
    )
