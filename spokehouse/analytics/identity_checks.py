"""Cross-checks for station identity resolution: threshold sensitivity, names, overlaps and spatial clusters."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    greatest,
    inline,
    least,
    lit,
    lower,
    make_dt_interval,
    regexp_replace,
    sort_array,
    struct,
    trim,
    when,
)

from spokehouse.functions.geo import position
from spokehouse.functions.times import day_buckets, span_buckets
from spokehouse.models.identity import (
    select_mutual_best_links,
    find_best_matches,
    is_short_move,
    filter_dock_ids,
)
from spokehouse.operators.farthest import farthest_pairs
from spokehouse.operators.joins import lookup_join, select_prefixed
from spokehouse.operators.ordered import first_per_key
from spokehouse.operators.spatial import proximity_clusters, join_within_distance
from spokehouse.rules import DEFAULT_RULES, Rules
from spokehouse.runtime.scratch import materialize


def find_concurrent_station_ids(
    sources: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find nearby ids that were active at the same time, such as co-located docks or an id retired late.

    Two intervals overlap when the later one starts inside the earlier one, so each pair is matched
    only once, from its later id.
    """
    dock_ids = filter_dock_ids(sources, rules)
    columns = ("source_id", "station_name", "lat", "lng", "first_seen", "last_seen")
    later = select_prefixed(dock_ids, "b_", *columns)
    earlier = select_prefixed(dock_ids, "a_", *columns)
    pairs = join_within_distance(
        later.withColumn("days", explode(day_buckets("b_first_seen"))),
        position("b_"),
        earlier.withColumn(
            "days", explode(span_buckets("a_first_seen", "a_last_seen"))
        ),
        position("a_"),
        rules.max_link_m,
        also_on=["days"],
    )
    a_start = col("a_first_seen")
    b_start = col("b_first_seen")
    b_is_later = (b_start > a_start) | (
        (b_start == a_start) & (col("b_source_id") > col("a_source_id"))
    )
    return pairs.filter(b_is_later & (b_start <= col("a_last_seen"))).select(
        least("a_source_id", "b_source_id").alias("id_a"),
        greatest("a_source_id", "b_source_id").alias("id_b"),
        "distance_m",
        b_start.alias("overlap_from"),
        least("a_last_seen", "b_last_seen").alias("overlap_to"),
        (col("a_station_name") == col("b_station_name"))
        .eqNullSafe(True)
        .alias("same_name"),
    )


def link_threshold_sensitivity(
    sources: DataFrame,
    rules: Rules = DEFAULT_RULES,
    day_limits: Sequence[int] = (30, 60, 120),
    metre_limits: Sequence[int] = (50, 150, 300),
) -> DataFrame:
    """Count candidates, links and stations per threshold pair, reusing one search at the loosest thresholds."""
    threshold_cols = ("max_days", "max_m")
    grid = [
        struct(lit(days), lit(metres)) for days in day_limits for metres in metre_limits
    ]
    exploded_grid = inline(array(*grid)).alias(*threshold_cols)

    loosest_rules = replace(
        rules,
        max_link_days=max(day_limits),
        max_link_m=max(metre_limits),
        max_link_degrees=None,
    )
    matches = find_best_matches(sources, loosest_rules, day_limits).withColumn(
        "max_m", explode(lit(list(metre_limits)))
    )
    matches = matches.filter(col("distance_m") <= col("max_m"))
    candidate_counts = (
        matches.filter("chosen_by_succ")
        .groupBy(*threshold_cols)
        .agg(F.sum("candidates").alias("candidates"))
    )
    links = select_mutual_best_links(matches, within=threshold_cols)
    for role in ("pred", "succ"):
        links = links.join(
            sources.select("source_id", "station_name").toDF(
                f"{role}_id", f"{role}_name"
            ),
            f"{role}_id",
        )
    link_counts = links.groupBy(*threshold_cols).agg(
        count("*").alias("links"),
        count_if(col("pred_name") == col("succ_name")).alias("same_name_links"),
    )
    id_counts = (
        filter_dock_ids(sources, rules)
        .agg(count("*").alias("ids"))
        .select(exploded_grid, "ids")
    )
    counts = (
        id_counts.join(candidate_counts, list(threshold_cols), "left")
        .join(link_counts, list(threshold_cols), "left")
        .fillna(0)
    )
    station_count = (col("ids") - col("links")).alias("stations")
    return counts.select(
        *threshold_cols, "candidates", "links", station_count, "same_name_links"
    )


def find_shared_station_names(stations: DataFrame) -> DataFrame:
    """Find names shared by multiple physical stations, with the maximum distance between those stations."""
    named = stations.filter(col("station_name").isNotNull()).withColumn(
        "name_key", _normalise_station_name()
    )
    name_stats = named.groupBy("name_key").agg(
        count_distinct("station_key").alias("stations"),
        count("*").alias("versions"),
        array_join(sort_array(collect_list("source_id")), ",").alias("source_ids"),
    )
    shared_names = materialize(name_stats.filter(col("stations") > 1))
    same_name_stations = materialize(
        lookup_join(named, shared_names.select("name_key"), ["name_key"], "left_semi")
    )
    max_distances = farthest_pairs(
        same_name_stations, "name_key", position(), differing="station_key"
    )
    return shared_names.join(max_distances, "name_key", "left").withColumnRenamed(
        "distance_m", "max_distance_m"
    )


def cluster_dock_sites(
    sources: DataFrame, stations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group ids into sites by single-linkage clustering on distance only, and count the stations per site."""
    clustered = proximity_clusters(
        filter_dock_ids(sources, rules), "source_id", position(), rules.max_link_m
    )
    site_members = materialize(
        clustered.withColumnRenamed("cluster", "site_id").join(
            stations.select("source_id", "station_key"), "source_id"
        )
    )
    site_counts = site_members.groupBy("site_id").agg(
        count("*").alias("site_ids"),
        count_distinct("station_key").alias("site_stations"),
    )
    return lookup_join(site_members, site_counts, ["site_id"]).select(
        "source_id", *site_counts.columns
    )


def find_missed_links(stations: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find likely predecessor-successor pairs that were not linked, with the rule that rejected each.

    One station's last id and a later station's first id qualify if they share a name and lie
    within walking distance. Only the best successor is kept for each last id, ranked by distance,
    then time gap, then lowest id. The output is for manual review; ids are never linked by name.
    """
    named = stations.withColumns(
        {"name_key": _normalise_station_name(), "id": col("source_id")}
    )
    columns = ("id", "name_key", "lat", "lng", "first_seen", "last_seen")
    predecessors, successors = (
        select_prefixed(named.filter(condition), prefix, *columns).withColumnRenamed(
            f"{prefix}name_key", "name_key"
        )
        for prefix, condition in {
            "pred_": col("is_latest_version"),
            "succ_": col("version_no") == 1,
        }.items()
    )
    pairs = join_within_distance(
        successors,
        position("succ_"),
        predecessors,
        position("pred_"),
        rules.walking_m,
        ["name_key"],
    )

    succ_start = col("succ_first_seen")
    pred_end = col("pred_last_seen")
    reject_reason = (
        when(succ_start <= pred_end, "overlap")
        .when(
            succ_start > pred_end + make_dt_interval(lit(rules.max_link_days)),
            "long_gap",
        )
        .when(~is_short_move(rules, position("pred_"), position("succ_")), "too_far")
        .otherwise("lost_to_rival")
    )
    gap_days = datediff(succ_start, pred_end).cast("long").alias("gap_days")
    forward_pairs = pairs.filter(succ_start > col("pred_first_seen"))
    candidates = forward_pairs.select(
        "pred_id",
        "succ_id",
        "name_key",
        "distance_m",
        gap_days,
        reject_reason.alias("obstacle"),
    )
    return first_per_key(
        candidates, ["pred_id"], ["distance_m", F.abs("gap_days"), "succ_id"]
    )


def _normalise_station_name() -> Column:
    """Lowercase and trim the station name, and collapse repeated spaces."""
    return regexp_replace(trim(lower("station_name")), " +", " ")
