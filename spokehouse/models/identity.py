"""Resolve station ids to physical docks and track their history in an SCD Type 2 dimension.

The feed renumbers, renames and moves docks without notice, and reuses names at other locations. Entity
resolution therefore relies only on observed activity: an id succeeds another if it appears nearby,
soon after the other was last seen, and the two are mutual best matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    floor,
    lit,
    make_dt_interval,
    sequence,
    struct,
    when,
)

from spokehouse.functions.geo import Position, position
from spokehouse.functions.numbers import round_half_away
from spokehouse.functions.times import epoch_day, local_timestamp_literal, midnight
from spokehouse.operators.joins import lookup_join, select_prefixed
from spokehouse.operators.linking import find_roots
from spokehouse.operators.ordered import with_running_totals
from spokehouse.operators.spatial import join_within_distance
from spokehouse.rules import DEFAULT_RULES, Rules
from spokehouse.runtime.scratch import materialize

# Sentinel dates for the open ends of a station's first and last validity periods.
BEGINNING_OF_TIME = "1900-01-01"
END_OF_TIME = "9999-12-31"

LINK_COLUMNS = ("pred_id", "succ_id", "distance_m", "gap_days")

_COLOCATED_GROUP_KEYS = ("is_succ", "lat", "lng", "day")


def filter_dock_ids(sources: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the ids that qualify as docks: those with enough endpoint events and a non-null latitude."""
    return sources.filter(
        (col("endpoint_events") >= rules.min_sightings) & col("lat").isNotNull()
    )


def find_succession_candidates(
    sources: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find pairs of dock ids where the successor appears nearby soon after the predecessor is last seen.

    Returns :data:`LINK_COLUMNS`. Grid cell and time bucket serve as blocking keys. This lists
    every pair for review; linking only needs :func:`find_best_matches`.
    """

    def time_bucket(time_col: str) -> Column:
        return floor(epoch_day(time_col) / rules.max_link_days)

    ids = filter_dock_ids(sources, rules).withColumnRenamed("source_id", "id")
    successors = select_prefixed(ids, "succ_", "id", "lat", "lng", "first_seen")
    predecessors = select_prefixed(ids, "pred_", "id", "lat", "lng", "last_seen")
    search_buckets = array(
        time_bucket("pred_last_seen"), time_bucket("pred_last_seen") + 1
    )
    pairs = join_within_distance(
        successors.withColumn("period", time_bucket("succ_first_seen")),
        position("succ_"),
        predecessors.withColumn("period", explode(search_buckets)),
        position("pred_"),
        rules.max_link_m,
        also_on=["period"],
    )

    first_seen = col("succ_first_seen")
    last_seen = col("pred_last_seen")
    cutoff = last_seen + make_dt_interval(lit(rules.max_link_days))
    is_nearby = is_short_move(rules, position("pred_"), position("succ_"))
    pairs = pairs.filter((first_seen > last_seen) & (first_seen <= cutoff) & is_nearby)
    pairs = pairs.withColumn("gap_days", datediff(first_seen, last_seen).cast("long"))
    return pairs.select(*LINK_COLUMNS)


def is_short_move(rules: Rules, a: Position, b: Position) -> Column:
    """Return whether two positions, ``distance_m`` apart, are close enough to be the same dock."""
    is_nearby = col("distance_m") <= rules.max_link_m
    for old, new, limit in zip(a, b, rules.max_link_degrees or ()):
        is_nearby &= F.abs(new - old) < limit
    return is_nearby


def find_best_matches(
    sources: DataFrame, rules: Rules = DEFAULT_RULES, day_limits: Sequence[int] = ()
) -> DataFrame:
    """Find each id's possible best matches without enumerating all :func:`find_succession_candidates` pairs.

    Ids first seen, or last seen, at the same position on the same day form a co-located group (``crowd``).
    Its members tie on distance and day gap, so only the lowest id can be selected and other ids are joined
    to the group as a whole. Thousands of co-located ids then yield one row per id and day, not one per pair.

    Returns :data:`LINK_COLUMNS`, ``chosen_by_succ`` (which side the match is for), ``candidates`` (the number
    of pairs the row represents) and ``max_days`` (each value of ``day_limits``). The limits default to
    ``rules.max_link_days`` and must not exceed it.
    """
    is_succ, seen_at = col("is_succ"), col("at")
    ids_by_role = filter_dock_ids(sources, rules).withColumn(
        "is_succ", explode(lit([False, True]))
    )
    time = when(is_succ, col("first_seen")).otherwise(col("last_seen"))
    id_events = ids_by_role.select(
        "source_id",
        "is_succ",
        "lat",
        "lng",
        time.alias("at"),
        epoch_day(time).alias("day"),
    )
    time_range = [F.min(seen_at).alias("first"), F.max(seen_at).alias("last")]
    groups = id_events.groupBy(*_COLOCATED_GROUP_KEYS).agg(
        F.min("source_id").alias("match"), count("*").alias("candidates"), *time_range
    )
    groups = groups.select(
        struct(*_COLOCATED_GROUP_KEYS).alias("crowd"),
        (~is_succ).alias("is_succ"),
        floor(col("day") / rules.max_link_days).alias("period"),
        *groups.drop(*_COLOCATED_GROUP_KEYS).columns,
    )

    max_gap = make_dt_interval("max_days")
    epsilon = expr("INTERVAL 1 MICROSECOND")
    earliest = col("earliest")
    latest = col("latest")
    search_buckets = sequence(
        *[floor(epoch_day(bound) / rules.max_link_days) for bound in (earliest, latest)]
    )
    search_windows = (
        id_events.withColumn(
            "max_days", explode(lit(list(day_limits or [rules.max_link_days])))
        )
        .withColumn(
            "earliest", when(is_succ, seen_at - max_gap).otherwise(seen_at + epsilon)
        )
        .withColumn(
            "latest", when(is_succ, seen_at - epsilon).otherwise(seen_at + max_gap)
        )
        .withColumn("period", explode(search_buckets))
    )
    pairs = join_within_distance(
        search_windows,
        position(),
        groups,
        position("crowd."),
        rules.max_link_m,
        ["is_succ", "period"],
    )
    overlaps_window = (col("last") >= earliest) & (col("first") <= latest)
    matches = materialize(
        pairs.filter(
            overlaps_window & is_short_move(rules, position(), position("crowd."))
        )
    )
    is_partial = (col("first") < earliest) | (col("last") > latest)
    if not matches.filter(is_partial).isEmpty():
        matches = matches.filter(~is_partial).unionByName(
            _match_partial_groups(matches.filter(is_partial), id_events)
        )

    return matches.select(
        when(is_succ, col("match")).otherwise(col("source_id")).alias("pred_id"),
        when(is_succ, col("source_id")).otherwise(col("match")).alias("succ_id"),
        "distance_m",
        F.abs(col("day") - col("crowd.day")).cast("long").alias("gap_days"),
        is_succ.alias("chosen_by_succ"),
        when(is_succ, seen_at).alias("succ_first_seen"),
        "candidates",
        "max_days",
    )


def _match_partial_groups(matches: DataFrame, id_events: DataFrame) -> DataFrame:
    """Recompute matches for groups that partly overlap an id's search window, using only the members inside it.

    Members and window boundaries are sorted together, starting from the side of the day inside the window.
    Each boundary row then takes the running minimum id and the running member count.
    """
    partition_keys = ["crowd", "direction"]
    is_descending = col("first") < col("earliest")
    boundary = when(is_descending, col("earliest")).otherwise(col("latest"))
    boundaries = matches.withColumns(
        {"direction": when(is_descending, -1).otherwise(1), "time": boundary}
    )
    members = id_events.select(struct(*_COLOCATED_GROUP_KEYS), "source_id", "at").toDF(
        "crowd", "member", "time"
    )
    members = lookup_join(
        members, boundaries.select(*partition_keys).distinct(), ["crowd"], "inner"
    )
    events = boundaries.drop("match", "candidates").unionByName(
        members, allowMissingColumns=True
    )
    running_totals = with_running_totals(
        events.withColumn("turn", (col("time") - midnight("time")) * col("direction")),
        partition_keys,
        ["turn", asc_nulls_last("member")],
        minima=["match"],
        match=col("member"),
        candidates=col("member").isNotNull().cast("int"),
    )
    return running_totals.filter(col("member").isNull()).select(*matches.columns)


def select_mutual_best_links(
    matches: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Select the pairs from :func:`find_best_matches` that rank first for both ids, by distance and then day gap.

    Ties are broken by lowest id. An id whose best match is not mutual does not fall back to its second best.
    Returns ``within``, :data:`LINK_COLUMNS` and ``succ_first_seen``.
    """
    source_id = when(col("chosen_by_succ"), col("succ_id")).otherwise(col("pred_id"))
    best_match = F.min(
        struct("distance_m", "gap_days", "pred_id", "succ_id", "succ_first_seen")
    ).alias("choice")
    best_per_id = (
        matches.groupBy(*within, "chosen_by_succ", source_id)
        .agg(best_match)
        .select(*within, "choice.*")
    )
    link_aggs = [
        F.max(name).alias(name)
        for name in ("distance_m", "gap_days", "succ_first_seen")
    ]
    pair_counts = best_per_id.groupBy(*within, "pred_id", "succ_id").agg(
        *link_aggs, count("*").alias("votes")
    )
    return pair_counts.filter(col("votes") == 2).drop("votes")


def build_station_chains(sources: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each dock id with its station's root id, its version number and the station's version count."""
    versions = _build_versions(sources, rules).select(
        "source_id", "root_id", "version_no"
    )
    lengths = versions.groupBy("root_id").agg(count("*").alias("chain_length"))
    return lookup_join(versions, lengths, ["root_id"]).select(
        *versions.columns, "chain_length"
    )


def build_station_dimension(
    sources: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the SCD Type 2 dimension, with one version per dock id and one ``station_key`` per physical dock.

    A version is valid from its ``first_seen`` to the next version's, so a station's periods cover all
    time without overlap. Surrogate keys are assigned in root id order and are not stable across builds.
    """
    is_first = col("version_no") == 1
    versions = with_running_totals(
        _build_versions(sources, rules),
        within=[],
        order=["root_id", "version_no"],
        station_sk=lit(1),
        station_key=is_first.cast("int"),
    )
    return versions.select(
        "station_sk",
        "station_key",
        "version_no",
        "source_id",
        "system",
        "station_name",
        "area",
        "is_public",
        round_half_away("lat", 6).alias("lat"),
        round_half_away("lng", 6).alias("lng"),
        round_half_away("moved_m", 0).alias("moved_m_from_previous"),
        "first_seen",
        "last_seen",
        "endpoint_events",
        when(is_first, local_timestamp_literal(BEGINNING_OF_TIME))
        .otherwise(col("first_seen"))
        .alias("valid_from"),
        coalesce("replaced_at", local_timestamp_literal(END_OF_TIME)).alias("valid_to"),
        col("replaced_at").isNull().alias("is_latest_version"),
    )


def _build_versions(sources: DataFrame, rules: Rules) -> DataFrame:
    """Return the dock ids with ``root_id``, ``version_no``, ``moved_m`` and ``replaced_at`` added."""
    links = materialize(select_mutual_best_links(find_best_matches(sources, rules)))
    roots = find_roots(links, parent="pred_id", child="succ_id").withColumnRenamed(
        "node", "source_id"
    )
    incoming = links.select(
        col("succ_id").alias("source_id"), col("distance_m").alias("moved_m")
    )
    outgoing = links.select(
        col("pred_id").alias("source_id"), col("succ_first_seen").alias("replaced_at")
    )
    return (
        filter_dock_ids(sources, rules)
        .join(roots, "source_id", "left")
        .join(incoming, "source_id", "left")
        .join(outgoing, "source_id", "left")
        .withColumn("root_id", coalesce("root", "source_id"))
        .withColumn("version_no", (coalesce("depth", lit(0)) + 1).cast("int"))
        .drop("root", "depth")
    )


def get_latest_versions(stations: DataFrame) -> DataFrame:
    """Return the latest version of each physical station, which holds its current name and location."""
    return stations.filter("is_latest_version")


def get_public_stations(stations: DataFrame) -> DataFrame:
    """Return the latest station versions that are open to riders."""
    return get_latest_versions(stations).filter("is_public")


def with_previous_version(stations: DataFrame, *columns: str) -> DataFrame:
    """Add the previous version's ``columns`` with a ``previous_`` prefix, dropping each station's first version."""
    predecessors = stations.select(
        "station_key",
        (col("version_no") + 1).alias("version_no"),
        *[col(name).alias(f"previous_{name}") for name in columns],
    )
    return stations.join(predecessors, ["station_key", "version_no"])
