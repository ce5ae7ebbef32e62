"""Lifecycle analytics for physical stations: version history, relocations and network size."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    day,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    sequence,
    struct,
)

from spokehouse.analytics.outages import daily_departures
from spokehouse.functions.numbers import total
from spokehouse.functions.times import date_of, month_start
from spokehouse.models.identity import get_latest_versions, with_previous_version
from spokehouse.models.sightings import explode_trip_endpoints
from spokehouse.models.weather import build_date_spine
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.timelines import join_date_ranges
from spokehouse.rules import AREAS, DEFAULT_RULES, HOME_AREAS, Rules
from spokehouse.runtime.scratch import materialize


def station_history(stations: DataFrame) -> DataFrame:
    """Return the home-area versions of stations that changed beyond the one system-wide renumbering."""
    was_renamed = F.min("station_name") != F.max("station_name")
    change_flags = stations.groupBy("station_key").agg(
        ((count("*") > 2) | was_renamed).alias("changed")
    )
    home_area_stations = stations.filter(col("area").isin(*HOME_AREAS))
    versions = home_area_stations.join(
        change_flags.filter("changed"), "station_key", "left_semi"
    ).select(
        "station_key",
        "version_no",
        "source_id",
        "station_name",
        "moved_m_from_previous",
        date_of("first_seen").alias("first_seen"),
        date_of("last_seen").alias("last_seen"),
        "endpoint_events",
    )
    return versions.orderBy("station_key", "version_no")


def station_lineage(
    stations: DataFrame, source_id: str | None = None, name: str | None = None
) -> DataFrame:
    """Return each source ID with all of its station's IDs in version order.

    Pass ``source_id`` (any of a station's IDs) or ``name`` (its latest name) to filter to that station.
    """
    station_filters = []
    if source_id is not None:
        station_filters.append(stations.filter(col("source_id") == source_id))
    if name is not None:
        station_filters.append(
            get_latest_versions(stations).filter(col("station_name") == name)
        )
    for matches in station_filters:
        stations = stations.join(
            matches.select("station_key"), "station_key", "left_semi"
        )

    sorted_versions = array_sort(collect_list(struct("version_no", "source_id")))
    lineages = stations.groupBy("station_key").agg(
        count("*").alias("versions"),
        array_join(sorted_versions.source_id, ">").alias("lineage"),
        max_by("source_id", "version_no").alias("latest_source_id"),
        max_by("station_name", "version_no").alias("latest_name"),
    )
    source_ids = stations.select("source_id", "station_key", "version_no")
    return lookup_join(source_ids, lineages, ["station_key"]).select(
        *source_ids.columns, *lineages.drop("station_key").columns
    )


def station_name_history(staged: DataFrame, sources: DataFrame) -> DataFrame:
    """List all names of each source ID that had several. The dimension keeps only the one marked ``is_current``."""
    names = (
        explode_trip_endpoints(staged)
        .filter(col("station_name").isNotNull())
        .groupBy("source_id", "station_name")
        .agg(
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
            count("*").alias("sightings"),
        )
    )
    names = materialize(names)
    renamed_ids = names.groupBy("source_id").count().filter(col("count") > 1)
    current_names = sources.join(renamed_ids, "source_id", "left_semi").select(
        "source_id", col("station_name").alias("kept")
    )
    is_current = col("station_name").eqNullSafe(col("kept")).alias("is_current")
    return lookup_join(names, current_names, ["source_id"], "inner").select(
        *names.columns, is_current
    )


def network_snapshots(stations: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count physical stations, openings, closures and ID changes per month and area."""
    first_month = lit(rules.first_day)
    last_month = lit(date(rules.last_year, 12, 1))
    service_periods = stations.groupBy("station_key").agg(
        max_by("area", "version_no").alias("area"),
        month_start(F.min("first_seen")).alias("opens"),
        month_start(F.max("last_seen")).alias("ends"),
    )
    # Pre-aggregate stations with the same service period before exploding into months.
    cohorts = service_periods.filter(
        (col("opens") <= last_month) & (col("ends") >= first_month)
    )
    service_months = sequence(
        greatest("opens", first_month),
        least("ends", last_month),
        expr("interval 1 month"),
    )
    cohort_months = (
        cohorts.groupBy("area", "opens", "ends")
        .count()
        .withColumn("month_start", explode(service_months))
    )

    group_keys = ["month_start", "area"]
    month = col("month_start")
    station_counts = cohort_months.groupBy(*group_keys).agg(
        total("count").alias("stations"),
        total("count", month == col("opens")).alias("opened"),
        # The data stops at the final month, so being last seen then does not imply a closure.
        total("count", (month == col("ends")) & (month < last_month)).alias("closed"),
    )
    successors = stations.filter(col("version_no") > 1).select(
        "station_key", "first_seen"
    )
    id_changes = (
        successors.groupBy(
            "station_key", month_start("first_seen").alias("month_start")
        )
        .count()
        .join(service_periods, "station_key")
        .groupBy(*group_keys)
        .agg(total("count").alias("id_changes"))
    )
    months = build_date_spine(stations.sparkSession, rules).filter(day("date_key") == 1)
    month_area_spine = months.select(
        col("date_key").alias("month_start"), explode(lit(list(AREAS))).alias("area")
    )
    return (
        month_area_spine.join(station_counts, group_keys, "left")
        .join(id_changes, group_keys, "left")
        .fillna(0)
    )


def relocation_impact(
    trips: DataFrame, stations: DataFrame, window_days: int = 28
) -> DataFrame:
    """Return each ID change with the station's departures in the ``window_days`` before and after the gap."""
    version_keys = ["station_key", "version_no"]
    id_changes = with_previous_version(
        stations, "source_id", "station_name", "last_seen"
    )

    def build_period(is_after: bool, first_day: Column) -> Column:
        return struct(lit(is_after).alias("is_after"), first_day.alias("first_day"))

    period_structs = array(
        build_period(False, date_sub("previous_last_seen", window_days)),
        build_period(True, date_add("first_seen", 1)),
    )
    periods = id_changes.select(*version_keys, inline(period_structs))
    period_start = col("first_day")
    departures = (
        join_date_ranges(
            periods,
            period_start,
            date_add(period_start, window_days - 1),
            daily_departures(trips),
            "station_key",
            "date_key",
        )
        .groupBy(*version_keys)
        .agg(
            total("departures", ~col("is_after")).alias("trips_before"),
            total("departures", col("is_after")).alias("trips_after"),
        )
    )
    change_details = id_changes.select(
        *version_keys,
        col("previous_source_id").alias("pred_id"),
        col("source_id").alias("succ_id"),
        "moved_m_from_previous",
        datediff("first_seen", "previous_last_seen").cast("long").alias("gap_days"),
        (~col("station_name").eqNullSafe(col("previous_station_name"))).alias(
            "renamed"
        ),
    )
    return change_details.join(departures, version_keys, "left").fillna(
        0, ["trips_before", "trips_after"]
    )
