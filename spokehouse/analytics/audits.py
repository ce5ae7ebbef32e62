"""Data quality checks for a built warehouse. They use only the input tables and assume nothing about the build."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    inline,
    lit,
    struct,
    try_divide,
)

from spokehouse.functions.numbers import total
from spokehouse.models.facts import is_valid
from spokehouse.models.identity import with_previous_version
from spokehouse.operators.ordered import sort_in_single_partition
from spokehouse.operators.timelines import count_overlaps
from spokehouse.rules import CURRENT, DEFAULT_RULES, LEGACY


def reconcile_trip_counts(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Count staged trips, fact rows, trips with each quality flag and valid trips per system."""
    flags = ("dockless", "unresolved_station", "bad_duration")
    fact_counts = facts.groupBy("system").agg(
        count("*").alias("in_fact"),
        *[count_if(f"is_{flag}").alias(flag) for flag in flags],
        count_if(is_valid()).alias("valid"),
    )
    joined = fact_counts.join(
        staged.groupBy("system").agg(count("*").alias("staged")), "system", "left"
    ).fillna(0)
    return sort_in_single_partition(
        joined.select("system", "staged", "in_fact", *flags, "valid"), desc("system")
    )


def audit_warehouse(
    staged: DataFrame, facts: DataFrame, stations: DataFrame
) -> DataFrame:
    """Check four warehouse invariants and return the ``checked`` and ``violations`` counts for each."""
    is_orphan = col("start_station_sk").isNull()
    is_flagged = (col("is_dockless") | col("is_unresolved_station")).eqNullSafe(True)
    version_counts = stations.groupBy("station_key").agg(
        count("station_key").alias("n")
    )
    metrics = facts.agg(
        count("*").alias("facts"),
        count_distinct("trip_id").alias("trip_ids"),
        count_if(is_orphan).alias("orphans"),
        count_if(is_orphan & ~is_flagged).alias("unflagged"),
    ).withColumns(
        {
            "staged": staged.agg(count("*")).scalar(),
            "version_pairs": version_counts.agg(
                total(expr("n * (n - 1) div 2"))
            ).scalar(),
            "overlaps": count_overlaps(
                stations, "station_key", "valid_from", "valid_to"
            ).scalar(),
        }
    )

    def build_check(name: str, checked_col: str, violations: Column) -> Column:
        fields = {
            "check_name": lit(name),
            "checked": col(checked_col),
            "violations": violations,
        }
        return struct(*[value.alias(field) for field, value in fields.items()])

    checks = array(
        build_check("trips_conserved", "staged", F.abs(col("staged") - col("facts"))),
        build_check("trip_id_unique", "facts", col("facts") - col("trip_ids")),
        build_check("versions_disjoint", "version_pairs", col("overlaps")),
        build_check("orphans_flagged", "orphans", col("unflagged")),
    )
    return metrics.select(inline(checks)).withColumn("passed", col("violations") == 0)


def audit_name_agreement(
    stations: DataFrame, min_links: int = 45, min_agreement: float = 0.9
) -> DataFrame:
    """Check the name match rate of ids linked across the system migration. Linking itself never uses names."""
    links = with_previous_version(stations, "system", "station_name")
    migrated = links.filter(
        (col("previous_system") == LEGACY) & (col("system") == CURRENT)
    )
    link_counts = migrated.agg(
        count("*").alias("linked"),
        count_if(col("station_name") == col("previous_station_name")).alias(
            "same_name"
        ),
    )
    agreement = try_divide("same_name", "linked")
    passed = (col("linked") >= min_links) & (agreement >= min_agreement)
    return link_counts.withColumns(
        {"agreement": agreement, "passed": passed.eqNullSafe(True)}
    )


def audit_findings(
    growth: DataFrame,
    weather_effects: DataFrame,
    year: int = DEFAULT_RULES.last_year,
    min_growth_ratio: float = 3.0,
    rain_pct_range: tuple[float, float] = (-45.0, -20.0),
) -> DataFrame:
    """Validate the two headline findings against the growth and weather reports.

    Naive growth should exceed ``min_growth_ratio`` times same-station growth, which should be below
    Jersey City's. The rain effect should lie strictly inside ``rain_pct_range``.
    """
    index_cols = ("all_trips_index", "jersey_city_index", "same_stations_index")
    metrics = growth.filter(col("year") == year).agg(
        *[F.max(name).alias(name) for name in index_cols]
    )
    rain_pct = (
        weather_effects.filter(col("cells").isNotNull())
        .agg(F.max("pct_change_in_trips"))
        .scalar()
    )

    naive, jersey_city, same_stations = map(col, index_cols)
    growth_holds = (naive - 100 > min_growth_ratio * (same_stations - 100)) & (
        same_stations < jersey_city
    )
    rain_holds = (col("rain_pct") > rain_pct_range[0]) & (
        col("rain_pct") < rain_pct_range[1]
    )
    check_results = {
        "growth_holds": growth_holds.eqNullSafe(True),
        "rain_holds": rain_holds.eqNullSafe(True),
    }
    return metrics.withColumn("rain_pct", rain_pct).withColumns(check_results)
