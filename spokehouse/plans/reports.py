"""Publish analyses and dashboard extracts as sorted CSV files, and read them back with their schemas."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, least, lit
from pyspark.sql.types import StructType

from spokehouse.analytics import (
    audits,
    dashboard,
    flows,
    growth,
    outages,
    riders,
    stations,
    weather,
)
from spokehouse.functions.numbers import total
from spokehouse.operators.joins import union_all
from spokehouse.plans.warehouse import Warehouse
from spokehouse.sources.exports import Export

PREVIEW_ROWS = 15


@dataclass(frozen=True)
class Report:
    """A report definition: a function returning sorted rows, a DDL schema and an optional trip count column."""

    compute: Callable[[Warehouse], DataFrame]
    columns: str
    trips_column: str | None = None

    def rows(self, warehouse: Warehouse) -> DataFrame:
        """Compute the report from ``warehouse`` and conform it to the declared schema."""
        schema = StructType.fromDDL(
            self.columns.format(last_year=warehouse.rules.last_year)
        )
        return self.compute(warehouse).to(schema)


REPORTS = {
    "reconciliation": Report(
        lambda w: audits.reconcile_trip_counts(w.stg_trips, w.fct_trips),
        "system string, staged bigint, in_fact bigint, dockless bigint, unresolved_station bigint, "
        "bad_duration bigint, valid bigint",
    ),
    "station_history": Report(
        lambda w: stations.station_history(w.dim_station),
        "station_key bigint, version_no int, source_id string, station_name string, "
        "moved_m_from_previous double, first_seen date, last_seen date, endpoint_events bigint",
    ),
    "like_for_like_growth": Report(
        lambda w: growth.like_for_like_growth(w.valid_trips, w.dim_station, w.rules),
        "year bigint, all_trips bigint, jersey_city bigint, same_stations bigint, n_same_stations bigint, "
        "all_trips_index double, jersey_city_index double, same_stations_index double",
        "all_trips",
    ),
    "weather_effect": Report(
        lambda w: weather.weather_effect(w.valid_trips, w.dim_date, w.rules),
        "comparison string, pct_change_in_trips double, cells bigint, days bigint",
    ),
    "commuter_flows": Report(
        lambda w: flows.commuter_flows(w.valid_trips, w.dim_station, w.rules),
        "station_name string, area string, departures_per_weekday double, arrivals_per_weekday double, "
        "net_per_weekday double, morning_pattern string",
    ),
    "station_outages": Report(
        lambda w: outages.station_outages(w.valid_trips, w.dim_station, w.rules),
        "station_name string, dark_from date, dark_to date, days_dark bigint",
    ),
    "rider_mix": Report(
        lambda w: riders.rider_mix(w.valid_trips),
        "year bigint, trips bigint, pct_casual double, pct_electric double, median_min_classic double, "
        "median_min_electric double, median_km_classic double, median_km_electric double",
        "trips",
    ),
    "monthly_trips": Report(
        lambda w: dashboard.monthly_trips(w.valid_trips, w.dim_date),
        "month_start date, all_trips bigint, jersey_city_trips bigint, pct_casual double, "
        "avg_temp_max_c double, avg_precip_mm double",
        "all_trips",
    ),
    "hourly_profile": Report(
        lambda w: dashboard.hourly_profile(w.valid_trips, w.rules),
        "year bigint, day_type string, hour bigint, trips bigint, trips_per_day double",
        "trips",
    ),
    "station_totals": Report(
        lambda w: dashboard.station_totals(
            w.valid_trips, w.dim_station, w.rules.last_year
        ),
        "station_key bigint, station_name string, area string, lat double, lng double, "
        "first_seen timestamp_ntz, last_seen timestamp_ntz, trips_all_years bigint, trips_{last_year} bigint",
        "trips_all_years",
    ),
}

ANALYSES = (
    "reconciliation",
    "station_history",
    "like_for_like_growth",
    "weather_effect",
    "commuter_flows",
    "station_outages",
    "rider_mix",
)
DASHBOARD_FILES = (
    "monthly_trips",
    "hourly_profile",
    "station_totals",
    "like_for_like_growth",
    "weather_effect",
    "commuter_flows",
    "rider_mix",
)


class ReportFolder(Export):
    """The latest reports published to a folder, each stored as ``<number>/<name>.csv``."""

    def preview(self, name: str) -> DataFrame:
        return self.read(name).limit(PREVIEW_ROWS)

    def summary(self) -> DataFrame:
        """Read each report back and return its header, preview size, and row, empty-field and trip counts."""
        return union_all(
            summarize_report(self.read(name), REPORTS[name].trips_column).select(
                lit(name).alias("report"), "*"
            )
            for name in self.names
        )


def summarize_report(df: DataFrame, trips_column: str | None) -> DataFrame:
    """Return a single-row summary of a report read with either typed or string columns."""
    total_trips = (
        total(col(trips_column).cast("long"))
        if trips_column
        else lit(None).cast("long")
    )
    return df.agg(
        lit(",".join(df.columns)).alias("header"),
        count("*").alias("row_count"),
        total(sum(col(column).isNull().cast("int") for column in df.columns)).alias(
            "empty_fields"
        ),
        least(count("*"), lit(PREVIEW_ROWS)).alias("preview_rows"),
        total_trips.alias("total_trips"),
    )


def publish_reports(
    warehouse: Warehouse, folder: str, names: Sequence[str]
) -> ReportFolder:
    """Write the named reports concurrently, then atomically replace their previous versions."""
    if unknown_names := sorted(set(names) - set(REPORTS)):
        raise ValueError(
            f"unknown reports {unknown_names}; choose from {list(REPORTS)}"
        )
    report_folder = ReportFolder(warehouse.spark, folder)
    report_folder.publish(
        {name: partial(REPORTS[name].rows, warehouse) for name in names}
    )
    return report_folder


def run_analyses(
    spark: SparkSession, location: str, folder: str, names: Sequence[str] = ANALYSES
) -> ReportFolder:
    """Run the named analyses (all seven by default) on the warehouse at ``location``."""
    return publish_reports(Warehouse.open(spark, location), folder, names)


def export_dashboard(spark: SparkSession, location: str, folder: str) -> ReportFolder:
    """Export extracts from the warehouse at ``location`` so that a dashboard can run without it."""
    return publish_reports(Warehouse.open(spark, location), folder, DASHBOARD_FILES)
