"""Reports and dashboard extracts. Each is written as sorted CSV and then read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokehouse.analytics import dashboard
from spokehouse.plans import refresh, releases, reports
from spokehouse.plans.warehouse import WarehouseBuild
from spokehouse.queries.shared import split_at_last_year, get_warehouse
from spokehouse.runtime.scratch import scratch_path


def reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staging and fact row counts per system, with a count for each quality flag."""
    return _publish_and_read_report(spark, data_dir, "reconciliation")


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of the home-area stations whose identity changed."""
    return _publish_and_read_report(spark, data_dir, "station_history")


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare unadjusted yearly growth with same-station growth."""
    return _publish_and_read_report(spark, data_dir, "like_for_like_growth")


def weather_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of rain and temperature on daily trips."""
    return _publish_and_read_report(spark, data_dir, "weather_effect")


def commuter_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations with the largest net inflow or outflow on weekday mornings."""
    return _publish_and_read_report(spark, data_dir, "commuter_flows")


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of two weeks or more without departures at stations that were active before and after."""
    return _publish_and_read_report(spark, data_dir, "station_outages")


def rider_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly rider and bike type shares, with median trip duration and distance."""
    return _publish_and_read_report(spark, data_dir, "rider_mix")


def monthly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly ridership with temperature and precipitation averages."""
    return _publish_and_read_report(spark, data_dir, "monthly_trips")


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by year, day type and hour."""
    return _publish_and_read_report(spark, data_dir, "hourly_profile")


def station_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates and departure counts of each physical station."""
    return _publish_and_read_report(spark, data_dir, "station_totals")


def run_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, write its seven analyses and return one summary row per report."""
    location = get_warehouse(spark, data_dir).run().store.location
    return (
        reports.run_analyses(spark, location, scratch_path(spark, "results"))
        .summary()
        .drop("total_trips")
    )


def export_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the seven dashboard files from the stored warehouse and return one summary row per file."""
    location = get_warehouse(spark, data_dir).run().store.location
    summary = reports.export_dashboard(
        spark, location, scratch_path(spark, "dashboard")
    ).summary()
    return summary.select(
        summary.report.alias("extract_name"), "header", "row_count", "total_trips"
    )


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish releases before and after loading the final year, and return one summary row per published file."""
    initial_batch, incremental_batch = split_at_last_year(spark, data_dir)
    location = scratch_path(spark, "warehouse")
    folder = scratch_path(spark, "releases")
    WarehouseBuild(initial_batch, location).run()
    releases.publish_release(spark, location, folder)
    refresh.refresh_warehouse(incremental_batch, location)
    releases.publish_release(spark, location, folder)
    return releases.describe_releases(spark, folder)


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's headline KPIs from its exported files."""
    names = ("like_for_like_growth", "monthly_trips", "station_totals")
    exported = reports.publish_reports(
        get_warehouse(spark, data_dir).run(), scratch_path(spark, "dashboard"), names
    )
    return dashboard.headline_kpis(*map(exported.read, names))


def _publish_and_read_report(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    return reports.publish_reports(
        get_warehouse(spark, data_dir), scratch_path(spark, "results"), [name]
    ).read(name)
