"""Publish all reports from one build as a versioned release: a flat folder containing exactly ten CSV files.

A dashboard can read the files of the highest-numbered release by name, without depending on this library.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spokehouse.operators.joins import union_all
from spokehouse.plans.reports import ANALYSES, REPORTS, summarize_report
from spokehouse.plans.warehouse import Warehouse
from spokehouse.runtime.threads import run_concurrently
from spokehouse.sources.exports import VersionedFolders
from spokehouse.sources.store import CSV_READ_OPTIONS

# Maps each release file name (without extension) to its report.
RELEASE_FILES = {
    **{
        f"{number:02d}_{name}": REPORTS[name]
        for number, name in enumerate(ANALYSES, start=1)
    },
    "monthly_trips": REPORTS["monthly_trips"],
    "hourly_profile": REPORTS["hourly_profile"],
    "stations": REPORTS["station_totals"],
}


def publish_release(spark: SparkSession, location: str, folder: str) -> str:
    """Publish a new release from the warehouse at ``location`` and return its path.

    Publishing is atomic, so an interrupted job is safe to rerun. Earlier releases are not modified.
    """
    warehouse = Warehouse.open(spark, location)
    releases = VersionedFolders(spark, folder)
    releases.publish(
        {
            name: partial(report.rows, warehouse)
            for name, report in RELEASE_FILES.items()
        }
    )
    return str(releases.folder(releases.current))


def describe_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file of every release by path and return its header and its row, empty-field and trip counts."""
    releases = VersionedFolders(spark, folder)
    if not releases.current:
        raise FileNotFoundError(f"no release has been published at {folder}")

    def summarize_file(release_no: int, name: str) -> DataFrame:
        csv_df = spark.read.options(**CSV_READ_OPTIONS).csv(
            f"{releases.folder(release_no)}/{name}.csv"
        )
        return summarize_report(csv_df, RELEASE_FILES[name].trips_column).select(
            lit(release_no).cast("long").alias("release_no"),
            lit(f"{name}.csv").alias("file_name"),
            "*",
            lit(release_no == releases.current).alias("is_current"),
        )

    tasks = [
        partial(summarize_file, release_no, name)
        for release_no in releases.numbers
        for name in RELEASE_FILES
    ]
    return union_all(run_concurrently(spark, tasks)).drop("preview_rows")
