"""Run the batch jobs from a shell or a scheduler: ``python -m spokehouse <job> ...``."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from spokehouse.analytics import audits, stations
from spokehouse.errors import DataQualityError
from spokehouse.plans import ingest, refresh, releases, reports, withdrawal
from spokehouse.plans.warehouse import RawData, Warehouse, WarehouseBuild
from spokehouse.rules import DEFAULT_RULES, Rules
from spokehouse.runtime.scratch import materialize
from spokehouse.runtime.session import open_session
from spokehouse.sources.schemas import read_input
from spokehouse.sources.weather_responses import read_response_files

Job = Callable[[SparkSession, argparse.Namespace], None]

_PATH_ARG_HELP = {
    "source": "folder or bucket of zipped monthly files and weather answers in JSON",
    "raw": "folder of raw CSV files",
    "landing": "where landed trips and weather are kept",
    "warehouse": "where the warehouse is kept",
    "output": "where the CSV files go",
}


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the listed trip archives and the weather answers."""
    buckets, responses = _read_sources(spark, args)
    receipts = ingest.land_archives(
        buckets, f"{args.landing}/trips", _rules(args).years, args.strict
    )
    ingest.land_weather(responses, f"{args.landing}/weather_responses")
    _show(receipts.groupBy("status").count().orderBy("status"))


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the warehouse from raw trips and weather."""
    _show(
        WarehouseBuild(_raw(spark, args), args.warehouse, _rules(args), args.strict)
        .run()
        .summary()
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land what is new, build the warehouse from everything landed, and reconcile it."""
    buckets, responses = _read_sources(spark, args)
    _show(
        ingest.archives_to_warehouse(
            buckets, responses, args.landing, args.warehouse, _rules(args), args.strict
        )
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add new monthly files to a warehouse, and map its old station keys to the new ones."""
    _show(
        refresh.refresh_warehouse(
            _raw(spark, args), args.warehouse, args.strict
        ).summary()
    )


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take the files of some months back out of a warehouse, restoring the copies that they displaced."""
    log = withdrawal.withdrawal_log(
        withdrawal.withdraw_files(spark, args.warehouse, args.months)
    )
    _show(
        log.groupBy("version", "change")
        .count()
        .orderBy("version", "change", ascending=False)
    )


def _analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the analyses as CSV and preview them."""
    names = args.only or reports.ANALYSES
    folder = reports.run_analyses(spark, args.warehouse, args.output, names)
    for name in names:
        print(name, folder.file(name))
        _show(folder.preview(name))


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the dashboard's CSV files."""
    folder = reports.export_dashboard(spark, args.warehouse, args.output)
    for name in reports.DASHBOARD_FILES:
        print(name, folder.file(name))


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish all ten reports as the next numbered release."""
    print(releases.publish_release(spark, args.warehouse, args.output))


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the warehouse's invariants, and fail if one is violated."""
    warehouse = Warehouse.open(spark, args.warehouse)
    checks = materialize(
        audits.audit_warehouse(
            warehouse.stg_trips, warehouse.fct_trips, warehouse.dim_station
        )
    )
    _show(checks)
    if failed := [check.check_name for check in checks.collect() if not check.passed]:
        raise DataQualityError(f"failed checks: {', '.join(failed)}")


def _station(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show all ids of one physical station."""
    dimension = Warehouse.open(spark, args.warehouse).dim_station
    lineages = stations.station_lineage(dimension, args.id, args.name)
    _show(lineages.select("station_key", "latest_name", "lineage").distinct())


def _rules(args: argparse.Namespace) -> Rules:
    return Rules(first_year=args.years[0], last_year=args.years[1])


def _read_sources(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[ingest.Buckets, DataFrame]:
    if args.tables:
        return ingest.Buckets.from_tables(spark, args.source), read_input(
            spark, args.source, "weather_responses"
        )
    return ingest.Buckets.from_folder(spark, args.source), read_response_files(
        spark, args.source
    )


def _raw(spark: SparkSession, args: argparse.Namespace) -> RawData:
    return (RawData.from_tables if args.tables else RawData.from_folder)(
        spark, args.raw
    )


def _show(rows: DataFrame) -> None:
    rows.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spokehouse", description="A Spark warehouse for bike-share trips."
    )
    commands = parser.add_subparsers(required=True, metavar="job")

    def add(job: Job, *folders: str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            job.__name__.lstrip("_"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for folder in folders:
            command.add_argument(folder, help=_PATH_ARG_HELP[folder])
        return command

    landing = [
        add(_ingest, "source", "landing"),
        add(_load, "source", "landing", "warehouse"),
    ]
    build = add(_build, "raw", "warehouse")
    update = add(_refresh, "raw", "warehouse")
    period = [DEFAULT_RULES.first_year, DEFAULT_RULES.last_year]
    for command in (*landing, build):
        command.add_argument(
            "--years", nargs=2, type=int, default=period, metavar=("FIRST", "LAST")
        )
    for command in (*landing, build, update):
        command.add_argument(
            "--strict",
            action="store_true",
            help="fail on bad input instead of setting it aside",
        )
        command.add_argument(
            "--tables",
            action="store_true",
            help="the input folder holds raw Parquet tables",
        )

    add(_analyse, "warehouse", "output").add_argument(
        "--only", nargs="+", choices=reports.ANALYSES
    )
    add(_export, "warehouse", "output")
    add(_publish, "warehouse", "output")
    add(_withdraw, "warehouse").add_argument(
        "months", nargs="+", metavar="yyyyMM", help="the file months"
    )
    add(_audit, "warehouse")
    wanted = add(_station, "warehouse").add_mutually_exclusive_group(required=True)
    wanted.add_argument("--id", help="any of the station's ids")
    wanted.add_argument("--name", help="the station's latest name")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    try:
        args.job(SparkSession.getActiveSession() or open_session(), args)
    except (DataQualityError, FileNotFoundError) as error:
        print(f"spokehouse: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
