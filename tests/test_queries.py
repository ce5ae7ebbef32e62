"""Tests that queries match their SQL definitions, where present, and use scalable execution plans."""

from inspect import getmembers, isfunction

import pytest

from spokehouse.queries import audits, ingest, reports, ridership, tables
from spokehouse.queries.definitions import SQL_FOLDER, read_definitions
from spokehouse.queries.shared import get_warehouse
from tests.builders import collect_column, ride, write_tables

QUERIES = {
    name: function
    for module in (
        ingest,
        tables,
        reports,
        audits,
        ridership,
    )
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
SQL_DEFINED_QUERIES = [name for name in QUERIES if name in read_definitions(SQL_FOLDER)]


def test_fact_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir, capsys):
    get_warehouse(spark, data_dir).valid_trips.filter("year = 2024").select(
        "date_key"
    ).explain("formatted")
    plan_lines = {
        line.partition(":")[0]: line for line in capsys.readouterr().out.splitlines()
    }
    assert "= 2024" in plan_lines["PartitionFilters"]
    assert "is_dockless" in plan_lines["PushedFilters"]
    assert "trip_id" not in plan_lines["ReadSchema"]


def test_warehouse_is_cached_until_raw_files_change(spark, tmp_path):
    for ride_ids in (["first"], ["first", "second"]):
        raw_dir = write_tables(
            tmp_path,
            trips_current=[
                ride(ride_id, "2022-01-01 08:00:00") for ride_id in ride_ids
            ],
        )
        assert (
            sorted(collect_column(get_warehouse(spark, raw_dir).stg_trips, "trip_id"))
            == ride_ids
        )
    assert get_warehouse(spark, raw_dir) is get_warehouse(spark, raw_dir)
