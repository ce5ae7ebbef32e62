"""Run the reference SQL definitions in DuckDB and compare the results with Spark's."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from itertools import zip_longest

import duckdb
from pyspark.sql import DataFrame

from spokehouse.queries.definitions import (
    SQL_FOLDER,
    resolve_dependencies,
    read_definitions,
)
from spokehouse.sources.schemas import INPUT_SCHEMAS, input_path

SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


class ExpectedResults:
    """Compute and cache the results of the SQL definitions for a directory of raw tables."""

    def __init__(
        self,
        data_dir: str,
        definitions: Mapping[str, str] | None = None,
        trips_where: str = "true",
    ):
        self._definitions = definitions or read_definitions(SQL_FOLDER)
        self._made: set[str] = set()
        self._db = duckdb.connect(config={"temp_directory": ""})
        for name in INPUT_SCHEMAS:
            relation = self._db.read_parquet(input_path(data_dir, name))
            (
                relation.filter(trips_where) if name.startswith("trips_") else relation
            ).create_view(name)

    def table(self, name: str) -> duckdb.DuckDBPyRelation:
        for table_name in (*resolve_dependencies(name, self._definitions), name):
            if table_name not in self._made:
                self._db.execute(
                    f"CREATE TABLE {table_name} AS\n{self._definitions[table_name]}"
                )
                self._made.add(table_name)
        return self._db.table(name)

    def records(self, name: str) -> list[dict]:
        table = self.table(name)
        return [dict(zip(table.columns, row)) for row in table.fetchall()]

    def check(self, name: str, actual_df: DataFrame) -> None:
        table = self.table(name)
        assert actual_df.dtypes == [
            (column, SPARK_TYPES[str(dtype)])
            for column, dtype in zip(table.columns, table.types)
        ]
        assert_same_rows(actual_df.collect(), table.fetchall())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip_longest(actual, expected, fillvalue=()):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-8)
    return got == wanted
