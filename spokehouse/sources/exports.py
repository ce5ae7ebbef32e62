"""Versioned CSV exports with stable file names for external consumers::

    <folder>/00000002/monthly_trips.csv
    <folder>/00000002/rider_mix.csv

The highest version is the current export and is always complete: it is written to a staging directory
and renamed atomically. Earlier versions are immutable, so publishing never interrupts a reader.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokehouse.errors import ConcurrentCommitError
from spokehouse.runtime.filesystem import Location
from spokehouse.runtime.scratch import NO_SUCCESS_MARKER
from spokehouse.runtime.threads import run_concurrently
from spokehouse.sources.store import CSV_OPTIONS, CSV_READ_OPTIONS

_COLUMN_TYPES_FILE = "_columns.json"
_VERSION_DIGITS = 8


class VersionedFolders:
    """Published versions in a directory, listed in ``numbers``. Each contains only the files written for it."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._root = Location(spark, folder)
        self.numbers = [
            int(name)
            for name in self._root.names()
            if re.fullmatch("[0-9]" * _VERSION_DIGITS, name)
        ]

    @property
    def current(self) -> int:
        """The latest version number, or 0 if nothing has been published."""
        return max(self.numbers, default=0)

    def folder(self, version: int) -> Location:
        return self._root / f"{version:0{_VERSION_DIGITS}d}"

    def publish(self, tables: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Compute ``tables`` concurrently and publish them as the next version.

        Each is written to a single file with row order preserved, so use this for aggregates, not trip-level data.
        """
        with self._root.temporary_folder("_draft") as temp_dir:

            def write_table(name: str) -> dict:
                df = tables[name]()
                df.coalesce(1).write.options(**CSV_OPTIONS, **NO_SUCCESS_MARKER).csv(
                    f"{temp_dir}/parts/{name}"
                )
                (temp_dir / f"parts/{name}").last_match("*.csv").move_without_checksum(
                    staging_dir / f"{name}.csv"
                )
                return df.schema.jsonValue()

            staging_dir = temp_dir.new_folder("files")
            schemas = run_concurrently(
                self._spark, [partial(write_table, name) for name in tables]
            )
            self._complete(staging_dir, dict(zip(tables, schemas)))
            if not staging_dir.rename_if_free(target := self.folder(self.current + 1)):
                raise ConcurrentCommitError(f"another job has published {target}")
        self.numbers.append(self.current + 1)

    def _complete(self, staging_dir: Location, schemas: dict[str, dict]) -> None:
        """Hook for subclasses to add files to ``staging_dir`` before it is published."""


class Export(VersionedFolders):
    """A versioned export that stores its schemas and carries forward files that a new version does not replace."""

    @property
    def names(self) -> list[str]:
        return list(self._schemas())

    def file(self, name: str) -> str:
        if name not in self.names:
            raise KeyError(f"no {name!r} in {self._root}; it has {self.names}")
        return f"{self.folder(self.current)}/{name}.csv"

    def read(self, name: str) -> DataFrame:
        """Read an exported file with its stored schema, preserving row order."""
        path = self.file(name)
        return self._spark.read.options(**CSV_READ_OPTIONS).csv(
            path, StructType.fromJson(self._schemas()[name])
        )

    def _schemas(self) -> dict[str, dict]:
        return (
            json.loads((self.folder(self.current) / _COLUMN_TYPES_FILE).read_text())
            if self.current
            else {}
        )

    def _complete(self, staging_dir: Location, schemas: dict[str, dict]) -> None:
        previous_schemas = self._schemas()
        for name in previous_schemas.keys() - schemas.keys():
            (self.folder(self.current) / f"{name}.csv").copy_to(
                staging_dir / f"{name}.csv"
            )
        (staging_dir / _COLUMN_TYPES_FILE).write_text(
            json.dumps(previous_schemas | schemas)
        )
