"""A directory of Parquet or CSV tables with atomic multi-table commits.

Spark writes every change to a new directory. A versioned manifest then lists the directories that
make up each table, and the files in them that a merge has replaced::

    <location>/_commits/00000003.json
    <location>/<table>/write=<id>/part-....parquet

Readers use the latest manifest, so they never see a partial write or tables from different runs. A
job that fails before committing has no visible effect and can safely be rerun. Nothing is ever
deleted, so a reader's snapshot stays valid while it runs; :meth:`TableStore.superseded` lists
what a retention job may expire. A store supports one writing job at a time.

A writer can store rows that need further processing in the same pass as finished rows by flagging them
in the ``_held`` column. Those rows, and all columns that start with an underscore, are hidden from readers.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from threading import Lock
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index
from pyspark.sql.types import StructType

from spokehouse.errors import ConcurrentCommitError
from spokehouse.operators.joins import join_null_safe, estimate_size_bytes
from spokehouse.runtime.filesystem import Location
from spokehouse.runtime.scratch import NO_SUCCESS_MARKER, materialize
from spokehouse.runtime.session import small_table_bytes

# Spreadsheet-compatible CSV: a header, doubled quotes, nulls as empty fields, whitespace preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "multiLine": "true",
    "enforceSchema": "false",
}
_WRITE_OPTIONS = {"parquet": {}, "csv": CSV_OPTIONS}
# An empty field is always read as null. A custom nullValue prevents a quoted "" from becoming null too.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "mode": "FAILFAST", "nullValue": "\0"}
_READ_OPTIONS = {"parquet": {}, "csv": CSV_READ_OPTIONS}
_WRITE_PREFIX = "write=w"

HELD_COLUMN = "_held"

# This many directories of one generation are compacted into one of the next. After n writes a table has
# at most 8 log8(n) directories, and no row has been rewritten more than log8(n) times.
FOLDERS_PER_COMPACTION = 8

# A table with more replaced files than this is fully rewritten, which bounds the size of the file list.
MAX_REPLACED_FILES = 10_000

CombineFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _ManifestEntry:
    """Manifest metadata for a table. ``folders`` maps each directory, oldest first, to its generation."""

    file_format: str
    schema: dict
    partition_by: list[str]
    folders: dict[str, int] = field(default_factory=dict)
    replaced_files: list[str] = field(default_factory=list)


class TableStore:
    """The latest committed snapshot of the tables at ``location``, plus this instance's uncommitted writes."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._root = Location(spark, location)
        self.location = str(self._root)
        latest_commit = (self._root / "_commits").last_match("*.json")
        manifest = json.loads(latest_commit.read_text()) if latest_commit else {}
        self.version: int = manifest.get("version", 0)
        self.notes: dict = manifest.get("notes", {})
        self._entries = {
            name: _ManifestEntry(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }
        self._opened: dict[tuple[str, ...], DataFrame] = {}
        self._committing = Lock()

    def __contains__(self, name: str) -> bool:
        return name in self._entries

    @property
    def names(self) -> list[str]:
        return sorted(self._entries)

    def table(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"no table {name!r} at {self.location}; it has {self.names}")
        folders = tuple(self._entries[name].folders)
        if folders not in self._opened:
            self._opened[folders] = _select_visible(self._read(name, folders))
        return self._opened[folders]

    def files(self, name: str) -> list[str]:
        """Return the paths of the table's active data files."""
        replaced_files = set(map(unquote, self._entries[name].replaced_files))
        input_files = map(unquote, self.table(name).inputFiles())
        return sorted(
            path
            for path in input_files
            if path.rpartition(_WRITE_PREFIX)[2] not in replaced_files
        )

    def register_views(self) -> None:
        """Register every table as a temporary view of the same name for ``spark.sql``."""
        for name in self.names:
            self.table(name).createOrReplaceTempView(name)

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        """Create or overwrite the table with ``df``."""
        self._write(
            name,
            _ManifestEntry(file_format, df.schema.jsonValue(), list(partition_by)),
            df,
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        combine: CombineFn | None = None,
    ) -> None:
        """Append ``df`` to the table, creating it if needed. Existing rows are read only for compaction.

        Args:
            combine: Reduces or sorts the rows of several writes when they are compacted into one.
        """
        if name not in self:
            self.replace(name, df, partition_by)
            return
        self._compact(name, combine)
        self._write(name, self._entries[name], df)

    def last_write(self, name: str) -> DataFrame:
        """Return all rows from the table's latest write, including held rows."""
        return self._read(name, list(self._entries[name].folders)[-1:])

    def merge(
        self,
        name: str,
        changes_df: DataFrame,
        key: Sequence[str],
        combine: CombineFn | None = None,
        *,
        cheap_to_repeat: bool = False,
    ) -> None:
        """Upsert ``changes_df`` using null-safe key matching.

        For a large table, only the key columns are fully scanned, and only files containing changed
        rows are rewritten. A table that grows with trip volume and changes often should instead be
        appended to and merged on read.

        Args:
            combine: Reduces the union of existing and new rows to one row per key, leaving single-row
                keys unchanged. If omitted, the changes replace existing rows with matching keys.
            cheap_to_repeat: Whether ``changes_df`` may be recomputed instead of materialized.
        """
        if name not in self:
            self.replace(name, changes_df)
            return
        target_df = self.table(name)
        is_small = estimate_size_bytes(target_df) <= small_table_bytes(self.spark)
        if is_small and combine is not None:
            self._write_whole(name, combine(target_df.unionByName(changes_df)))
            return

        changes_df = (
            changes_df if cheap_to_repeat else materialize(changes_df, self.spark)
        )
        if is_small:
            unchanged_df = join_null_safe(target_df, changes_df, key, "left_anti")
            self._write_whole(name, unchanged_df.unionByName(changes_df))
            return

        matched_keys_df = self._locate(name, changes_df.select(*key))
        if combine is not None:
            existing_df = materialize(
                join_null_safe(
                    self._files_holding(name, matched_keys_df)[0],
                    matched_keys_df,
                    key,
                    "left_semi",
                )
            )
            merged_df = combine(
                existing_df.unionByName(
                    join_null_safe(changes_df, matched_keys_df, key, "left_semi")
                )
            )
            updated_df = materialize(merged_df.subtract(existing_df))
            changes_df = join_null_safe(
                changes_df, matched_keys_df, key, "left_anti"
            ).unionByName(updated_df)
            matched_keys_df = join_null_safe(
                matched_keys_df, updated_df, key, "left_semi"
            )
        self._rewrite(name, matched_keys_df, changes_df)

    def retract(self, name: str, keys_df: DataFrame) -> None:
        """Delete the rows that match a row of ``keys_df`` on all of its columns."""
        self._rewrite(name, self._locate(name, keys_df), self.table(name).limit(0))

    def unlist(self, *names: str) -> None:
        """Drop the named tables, if they exist, from the next commit's manifest."""
        for name in names:
            self._entries.pop(name, None)

    def commit(self, **notes: object) -> None:
        """Atomically commit all of this instance's writes, with ``notes`` as commit metadata."""
        with self._committing:
            manifest = {
                "version": self.version + 1,
                "notes": {**self.notes, **notes},
                "tables": {name: asdict(self._entries[name]) for name in self.names},
            }
            temp_path = self._root / f"_commits/{uuid4().hex}.draft"
            temp_path.write_text(json.dumps(manifest, indent=1))
            if not temp_path.rename_if_free(
                self._root / f"_commits/{manifest['version']:08d}.json"
            ):
                raise ConcurrentCommitError(
                    f"{self.location} has moved past version {self.version}"
                )
            self.version, self.notes = manifest["version"], manifest["notes"]

    def superseded(self) -> list[str]:
        """Return the directories of old or uncommitted writes that this version does not reference."""
        folders = []
        for name in self._root.names():
            active_folders = self._entries[name].folders if name in self else {}
            write_folders = [
                child
                for child in (self._root / name).names()
                if child.startswith(_WRITE_PREFIX)
            ]
            folders += [
                f"{self.location}/{name}/{child}"
                for child in write_folders
                if child not in active_folders
            ]
        return folders

    def _write(
        self, name: str, entry: _ManifestEntry, df: DataFrame, generation: int = 0
    ) -> None:
        """Write ``df`` to a new directory and record the table as ``entry`` plus that directory."""
        folder = _WRITE_PREFIX + uuid4().hex
        schema_columns = StructType.fromJson(entry.schema).names
        df.select(
            *[
                column
                for column in schema_columns
                if column in df.columns or not _is_private(column)
            ]
        ).write.save(
            f"{self.location}/{name}/{folder}",
            format=entry.file_format,
            partitionBy=entry.partition_by or None,
            **_WRITE_OPTIONS[entry.file_format],
            **NO_SUCCESS_MARKER,
        )
        replaced_files = [
            path
            for path in entry.replaced_files
            if _WRITE_PREFIX + path.split("/")[0] in entry.folders
        ]
        self._entries[name] = replace(
            entry,
            folders={**entry.folders, folder: generation},
            replaced_files=replaced_files,
        )

    def _write_whole(self, name: str, df: DataFrame) -> None:
        self._write(name, replace(self._entries[name], folders={}), df)

    def _compact(self, name: str, combine: CombineFn | None = None) -> None:
        while True:
            folders = list(self._entries[name].folders.items())
            older_folders = dict(folders[:-FOLDERS_PER_COMPACTION])
            latest_folders = dict(folders[-FOLDERS_PER_COMPACTION:])
            if (
                len(latest_folders) < FOLDERS_PER_COMPACTION
                or len(set(latest_folders.values())) > 1
            ):
                return
            df = _select_visible(self._read(name, list(latest_folders)))
            base_entry = replace(self._entries[name], folders=older_folders)
            self._write(
                name,
                base_entry,
                combine(df) if combine else df,
                max(latest_folders.values()) + 1,
            )

    def _read(self, name: str, folders: Sequence[str]) -> DataFrame:
        entry = self._entries[name]
        schema = StructType.fromJson(entry.schema)
        base_path = f"{self.location}/{name}"
        reader = self.spark.read.options(
            basePath=base_path, **_READ_OPTIONS[entry.file_format]
        )
        df = reader.load(
            [f"{base_path}/{folder}" for folder in folders], entry.file_format, schema
        )
        if entry.replaced_files:
            df = df.filter(~_relative_file_path().isin(entry.replaced_files))
        return df.select(*schema.names)

    def _locate(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return the keys in ``keys_df`` that exist in the table, with one row per key and ``_file``."""
        self._compact(name)
        key_files_df = self.table(name).select(
            *keys_df.columns, _relative_file_path().alias("_file")
        )
        return materialize(
            join_null_safe(
                key_files_df, keys_df, keys_df.columns, "left_semi"
            ).distinct()
        )

    def _files_holding(
        self, name: str, matched_keys_df: DataFrame
    ) -> tuple[DataFrame, _ManifestEntry]:
        """Return the rows of the files to rewrite for the matched keys, and a manifest entry without those files."""
        entry = self._entries[name]
        max_files = MAX_REPLACED_FILES - len(self._entries[name].replaced_files)
        files = [
            row[0]
            for row in matched_keys_df.select("_file").distinct().take(max_files + 1)
        ]
        if len(files) > max_files:
            return self.table(name), replace(entry, folders={})
        return self.table(name).filter(_relative_file_path().isin(files)), replace(
            entry, replaced_files=entry.replaced_files + files
        )

    def _rewrite(
        self, name: str, matched_keys_df: DataFrame, new_rows_df: DataFrame
    ) -> None:
        """Rewrite the files containing the matched keys, removing those keys and adding ``new_rows_df``."""
        affected_df, base_entry = self._files_holding(name, matched_keys_df)
        unchanged_df = join_null_safe(
            affected_df,
            matched_keys_df,
            matched_keys_df.drop("_file").columns,
            "left_anti",
        )
        self._write(name, base_entry, unchanged_df.unionByName(new_rows_df))


def _relative_file_path() -> Column:
    """Return each row's file path, starting at the write id. Filtering on it lets Spark prune files."""
    return substring_index("_metadata.file_path", _WRITE_PREFIX, -1)


def _is_private(column: str) -> bool:
    return column.startswith("_")


def _select_visible(df: DataFrame) -> DataFrame:
    visible_df = (
        df.filter(col(HELD_COLUMN).isNull()) if HELD_COLUMN in df.columns else df
    )
    return visible_df.drop(*filter(_is_private, df.columns))
