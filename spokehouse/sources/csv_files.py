"""Read CSV files with schema drift, matching columns by header name.

Every reader returns one row per record, with the requested columns as strings and ``ragged_line``.
Empty fields and missing columns are null. ``ragged_line`` is null for a valid record, and holds the
raw line if its field count differs from the header's or it has an unclosed quote.

``columns`` maps each output column to its name in the header.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    first,
    get,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    size,
    struct,
    substr,
    when,
)

from spokehouse.functions import csv_text
from spokehouse.functions.raw_values import empty_as_null, percent_decode
from spokehouse.operators.joins import lookup_join
from spokehouse.runtime.filesystem import Location
from spokehouse.runtime.scratch import materialize

# Files up to this size are read whole; larger ones are split across tasks. Both paths return the same rows.
WHOLE_FILE_BYTES = 16 * 1024 * 1024

_FILE_BOUNDARY_COLUMNS = ("_file", "_first", "_unended")


def valid_records(records: DataFrame) -> DataFrame:
    return records.filter(col("ragged_line").isNull()).drop("ragged_line")


def ragged_records(records: DataFrame, *metadata_columns: str) -> DataFrame:
    return records.filter(col("ragged_line").isNotNull()).select(
        *metadata_columns, "ragged_line"
    )


def parse_bodies(files: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse the file contents in the ``body`` column into records, preserving the other columns."""
    files_with_layout = _with_layout(files, columns, csv_text.first_line("body"))
    lines = files_with_layout.select(
        "*", posexplode(csv_text.split_lines("body")).alias("_index", "line")
    )
    records = lines.filter((col("_index") > 0) & (col("line") != ""))
    return _align_columns(records.drop("body", "_index"), columns)


def parse_lines(lines: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse each ``line`` into a record using its file's ``header`` column."""
    header_without_bom = csv_text.strip_byte_order_mark("header")
    layouts = materialize(
        _with_layout(lines.select("header").distinct(), columns, header_without_bom)
    )
    return _align_columns(
        lookup_join(lines, layouts, ["header"]).drop("header"), columns
    )


class CsvFolder:
    """A directory of CSV files whose file listing is reused across reads."""

    def __init__(
        self, spark: SparkSession, folder: str, whole_file_bytes: int = WHOLE_FILE_BYTES
    ):
        root = str(Location(spark, folder))
        is_small = col("_metadata.file_size") <= whole_file_bytes
        self._path = substr(
            percent_decode("_metadata.file_path"), lit(len(root.rstrip("/")) + 2)
        )
        self._small_files = spark.read.text(
            root, wholetext=True, recursiveFileLookup=True
        ).filter(is_small)
        self._large_files = spark.read.text(
            root, lineSep="\n", recursiveFileLookup=True
        ).filter(~is_small)

    def read(
        self,
        pattern: str,
        columns: Mapping[str, str],
        extract_metadata: Callable[[Column], dict[str, Column]],
    ) -> DataFrame:
        """Read records from the files whose relative path matches ``pattern``.

        ``extract_metadata`` derives columns from that path, which are added to every record of the file.
        File contents are not cached, so each action on the result parses the files again.
        """
        matches_pattern = self._path.rlike(pattern)
        metadata = extract_metadata(self._path)
        bodies = (
            self._small_files.filter(matches_pattern)
            .withColumns(metadata)
            .withColumnRenamed("value", "body")
        )
        records = parse_bodies(bodies, columns)
        lines = self._large_files.filter(matches_pattern)
        return (
            records
            if lines.isEmpty()
            else records.unionByName(_parse_split_files(lines, columns, metadata))
        )


def _parse_split_files(
    lines: DataFrame, columns: Mapping[str, str], metadata: dict[str, Column]
) -> DataFrame:
    """Parse files that are split across tasks.

    A task cannot tell whether a line is the first or last in its file, so an initial scan finds both.
    The few lines equal to either are then resolved with multiset operations: one occurrence is dropped
    as the header, and one keeps its carriage return if the file ends without a line feed.
    """
    file = col("_metadata.file_path").alias("_file")
    text = col("value")
    position = struct("_metadata.file_block_start", "_order")
    total_line_bytes = F.sum(octet_length(text) + 1)
    # The line reader strips the byte-order mark, so the total may be three bytes less than the file size.
    lacks_final_newline = pmod(total_line_bytes - F.max("_metadata.file_size"), 3) == 1
    last_line = max_by(text, position)
    files = (
        lines.select("_metadata", text, monotonically_increasing_id().alias("_order"))
        .groupBy(file)
        .agg(
            min_by(text, position).alias("_first"),
            when(lacks_final_newline & last_line.endswith("\r"), last_line).alias(
                "_unended"
            ),
            first("_metadata").alias("_metadata"),
        )
        .withColumns(metadata)
        .drop("_metadata")
    )
    layouts = materialize(
        _with_layout(files, columns, csv_text.strip_carriage_return("_first"))
    )
    lines_with_layout = lookup_join(
        lines.select(file, text), layouts, ["_file"]
    ).select(*layouts.columns, text)

    is_boundary = (text == col("_first")) | text.eqNullSafe(col("_unended"))
    headers, unterminated = (
        layouts.withColumn("value", col(name)) for name in ("_first", "_unended")
    )
    boundary_lines = materialize(
        lines_with_layout.filter(is_boundary).exceptAll(headers)
    )
    terminated = lines_with_layout.filter(~is_boundary).unionByName(
        boundary_lines.exceptAll(unterminated)
    )
    records = terminated.withColumn(
        "value", csv_text.strip_carriage_return(text)
    ).union(boundary_lines.intersectAll(unterminated))
    return _align_columns(
        records.filter(text != "").withColumnRenamed("value", "line"), columns
    ).drop(*_FILE_BOUNDARY_COLUMNS)


def _with_layout(
    df: DataFrame, columns: Mapping[str, str], header: Column
) -> DataFrame:
    """Add the field count of ``header`` and the 1-based position of each requested column (0 if missing)."""
    with_names = df.withColumn("_names", csv_text.parse_header(header))
    positions = array(
        *[array_position("_names", name).cast("int") for name in columns.values()]
    )
    return with_names.withColumns(
        {"_width": size("_names"), "_places": positions}
    ).drop("_names")


def _align_columns(records: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    # Separate projections keep Catalyst from splitting the line again for every column.
    is_ragged = ~array_size("_fields").eqNullSafe(col("_width"))
    return (
        records.withColumn("_fields", csv_text.split_fields("line"))
        .withColumns(
            {
                name: get("_fields", col("_places")[i] - 1)
                for i, name in enumerate(columns)
            }
        )
        .withColumn("ragged_line", when(is_ragged, col("line")))
        .drop("line", "_fields", "_places", "_width")
        .withColumns({name: empty_as_null(name) for name in columns})
    )
