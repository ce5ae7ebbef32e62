"""Inspect and extract monthly zip archives on the executors.

Spark has no zip reader, so Python decompresses each archive in blocks of a few megabytes, regardless
of archive size. Spark then splits the text into records.
"""

from __future__ import annotations

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    lit,
    posexplode,
    replace,
    split,
    when,
)
from pyspark.sql.types import StructType

from spokehouse.functions.csv_text import split_lines
from spokehouse.runtime.shipping import register_pickle_by_value
from spokehouse.sources.schemas import TRIP_LAYOUTS

register_pickle_by_value(__name__)

OK = "ok"
INSPECTION_COLUMNS = ("status", "csv_members", "member_name", "system", "data_rows")

_BLOCK_BYTES = 4 * 1024 * 1024

# Exceptions that zipfile raises for truncated, corrupt, encrypted or unsupported archives.
_UNPACK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_CONTENTS_TYPE = pa.struct(
    {
        "csv_members": pa.int64(),
        "member_name": pa.string(),
        "header": pa.string(),
        "data_rows": pa.int64(),
    }
)
_BLOCK_TYPE = pa.struct(
    {"header": pa.string(), "first_line_no": pa.int64(), "text": pa.binary()}
)


def inspect_archives(archives: DataFrame) -> DataFrame:
    """Replace each ``payload`` with :data:`INSPECTION_COLUMNS`. Invalid archives get a status instead of raising.

    ``system`` is inferred from the header only, because a month's schema does not always match its date.
    """
    contents = _map_payloads(
        archives,
        _describe_batches,
        "csv_members bigint, member_name string, header string, data_rows bigint",
    )
    names = split(replace("header", lit('"')), ",")
    system = coalesce(
        *[
            when(array_contains(names, layout.columns[0]), layout.system)
            for layout in TRIP_LAYOUTS
        ]
    )
    csv_count = col("csv_members")
    status = (
        when(csv_count.isNull(), "unreadable")
        .when(csv_count == 0, "no_csv")
        .when(csv_count > 1, "many_csv")
        .when(col("system").isNull(), "unknown_header")
        .otherwise(OK)
    )
    ok_only_columns = {
        name: when(col("status") == OK, col(name))
        for name in ("member_name", "data_rows")
    }
    inspected = (
        contents.withColumn("system", system)
        .withColumn("status", status)
        .withColumns(ok_only_columns)
    )
    return inspected.select(*archives.drop("payload").columns, *INSPECTION_COLUMNS)


def unpack_archives(archives: DataFrame) -> DataFrame:
    """Extract each ``payload`` into ``header``, ``line_no`` and ``line`` rows. Archives must have passed inspection."""
    blocks = _map_payloads(
        archives,
        _decompress_batches,
        "header string, first_line_no bigint, text binary",
    )
    lines = blocks.select(
        "*", posexplode(split_lines(col("text").cast("string"))).alias("offset", "line")
    )
    line_no = (col("first_line_no") + col("offset")).alias("line_no")
    return lines.filter(col("line") != "").select(
        *archives.drop("payload").columns, "header", line_no, "line"
    )


def _map_payloads(archives: DataFrame, function, added_columns: str) -> DataFrame:
    schema = StructType(
        [*archives.drop("payload").schema, *StructType.fromDDL(added_columns)]
    )
    return archives.mapInArrow(function, schema)


def _describe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        summaries = [_describe_archive(payload.as_py()) for payload in batch["payload"]]
        yield _append_columns(batch.drop_columns("payload"), summaries, _CONTENTS_TYPE)


def _describe_archive(payload: bytes) -> dict:
    try:
        with zipfile.ZipFile(io.BytesIO(payload)) as archive:
            members = _csv_members(archive)
            if len(members) != 1:
                return {"csv_members": len(members)}
            with archive.open(members[0]) as stream:
                header = _read_header(stream).strip()
                record_count = sum(map(_count_records, _blocks(stream)))
    except _UNPACK_ERRORS:
        return {}
    return {
        "csv_members": 1,
        "member_name": members[0],
        "header": header,
        "data_rows": record_count,
    }


def _decompress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        metadata = batch.drop_columns("payload")
        for index, payload in enumerate(batch["payload"]):
            archive = zipfile.ZipFile(io.BytesIO(payload.as_py()))
            with archive, archive.open(_csv_members(archive)[0]) as stream:
                header, line_no = _read_header(stream), 2
                for block in _blocks(stream):
                    yield _append_columns(
                        metadata.slice(index, 1),
                        [(header, line_no, block)],
                        _BLOCK_TYPE,
                    )
                    line_no += block.count(b"\n")


def _csv_members(archive: zipfile.ZipFile) -> list[str]:
    """List the CSV files in an archive, excluding the ``__MACOSX`` metadata entries that macOS adds."""
    members = (name for name in archive.namelist() if not name.startswith("__MACOSX"))
    return [name for name in members if name.endswith(".csv")]


def _read_header(stream: io.BufferedIOBase) -> str:
    return (
        stream.readline()
        .removesuffix(b"\n")
        .removesuffix(b"\r")
        .decode(errors="replace")
    )


def _blocks(stream: io.BufferedIOBase) -> Iterator[bytes]:
    """Yield the rest of the stream in blocks aligned to line boundaries."""
    while block := stream.read(_BLOCK_BYTES):
        yield block + stream.readline()


def _count_records(block: bytes) -> int:
    lines = block.replace(b"\r\n", b"\n").split(b"\n")
    return len(lines) - lines.count(b"")


def _append_columns(
    batch: pa.RecordBatch, rows: list, row_type: pa.StructType
) -> pa.RecordBatch:
    for field, values in zip(row_type, pa.array(rows, row_type).flatten()):
        batch = batch.append_column(field, values)
    return batch
