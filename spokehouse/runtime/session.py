"""Spark session defaults, and the size limits that operators read from the session config."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.spokehouse.broadcastBytes"
ROWS_PER_TASK = "spark.spokehouse.rowsPerTask"
SMALL_TABLE_BYTES = "spark.spokehouse.smallTableBytes"

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"

# Maximum concurrent output file writers per task, one per partition directory.
MAX_OPEN_WRITERS = 16

# Performance tuning only; these settings never affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def open_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, extended or overridden by ``settings``."""
    merged = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("spokehouse").config(map=merged).getOrCreate()


@contextmanager
def writing_unsorted(
    spark: SparkSession, folders: int = MAX_OPEN_WRITERS
) -> Iterator[None]:
    """Enable concurrent output writers to skip the sort when writing a table with few partitions.

    By default a task buffers all its rows in memory to sort them by partition. In this context it only
    falls back to sorting once the number of open partitions reaches ``folders``.
    """
    previous_value = spark.conf.get(_OPEN_FILES)
    spark.conf.set(_OPEN_FILES, max(int(previous_value), folders))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES, previous_value)


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum uncompressed size of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 1024 * 1024)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a skewed key is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "500000"))


def task_slots(spark: SparkSession) -> int:
    """Return the parallelism to use for compute-intensive work on small inputs."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def small_table_bytes(spark: SparkSession) -> int:
    """Return the on-disk size up to which a merge rewrites the whole table instead of finding affected files."""
    return int(spark.conf.get(SMALL_TABLE_BYTES, str(16 * 1024 * 1024)))
