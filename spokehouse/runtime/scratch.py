"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from spokehouse.runtime.filesystem import Location

CHECKPOINT_DIR = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Output paths are only exposed after the write completes, so no _SUCCESS marker is needed.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_application_folders: dict[tuple[str, str], Location] = {}
_block_folder: ContextVar[Location | None] = ContextVar("block_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode can fall back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return _single_machine_folder()


@cache
def _single_machine_folder() -> str:
    return tempfile.mkdtemp(prefix="spokehouse-")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, cleaned up when the scratch context or application exits."""
    return f"{_block_folder.get() or _application_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete this context's intermediate results on exit, so long-running streams do not accumulate them."""
    with _application_folder(spark).temporary_folder("block") as folder:
        token = _block_folder.set(folder)
        try:
            yield
        finally:
            _block_folder.reset(token)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query. Use when every step in the context writes its results."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _application_folder(spark: SparkSession) -> Location:
    app_id = spark.sparkContext.applicationId
    shared_dir = shared_folder(spark)
    if (app_id, shared_dir) not in _application_folders:
        _application_folders[app_id, shared_dir] = Location(
            spark, shared_dir
        ).new_folder_until_exit("spokehouse")
    return _application_folders[app_id, shared_dir]


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``frame`` to a scratch table once and read it back with ``spark``.

    Writing to Parquet truncates lineage like a checkpoint, and also gives downstream steps column
    pruning and accurate size statistics for join planning.
    """
    spark = spark or frame.sparkSession
    return _write_and_read(frame, scratch_path(spark, "step"), spark)


def materialize_and_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate scratch tables it created."""
    path = scratch_path(spark, "result")
    with short_lived_scratch(spark):
        return _write_and_read(compute(), path, spark)


class LoopState:
    """Materializes a DataFrame on each loop iteration, deleting the previous version once the next is written."""

    def __init__(self) -> None:
        self._current = ExitStack()

    def __enter__(self) -> LoopState:
        return self

    def __exit__(self, *_: object) -> None:
        self._current.close()

    def replace(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame``, which may depend on the previous version. That version is unreadable afterwards."""
        spark, previous, self._current = frame.sparkSession, self._current, ExitStack()
        with previous:
            folder = self._current.enter_context(
                _application_folder(spark).temporary_folder("loop")
            )
            return _write_and_read(frame, f"{folder}/table", spark)


def _write_and_read(frame: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    frame.write.options(**NO_SUCCESS_MARKER).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
