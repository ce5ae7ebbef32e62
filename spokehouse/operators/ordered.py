"""Row numbers, running totals and lagged values over groups too large for one task.

A window function processes each group in a single task. These operators instead sort the rows into
evenly sized range partitions (slices), compute within each slice, and pass one carry-over row across each
boundary. There are no more carry-over rows than shuffle partitions, so they are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from spokehouse.functions import ColumnOrName
from spokehouse.operators.joins import join_null_safe
from spokehouse.runtime.scratch import materialize


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName], count: int = 1
) -> DataFrame:
    """Return the first ``count`` rows for each key.

    No slicing is needed: Spark also applies a small rank limit before the shuffle, so even a
    hot key shuffles only ``count`` rows from each input partition.
    """
    rank = row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("_rank", rank).filter(col("_rank") <= count).drop("_rank")


def sort_in_single_partition(summary: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Sort in one task, without sampling or a shuffle. Meant for summaries whose size is bounded by the date range."""
    return summary.coalesce(1).orderBy(*order)


def with_row_number(
    df: DataFrame,
    output_col: str,
    order: Sequence[ColumnOrName],
    restart_on: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number in ``order`` with a single shuffle; ties get consecutive numbers.

    Numbering restarts at 1 for each distinct value of the ``restart_on`` columns. One row per value is
    broadcast, so they must have low, bounded cardinality, such as a month. For other groups use
    :func:`with_running_totals`.
    """
    sorted_df = _sorted_slices(df, [*restart_on, *order])
    slice_stats = sorted_df.groupBy(*restart_on, "_slice").agg(
        F.count("*").alias("_rows"), F.max("_row").alias("_last")
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*restart_on).orderBy("_slice")
    )
    offsets = slice_stats.select(
        *restart_on, "_slice", (cumulative_count - col("_last")).alias("_offset")
    )
    joined_df = join_null_safe(sorted_df, broadcast(offsets), [*restart_on, "_slice"])
    return joined_df.select(
        *df.columns, (col("_row") + col("_offset")).alias(output_col)
    )


def with_running_totals(
    df: DataFrame,
    within: Sequence[str],
    order: Sequence[ColumnOrName],
    minima: Sequence[str] = (),
    **measures: Column,
) -> DataFrame:
    """Add each named measure's cumulative sum within its group, including the current row.

    Measures listed in ``minima`` get a running minimum instead.
    """

    def aggregate(name: str) -> Column:
        return F.min(name) if name in minima else F.sum(name)

    def running_aggregate(name: str) -> Column:
        slice_agg = aggregate(name).over(
            _slice_window(within).rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
        )
        return (
            least(slice_agg, f"_{name}")
            if name in minima
            else slice_agg + coalesce(f"_{name}", lit(0))
        )

    sorted_df = _sorted_slices(df.withColumns(measures), [*within, *order])
    preceding_slices = (
        Window.partitionBy(*within)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        sorted_df.groupBy(*within, "_slice")
        .agg(*[aggregate(name).alias(name) for name in measures])
        .select(
            *within,
            "_slice",
            *[
                aggregate(name).over(preceding_slices).alias(f"_{name}")
                for name in measures
            ],
        )
        .dropna("all", subset=[f"_{name}" for name in measures])
    )
    joined_df = join_null_safe(
        _repartition_by_slice(sorted_df),
        broadcast(carryover_df),
        [*within, "_slice"],
        "left",
    )
    return joined_df.select(
        *df.columns, *[running_aggregate(name).alias(name) for name in measures]
    )


def with_lag(
    df: DataFrame,
    within: Sequence[str],
    order: Sequence[ColumnOrName],
    output_col: str,
    value: Column,
) -> DataFrame:
    """Add ``value`` from the group's previous row as ``output_col``; null for a group's first row."""
    sorted_df = _sorted_slices(df.withColumn(output_col, value), [*within, *order])
    carryover_df = (
        sorted_df.groupBy(*within, "_slice")
        .agg(max_by(output_col, "_row").alias("_closing"), F.min("_row").alias("_row"))
        .select(
            "_row",
            lag("_closing")
            .over(Window.partitionBy(*within).orderBy("_slice"))
            .alias("_carried"),
        )
        .filter(col("_carried").isNotNull())
    )
    previous_value = coalesce(
        lag(output_col).over(_slice_window(within)), col("_carried")
    )
    joined_df = _repartition_by_slice(sorted_df).join(
        broadcast(carryover_df), "_row", "left"
    )
    return joined_df.select(*df.columns, previous_value.alias(output_col))


def _sorted_slices(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Sort the rows and add their ``_slice`` and a ``_row`` id that is consecutive within each slice.

    The input partition id breaks ties, so even a large run of identical rows is split across slices. Slice
    boundaries are sampled, so the result is materialized to keep them consistent across reads.
    """
    sorted_df = df.withColumn("_origin", spark_partition_id()).orderBy(
        *order, "_origin"
    )
    id_cols = {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
    return materialize(sorted_df.drop("_origin").withColumns(id_cols))


def _repartition_by_slice(rows: DataFrame) -> DataFrame:
    """Assign slices to partitions round-robin; hash partitioning so few ids would distribute them unevenly."""
    return rows.repartitionById(max(1, len(rows._jdf.inputFiles())), col("_slice"))


def _slice_window(within: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*within, "_slice").orderBy("_row")
