"""Split rows into small blocks of adjacent rows, for steps that process one block at a time in a task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col
from pyspark.sql.types import StructType

from spokehouse.functions import ColumnOrName, as_column
from spokehouse.operators.ordered import with_row_number
from spokehouse.runtime.session import task_slots

# Task startup costs more than solving a block, so only exceed one task per core if each gets this many blocks.
_BLOCKS_PER_TASK = 64


def with_blocks(
    df: DataFrame, order: Sequence[ColumnOrName], block_size: int, offset: int = 0
) -> DataFrame:
    """Add a row ``number`` in ascending ``order`` and a ``block`` id, with at most ``block_size`` rows per block.

    ``offset`` shrinks the first block by that many rows, which shifts all block boundaries.
    """
    # Precompute the sort keys as columns; otherwise the sort re-evaluates each expression for every comparison.
    sort_keys = {f"_order_{index}": as_column(key) for index, key in enumerate(order)}
    numbered_df = with_row_number(
        df.withColumns(sort_keys), "number", list(sort_keys)
    ).drop(*sort_keys)
    return numbered_df.withColumn(
        "block", ceil((col("number") + offset) / block_size).cast("int")
    )


def solve_blocks(
    df: DataFrame,
    solver: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
    num_blocks: int,
) -> DataFrame:
    """Apply ``solver`` to each of roughly ``num_blocks`` blocks, distributed evenly across the cluster's cores.

    Blocks are small but compute-heavy; without an explicit repartition, Spark would coalesce them into a few tasks.
    """
    spark = df.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism, num_blocks // _BLOCKS_PER_TASK
    )
    partitioned_df = df.repartitionById(
        max(1, min(num_blocks, target_partitions, task_slots(spark))), col("block")
    )
    return partitioned_df.groupBy("block").applyInPandas(
        lambda block: solver(block), schema
    )
