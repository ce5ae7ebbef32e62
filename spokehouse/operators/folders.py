"""Prepare rows for a partitioned write so that no task has to sort an entire input split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, desc, lit

from spokehouse.runtime.session import MAX_OPEN_WRITERS


def repartition_rare_values(
    df: DataFrame, partition_col: Column, keys: DataFrame
) -> DataFrame:
    """Move rows with rare ``partition_col`` values into separate tasks if there are many distinct values.

    Once a task reaches ``MAX_OPEN_WRITERS`` output partitions it sorts all its remaining rows, so a few rare
    values would cost as much memory as the whole split. Only their rows are shuffled, into evenly sized tasks.

    Args:
        keys: A DataFrame with the same ``partition_col`` values as ``df`` that is cheaper to scan.
    """
    partition_counts = keys.groupBy(partition_col.alias("folder")).count()
    largest_partitions = partition_counts.orderBy(desc("count"), "folder").take(
        MAX_OPEN_WRITERS
    )
    if len(largest_partitions) < MAX_OPEN_WRITERS:
        return df
    common_values = [row.folder for row in largest_partitions[:-1]]
    is_common = coalesce(
        partition_col.isin([v for v in common_values if v is not None]),
        lit(None in common_values),
    )
    rare_df = (
        df.filter(~is_common)
        .withColumn("_folder", partition_col)
        .hint("rebalance", "_folder")
    )
    return df.filter(is_common).unionByName(rare_df.drop("_folder"))
