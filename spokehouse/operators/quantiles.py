"""Exact quantiles per group, regardless of how many distinct values a group has."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, percentile, when

from spokehouse.operators.joins import lookup_join, estimate_size_bytes
from spokehouse.operators.ordered import with_running_totals
from spokehouse.runtime.scratch import materialize
from spokehouse.runtime.session import rows_per_task


def value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Return a materialized frequency table with the ``count`` of each non-null ``value`` per group."""
    frequency = count("*") if weight is None else F.sum(weight)
    non_null_df = df.filter(col(value_col).isNotNull())
    return materialize(
        non_null_df.groupBy(*keys, col(value_col).alias("value")).agg(
            frequency.alias("count")
        )
    )


def exact_quantiles(
    counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group of :func:`value_counts` with each named quantile, linearly interpolated.

    Spark's ``percentile`` holds a group's distinct values in one task's memory, so it is only used for
    small groups. Larger groups are sorted across tasks and their quantiles are selected by rank.
    Keys must not be null.
    """
    large_groups = (
        counts.groupBy(*keys)
        .agg(count("*").alias("distinct_values"), F.sum("count").alias("group_size"))
        .filter(col("distinct_values") > rows_per_task(counts.sparkSession))
    )
    # Each stored value takes roughly a byte or more, so a small size estimate rules out large groups without a job.
    if (
        estimate_size_bytes(counts) <= rows_per_task(counts.sparkSession)
        or large_groups.isEmpty()
    ):
        return _quantiles_in_memory(counts, keys, quantiles)

    joined_df = lookup_join(counts, materialize(large_groups), keys)
    is_large_group = col("group_size").isNotNull()
    return _quantiles_in_memory(
        joined_df.filter(~is_large_group), keys, quantiles
    ).unionByName(_quantiles_by_rank(joined_df.filter(is_large_group), keys, quantiles))


def _quantiles_in_memory(
    counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    percentiles = percentile("value", list(quantiles.values()), col("count"))
    return counts.groupBy(*keys).agg(
        *[percentiles[index].alias(name) for index, name in enumerate(quantiles)]
    )


def _quantiles_by_rank(
    counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    def interpolate_quantile(q: float) -> Column:
        rank = (col("group_size") - 1) * q
        lower = F.min(when(col("rows_so_far") > floor(rank), col("value")))
        upper = F.min(when(col("rows_so_far") > ceil(rank), col("value")))
        weight = F.max(rank - floor(rank))
        return when(lower == upper, lower).otherwise(
            (1 - weight) * lower + weight * upper
        )

    ranked_df = with_running_totals(counts, keys, ["value"], rows_so_far=col("count"))
    return ranked_df.groupBy(*keys).agg(
        *[interpolate_quantile(q).alias(name) for name, q in quantiles.items()]
    )
