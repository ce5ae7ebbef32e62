"""Joins that check a table's size before broadcasting it and fall back to salting hot keys."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    to_json,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from spokehouse.functions.numbers import total
from spokehouse.runtime.scratch import materialize
from spokehouse.runtime.session import broadcast_bytes, rows_per_task

# The shard size is at least the total row count divided by this value, which caps the number of hot keys.
_MAX_SHARDS = 100_000

# Trust a size estimate only if it is this many times below the limit: 1 MB by default, a tenth of Spark's threshold.
_SIZE_SAFETY_FACTOR = 64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def select_prefixed(df: DataFrame, prefix: str, *columns: str) -> DataFrame:
    """Select the given columns with prefixed names, to disambiguate a table that is joined in several roles."""
    return df.select(*[col(name).alias(prefix + name) for name in columns])


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on the compressed source files. Does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` fits the session's broadcast limit. Scans the data unless its files are tiny."""
    if _is_tiny(df):
        return True
    row_bytes = sum((_value_bytes(field) for field in df.schema), lit(8))
    return df.agg(total(row_bytes)).collect()[0][0] <= broadcast_bytes(df.sparkSession)


def _is_tiny(df: DataFrame) -> bool:
    return estimate_size_bytes(df) * _SIZE_SAFETY_FACTOR <= broadcast_bytes(
        df.sparkSession
    )


def _materialize_if_shuffled(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if its plan needs a shuffle, so the size check and the join do not both run it."""
    plan = df._jdf.queryExecution().optimizedPlan().treeString()
    return (
        materialize(df)
        if re.search(r"(?m)^[ :+-]*(Aggregate|Join|Window) ", plan)
        else df
    )


def _value_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        content = col(field.name)
    elif isinstance(field.dataType, AtomicType):
        return lit(8)
    else:
        content = to_json(field.name)
    return 8 + coalesce(octet_length(content), lit(0)).cast("long")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Join ``lookup_df`` onto ``df``, which may be heavily skewed towards a single join key or null.

    A lookup table that fits the broadcast limit is broadcast, and ``df`` is not shuffled. A larger one
    falls back to :func:`salted_join`.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        keys: A DataFrame with the same join keys as ``df`` that is cheaper to scan for hot keys.
    """
    if _is_tiny(lookup_df) or fits_broadcast(
        lookup_df := _materialize_if_shuffled(lookup_df)
    ):
        return df.join(broadcast(lookup_df), list(on), how)
    return salted_join(df, lookup_df, on, how, keys=keys)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`lookup_join` as a salted shuffle join, for a lookup table that grows with ``df``.

    Each hot key is spread over as many tasks as its row count needs, and only the lookup rows for
    those keys are replicated.
    """
    return _make_salted_joiner(
        df, find_hot_keys(df if keys is None else keys, on), on, how
    )(lookup_df)


def prepare_lookup_join(
    df: DataFrame, on: Sequence[str], like: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Build a reusable inner :func:`lookup_join` for loops that join ``df`` to tables similar to ``like``.

    The size check and hot key detection run only once.
    """
    if fits_broadcast(like):
        return lambda lookup_df: df.join(broadcast(lookup_df), list(on))
    return _make_salted_joiner(df, find_hot_keys(df, on), on, "inner")


def _make_salted_joiner(
    df: DataFrame, hot_keys: DataFrame, on: Sequence[str], how: str
) -> Callable[[DataFrame], DataFrame]:
    if hot_keys.isEmpty():
        return lambda lookup_df: df.join(lookup_df, list(on), how)
    hot_keys, num_shards = broadcast(hot_keys), coalesce("_shards", lit(1))
    # Derive the salt from the input partition id so that it is deterministic across task retries.
    salted_df = join_null_safe(df, hot_keys, on, "left").withColumn(
        "_salt", spark_partition_id() % num_shards
    )

    def join(lookup_df: DataFrame) -> DataFrame:
        replicated_df = lookup_df.join(hot_keys, list(on), "left").withColumn(
            "_salt", explode(sequence(lit(0), num_shards - 1))
        )
        return (
            salted_df.drop("_shards")
            .join(replicated_df.drop("_shards"), [*on, "_salt"], how)
            .drop("_salt")
        )

    return join


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the keys with too many rows for one task, each with the number of ``_shards`` to split it into.

    The shard size grows with the table, which keeps the result small enough to broadcast without truncating it.
    """
    key_counts = df.groupBy(*on).agg(count("*").alias("_rows"))
    total_rows = key_counts.agg(F.sum("_rows")).scalar()
    rows_per_shard = greatest(
        lit(rows_per_task(df.sparkSession)), total_rows / _MAX_SHARDS
    )
    shard_counts = key_counts.select(
        *on, ceil(col("_rows") / rows_per_shard).cast("int").alias("_shards")
    )
    return materialize(shard_counts.filter(col("_shards") > 1))
