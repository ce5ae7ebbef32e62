"""Detect rows with duplicate keys without shuffling the non-key columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from spokehouse.functions import ColumnOrName
from spokehouse.operators.ordered import first_per_key
from spokehouse.runtime.session import broadcast_bytes

_BYTES_PER_WORD = 24


def flag_possible_duplicates(
    df: DataFrame, key: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a flag that is true for every row with a duplicate key, and for a few false positives.

    Only key hashes are counted. Duplicate hashes go into a blocked Bloom filter, a table of
    64-bit words sized by the broadcast limit. By default the false positive rate is about 1%
    at ten million duplicated keys, and 20% at fifty million.
    """

    def bit_mask(shift: int) -> Column:
        bit_index = shiftright("_hash", shift).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), bit_index)

    num_words = max(1, broadcast_bytes(df.sparkSession) // _BYTES_PER_WORD)
    word_index = pmod(shiftright("_hash", 18), num_words).alias("_word")
    mask = bit_mask(0).bitwiseOR(bit_mask(6)).bitwiseOR(bit_mask(12))
    hashed_df = df.withColumn("_hash", xxhash64(*key))
    duplicate_hashes = hashed_df.groupBy("_hash").count().filter(col("count") > 1)
    bloom_filter = broadcast(
        duplicate_hashes.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    )
    flag = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return (
        hashed_df.select("*", word_index)
        .join(bloom_filter, "_word", "left")
        .select(*df.columns, flag.alias(output_col))
    )


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key of a materialized table with few duplicates, shuffling only possible duplicates."""
    flagged_df = flag_possible_duplicates(df, key, "_repeats")
    deduplicated_df = first_per_key(flagged_df.filter("_repeats"), key, order)
    return (
        flagged_df.filter(~col("_repeats"))
        .unionByName(deduplicated_df)
        .drop("_repeats")
    )
