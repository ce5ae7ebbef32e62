"""Group near-duplicate documents by SimHash, and keep one representative per group.

Fingerprints are deduplicated before the search, so any number of copies needs only one index entry. The
search is exact: see :mod:`spokehouse.llm.gray_index`.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode_outer,
    get,
    length,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    sequence,
    shiftleft,
    shiftright,
    size,
    spark_partition_id,
    struct,
    translate,
    when,
    xxhash64,
)

from spokehouse.llm.columns import null_to_empty, build_struct, split_words
from spokehouse.llm.gray_index import find_near_duplicate_edges
from spokehouse.llm.rows import nest_row, row_key, unnest_row
from spokehouse.operators.joins import salted_join
from spokehouse.operators.linking import connected_components
from spokehouse.operators.ordered import first_per_key
from spokehouse.runtime.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Selects bits 0 and 32, so that one 64-bit sum counts two bit positions.
_PACKED_COUNTER_MASK = 1 << 32 | 1


def compute_simhashes(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, the bits set in over half of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased, and a shingle's words are joined by spaces. A text with fewer than
    ``shingle_words`` words forms one shingle; a null text or one without words has fingerprint zero.
    Shingles are exploded and aggregated within a task, so only one row of counters per document is shuffled.
    """
    text = null_to_empty("text")
    is_ascii = length(text) == octet_length(text)
    lowercased = when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
    # Summing duplicate rows together preserves the majority vote. Grouping by partition bounds how many are summed.
    doc_words = docs.select(
        row_key().alias("key"),
        spark_partition_id().alias("part"),
        split_words(lowercased).alias("words"),
    )
    exploded = doc_words.select("key.*", "part", "words").select(
        "*", posexplode_outer("words").alias("at", "word")
    )

    position = coalesce("at", lit(0))
    shingle = concat_ws(
        " ", *[get("words", position + offset) for offset in range(shingle_words)]
    )
    shingle_starts = exploded.filter(
        (position == 0) | (position + shingle_words <= size("words"))
    )
    hashed = shingle_starts.withColumn(
        "hash", when(col("word").isNotNull(), xxhash64(shingle)).otherwise(0)
    )
    counters = array(
        *[
            F.sum(shiftright("hash", bit).bitwiseAND(_PACKED_COUNTER_MASK))
            for bit in range(32)
        ]
    )
    bit_counts = hashed.groupBy("doc_id", "text_hash", "part").agg(
        counters.alias("counters"),
        count("*").alias("shingles"),
        count_if(position == 0).alias("copies"),
    )

    def append_majority_bit(acc: Column, bit: Column) -> Column:
        counter = col("counters")[bit % 32]
        n_ones = when(bit < 32, counter.bitwiseAND(2**32 - 1)).otherwise(
            shiftright(counter, 32)
        )
        return shiftleft(acc, 1).bitwiseOR((2 * n_ones > col("shingles")).cast("long"))

    fingerprint = aggregate(
        sequence(lit(63), lit(0)), lit(0).cast("long"), append_majority_bit
    )
    copies = explode_outer(sequence(lit(1), "copies"))
    fingerprints = bit_counts.select(
        struct("doc_id", "text_hash").alias("key"),
        fingerprint.alias("fingerprint"),
        copies,
    )
    return fingerprints.select("key", "fingerprint")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    Documents are linked if the Hamming distance between their fingerprints is at most ``max_distance``.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and is null only if all its ids
    are null. Texts without words are treated as duplicates of each other.
    """
    fingerprints, representatives = _compute_fingerprints_and_representatives(
        docs, shingle_words, max_distance
    )
    labels = representatives.select(
        "fingerprint", col("leader.doc_id").alias("component_id")
    )
    return salted_join(fingerprints, labels, ["fingerprint"]).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row, with the smallest id, per group from :func:`find_near_duplicate_groups`."""
    _, representatives = _compute_fingerprints_and_representatives(
        docs, shingle_words, max_distance
    )
    keys_to_keep = representatives.filter(
        col("fingerprint") == col("component")
    ).select(col("leader").alias("key"))
    # Match the key types exactly so that the join reuses the deduplication shuffle.
    deduplicated = first_per_key(
        nest_row(docs, key=row_key().cast(keys_to_keep.schema["key"].dataType)),
        ["key"],
        ["key"],
    )
    return unnest_row(deduplicated.join(keys_to_keep, "key", "left_semi"))


def _compute_fingerprints_and_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key and fingerprint, and each fingerprint's ``component`` and representative key (``leader``)."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63 bits")
    fingerprints = materialize(compute_simhashes(docs, shingle_words))
    sort_key = build_struct(anonymous=col("key.doc_id").isNull(), key=col("key"))
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("senior"))
    )

    components = connected_components(
        find_near_duplicate_edges(distinct, max_distance), "a", "b"
    ).toDF("fingerprint", "component")
    joined = distinct.join(components, "fingerprint", "left")
    members = materialize(
        joined.withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives = members.groupBy("component").agg(
        F.min("senior")["key"].alias("leader")
    )
    return fingerprints, salted_join(
        members.drop("senior"), representatives, ["component"]
    )
