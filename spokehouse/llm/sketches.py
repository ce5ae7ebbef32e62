"""Fingerprints that keep a fixed fraction of a document's shingles, and so grow with it.

A sketch holds every shingle hash in the lowest ``1 / scale`` of the hash range (Irber et al.,
"Lightweight compositional analysis of metagenomes with FracMinHash and minimum metagenome covers",
2022). All documents keep the same shingles, so the sketch of a paragraph is a subset of the sketch of
the book that it comes from, and the union of sketches is the sketch of the union. Sketches of a fixed
size have neither property. A sketch is a sorted array of longs; all functions here are built-in ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from spokehouse.functions import ColumnOrName
from spokehouse.llm.columns import hex_64, build_struct, shingle_hashes, split_words
from spokehouse.operators.joins import salted_join
from spokehouse.runtime.scratch import materialize

SHINGLE_WORDS = 5
SCALE = 8


def build_sketch(
    text: ColumnOrName, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """A text's distinct shingle hashes that, read as unsigned, are below ``2**64 / scale``.

    It depends only on the words, not on the white space between them. Null and empty texts have the
    empty sketch, and a text with fewer than a few times ``scale`` words may have it too.
    """
    if scale < 1:
        raise ValueError("scale must be at least 1")
    hashes = shingle_hashes(split_words(text), shingle_words)
    if scale > 1:
        hashes = F.filter(hashes, lambda value: value.between(0, 2**64 // scale - 1))
    return sort_array(array_distinct(hashes))


def merge(a: Column, b: Column) -> Column:
    """The sketch of all shingles of both, which must have the same scale."""
    return sort_array(array_union(a, b))


def containment(
    part: Column, whole: Column, same_text: Column | bool = False
) -> Column:
    """The estimated share of ``part``'s shingles that ``whole`` has, however unequal their lengths.

    Unrelated short texts can both have the empty sketch, so an empty ``part`` gives 1 only if the two
    were made from the ``same_text``, and otherwise 0.
    """
    shared = try_divide(size(array_intersect(part, whole)), size(part))
    return coalesce(shared, when(lit(same_text), 1.0).otherwise(0.0))


def sketch_to_hex(hashes: Column) -> Column:
    """A sketch as 16 hex digits per hash."""
    return array_join(transform(hashes, lambda value: hex_64(value)), "")


def estimate_containment(
    docs: DataFrame, corpus: DataFrame, scale: int = SCALE
) -> DataFrame:
    """How much of each of ``docs`` is found anywhere in ``corpus``: ``doc_id``, ``n_hashes``, ``containment``.

    The corpus's merged sketch is a table with a row per hash, so it can be of any size. A document
    with an empty sketch has a null containment.
    """
    merged = (
        corpus.select(explode(build_sketch("text", scale)).alias("hash"))
        .distinct()
        .withColumn("found", lit(True))
    )
    owner = build_struct(doc_id=col("doc_id"), number=monotonically_increasing_id())
    sketched = materialize(
        docs.select(owner.alias("owner"), build_sketch("text", scale).alias("sketch"))
    )
    hashes = sketched.select("owner", explode_outer("sketch").alias("hash"))
    counts = [
        count("hash").alias("n_hashes"),
        try_divide(count("found"), count("hash")).alias("containment"),
    ]
    per_owner = salted_join(hashes, merged, ["hash"]).groupBy("owner").agg(*counts)
    return per_owner.select("owner.doc_id", "n_hashes", "containment")
