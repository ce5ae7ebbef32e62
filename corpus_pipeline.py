"""Five-stage pipeline that turns raw documents into a packed training sequence layout.

Each stage takes (spark, docs, sf_dir) and processes the previous stage's full output. All but the last
preserve the input columns. Stage outputs are written as Parquet to the cluster's shared checkpoint
directory and read back, so an executor failure recomputes at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from spokehouse.llm import mixing, personal_data, quality_rules, queries, simhash
from spokehouse.llm.columns import split_words
from spokehouse.runtime.scratch import (
    LoopState,
    materialize_and_cleanup,
    short_lived_scratch,
)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, short, repetitive or dissimilar to the trusted corpus."""
    log_ratios = quality_rules.fit_log_ratios(
        queries.read_trusted_documents(spark, sf_dir), docs
    )
    return quality_rules.drop_rejected(docs, log_ratios)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, exact duplicates and repeated rows, keeping one row with each group's lowest id."""
    return simhash.drop_near_duplicates(
        docs, simhash.SHINGLE_WORDS, simhash.MAX_DISTANCE
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and sensitive terms, and recompute ``n_chars`` if present. No rows are dropped."""
    masked = personal_data.mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the target source weights. Each row appears zero to three times and keeps its id."""
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.mix_sources(
        docs, weights, size(split_words("text")), mixing.plain_text_score()
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its sequence and offset. Every copy of a repeated document is packed."""
    return queries.build_sequence_layout(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii", mask_personal_data),
    ("mix_sources", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``sf_dir``. A stage's tables are removed once the next is written."""
    *preprocessing_stages, (_, final_stage) = STAGES
    docs = queries.read_documents(spark, sf_dir)
    with LoopState() as checkpoint:
        for _, stage in preprocessing_stages:
            with short_lived_scratch(spark):
                docs = checkpoint.replace(stage(spark, docs, sf_dir))
        return materialize_and_cleanup(spark, lambda: final_stage(spark, docs, sf_dir))
