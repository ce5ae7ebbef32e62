"""Queries that run each operator with its production settings on a data directory's ``documents`` table.

Results contain counts and checksums instead of texts and tokens, so that runs are easy to compare.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    xxhash64,
)

from spokehouse.llm import (
    mixing,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    repeats,
    sharding,
    simhash,
    token_counts,
)
from spokehouse.llm.columns import hex_64, split_words
from spokehouse.operators.joins import salted_join
from spokehouse.runtime.scratch import materialize

# DuckDB reference queries for the results expressible in SQL. The tests compare against these.
SQL_FOLDER = Path(__file__).parent / "sql"

MIN_REPEAT_BYTES = 200
MIN_QUALITY_SCORE = 0.3
HELD_OUT_PARTS = 5
SHARDS = 24
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
SOURCE_WEIGHTS = (1, 2, 3)

# Cap on the labelled documents used as reference text by the quality rules. Bounds the broadcast of their ids.
MAX_TRUSTED_DOCUMENTS = 50_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_good_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ``doc_id`` that ``labels`` marks as good and never as bad."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(
        col("doc_id").isNotNull()
    )
    return (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .filter("quality = 1")
        .select("doc_id")
    )


def read_trusted_documents(
    spark: SparkSession, data_dir: str, max_ids: int = MAX_TRUSTED_DOCUMENTS
) -> DataFrame:
    """Read the documents labelled as good, limited to the ``max_ids`` ids with the lowest hashes."""
    ids = materialize(
        read_good_ids(spark, data_dir).orderBy(xxhash64("doc_id")).limit(max_ids)
    )
    return read_documents(spark, data_dir).join(broadcast(ids), "doc_id", "left_semi")


def build_sequence_layout(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum of its tokens."""
    pieces = packing.tokenise_and_split(docs, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document removal counts and a digest of the remainder."""
    deduplicated = repeats.remove_repeated_substrings(
        read_documents(spark, data_dir).select("doc_id", "text"), MIN_REPEAT_BYTES
    )
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the sequence length."""
    counts = token_counts.count_tokens(read_documents(spark, data_dir))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A 20% holdout set, both labels and texts, is excluded from training."""
    is_held_out = coalesce(
        crc32(col("doc_id").cast("string")) % HELD_OUT_PARTS == 0, lit(False)
    )
    features = quality_classifier.extract_text_features().alias("features")
    doc_features = materialize(
        read_documents(spark, data_dir).select(
            "doc_id", is_held_out.alias("held_out"), features
        )
    )
    trusted_ids = read_good_ids(spark, data_dir).withColumn("trusted", lit(True))
    training_data = salted_join(
        doc_features.filter(~col("held_out")), trusted_ids, ["doc_id"]
    )
    model = quality_classifier.fit_quality_model(
        materialize(training_data.select("features", "trusted"))
    )
    scored = doc_features.select(
        "doc_id", "held_out", model.score("features").alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts."""
    return sharding.assign_shards(read_documents(spark, data_dir), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout of all documents packed into training sequences of 1,024 tokens."""
    return build_sequence_layout(read_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's personal data matches by kind, and list all spans to mask as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    return personal_data.sanitise(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in personal_data.DETECTORS
        ],
        sha2(format_spans(filter_spans(*personal_data.DETECTORS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document when mixing sources with cyclic weights 1, 2, 3."""
    metrics = [
        size(split_words("text")).alias("size"),
        mixing.plain_text_score().alias("quality"),
    ]
    docs = materialize(
        read_documents(spark, data_dir).select("doc_id", "source", *metrics)
    )
    mix_plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), "size", "quality"
    )
    n_sampled_words = col("size") * col("copies")
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words.alias("taken"),
        "source",
        "copies",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", hex_64("fingerprint"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    log_ratios = quality_rules.fit_log_ratios(
        read_trusted_documents(spark, data_dir), docs
    )
    return quality_rules.evaluate_documents(docs, log_ratios).drop("text")
