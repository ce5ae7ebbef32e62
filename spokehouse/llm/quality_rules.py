"""Filter documents by length, repetition, and similarity to trusted text relative to the raw corpus.

Similarity is the log-likelihood ratio of two multinomials over hashed unigrams and bigrams, as in Xie
et al., "Data Selection for Language Models via Importance Resampling" (2023), but normalised by
document length and compared with a fixed threshold. Only built-in Spark functions are used, and
no text is shuffled: counting shuffles one row per bucket and task, and scoring uses a literal lookup table.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from string import punctuation

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    when,
)

from spokehouse.llm.columns import (
    WORD_PATTERN,
    constant_array,
    count_matches,
    let,
    count_duplicates,
    null_to_empty,
    build_struct,
    shingle_hashes,
    split_words,
)
from spokehouse.llm.rows import nest_row, unnest_row

SYMBOL_PATTERN = r"[#*$%&|<>]"
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

# N-gram tokens are runs of ASCII punctuation, or runs of any other non-whitespace characters.
# Java checks explicitly listed characters with one table lookup, which is several times faster than testing each range.
TOKEN_PATTERN = (
    rf"[^ \t\n\x0B\f\r{re.escape(punctuation)}]+|[{re.escape(punctuation)}]+"
)

# In nats per n-gram. Text similar to the trusted set scores about zero; the margin allows for sampling noise.
MIN_LOG_RATIO = -0.3

# Near-duplicates share most of their clauses. Clauses below the minimum length also recur in unrelated texts.
_CLAUSE_END_PATTERN = r"[.,;:!?\n]"
_MIN_CLAUSE_BYTES = 24
_CLAUSE_BUCKETS = 65_536

# Pseudo-count added to each document's n-gram count, so that a few rare words cannot get a short document rejected.
_NEUTRAL_NGRAMS = 20


def fit_log_ratios(
    trusted_docs: DataFrame,
    raw_docs: DataFrame,
    n_buckets: int = 16_384,
    smoothing: float = 2.0,
) -> list[float]:
    """Compute the log ratio of each n-gram bucket's probability in ``trusted_docs`` to that in ``raw_docs``.

    Both multinomials are smoothed with the same uniform component, equivalent to ``smoothing`` trusted
    n-grams per bucket, so log ratios for low counts shrink towards zero. If either input has no words,
    all log ratios are zero and only the base rules reject documents.
    """
    trusted_counts = _count_ngrams_by_bucket(trusted_docs, n_buckets)
    raw_counts = _count_ngrams_by_bucket(raw_docs, n_buckets)
    if not trusted_counts or not raw_counts:
        return [0.0] * n_buckets
    scale = math.fsum(trusted_counts.values()) / math.fsum(raw_counts.values())
    return [
        round(
            math.log(
                (trusted_counts.get(bucket, 0) + smoothing)
                / (scale * raw_counts.get(bucket, 0) + smoothing)
            ),
            4,
        )
        for bucket in range(n_buckets)
    ]


def evaluate_documents(
    docs: DataFrame, log_ratios: Sequence[float], threshold: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add quality metrics and pass/fail flags to each document.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``.
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words covered by a five-word shingle that occurs more than once in the text.
    - ``base_failed``: fewer than ten words, or over 20% of them repeated. Null and empty texts fail.
    - ``log_ratio``: the length-normalised sum of ``log_ratios`` over its n-grams; zero if it has none.
    - ``kept``: the document passes the base rules and its log ratio is at least ``threshold``.

    Identical texts produce identical results.
    """
    evaluated = nest_row(
        docs, verdict=_evaluate_text(null_to_empty("text"), log_ratios, threshold)
    )
    return unnest_row(
        evaluated,
        **{
            name: col("verdict")[name]
            for name in evaluated.schema["verdict"].dataType.names
        },
    )


def drop_rejected(
    docs: DataFrame, log_ratios: Sequence[float], threshold: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return the rows that :func:`evaluate_documents` marks as ``kept``, unchanged."""
    return docs.filter(
        _evaluate_text(null_to_empty("text"), log_ratios, threshold)["kept"]
    )


def _count_ngrams_by_bucket(docs: DataFrame, n_buckets: int) -> dict[int, float]:
    """Count n-grams per hash bucket, weighting each by its document's :func:`_duplicate_discount_weight`."""
    weighted_docs = docs.select(
        _token_hashes(null_to_empty("text")).alias("tokens"),
        _duplicate_discount_weight(docs).alias("weight"),
    )
    tokens = weighted_docs.select(
        "*", posexplode_outer("tokens").alias("at", "token")
    ).filter(col("at").isNotNull())
    ngram_buckets = array(*_ngram_buckets_at(col("tokens"), col("at"), n_buckets))
    ngrams = tokens.select("weight", explode(ngram_buckets).alias("bucket"))
    return dict(ngrams.groupBy("bucket").agg(F.sum("weight")).collect())


def _duplicate_discount_weight(docs: DataFrame) -> Column:
    """Return a weight of 1 for ordinary documents; large groups of exact or near-duplicates share a small total weight.

    Otherwise a heavily duplicated high-quality text missing from the trusted set would make its n-grams look
    typical of the raw corpus. All clauses are counted by hash bucket. The median count of a document's clauses
    estimates its duplicate count and is robust to a few edits or a common footer. Counts up to twice the
    average are attributed to hash collisions.
    """
    clause_buckets = _clause_buckets(null_to_empty("text"))
    counts = dict(
        docs.select(explode_outer(clause_buckets).alias("bucket"))
        .groupBy("bucket")
        .count()
        .collect()
    )
    count_lookup = constant_array(
        [counts.get(bucket, 0) for bucket in range(_CLAUSE_BUCKETS)], "long"
    )
    collision_threshold = lit(1 + 2 * sum(counts.values()) / _CLAUSE_BUCKETS)
    sorted_counts = sort_array(
        transform(clause_buckets, lambda bucket: count_lookup[bucket])
    )
    median_count = let(
        sorted_counts, lambda values: values[shiftright(size(values), 1)]
    )
    return collision_threshold / greatest(median_count, collision_threshold)


def _clause_buckets(text: Column) -> Column:
    """Return the distinct hash buckets of a text's long clauses, falling back to the whole text if it has none."""
    long_clauses = F.filter(
        split(text, _CLAUSE_END_PATTERN),
        lambda clause: octet_length(clause) >= _MIN_CLAUSE_BYTES,
    )
    clauses = let(
        long_clauses,
        lambda candidates: when(size(candidates) > 0, candidates).otherwise(
            array(text)
        ),
    )
    return array_distinct(
        transform(clauses, lambda clause: pmod(F.hash(clause), _CLAUSE_BUCKETS))
    )


def _token_hashes(text: Column) -> Column:
    return transform(
        regexp_extract_all(text, lit(TOKEN_PATTERN), 0), lambda token: F.hash(token)
    )


def _ngram_buckets_at(
    tokens: Column, index: Column, n_buckets: int
) -> tuple[Column, Column]:
    """Return the unigram and bigram buckets at ``index``. The last token is paired with the end of the text."""
    return pmod(tokens[index], n_buckets), pmod(
        F.hash(tokens[index], get(tokens, index + 1)), n_buckets
    )


def _mean_log_ratio(text: Column, log_ratios: Sequence[float]) -> Column:
    ratio_lookup = constant_array(log_ratios, "double")

    def score_tokens(tokens: Column) -> Column:
        def score_position(_: Column, i: Column) -> Column:
            unigram_bucket, bigram_bucket = _ngram_buckets_at(
                tokens, i, len(log_ratios)
            )
            return ratio_lookup[unigram_bucket] + ratio_lookup[bigram_bucket]

        log_ratio_sum = aggregate(
            transform(tokens, score_position), lit(0.0), lambda acc, ratio: acc + ratio
        )
        return log_ratio_sum / (2.0 * size(tokens) + _NEUTRAL_NGRAMS)

    return let(_token_hashes(text), score_tokens)


def _evaluate_text(
    text: Column, log_ratios: Sequence[float], threshold: float
) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_result(
        words: Column, n_repeat_words: Column, log_ratio: Column
    ) -> Column:
        n_words = size(words).cast("long")
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
        )
        return build_struct(
            n_words=n_words,
            word_chars=length(concat_ws("", words)).cast("long"),
            n_symbols=count_matches(text, SYMBOL_PATTERN),
            n_dup_lines=count_duplicates(lines).cast("long"),
            n_repeat_words=n_repeat_words,
            base_failed=base_failed,
            kept=~base_failed & (log_ratio >= threshold),
            log_ratio=log_ratio,
        )

    def evaluate_words(words: Column) -> Column:
        mean_log_ratio = _mean_log_ratio(text, log_ratios)
        return let(
            _count_repeated_words(words),
            lambda count: let(
                mean_log_ratio, lambda ratio: build_result(words, count, ratio)
            ),
        )

    return let(split_words(text), evaluate_words)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated shingles, sorting the shingles so that duplicates are adjacent."""

    def find_duplicate_starts(sorted_shingles: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_hash = get(sorted_shingles, i - 1)["window"]
            next_hash = get(sorted_shingles, i + 1)["window"]
            return (entry["window"] == prev_hash) | (entry["window"] == next_hash)

        return sort_array(F.filter(sorted_shingles, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, count: acc + count)

    def count_from_shingles(shingles: Column) -> Column:
        sorted_shingles = sort_array(
            transform(
                shingles,
                lambda shingle, start: build_struct(window=shingle, start=start),
            )
        )
        return when(
            count_duplicates(shingles) > 0,
            let(let(sorted_shingles, find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    return let(shingle_hashes(words, REPEAT_WINDOW), count_from_shingles).cast("long")
