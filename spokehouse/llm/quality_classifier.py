"""Train a text quality classifier from trusted documents and an unlabelled corpus, without negative examples.

The corpus is a mixture of positive (high-quality) text, with proportion ``prior``, and negative text. The
negative-class loss is therefore the corpus loss minus ``prior`` times the trusted documents' loss, clamped
at zero (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017):

    risk = prior * E_trusted[loss(y=1)] + max(0, E_corpus[loss(y=0)] - prior * E_trusted[loss(y=0)])

With a linear model and the logistic loss this is the maximum of two convex functions, which Newton's
method minimises in about a dozen passes. No sampling is used: a few features are extracted once per text,
and each pass aggregates over all rows on the cluster and returns one small matrix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    count_if,
    exp,
    get,
    lit,
    nvl,
    regexp_replace,
    size,
    transform,
    width_bucket,
    xxhash64,
    zip_with,
)

from spokehouse.functions import ColumnOrName, as_column
from spokehouse.llm.columns import (
    constant_array,
    let,
    count_duplicates,
    null_to_empty,
    split_words,
)
from spokehouse.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Character classes used for frequency features: uppercase, digits, markup, emphasis, punctuation, newlines.
CHARACTER_CLASSES = (r"\p{Lu}", r"\p{N}", r"\p{S}#%&*@/\\_{}\[\]", "!?", ".,;:", r"\n")

# Added to the denominator of every ratio so that short texts do not produce extreme values.
_PADDING_WORDS, _PADDING_CHARS = 8, 50

_SCORE_BINS = 256
_STEP_SIZES = (2.0, 1.0, 0.5, 0.2, 0.05, 0.01)
_MIN_IMPROVEMENT = 1e-6


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over :func:`extract_text_features`, and the positive-class prior it was fitted with."""

    weights: tuple[float, ...]
    prior: float

    def score(self, features: ColumnOrName) -> Column:
        """Return the probability, from 0 to 1, that the text is high quality."""
        return 1 / (1 + exp(-_dot(features, self.weights)))


class _LossStats(NamedTuple):
    """Mean logistic loss of a set of rows against the negative label at given weights, with its gradient and Hessian."""

    loss: float
    gradient: np.ndarray
    hessian: np.ndarray


def extract_text_features(text: ColumnOrName = "text") -> Column:
    """Return a bias term of 1, then character, word-length and repetition features for any space-delimited language.

    Apart from the bias, features range from about 0 to 1 and are zero for a null or empty text.
    """
    non_null_text = null_to_empty(text)

    def build_char_features(filtered_text: Column) -> Column:
        counts = array(
            *[
                F.length(regexp_replace(filtered_text, f"[^{char_class}]+", ""))
                for char_class in CHARACTER_CLASSES
            ]
        )
        return let(
            F.length(non_null_text) + _PADDING_CHARS,
            lambda padded_length: transform(
                counts, lambda count: count / padded_length
            ),
        )

    def compute_word_ratios(hashes: Column, lengths: Column) -> Column:
        bigrams = transform(
            hashes, lambda word_hash, i: xxhash64(word_hash, get(hashes, i + 1))
        )
        counts = [
            size(F.filter(lengths, lambda length: length == 1)),
            size(F.filter(lengths, lambda length: length.between(2, 3))),
            size(F.filter(lengths, lambda length: length > 20)),
            size(
                F.filter(hashes, lambda word_hash, i: word_hash == get(hashes, i + 1))
            ),
            count_duplicates(hashes),
            count_duplicates(bigrams),
        ]
        return array(*[count / (size(hashes) + _PADDING_WORDS) for count in counts])

    def build_word_features(words: Column) -> Column:
        hashes = transform(words, lambda word: xxhash64(word))
        lengths = transform(words, F.length)
        return let(
            hashes,
            lambda word_hashes: let(
                lengths,
                lambda word_lengths: compute_word_ratios(word_hashes, word_lengths),
            ),
        )

    filtered_text = regexp_replace(non_null_text, "[a-z ]+", "")
    return concat(
        array(lit(1.0)),
        let(filtered_text, build_char_features),
        let(split_words(text), build_word_features),
    )


def fit_quality_model(
    examples: DataFrame, prior: float | None = None, ridge: float = 5e-4
) -> QualityModel:
    """Fit a model by minimising the non-negative risk over a materialised table of ``features`` and a ``trusted`` flag.

    All rows, trusted or not, count towards the corpus; a null flag is treated as false. If there are no
    trusted rows, the returned model scores every text 0.5.

    Args:
        prior: The proportion of high-quality text in the corpus; estimated if not given.
        ridge: The L2 penalty, which is divided by the square root of the trusted row count.
    """
    train_df = examples.select(
        "features", coalesce("trusted", lit(False)).alias("trusted")
    )
    n_trusted, n_features = train_df.agg(
        count_if("trusted"), F.max(size("features"))
    ).first()
    if not n_trusted:
        return QualityModel((0.0,), 0.5)

    weights = np.zeros(n_features)
    [stats] = _sum_losses(train_df, weights[None])
    # At zero weights, the gradient is half the feature mean and the Hessian is a quarter of the second moment.
    trusted_mean = 2 * stats[0].gradient
    if prior is None:
        prior = estimate_prior(
            train_df,
            np.linalg.solve(
                4 * stats[1].hessian + 1e-3 * np.eye(n_features), trusted_mean
            ),
        )
    risk = _RiskObjective(prior, trusted_mean, ridge / math.sqrt(n_trusted))

    while True:
        trials = weights + np.outer(_STEP_SIZES, risk.newton_step(weights, *stats))
        trial_results = zip(trials, _sum_losses(train_df, trials))
        best_weights, best_stats = min(
            trial_results, key=lambda result: risk.value(result[0], *result[1])
        )
        if (
            risk.value(weights, *stats) - risk.value(best_weights, *best_stats)
            < _MIN_IMPROVEMENT
        ):
            # Round off floating-point noise caused by non-deterministic summation order.
            return QualityModel(tuple(weights.round(4).tolist()), prior)
        weights, stats = best_weights, best_stats


def estimate_prior(examples: DataFrame, similarity_weights: np.ndarray) -> float:
    """Estimate the proportion of high-quality text in the corpus from a linear score of similarity to the trusted rows.

    Above a high enough score nearly all text is positive, so the corpus fraction above it is the prior times
    the trusted fraction above it. The threshold with the lowest upper confidence bound is used (Garg et
    al., "Mixture Proportion Estimation and PU Learning: A Modern Approach", 2021). Overestimating the prior
    under-penalises low-quality text, while underestimating only lowers scores, so one standard error is subtracted.
    """
    score_bin = width_bucket(
        _dot("features", similarity_weights.round(6).tolist()),
        lit(-1),
        lit(2),
        _SCORE_BINS,
    )
    bins = examples.groupBy(score_bin).agg(count_if("trusted"), F.count("*")).collect()
    cum_trusted, cum_corpus = np.cumsum(sorted(bins, reverse=True), axis=0)[:, 1:].T
    trusted_fraction, corpus_fraction = (
        counts[cum_trusted > 0] / counts[-1] for counts in (cum_trusted, cum_corpus)
    )
    sampling_error = 1 / math.sqrt(cum_trusted[-1]) + 1 / math.sqrt(cum_corpus[-1])
    best_index = np.argmin((corpus_fraction + 1.4 * sampling_error) / trusted_fraction)
    prior = min(1.0, corpus_fraction[best_index] / trusted_fraction[best_index])
    return float(
        max(prior / 2, prior - math.sqrt(prior * (1 - prior) / cum_trusted[-1]))
    )


@dataclass(frozen=True)
class _RiskObjective:
    """The L2-regularised non-negative risk, using the identity ``loss(y=1) = loss(y=0) - margin``."""

    prior: float
    trusted_mean: np.ndarray
    ridge: float

    def value(
        self, weights: np.ndarray, trusted: _LossStats, corpus: _LossStats
    ) -> float:
        shared_term = (
            self.ridge / 2 * weights @ weights
            - self.prior * self.trusted_mean @ weights
        )
        return shared_term + max(self.prior * trusted.loss, corpus.loss)

    def newton_step(
        self, weights: np.ndarray, trusted: _LossStats, corpus: _LossStats
    ) -> np.ndarray:
        """Return the step that minimises the maximum of the two branches' quadratic approximations."""
        clamped = _LossStats(*(self.prior * stat for stat in trusted))

        def solve_step(clamped_weight: float) -> np.ndarray:
            _, gradient, hessian = (
                clamped_weight * a + (1 - clamped_weight) * b
                for a, b in zip(clamped, corpus)
            )
            risk_gradient = (
                gradient + self.ridge * weights - self.prior * self.trusted_mean
            )
            return np.linalg.solve(
                hessian + self.ridge * np.eye(len(weights)), -risk_gradient
            )

        def approximate_loss(branch: _LossStats, step: np.ndarray) -> float:
            return (
                branch.loss + branch.gradient @ step + step @ branch.hessian @ step / 2
            )

        # Bisect for the smallest weight on the clamped branch that keeps the negative-class loss from falling below zero.
        low, high = 0.0, 1.0
        while high - low > 1e-9:
            step = solve_step(mid := (low + high) / 2)
            low, high = (
                (mid, high)
                if approximate_loss(clamped, step) > approximate_loss(corpus, step)
                else (low, mid)
            )
        return solve_step(low)


def _dot(features: ColumnOrName, weights: tuple[float, ...] | list[float]) -> Column:
    products = zip_with(
        as_column(features),
        constant_array(weights, "double"),
        lambda x, w: nvl(x * w, lit(0.0)),
    )
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def _sum_losses(
    examples: DataFrame, trials: np.ndarray
) -> list[tuple[_LossStats, _LossStats]]:
    """Compute loss statistics for the trusted rows and for all rows at each trial's weights, in one pass."""
    partial_sums = examples.mapInArrow(
        partial(_sum_partition_losses, trials), "cell long, value double"
    )
    totals = (
        partial_sums.groupBy("cell")
        .sum("value")
        .toArrow()
        .sort_by("cell")[1]
        .to_numpy()
    )
    n_features = trials.shape[1]

    def unpack_stats(flat_sums: np.ndarray) -> _LossStats:
        means = flat_sums[1:] / flat_sums[0]
        return _LossStats(
            means[0],
            means[1 : n_features + 1],
            means[n_features + 1 :].reshape(n_features, n_features),
        )

    return [
        (unpack_stats(trusted), unpack_stats(corpus))
        for trusted, corpus in totals.reshape(len(trials), 2, -1)
    ]


def _sum_partition_losses(
    trials: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_features = trials.shape[1]
    sums = np.zeros((len(trials), 2, 2 + n_features + n_features**2))
    for batch in batches:
        corpus = batch["features"].flatten().to_numpy().reshape(-1, n_features)
        for group_index, features in enumerate(
            (corpus[batch["trusted"].to_numpy(zero_copy_only=False)], corpus)
        ):
            for trial_index, weights in enumerate(trials):
                margin = features @ weights
                loss = np.logaddexp(0, margin)
                probs = np.exp(margin - loss)
                hessian = features.T * (probs * (1 - probs)) @ features
                sums[trial_index, group_index] += np.concatenate(
                    ([len(features), loss.sum()], probs @ features, hessian.ravel())
                )
    yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})
