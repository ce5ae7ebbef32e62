"""Test the quality rules against a Python reference, and both quality models on unseen documents."""

import math
from collections import Counter
from itertools import groupby
from string import punctuation, whitespace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, regexp_extract_all

from spokehouse.llm import quality_rules
from spokehouse.llm.quality_classifier import fit_quality_model, extract_text_features
from spokehouse.runtime.scratch import materialize
from tests.llm.corpus import (
    make_documents_df,
    junk,
    make_near_duplicate,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
    words_of,
)

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(doc_id, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_base_metrics_match_python_reference(spark):
    def make_filler(count):
        return " ".join(f"w{n}" for n in range(count))

    boundary_cases = [
        "a " * 5,
        "a " * 6,
        make_filler(9),
        make_filler(10),
        "x\r\nx\n \n \nx\r\n<#>",
        "a b c d a b c d",
    ]
    boundary_cases += [
        f"a b c d e {make_filler(count)} a b\nc  d e" for count in (39, 40)
    ]
    rows = make_edge_case_rows() + list(enumerate(boundary_cases, 100))
    actual = quality_rules.evaluate_documents(
        with_clashing_columns(make_documents_df(spark, rows)), [0.0]
    ).collect()
    assert Counter(
        tuple(row[name] for name in METRIC_COLUMNS) for row in actual
    ) == Counter(reference_metrics(*r[:2]) for r in rows)
    assert all(
        row.kept is (not row.base_failed) and row["a.b"] == "theirs" for row in actual
    )


def test_tokens_split_on_whitespace_and_punctuation_boundaries(spark):
    text = "".join(
        f"a{char}{char}b" for char in [*map(chr, range(256)), "\u3000", "😀"]
    )
    runs = groupby(text, lambda char: (char in whitespace, char in punctuation))
    (tokens,) = (
        make_documents_df(spark, [text])
        .select(regexp_extract_all("text", lit(quality_rules.TOKEN_PATTERN), 0))
        .first()
    )
    assert tokens == [
        "".join(run) for (is_whitespace, _), run in runs if not is_whitespace
    ]


def test_drops_junk_and_keeps_prose_even_when_heavily_duplicated(spark):
    trusted_df = make_documents_df(spark, [prose(n) for n in range(1000, 1300)])
    clean_texts = [prose(n, 20 + n) for n in range(200)] + [prose(999)] * 150
    raw_df = with_clashing_columns(
        make_documents_df(spark, clean_texts + [junk(n) for n in range(45)])
    )
    filtered_df = quality_rules.drop_rejected(
        raw_df, quality_rules.fit_log_ratios(trusted_df, raw_df)
    )
    assert filtered_df.columns == raw_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(len(clean_texts))
    )


@pytest.mark.parametrize(("n_words", "edits"), [(60, 1), (400, 8)])
def test_keeps_near_duplicate_prose_and_drops_near_duplicate_junk(
    spark, n_words, edits
):
    trusted_df = make_documents_df(spark, [prose(n) for n in range(1000, 1300)])
    clean_texts = [prose(n, 20 + n) for n in range(200)] + [
        make_near_duplicate(prose(999, n_words), n, edits) for n in range(200)
    ]
    junk_texts = [junk(n) for n in range(45)] + [
        make_near_duplicate(junk(998), n) for n in range(100)
    ]
    raw_df = make_documents_df(spark, clean_texts + junk_texts)
    filtered_df = quality_rules.drop_rejected(
        raw_df, quality_rules.fit_log_ratios(trusted_df, raw_df)
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(len(clean_texts))
    )


def test_log_ratios_match_hand_computed_values(spark):
    ratios = quality_rules.fit_log_ratios(
        make_documents_df(spark, ["a"]),
        make_documents_df(spark, ["a", "b"]),
        smoothing=1.0,
    )
    # Each text has two n-grams. Corpus counts are scaled to the trusted total, so each counts as 0.5.
    assert Counter(ratios) == {
        round(math.log(2 / 1.5), 4): 2,
        round(math.log(1 / 1.5), 4): 2,
        0.0: len(ratios) - 4,
    }
    evaluated_df = quality_rules.evaluate_documents(
        make_documents_df(spark, ["a", "b", ""]), ratios
    )
    scores = [row.log_ratio for row in evaluated_df.collect()]
    assert scores == pytest.approx([2 * max(ratios) / 22, 2 * min(ratios) / 22, 0])


def test_only_base_rules_apply_without_trusted_text(spark):
    empty_df = make_documents_df(spark, [])
    assert not any(
        quality_rules.fit_log_ratios(
            empty_df, make_documents_df(spark, make_edge_case_rows())
        )
    )
    assert (
        quality_rules.evaluate_documents(
            empty_df, quality_rules.fit_log_ratios(empty_df, empty_df)
        ).collect()
        == []
    )


@pytest.fixture(scope="module")
def examples(spark):
    """Return training examples where 70% are high quality and a third of those are labelled as trusted."""
    texts = [(junk if n % 10 < 3 else prose)(n, 30 + n % 170) for n in range(900)]
    is_trusted = (col("doc_id") % 10 >= 3) & (col("doc_id") % 3 == 0)
    return materialize(
        make_documents_df(spark, texts).select(
            extract_text_features().alias("features"), is_trusted.alias("trusted")
        )
    )


def test_positive_unlabelled_model_estimates_prior_and_classifies_unseen_documents(
    spark, examples
):
    model = fit_quality_model(examples)
    assert model.prior == pytest.approx(0.7, abs=0.07)
    held_out_df = make_documents_df(
        spark, [(junk if n % 2 else prose)(5000 + n) for n in range(120)]
    )
    scores = held_out_df.select(
        "doc_id", model.score(extract_text_features())
    ).collect()
    assert [doc_id for doc_id, score in scores if score >= 0.3] == list(
        range(0, 120, 2)
    )
    edge_case_scores = (
        make_documents_df(spark, make_edge_case_rows())
        .select(model.score(extract_text_features()))
        .collect()
    )
    assert all(0 <= score <= 1 for (score,) in edge_case_scores)


@pytest.mark.parametrize("prior", [0.5, 0.8])
def test_fitted_weights_locally_minimise_non_negative_risk(examples, prior):
    rows = examples.collect()
    unlabelled = np.array([row.features for row in rows])
    positives = np.array([row.features for row in rows if row.trusted])

    def compute_risk(weights):
        negative_risk = (
            np.logaddexp(0, unlabelled @ weights).mean()
            - prior * np.logaddexp(0, positives @ weights).mean()
        )
        penalty = 0.01 / math.sqrt(len(positives)) * weights @ weights / 2
        return (
            prior * np.logaddexp(0, -positives @ weights).mean()
            + max(0, negative_risk)
            + penalty
        )

    fitted_weights = np.array(fit_quality_model(examples, prior, ridge=0.01).weights)
    perturbations = (
        np.random.default_rng(0).normal(size=(600, len(fitted_weights)))
        * np.logspace(-2, 0, 600)[:, None]
    )
    assert (
        compute_risk(fitted_weights)
        <= min(compute_risk(fitted_weights + delta) for delta in perturbations) + 1e-4
    )


def test_scores_default_to_one_half_without_trusted_rows(examples):
    for train_df in (
        examples.withColumn("trusted", lit(None).cast("boolean")),
        examples.limit(0),
    ):
        assert examples.select(
            fit_quality_model(train_df).score("features")
        ).distinct().collect() == [(0.5,)]
