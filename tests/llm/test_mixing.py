"""Test source mixing against hand-computed targets and sampling invariants."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import size

from spokehouse.llm import mixing
from spokehouse.llm.columns import split_words
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    with_clashing_columns,
    words_of,
)


def make_doc_sizes_df(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id long, source string, n long, quality double"
    ).coalesce(3)


def make_weights_df(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight long")


def selected_by_source(plan):
    selected_sizes = Counter()
    for row in plan:
        selected_sizes[row.source] += row.size * row.copies
    return selected_sizes


def test_weights_cycle_over_sources_by_code_point_with_null_last(spark):
    docs_df = make_documents_df(
        spark, [(1, "", source) for source in ("b", None, "é", "B", "a10", "a9", "b")]
    )
    weights = dict(mixing.assign_cyclic_weights(docs_df, (1, 2, 3)).collect())
    assert weights == {"B": 1, "a10": 2, "a9": 3, "b": 1, "é": 2, None: 3}


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark, at_both_scales):
    counts = {"tiny": 10, "small": 90, "large": 800, "middle": 100}
    rows = [
        (1000 * k + n, source, 10, 1.0)
        for k, source in enumerate(counts)
        for n in range(counts[source])
    ]
    weights_df = make_weights_df(spark, tiny=3, small=2, large=2, middle=1)
    plan = mixing.plan_mix(
        make_doc_sizes_df(spark, rows), weights_df, "n", "quality"
    ).collect()
    # "tiny" exceeds its cap at 3,750, pushing "small" from 2,500 to 3,880 (also capped); the other two split 7,000.
    targets = {"tiny": 300, "small": 2700, "large": 7000 * 2 / 3, "middle": 7000 / 3}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert selected_by_source(plan) == {
        "tiny": 300,
        "small": 2700,
        "large": 4670,
        "middle": 2330,
    }
    copies = {
        source: {row.copies for row in plan if row.source == source}
        for source in counts
    }
    assert copies == {"tiny": {3}, "small": {3}, "large": {0, 1}, "middle": {2, 3}}


def test_sampling_is_quality_weighted_and_deterministic(spark):
    docs_df = make_doc_sizes_df(
        spark, [(n, "web", 1, 1.0 + 3 * (n % 2)) for n in range(20_000)]
    )

    def sample_doc_ids(df, seed=0):
        mixed_df = mixing.mix_sources(
            df,
            make_weights_df(spark, web=1),
            "n",
            "quality",
            budget_share=0.05,
            seed=seed,
        )
        return {row.doc_id for row in mixed_df.collect()}

    sampled_ids = sample_doc_ids(docs_df)
    assert len(sampled_ids) == 1000
    assert sum(doc_id % 2 for doc_id in sampled_ids) == pytest.approx(795, abs=45)
    assert (
        sample_doc_ids(docs_df.repartition(7))
        == sampled_ids
        != sample_doc_ids(docs_df, seed=1)
    )


def test_heavily_duplicated_rows_are_sampled_only_up_to_target(spark, at_both_scales):
    rows = [(1, "flood", 10, 1.0)] * 300 + [(n, "flood", 10, 1.0) for n in range(2, 12)]
    rows += [(n, "other", 10, None) for n in range(100, 190)] + [
        (0, "unweighted", 0, float("nan"))
    ]
    plan = mixing.plan_mix(
        make_doc_sizes_df(spark, rows),
        make_weights_df(spark, flood=1, other=1),
        "n",
        "quality",
    ).collect()
    assert len(plan) == len(rows)
    assert selected_by_source(plan) == {"flood": 2000, "other": 2000, "unweighted": 0}


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), make_edge_case_rows()[:3], []],
    ids=["odd", "wordless", "empty"],
)
def test_edge_case_rows_are_planned_and_replicated_unchanged(spark, rows):
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    mix_args = (
        docs_df,
        mixing.assign_cyclic_weights(docs_df, (1, 2, 3)),
        size(split_words("text")),
        mixing.plain_text_score(),
    )
    plan = mixing.plan_mix(*mix_args).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (r[0], len(words_of(r[1]))) for r in rows
    )

    max_doc_sizes = defaultdict(int)
    for row in plan:
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    selected_sizes = selected_by_source(plan)
    assert all(
        row.copies <= 3
        and abs(selected_sizes[row.source] - row.target)
        <= max_doc_sizes[row.source] / 2
        for row in plan
    )

    mixed_df = mixing.mix_sources(*mix_args)
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(row[:2] for row in mixed_df.collect()) == Counter(
        row[:2] for row in plan for _ in range(row.copies)
    )
