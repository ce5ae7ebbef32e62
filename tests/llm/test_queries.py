"""Test the corpus queries and pipeline on the sample tables."""

import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from spokehouse.llm import queries
from spokehouse.llm.vocabulary import default_tokenizer_path
from spokehouse.runtime.scratch import materialize
from tests.expected import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    junk,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.llm.test_fingerprints import (
    connected_components,
    find_near_duplicate_pairs,
    reference_simhash,
)
from tests.llm.test_personal_data import reference_entities, reference_terms
from tests.llm.test_repeats import reference_remove_repeats


@pytest.fixture(scope="module")
def texts(data_dir):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def labels(data_dir):
    return {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }


def assert_matches_sql_definition(rows, query_name, data_dir):
    conn = duckdb.connect(config={"temp_directory": ""})
    conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = conn.sql((queries.SQL_FOLDER / f"{query_name}.sql").read_text())
    assert_same_rows(
        [[row[column] for column in expected.columns] for row in rows],
        expected.fetchall(),
    )


def test_quality_verdicts_match_sql_definition_and_labels(spark, data_dir, labels):
    rows = queries.quality_verdicts(spark, data_dir).collect()
    assert_matches_sql_definition(rows, "quality_measures", data_dir)
    assert all(
        row.kept or row.base_failed for row in rows if labels.get(row.doc_id) == 1
    )
    assert np.mean([row.kept for row in rows if labels.get(row.doc_id) == 0]) < 0.05


def test_source_mix_matches_sql_targets(spark, data_dir):
    rows = queries.source_mix(spark, data_dir).collect()
    assert_matches_sql_definition(rows, "source_targets", data_dir)
    for source in {row.source for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )


def test_predicts_quality_of_held_out_documents(spark, data_dir, texts, labels):
    rows = queries.quality_scores(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(str(n).encode()) % 5 == 0 for n in texts
    }
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in rows
                if row.held_out and row[0] in labels
            ]
        )
        >= 0.97
    )


def test_repeated_passages_match_brute_force(spark, data_dir, texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(removed_spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, removed_spans, kept_bytes in reference_remove_repeats(
            list(texts.items()), 200
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, data_dir).collect(), expected)


def test_token_counts_and_packed_sequences_match_reference_tokenizer(
    spark, data_dir, texts
):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    token_ids = {
        n: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        for n, text in texts.items()
    }
    expected_counts = [
        (n, len(texts[n].encode()), len(token_ids[n]) - 1, len(token_ids[n]) > 1025)
        for n in texts
    ]
    assert_same_rows(
        queries.document_tokens(spark, data_dir).collect(), expected_counts
    )

    chunks = queries.packed_sequences(spark, data_dir).collect()
    assert all(
        row.ids_crc32 == zlib.crc32(token_ids[row.doc_id][row.start :][: row.length])
        for row in chunks
    )
    total_tokens = sum(map(len, token_ids.values()))
    assert (
        sum(row.length for row in chunks)
        == total_tokens
        > 0.99 * 1024 * len({row.sequence_id for row in chunks})
    )


def test_shard_sizes_are_balanced(spark, data_dir, texts):
    shard_sizes = (
        queries.balanced_shards(spark, data_dir)
        .toPandas()
        .groupby("shard")["size"]
        .sum()
    )
    assert (
        list(shard_sizes.index) == list(range(24))
        and shard_sizes.max() < 1.002 * shard_sizes.min()
    )
    assert shard_sizes.sum() == sum(len(text.encode()) + 8 for text in texts.values())


def test_personal_data_matches_reference_regexes(spark, data_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = reference_entities(text)
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        kinds = [span[2] for span in spans]
        counts = map(kinds.count, ("email", "ip", "card", "phone"))
        expected.append(
            (doc_id, *counts, sha256(serialised_spans.encode()).hexdigest())
        )
    assert_same_rows(
        queries.personal_data_spans(spark, data_dir).drop("spans").collect(), expected
    )


def test_detects_quasi_identifiers_in_sample_documents(spark, data_dir, texts):
    doc_ids_with_terms = [
        row.doc_id
        for row in queries.personal_data_spans(spark, data_dir).collect()
        if "term:" in row.spans
    ]
    assert doc_ids_with_terms and all(
        reference_entities(texts[doc_id]) for doc_id in doc_ids_with_terms
    )


def test_flags_terms_unique_to_a_document_with_pii(spark, data_dir, texts):
    term_doc_freq = Counter(
        term
        for text in texts.values()
        for term in {term for _, _, term in reference_terms(text)}
    )
    expected = {
        (doc_id, f"term:{start}:{end}")
        for doc_id, text in texts.items()
        if (entities := reference_entities(text))
        for start, end, term in reference_terms(text)
        if term_doc_freq[term] == 1
        and not any(
            span_start <= start < span_end for span_start, span_end, _ in entities
        )
    }
    rows = queries.personal_data_spans(spark, data_dir).collect()
    assert expected and expected <= {
        (row.doc_id, span) for row in rows for span in row.spans.split(",")
    }


def test_simhash_groups_match_brute_force(spark, data_dir, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    components = connected_components(
        fingerprints.values(), find_near_duplicate_pairs(set(fingerprints.values()), 2)
    )
    expected = [
        (
            n,
            f"{fingerprints[n] % 2**64:016x}",
            min(
                m
                for m in fingerprints
                if fingerprints[m] in components[fingerprints[n]]
            ),
        )
        for n in fingerprints
    ]
    assert_same_rows(queries.simhash_groups(spark, data_dir).collect(), expected)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Create a data directory with prose, edge cases, low-quality text, a duplicate and a synthetic email address."""
    rows = make_edge_case_rows() + [
        (100 + n, prose(100 + n), ("web", "books", "web")[n % 3]) for n in range(120)
    ]
    rows += [(300 + n, junk(n), "web") for n in range(15)]
    rows += [
        (400, prose(100), "books"),
        (401, prose(401) + " someone@example.org", "über"),
    ]
    corpus_dir = tmp_path_factory.mktemp("planted")
    with_clashing_columns(make_documents_df(spark, rows)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    spark.range(100, 220).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_pipeline_stage_produces_expected_output(spark, planted):
    stage_dfs = [queries.read_documents(spark, planted)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], planted)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    filtered, deduplicated, masked, mixed, packed = (
        df.collect() for df in stage_dfs[1:]
    )
    expected_ids = Counter([*range(100, 220), 6, 8, 10, 10, None, 401])
    assert Counter(row.doc_id for row in filtered) == expected_ids + Counter(
        [8, 9, 400]
    )
    assert Counter(row.doc_id for row in deduplicated) == expected_ids
    ((doc_id, text, _, _, n_chars, *_),) = set(masked) - set(deduplicated)
    assert (len(masked), doc_id, text, n_chars) == (
        len(deduplicated),
        401,
        prose(401) + " [EMAIL]",
        len(text),
    )
    assert set(mixed) <= set(masked) and max(Counter(mixed).values()) == 3
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert queries.quality_scores(spark, str(tmp_path)).collect() == []
