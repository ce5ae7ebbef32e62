"""Test SimHash grouping and scaled sketches against brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import array, col, lit, shiftleft

from spokehouse.llm import gray_index, simhash, sketches
from spokehouse.runtime.scratch import materialize
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
    words_of,
)


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text):
    words = [word.encode().lower() for word in words_of(text)]
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[pos : pos + 3]), 42)
        for pos in shingle_starts
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def test_neighbours_in_gray_order_differ_in_one_bit(spark):
    codes_df = spark.range(64).select(shiftleft("id", 58).alias("code"))
    ordered = [
        row.code
        for row in codes_df.orderBy(gray_index.gray_rank(col("code"))).collect()
    ]
    assert ordered[0] == 0 and all(
        ((a ^ b) % 2**64).bit_count() == 1 for a, b in zip(ordered, ordered[1:])
    )


@pytest.mark.parametrize(("page_size", "max_distance"), [(None, 2), (3, 2), (50, 4)])
def test_gray_index_preserves_connected_components(spark, page_size, max_distance):
    rng = random.Random(page_size)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    for _ in range(900):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    fingerprints = sorted(set(map(signed, fingerprints)))
    fingerprints_df = materialize(
        spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint long")
    )
    edges = gray_index.find_near_duplicate_edges(
        fingerprints_df, max_distance, page_size
    ).collect()
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, max_distance)
    )


def test_dense_cluster_edge_count_is_linear(spark):
    hypercube_df = materialize(spark.range(2**11).toDF("fingerprint"))
    assert gray_index.find_near_duplicate_edges(hypercube_df, 2).count() == 2**11 - 1


@pytest.fixture(scope="module")
def grouped_rows():
    """Return (row, fingerprint, rows in its connected component) for edge cases and near-duplicates."""
    base_words = prose(77, 600).split()
    near_duplicates = [
        " ".join([*base_words[:n], "changed", *base_words[n + 1 :]])
        for n in range(0, 600, 10)
    ]
    rows = make_edge_case_rows() + [
        (200 - n, text, "web")
        for n, text in enumerate([*near_duplicates, prose(8).upper(), "ONE"])
    ]
    fingerprints = [reference_simhash(text) for _, text, _ in rows]
    components = connected_components(
        fingerprints, find_near_duplicate_pairs(set(fingerprints), 2)
    )
    assert max(map(len, components.values())) > 5
    return [
        (
            row,
            fp,
            [
                r
                for r, other_fp in zip(rows, fingerprints)
                if other_fp in components[fp]
            ],
        )
        for row, fp in zip(rows, fingerprints)
    ]


def smallest_id(rows):
    return min((row[0] for row in rows if row[0] is not None), default=None)


def test_groups_match_brute_force(spark, grouped_rows, at_both_scales):
    docs_df = with_clashing_columns(
        make_documents_df(spark, [row for row, _, _ in grouped_rows])
    )
    expected = Counter(
        (row[0], fp, smallest_id(members)) for row, fp, members in grouped_rows
    )
    assert (
        Counter(map(tuple, simhash.find_near_duplicate_groups(docs_df).collect()))
        == expected
    )


def test_deduplication_keeps_one_row_per_group(spark, grouped_rows):
    docs_df = with_clashing_columns(
        make_documents_df(spark, [row for row, _, _ in grouped_rows])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    groups = {tuple(members) for _, _, members in grouped_rows}
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        map(smallest_id, groups)
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        simhash.find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    )


def test_sketch_contains_all_shingle_hashes_below_threshold(spark):
    sketches_df = make_documents_df(spark, make_edge_case_rows()).select(
        "text", sketches.build_sketch("text", 1), sketches.build_sketch("text", 8)
    )
    for text, all_hashes, sampled_hashes in sketches_df.collect():
        words = words_of(text)
        assert len(all_hashes) == len(
            {
                tuple(words[pos : pos + 5])
                for pos in range(max(len(words) - 4, bool(words)))
            }
        )
        assert sampled_hashes == [
            value for value in all_hashes if value % 2**64 < 2**61
        ]


def test_containment_handles_unequal_lengths_and_merged_sketches(spark):
    book, unrelated = prose(1, 160_000), prose(2, 8_000)
    excerpt = " ".join(book.split()[7_000:15_000])
    book, unrelated, excerpt, mixed, empty = (
        sketches.build_sketch(lit(t))
        for t in (book, unrelated, excerpt, f"{excerpt}\n{unrelated}", "")
    )
    pairs = [
        (excerpt, book),
        (book, excerpt),
        (unrelated, book),
        (mixed, book),
        (mixed, sketches.merge(book, unrelated)),
    ]
    pairs += [(empty, empty, True), (empty, excerpt)]
    (scores,) = (
        spark.range(1)
        .select(array(*[sketches.containment(*pair) for pair in pairs]).alias("all"))
        .first()
    )
    assert scores == pytest.approx([1, 0.05, 0, 0.5, 1, 1, 0], abs=0.04)


def test_unrelated_texts_with_empty_sketches_have_zero_containment(spark):
    a, b = (sketches.build_sketch(lit(text)) for text in ("red fox", "blue whale"))
    assert spark.range(1).select(a, b, sketches.containment(a, b)).first() == (
        [],
        [],
        0,
    )


def test_estimates_containment_against_merged_corpus_sketch(spark):
    corpus_df = make_documents_df(spark, [prose(n, 1500) for n in range(4)])
    docs_df = make_documents_df(
        spark,
        [
            prose(0, 1500),
            prose(1, 700) + " " + prose(2, 700),
            prose(9, 1500),
            (3, None),
        ],
    )
    scores = {
        row.doc_id: row.containment
        for row in sketches.estimate_containment(docs_df, corpus_df).collect()
    }
    assert scores == {
        0: 1,
        1: pytest.approx(1, abs=0.02),
        2: pytest.approx(0, abs=0.02),
        3: None,
    }
