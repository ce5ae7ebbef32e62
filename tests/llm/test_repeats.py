"""Test suffix arrays and repeated-substring removal against brute-force reference implementations."""

import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokehouse.llm.anchors import split_into_segments
from spokehouse.llm.batches import lengths_to_offsets
from spokehouse.llm.repeats import remove_repeated_substrings
from spokehouse.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)

REPETITIVE_BYTES_STRATEGY = st.lists(
    st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab" * 9]), max_size=120
).map(b"".join)


def reference_remove_repeats(rows, window_size):
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        text[pos : pos + window_size]
        for text in texts
        for pos in range(len(text) - window_size + 1)
    )
    for row, text in zip(rows, texts):
        repeat_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - window_size + 1):
            repeat_mask[pos : pos + window_size] |= (
                window_counts[text[pos : pos + window_size]] > 1
            )
        runs = [
            list(positions)
            for is_repeated, positions in groupby(
                range(len(text)), repeat_mask.__getitem__
            )
            if is_repeated
        ]
        kept_bytes = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        yield row[0], len(text), tuple(
            (run[0], run[-1] + 1) for run in runs
        ), kept_bytes


def assert_matches_reference(docs_df, rows, window_size, **kwargs):
    result_rows = remove_repeated_substrings(docs_df, window_size, **kwargs).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result_rows
    ]
    assert Counter(actual) == Counter(reference_remove_repeats(rows, window_size))


@settings(deadline=None)
@given(REPETITIVE_BYTES_STRATEGY | st.binary(max_size=300))
def test_suffix_array_and_lcp_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda pos: text[pos:])
    expected_lcp = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in zip([len(text), *suffix_array], suffix_array)
    ]
    assert (
        compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp
    )


def test_suffix_array_handles_multiple_recursion_levels():
    fibonacci = [b"a", b"ab"]
    while len(fibonacci[-1]) < 3000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    text = prose(1, 2000).encode() + fibonacci[-1] + b"z" * 700 + prose(1, 300).encode()
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(
        range(len(text)), key=lambda pos: text[pos:]
    )


@settings(deadline=None)
@given(st.lists(REPETITIVE_BYTES_STRATEGY, max_size=6), st.integers(8, 20))
def test_every_window_is_in_one_segment_and_equal_windows_share_an_anchor(
    texts, anchor_bytes
):
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets([len(text) for text in texts])
    windows = [
        (row, pos, anchor)
        for row, start, count, anchor, _ in zip(
            *split_into_segments(data, offsets, 20, anchor_bytes)
        )
        for pos in range(start, start + count)
    ]
    assert [window[:2] for window in windows] == [
        (row, pos) for row, t in enumerate(texts) for pos in range(len(t) - 19)
    ]
    window_anchor_pairs = {
        (texts[row][pos : pos + 20], anchor) for row, pos, anchor in windows
    }
    assert len(window_anchor_pairs) == len(dict(window_anchor_pairs))


def test_removes_repeats_of_at_least_200_bytes_without_spanning_document_boundaries(
    spark,
):
    letters = "".join(random.Random(0).choices("abcdefgh", k=900))
    long = letters[:200]
    short = letters[200:399]
    split = letters[400:700]
    texts = [
        f"<{long}>",
        f"({long})",
        f"1{short}2",
        f"3{short}4",
        split,
        split[:150],
        split[150:],
        "é" * 101,
    ]
    actual = {
        row.doc_id: bytes(row.kept).decode()
        for row in remove_repeated_substrings(make_documents_df(spark, texts)).collect()
    }
    assert actual == dict(enumerate(["<>", "()", *texts[2:7], ""]))


def test_edge_case_rows_match_brute_force(spark):
    assert_matches_reference(
        with_clashing_columns(make_documents_df(spark, make_edge_case_rows())),
        make_edge_case_rows(),
        200,
    )


def test_frequent_substring_split_across_shards_matches_brute_force(spark, as_if_huge):
    rows = [
        (n, f"{prose(n, 9)} {prose(0, 7 + n % 9)} {prose(-n % 40, 9)}")
        for n in range(1, 150)
    ]
    assert_matches_reference(make_documents_df(spark, rows), rows, 40, shard_bytes=300)


def test_empty_input_returns_no_repeats(spark):
    assert_matches_reference(make_documents_df(spark, []), [], 200)


def test_rejects_windows_too_short_to_hash(spark):
    with pytest.raises(ValueError, match="at least 8"):
        remove_repeated_substrings(make_documents_df(spark, []), 7)
