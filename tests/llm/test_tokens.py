"""Tests for token counting, encoding and sequence packing against the tokenizer library and brute force."""

import json
import os
import random
from collections import Counter, defaultdict
from itertools import combinations, product
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spokehouse.llm import packing, token_counts
from spokehouse.llm.batches import flatten_bytes
from spokehouse.llm.encoding import WordEncoder
from spokehouse.llm.transducer import Transducer
from spokehouse.llm.vocabulary import default_tokenizer_path, read_tokenizer_json
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"ast'rvelmd \n\t1²!.,é　\x85\xa0\x1c\0😀",
    "<|endoftext|>",
    "<|end",
    "'re",
    "'ll",
    "  ",
    "=" * 9,
    "a" * 11,
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
    | st.text(),
    max_size=12,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def machine():
    return Transducer(read_tokenizer_json(default_tokenizer_path()), max_states=2_000)


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(read_tokenizer_json(default_tokenizer_path()))


@settings(deadline=None, max_examples=300)
@given(TEXTS_STRATEGY, st.sampled_from([1, 3, 16]))
def test_transducer_counts_match_tokenizer_for_any_chunk_size(
    machine, ids_of, texts, chunk_bytes
):
    counts = token_counts.count_batch_tokens(
        machine, pa.array(texts, pa.string()), chunk_bytes
    )
    assert counts.tolist() == [len(ids_of(text)) for text in texts]


def test_counts_are_exact_for_words_spanning_many_chunks_and_scans(machine, ids_of):
    random_word = "".join(
        random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=40_000)
    )
    texts = [
        "a" * 70_001,
        " " * 999,
        "=" * 3_001,
        "ab" * 999,
        "0" * 777,
        "語" * 500,
        random_word,
    ]
    assert token_counts.count_batch_tokens(machine, pa.array(texts), 7).tolist() == [
        len(ids_of(text)) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(TEXTS_STRATEGY)
def test_cached_word_ids_match_tokenizer(encoder, ids_of, texts):
    ids, offsets = encoder.encode(*flatten_bytes(pa.array(texts, pa.string())))
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        ids_of(text) for text in texts
    ]


def test_uncached_words_are_batched_and_tokenized_once(ids_of):
    cold_encoder = WordEncoder(read_tokenizer_json(default_tokenizer_path()))
    cold_encoder._tokenizer = tokenizer_spy = Mock(wraps=cold_encoder._tokenizer)
    text = " ".join(map("".join, product("abcdeñ語ßxy", repeat=4)))
    for _ in range(2):
        ids, _ = cold_encoder.encode(*flatten_bytes(pa.array([text])))
        assert ids.tolist() == ids_of(text)
    tokenizer_inputs = [
        chunk
        for call in tokenizer_spy.encode_batch_fast.call_args_list
        for chunk in call.args[0]
    ]
    assert "".join(tokenizer_inputs) == text
    assert len(tokenizer_inputs) < 200

    reversed_text = " ".join(reversed(text.split()))
    assert cold_encoder.encode(*flatten_bytes(pa.array([reversed_text])))[
        0
    ].tolist() == ids_of(reversed_text)


def test_invalid_utf8_preserves_text_boundaries(encoder, ids_of):
    # Synthetic corrupted text.
    texts = [
        b" caf\xe9 noir",
        b" \xff\xfe cut\xe2\x82",
        b" short \xf0\x9f\x98",
        b" sound words",
    ]
    ids, offsets = encoder.encode(*flatten_bytes(pa.array(texts)))
    expected = [ids_of(text.decode(errors="replace")) for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@pytest.mark.parametrize("unknown", [None, "??"])
def test_out_of_vocabulary_bytes_preserve_text_boundaries(unknown):
    config = json.loads(read_tokenizer_json(default_tokenizer_path()))
    config["added_tokens"] = []
    config["model"].update(
        vocab={"a": 0, "Ġ": 1, "??": 2}, merges=[], unk_token=unknown, fuse_unk=True
    )
    tokenizer = Tokenizer.from_str(json.dumps(config))
    texts = [" ax", " aa", " xxxa", " a"]
    ids, offsets = WordEncoder(json.dumps(config)).encode(
        *flatten_bytes(pa.array(texts))
    )
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        read_tokenizer_json(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_counts_tokens_for_every_row(spark, ids_of, rows):
    counts_df = token_counts.count_tokens(
        with_clashing_columns(make_documents_df(spark, rows))
    )
    expected = Counter(
        (doc_id, len((text or "").encode()), len(ids_of(text)))
        for doc_id, text, _ in rows
    )
    assert (
        Counter(map(tuple, counts_df.select("doc_id", "n_bytes", "n_tokens").collect()))
        == expected
    )


@given(st.lists(st.integers(1, 20), max_size=11))
def test_each_sequence_minimizes_slack_given_longest_remaining_piece(lengths):
    remaining = Counter(lengths)
    for pattern, num_sequences in packing.minimum_slack_patterns(Counter(lengths), 20):
        for _ in range(num_sequences):
            longest, *others = sorted(remaining.elements(), reverse=True)
            subset_sums = {
                longest + sum(subset)
                for size in range(len(others) + 1)
                for subset in combinations(others, size)
            }
            assert pattern <= remaining and pattern[longest]
            assert sum(pattern.elements()) == max(
                total for total in subset_sums if total <= 20
            )
            remaining -= pattern
    assert not remaining


def test_minimum_slack_uses_fewer_sequences_than_first_fit():
    patterns = list(packing.minimum_slack_patterns({4: 2 * 10**12, 3: 4 * 10**12}, 10))
    assert patterns == [(Counter({4: 1, 3: 2}), 2 * 10**12)]


def test_packing_preserves_all_tokens(spark, ids_of, at_both_scales):
    rows = (
        make_edge_case_rows()
        + [(100 + n, prose(n, n % 40), "web") for n in range(300)]
        + [(99, "a" + " a" * 62, "web")]
    )
    pieces_df = packing.tokenise_and_split(
        with_clashing_columns(make_documents_df(spark, rows)), 64, end_id=2
    )
    packed_df = packing.pack_pieces(with_clashing_columns(pieces_df), 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.assemble_sequences(packed_df).collect()
    }

    actual = Counter()
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_df.collect(), key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
        actual[
            row.doc_id,
            row.piece,
            row.start,
            tuple(sequences[row.sequence_id][row.offset :][: row.length]),
        ] += 1

    expected = Counter()
    for doc_id, text, _ in rows:
        ids = [*ids_of(text), 2]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -64))):
            expected[
                doc_id,
                piece_index,
                max(end - 64, 0),
                tuple(ids[max(end - 64, 0) : end]),
            ] += 1
    assert actual == expected
    assert max(sequence_lengths.values()) == 64
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) / 64 * 1.002 + 1


def test_packing_empty_input_returns_no_sequences(spark):
    assert (
        packing.pack_pieces(
            packing.tokenise_and_split(make_documents_df(spark, []), 64, end_id=2), 64
        ).collect()
        == []
    )


def test_packing_rejects_piece_exceeding_sequence_length(spark):
    with pytest.raises(ValueError, match="1 pieces have no length from 1 to 64"):
        packing.pack_pieces(
            spark.createDataFrame([(1, 0, 65)], "doc_id long, piece int, length long"),
            64,
        )
