"""Test shard assignment against a greedy reference scheduler that assigns one group at a time."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from spokehouse.llm.sharding import assign_shards, schedule_longest_first, write_shards
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)


def reference_shard_assignment(sizes, n_shards):
    loads, assignments = [0] * n_shards, []
    for size in sorted(sizes, reverse=True):
        shard = loads.index(min(loads))
        loads[shard] += size
        assignments.append((size, shard))
    return Counter(assignments)


@given(
    st.dictionaries(st.integers(1, 60) | st.just(5000), st.integers(1, 80), max_size=8),
    st.integers(1, 7),
)
def test_size_class_scheduling_matches_per_group_scheduling(counts, n_shards):
    size_classes = sorted(counts.items(), reverse=True)
    schedule = zip(size_classes, schedule_longest_first(size_classes, n_shards))
    assignments = {
        (size, shard): count
        for (size, _), shard_counts in schedule
        for shard, count in shard_counts.items()
    }
    assert assignments == reference_shard_assignment(
        Counter(counts).elements(), n_shards
    )


def test_scheduling_cost_is_independent_of_group_count():
    assert list(schedule_longest_first([(90, 1), (9, 10**15)], 2))[1] == {
        0: 10**15 // 2 - 5,
        1: 10**15 // 2 + 5,
    }


def test_duplicate_texts_are_colocated_on_least_loaded_shard(spark, at_both_scales):
    rows = make_edge_case_rows() + [
        (100 + n, prose(n, n % 7) if n % 3 else "a flood", "web") for n in range(600)
    ]
    manifest = assign_shards(
        with_clashing_columns(make_documents_df(spark, rows)), 5
    ).collect()

    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    assert Counter(row[:3] for row in manifest) == Counter(
        (i, len(t) + 8, zlib.crc32(t)) for i, t in encoded_docs
    )
    groups = Counter((row.text_crc32, row.size, row.shard) for row in manifest)
    sizes = [
        (len(text) + 8) * count
        for text, count in Counter(text for _, text in encoded_docs).items()
    ]
    assert Counter(
        (size * count, shard) for (_, size, shard), count in groups.items()
    ) == reference_shard_assignment(sizes, 5)
    for shard, count in Counter(row.shard for row in manifest).items():
        assert sorted(row.slot for row in manifest if row.shard == shard) == list(
            range(count)
        )


def test_written_shards_match_manifest(spark, tmp_path):
    docs_df = make_documents_df(
        spark, [(n, prose(n, 5 + n), f"site{n % 9}") for n in range(90)]
    )
    write_shards(docs_df, str(tmp_path / "shards"), 3, group="source")
    manifest = sorted(
        assign_shards(docs_df, 3, group="source")
        .select("shard", "slot", "doc_id")
        .collect()
    )
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    written = [
        (int(file.parent.name[-1]), i)
        for file in files
        for i in pq.ParquetFile(file).read()[0].to_pylist()
    ]
    assert written == [(shard, doc_id) for shard, _, doc_id in manifest]
    assert len({(doc_id % 9, shard) for shard, doc_id in written}) == 9


def test_empty_input_returns_no_shard_assignments(spark):
    assert assign_shards(make_documents_df(spark, []), 4).collect() == []
