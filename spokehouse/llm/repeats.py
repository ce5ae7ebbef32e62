"""Remove every passage that occurs more than once in a corpus, using one suffix array per shard.

Implements the exact-substring deduplication of Lee et al., "Deduplicating Training Data Makes Language
Models Better" (2022), without building a global suffix array:

1. Group windows into segments by anchor (:mod:`spokehouse.llm.anchors`) and count the anchors. A segment
   with a unique anchor cannot repeat, which rules out most of a corpus while shuffling only hashes.
2. Deduplicate the remaining segments by content and partition them into shards by anchor. Segments of
   a skewed anchor, one with too many bytes for a shard, are split again using longer anchors.
3. Build each shard's suffix array, in which identical windows are adjacent and share a long prefix.

Shards report only the *unique* windows; anything unreported is a duplicate. Each unique window has a
single location, which avoids fanning results out to every document containing a frequent passage.
Hashes are used only for routing, so a collision adds work but never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)
from pyspark.sql.types import StructType

from spokehouse.functions.numbers import total
from spokehouse.llm.anchors import split_into_segments
from spokehouse.llm.batches import (
    mark_run_starts,
    flatten_bytes,
    gather_ranges,
    iter_row_chunks,
)
from spokehouse.llm.columns import let, null_to_empty, build_struct
from spokehouse.llm.rows import nest_row, row_key, unnest_row
from spokehouse.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from spokehouse.operators.joins import lookup_join, union_all
from spokehouse.runtime.scratch import (
    materialize_and_cleanup,
    materialize,
    releasing_shuffles,
)
from spokehouse.runtime.session import task_slots
from spokehouse.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_MIN_ANCHOR_BYTES = 8
_BYTES_PER_BATCH = 1024 * 1024
_SEGMENTS_PER_BATCH = 16_384
_KEY_FIELDS = ("doc_id", "text_hash")


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = 1024 * 1024
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones within a document. Matches are computed on the
    original input and never cross documents. Adds ``n_bytes``, ``removed`` (the maximal ranges, as ``start``
    and exclusive ``end``) and ``kept`` (the remaining bytes, which may include partial characters).

    Texts shorter than ``min_bytes``, including null and empty ones, are kept whole. Longer texts that are
    duplicated, including by duplicate rows, have all their bytes removed.

    Args:
        shard_bytes: Target size of each suffix array. Bounds task memory and does not affect the result.
    """
    if min_bytes < _MIN_ANCHOR_BYTES:
        raise ValueError(f"min_bytes must be at least {_MIN_ANCHOR_BYTES}")
    texts = nest_row(docs, key=row_key(), content=null_to_empty("text").cast("binary"))
    with releasing_shuffles(docs.sparkSession):
        unique_windows = materialize_and_cleanup(
            docs.sparkSession,
            lambda: _find_unique_windows(texts.drop("row"), min_bytes, shard_bytes),
        )
    n_bytes = octet_length("content")
    removed_ranges = _covered_byte_ranges(
        _find_gaps(col("runs"), n_bytes - min_bytes + 1), min_bytes
    )
    annotated = texts.join(unique_windows, "key", "left").withColumn(
        "removed", removed_ranges
    )
    remaining_content = _remove_byte_ranges(col("content"), col("removed"))
    return unnest_row(
        annotated,
        n_bytes=n_bytes.cast("long"),
        removed=col("removed"),
        kept=remaining_content,
    )


def _find_unique_windows(texts: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Return each ``key`` with the sorted ``runs`` of its windows that occur only once in the corpus."""

    def build_keyed_schema(ddl: str) -> StructType:
        return StructType([texts.schema["key"], *StructType.fromDDL(ddl)]).toNullable()

    def extract_distinct_segments(passages: DataFrame, anchor_bytes: int) -> DataFrame:
        schema = build_keyed_schema(
            "start int, copies long, anchor long, content binary"
        )
        segments = passages.mapInArrow(
            partial(_extract_segments, window, anchor_bytes), schema
        )
        return materialize(
            _deduplicate_segments(segments, ["anchor", "content"], ["start"])
        )

    anchor_bytes = max(_MIN_ANCHOR_BYTES, window // 3)
    locate = partial(_locate_segments, window, anchor_bytes)
    anchors = texts.mapInArrow(
        locate, build_keyed_schema("start int, end int, copies long, anchor long")
    )
    unique_anchor_runs = materialize(
        _collect_runs_by_key(
            _deduplicate_segments(anchors, ["anchor"], ["start", "end"]).filter(
                "copies = 1"
            )
        )
    )
    unique_ranges = [unique_anchor_runs.select("key", inline("runs"))]

    def extract_passage(run: Column) -> Column:
        content = substring(
            "content", run["start"] + 1, run["end"] - run["start"] + window - 1
        )
        return build_struct(
            start=run["start"], copies=lit(1).cast("long"), content=content
        )

    candidate_runs = _find_gaps(col("runs"), octet_length("content") - window + 1)
    pending = texts.join(unique_anchor_runs, "key", "left").select(
        "key", inline(transform(candidate_runs, extract_passage))
    )
    while pending is not None:
        segments, pending = extract_distinct_segments(pending, anchor_bytes), None
        sizes = segments.groupBy("anchor").agg(
            total(octet_length("content")).alias("bytes")
        )
        # An anchor as long as the window identifies a single window, so it needs no further splitting.
        skewed_anchors = materialize(
            sizes.filter((col("bytes") > shard_bytes) & lit(anchor_bytes < window))
        )
        if not skewed_anchors.isEmpty():
            pending = lookup_join(segments, skewed_anchors, ["anchor"], "left_semi")
            segments = lookup_join(segments, skewed_anchors, ["anchor"], "left_anti")
            anchor_bytes = window - (window - anchor_bytes) // 8
        shards = segments.repartition(
            task_slots(texts.sparkSession), "anchor"
        ).sortWithinPartitions("anchor")
        unique_ranges.append(
            shards.mapInArrow(
                partial(_search_shards, window, shard_bytes),
                build_keyed_schema("start int, end int"),
            )
        )
    return _collect_runs_by_key(union_all(unique_ranges))


def _deduplicate_segments(
    segments: DataFrame, group_cols: list[str], position_cols: list[str]
) -> DataFrame:
    """Sum ``copies`` by ``group_cols``. The key and ``position_cols`` are meaningful only when ``copies`` is 1."""
    grouped = segments.select("*", "key.*").groupBy(*group_cols)
    merged = grouped.agg(
        F.sum("copies").alias("copies"),
        *[F.min(name).alias(name) for name in [*_KEY_FIELDS, *position_cols]],
    )
    return merged.select(
        struct(*_KEY_FIELDS).alias("key"), *position_cols, "copies", *group_cols
    )


def _collect_runs_by_key(ranges: DataFrame) -> DataFrame:
    sorted_ranges = sort_array(collect_list(struct("start", "end")))
    return (
        ranges.groupBy("key")
        .agg(sorted_ranges.alias("runs"))
        .withColumn("runs", _merge_ranges(col("runs")))
    )


def _merge_ranges(ranges: Column) -> Column:
    """Merge adjacent or overlapping ranges. Both the starts and the ends must be in ascending order."""

    def merge_bounds(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == size(ends) - 1) | (end < get(starts, i + 1))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: build_struct(start=start, end=end),
        )

    return let(
        ranges,
        lambda spans: let(
            spans["start"],
            lambda starts: let(spans["end"], lambda ends: merge_bounds(starts, ends)),
        ),
    )


def _find_gaps(runs: Column, length: Column) -> Column:
    """Return the ranges in ``[0, length)`` not covered by the sorted ``runs``, which may be null."""
    starts = array_prepend(coalesce(runs["end"], array()), 0)
    ends = array_append(coalesce(runs["start"], array()), length)
    gaps = zip_with(starts, ends, lambda start, end: build_struct(start=start, end=end))
    return F.filter(gaps, lambda gap: gap["start"] < gap["end"])


def _covered_byte_ranges(window_runs: Column, window: int) -> Column:
    return _merge_ranges(
        transform(
            window_runs,
            lambda run: build_struct(start=run["start"], end=run["end"] + window - 1),
        )
    )


def _remove_byte_ranges(content: Column, ranges: Column) -> Column:
    """Remove ``ranges`` from ``content``. ``array_join`` requires strings; the casts preserve every byte."""

    def concat_remaining(data: Column) -> Column:
        gaps = _find_gaps(ranges, octet_length(data))
        parts = transform(
            gaps,
            lambda gap: substring(data, gap["start"] + 1, gap["end"] - gap["start"]),
        )
        return array_join(parts.cast("array<string>"), "").cast("binary")

    return let(content, concat_remaining)


def _locate_segments(
    window: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first_row, data, bounds in iter_row_chunks(
            *flatten_bytes(batch["content"]), _BYTES_PER_BATCH
        ):
            segments = split_into_segments(data, bounds, window, anchor_bytes)
            yield pa.record_batch(
                {
                    "key": batch["key"].take(first_row + segments.row),
                    "start": segments.start.astype(np.int32),
                    "end": (segments.start + segments.windows).astype(np.int32),
                    "copies": segments.occurrences,
                    "anchor": segments.anchor,
                }
            )


def _extract_segments(
    window: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first_row, data, bounds in iter_row_chunks(
            *flatten_bytes(batch["content"]), _BYTES_PER_BATCH
        ):
            segments = split_into_segments(data, bounds, window, anchor_bytes)
            for offset in range(0, len(segments.row), _SEGMENTS_PER_BATCH):
                row, start, windows, anchor, _ = (
                    field[offset : offset + _SEGMENTS_PER_BATCH] for field in segments
                )
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(first_row + row),
                        "start": (
                            batch["start"].to_numpy()[first_row + row] + start
                        ).astype(np.int32),
                        "copies": batch["copies"].take(first_row + row),
                        "anchor": anchor,
                        "content": gather_ranges(
                            data, bounds[row] + start, windows + window - 1
                        ),
                    }
                )


def _search_shards(
    window: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in _group_into_shards(batches, shard_bytes):
        data, bounds = flatten_bytes(shard["content"])
        # Occurrence count of the window at each position, capped at 2. Windows that cross segments get 0.
        copies = np.minimum(shard["copies"].to_numpy(), 2)
        run_lengths = np.stack(
            (np.diff(bounds) - window + 1, np.full(len(copies), window - 1)), axis=1
        )
        occurrences = np.repeat(
            np.stack((copies, 0 * copies), axis=1).ravel().astype(np.int8),
            run_lengths.ravel(),
        )

        order = build_suffix_array(data)
        group_ids = np.cumsum(
            (compute_permuted_lcp(data, order) < window).take(order), dtype=np.int32
        )
        valid_ranks = np.flatnonzero(occurrences.take(order))
        is_group_start = mark_run_starts(group_ids[valid_ranks])
        singleton_positions = order[
            valid_ranks[is_group_start & np.append(is_group_start[1:], True)]
        ]
        is_unique = np.zeros(len(data), bool)
        is_unique[singleton_positions] = occurrences[singleton_positions] == 1

        start, end = np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2).T
        row = np.searchsorted(bounds, start, "right") - 1
        shift = shard["start"].to_numpy()[row] - bounds[row]
        ranges = {
            "start": (start + shift).astype(np.int32),
            "end": (end + shift).astype(np.int32),
        }
        yield pa.record_batch({"key": shard["key"].take(row), **ranges})


def _group_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup segments sorted by anchor into shards, never splitting an anchor across shards."""
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        data, bounds = flatten_bytes(rows["content"])
        anchor_bounds = np.append(
            np.flatnonzero(mark_run_starts(rows["anchor"].to_numpy())), rows.num_rows
        )
        chunks = iter_row_chunks(data, bounds[anchor_bounds], shard_bytes)
        shards = [
            rows[anchor_bounds[first] : anchor_bounds[first + len(chunk_bounds) - 1]]
            for first, _, chunk_bounds in chunks
        ]
        yield from shards[:-1]
        carryover = shards[-1:]
    yield from carryover
