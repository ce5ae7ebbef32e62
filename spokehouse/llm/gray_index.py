"""Find near-duplicate 64-bit fingerprints by Hamming distance, using a hierarchical index in Gray code order.

Neighbours in Gray code order share most leading bits. Each node covers a range of fingerprints and stores
masks of the bits that are set (``ones``) or unset (``zeros``) in all of them; a parent stores the AND of its
children's masks. Conflicting bits between two nodes give a lower bound on the distance between their members.
The bound never decreases with depth, so a node pair is pruned as soon as it exceeds the threshold (Tang
et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce", 2015).

The upper levels are DataFrames traversed with joins. Their leaves are fixed-size pages of fingerprints,
so even dense clusters are split evenly. Each task searches one pair of pages at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_count,
    bitwise_not,
    call_function,
    col,
    collect_list,
    floor,
    lit,
    sort_array,
    struct,
)

from spokehouse.llm.columns import build_struct
from spokehouse.operators.ordered import with_row_number
from spokehouse.runtime.scratch import materialize
from spokehouse.runtime.session import task_slots
from spokehouse.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_FAN_OUT = 16
_PAGE_SIZES = (4_096, 1_048_576)
_PAIRS_PER_BATCH = 16_384

Level = tuple[np.ndarray, np.ndarray]


def gray_rank(fingerprint: Column) -> Column:
    """Return a 64-bit sort key that orders fingerprints by their position in the reflected Gray code."""
    rank = aggregate(
        lit([1, 2, 4, 8, 16, 32]),
        fingerprint,
        lambda bits, shift: bits.bitwiseXOR(
            call_function("shiftrightunsigned", bits, shift)
        ),
    )
    return rank.bitwiseXOR(lit(-(2**63)))


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int | None = None
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within ``max_distance`` bits.

    Each task reduces its pairs to a spanning forest, so dense clusters produce few edges.

    Args:
        fingerprints: A materialized DataFrame with a ``fingerprint`` column of distinct, non-null longs.
        page_size: Fingerprints per page. Affects performance only. Defaults to about one page per
            task slot, clamped to limit the memory used by a pair of pages.
    """
    n_fingerprints = fingerprints.count()
    n_slots = task_slots(fingerprints.sparkSession)
    page_size = page_size or min(
        max(n_fingerprints // n_slots + 1, _PAGE_SIZES[0]), _PAGE_SIZES[1]
    )
    n_pages = max(1, -(-n_fingerprints // page_size))
    pages = _build_pages(fingerprints, page_size)

    def select_members(side: str) -> DataFrame:
        return pages.select(
            col("node").alias(side), col("members").alias(f"{side}_members")
        )

    with_left = _find_candidate_page_pairs(pages, n_pages, max_distance).join(
        select_members("left"), "left"
    )
    page_pairs = with_left.repartition(min(n_pages, n_slots), "right").join(
        select_members("right"), "right"
    )
    return page_pairs.mapInArrow(partial(_link_pages, max_distance), "a long, b long")


def _build_pages(fingerprints: DataFrame, page_size: int) -> DataFrame:
    fingerprint = col("fingerprint")
    ranked = with_row_number(
        fingerprints.select(fingerprint, gray_rank(fingerprint).alias("rank")),
        "place",
        ["rank"],
    )
    sorted_members = sort_array(
        collect_list(build_struct(place=col("place"), fingerprint=fingerprint))
    )
    return materialize(
        ranked.groupBy(floor((col("place") - 1) / page_size).alias("node")).agg(
            bit_and(fingerprint).alias("ones"),
            bit_and(bitwise_not(fingerprint)).alias("zeros"),
            sorted_members["fingerprint"].alias("members"),
        )
    )


def _find_candidate_page_pairs(
    pages: DataFrame, n_pages: int, max_distance: int
) -> DataFrame:
    """Return the page pairs (``left`` <= ``right``) that are not pruned at any level of the index."""
    parent = floor(col("node") / _FAN_OUT)
    levels = [pages.drop("members")]
    while _FAN_OUT ** len(levels) < n_pages:
        mask_aggs = [bit_and(name).alias(name) for name in ("ones", "zeros")]
        levels.append(
            materialize(levels[-1].groupBy(parent.alias("node")).agg(*mask_aggs))
        )

    a, b = col("a"), col("b")
    min_distance = bit_count(
        a["ones"].bitwiseAND(b["zeros"]).bitwiseOR(a["zeros"].bitwiseAND(b["ones"]))
    )
    pairs = pages.sparkSession.range(1).select(
        col("id").alias("left"), col("id").alias("right")
    )
    for level in reversed(levels):
        children = level.select(parent, struct("node", "ones", "zeros"))
        child_pairs = pairs.join(children.toDF("left", "a"), "left").join(
            children.toDF("right", "b"), "right"
        )
        candidates = child_pairs.filter(
            (a["node"] <= b["node"]) & (min_distance <= max_distance)
        )
        pairs = candidates.select(a["node"].alias("left"), b["node"].alias("right"))
    return materialize(pairs)


def _link_pages(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            left, right = (
                batch[f"{side}_members"][row].values.to_numpy()
                for side in ("left", "right")
            )
            same_page = batch["left"][row] == batch["right"][row]
            members = left if same_page else np.concatenate((left, right))
            parents = np.arange(len(members))
            for a, b in _find_near_pairs(left, right, same_page, max_distance):
                _union_sets(parents, a, b + len(members) - len(right))
            non_roots = np.flatnonzero(parents != np.arange(len(members)))
            yield pa.record_batch(
                {"a": members[non_roots], "b": members[_find_roots(parents, non_roots)]}
            )


def _find_near_pairs(
    left: np.ndarray, right: np.ndarray, same_page: bool, max_distance: int
) -> Iterator[Level]:
    """Yield index pairs within ``max_distance``, traversing both pages' binary trees depth-first to limit memory."""
    height = max(1, (max(len(left), len(right)) - 1).bit_length())
    left_levels = _build_tree_levels(left, height)
    right_levels = _build_tree_levels(right, height)
    stack = [(height - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, a, b = stack.pop()
        a = np.concatenate((2 * a, 2 * a, 2 * a + 1, 2 * a + 1))
        b = np.concatenate((2 * b, 2 * b + 1) * 2)
        (a_ones, a_zeros), (b_ones, b_zeros) = left_levels[level], right_levels[level]
        within_distance = (
            np.bitwise_count(a_ones[a] & b_zeros[b] | a_zeros[a] & b_ones[b])
            <= max_distance
        )
        candidates = np.flatnonzero(
            within_distance & (a <= b) if same_page else within_distance
        )
        for start in range(0, len(candidates), _PAIRS_PER_BATCH):
            batch = candidates[start : start + _PAIRS_PER_BATCH]
            if level:
                stack.append((level - 1, a[batch], b[batch]))
            else:
                yield a[batch], b[batch]


def _build_tree_levels(page: np.ndarray, height: int) -> list[Level]:
    """Build the (ones, zeros) masks for each level, leaves first. Padding sets both masks so it never matches."""
    bits = page.view(np.uint64)
    padding = np.full(2**height - len(page), 2**64 - 1, np.uint64)
    levels = [(np.concatenate((bits, padding)), np.concatenate((~bits, padding)))]
    while len(levels) < height:
        ones, zeros = levels[-1]
        levels.append((ones[::2] & ones[1::2], zeros[::2] & zeros[1::2]))
    return levels


def _union_sets(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while len(a):
        a = _find_roots(parents, a)
        b = _find_roots(parents, b)
        roots_differ = a != b
        a, b = a[roots_differ], b[roots_differ]
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(grandparents := parents[parents[nodes]], parents[nodes]):
        parents[nodes] = grandparents
    return grandparents
