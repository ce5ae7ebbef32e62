"""Build a shard's suffix array by induced sorting (SA-IS), and its permuted longest-common-prefix (PLCP) array.

See Nong, Zhang and Chan, "Two Efficient Algorithms for Linear Time Suffix Array Construction" (2011),
and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009). A suffix is *S-type*
if it sorts before the next one and *L-type* otherwise; an *LMS* suffix is the leftmost in an S-type run.
"""

from __future__ import annotations

import numpy as np

from spokehouse.llm.batches import (
    mark_run_starts,
    positions_in_runs,
    sliding_uint64_view,
)
from spokehouse.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_PENDING_SLOT = -1

# Block size limits for vectorized scans. Below the minimum, a scan falls back to a scalar loop.
_MAX_BLOCK_SIZE = 65_536
_MIN_BLOCK_SIZE = 64


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order."""
    text = np.zeros(len(data) + 1, np.int16)
    np.add(data, 1, out=text[:-1], dtype=np.int16)
    return _sort_suffixes(text, 257)[1:]


def compute_permuted_lcp(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position, return the common prefix length of its suffix and the preceding suffix in ``order``.

    Bytes are compared only at irreducible positions, where the two suffixes are preceded by different
    bytes. Everywhere else the value is that of the previous position minus one.
    """
    size = len(data)
    position = np.arange(size, dtype=np.int32)
    predecessor = np.full(size, size, np.int32)
    predecessor[order[1:]] = order[:-1]
    preceding_byte = np.concatenate(([-1], data), dtype=np.int16)
    irreducible = np.flatnonzero(
        preceding_byte[:-1] != preceding_byte.take(predecessor)
    )
    match_end = np.zeros(size, np.int32)
    match_end[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, predecessor[irreducible]
    )
    return np.maximum.accumulate(match_end) - position


def _sort_suffixes(text: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Return the suffix array of ``text``. Symbols must be below ``alphabet_size`` and end in a unique zero sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.concatenate(([False], is_s_type[1:] & ~is_s_type[:-1]))
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)
    induce = _InducedSorter(text, is_s_type, alphabet_size)

    initial_order = induce(
        lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    sorted_lms = initial_order[is_lms.take(initial_order)]
    del initial_order
    ranks = _rank_lms_substrings(text, lms_positions, sorted_lms)
    if (n_ranks := int(ranks.max()) + 1) < len(lms_positions):
        sorted_lms = lms_positions[_sort_suffixes(ranks, n_ranks)]
    return induce(sorted_lms)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. The type of a run of equal symbols depends on the symbol after it."""
    starts = np.flatnonzero(mark_run_starts(text))
    symbols = text[starts]
    return np.repeat(
        np.append(symbols[:-1] < symbols[1:], True), np.diff(starts, append=len(text))
    )


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring (from one LMS position to the next), in text order."""
    by_position = np.empty(len(text), np.int32)
    by_position[lms_positions] = np.diff(lms_positions, append=lms_positions[-1])
    lengths = by_position[sorted_lms]
    is_new_rank = mark_run_starts(lengths)
    tied, offset = np.flatnonzero(~is_new_rank), 0
    while len(tied):
        differs = text[sorted_lms[tied] + offset] != text[sorted_lms[tied - 1] + offset]
        is_new_rank[tied[differs]] = True
        tied = tied[~differs & (lengths[tied] > offset)]
        offset = offset + 1
    by_position[sorted_lms] = np.cumsum(is_new_rank) - 1
    return by_position[lms_positions]


class _InducedSorter:
    """Induces the full suffix order from an LMS order: L-type in a forward scan, S-type in a backward scan."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray, alphabet_size: int):
        type_counts = np.bincount(2 * text + is_s_type, minlength=2 * alphabet_size)
        self._text = text
        self._bucket_ends = np.cumsum(type_counts)[1::2]
        self._holds_smaller = np.repeat(
            np.tile([False, True], alphabet_size), type_counts
        )
        # Bucket of each preceding suffix, or -1 if the scan skips it. The backward scan numbers buckets in reverse.
        self._larger_before = np.roll(np.where(is_s_type, -1, text), 1)
        self._smaller_before = np.roll(
            np.where(is_s_type, alphabet_size - 1 - text, -1), 1
        )
        self._smaller_before[0] = -1

    def __call__(self, lms_positions: np.ndarray) -> np.ndarray:
        size, ends = len(self._text), self._bucket_ends
        # Suffix 0 has no preceding suffix, so it is a safe placeholder for slots that the first scan must skip.
        order = self._holds_smaller.astype(np.int32) + _PENDING_SLOT
        buckets = self._text[lms_positions[::-1]]
        order[ends[buckets] - 1 - positions_in_runs(mark_run_starts(buckets))] = (
            lms_positions[::-1]
        )
        _induce_scan(order, self._larger_before, np.concatenate(([0], ends[:-1])))

        order[1:][self._holds_smaller[1:]] = _PENDING_SLOT
        order = order[::-1].copy()
        _induce_scan(order, self._smaller_before, size - ends[::-1])
        return order[::-1]


def _induce_scan(
    order: np.ndarray, preceding_bucket: np.ndarray, next_slot: np.ndarray
) -> None:
    """Scan ``order``, inserting the suffix that precedes each entry into the next free slot of its bucket.

    Slots before the first pending slot are independent, so they are processed as one vectorized block.
    """
    slots = memoryview(order)
    buckets = memoryview(preceding_bucket)
    free_slots = memoryview(next_slot)
    position, block_size = 0, _MAX_BLOCK_SIZE
    while position < len(order):
        block = order[position : position + block_size]
        if block[first_pending := int(block.argmin())] == _PENDING_SLOT:
            block = block[:first_pending]
        block_size = min(2 * len(block) + 8 * _MIN_BLOCK_SIZE, _MAX_BLOCK_SIZE)
        if len(block) < _MIN_BLOCK_SIZE:
            for suffix in slots[position : position + _MIN_BLOCK_SIZE]:
                if (bucket := buckets[suffix]) >= 0:
                    slots[free_slots[bucket]] = suffix - 1
                    free_slots[bucket] += 1
            position += _MIN_BLOCK_SIZE
            continue

        targets = preceding_bucket.take(block)
        active_indices = (targets >= 0).nonzero()[0]
        sort_keys = targets.take(active_indices).astype(np.int64) << 32 | active_indices
        sort_keys.sort()
        targets = sort_keys >> 32
        order[next_slot.take(targets) + positions_in_runs(mark_run_starts(targets))] = (
            block.take(sort_keys & 0xFFFFFFFF) - 1
        )
        np.add.at(next_slot, targets, 1)
        position += len(block)


def _common_prefix_lengths(
    data: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each pair of suffixes, comparing eight bytes at a time."""
    uint64_view = sliding_uint64_view(data)
    max_lengths = len(data) - np.maximum(a, b)
    lengths = np.zeros(len(a), np.int64)
    active_pairs = np.arange(len(a))
    offset = 0
    while len(active_pairs):
        difference = (
            uint64_view[a[active_pairs] + offset]
            ^ uint64_view[b[active_pairs] + offset]
        )
        lengths[active_pairs] += np.bitwise_count(~difference & (difference - 1)) >> 3
        offset += 8
        active_pairs = active_pairs[
            (difference == 0) & (max_lengths[active_pairs] > offset)
        ]
    return np.minimum(lengths, max_lengths)
