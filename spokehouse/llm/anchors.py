"""Split texts into segments so that identical windows get the same partition key wherever they occur.

A window's *anchor* is its minimizer: the minimum hash of its shorter, fixed-length substrings (Roberts et al.,
"Reducing storage requirements for biological sequence comparison", 2004). It depends only on the window's
bytes, and adjacent windows usually share it. A *segment* is a run of consecutive windows with the same anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from spokehouse.llm.batches import mark_run_starts, sliding_uint64_view
from spokehouse.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Small enough to fit in the CPU cache. Also caps the number of windows per segment.
_WINDOWS_PER_BLOCK = 32_768
_POSITION_BITS = 32

# Odd multiplier for Fibonacci hashing: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Parallel arrays with one entry per segment. ``occurrences`` counts the segment's distinct anchor positions."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    occurrences: np.ndarray


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Segments:
    """Split rows into segments that cover each window once. Requires ``8 <= anchor_bytes <= window_bytes``."""
    empty = np.empty((len(Segments._fields), 0), np.int64)
    return Segments(
        *np.concatenate(
            [empty, *_iter_segment_blocks(data, offsets, window_bytes, anchor_bytes)],
            axis=1,
        )
    )


def _iter_segment_blocks(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Iterator[Segments]:
    for block_start in range(0, len(data) - window_bytes + 1, _WINDOWS_PER_BLOCK):
        hashes = _hash_substrings(
            data[block_start : block_start + _WINDOWS_PER_BLOCK + window_bytes - 1],
            anchor_bytes,
        )
        anchor_pos = _sliding_argmin(hashes, window_bytes - anchor_bytes + 1)

        # Also split runs at each row start and at the first window that crosses into the next row.
        is_run_start = mark_run_starts(anchor_pos)
        local_offsets = (
            offsets[
                slice(
                    *np.searchsorted(
                        offsets,
                        [block_start, block_start + len(anchor_pos) + window_bytes],
                    )
                )
            ]
            - block_start
        )
        boundaries = np.concatenate((local_offsets, local_offsets - window_bytes + 1))
        is_run_start[
            boundaries[(boundaries >= 0) & (boundaries < len(is_run_start))]
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        run_lengths = np.diff(run_starts, append=len(is_run_start))
        row = np.searchsorted(offsets, block_start + run_starts, "right") - 1
        within_row = block_start + run_starts + window_bytes <= offsets[row + 1]
        if not within_row.any():
            continue

        row = row[within_row]
        run_starts = run_starts[within_row]
        run_lengths = run_lengths[within_row]
        anchor = hashes[anchor_pos[run_starts]].view(np.int64)
        segment_starts = np.flatnonzero(mark_run_starts(anchor) | mark_run_starts(row))
        yield Segments(
            row[segment_starts],
            block_start + run_starts[segment_starts] - offsets[row[segment_starts]],
            np.add.reduceat(run_lengths, segment_starts),
            anchor[segment_starts],
            np.add.reduceat(mark_run_starts(anchor_pos[run_starts]), segment_starts),
        )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by combining the hashes of its two halves."""

    def mix_bits(values: np.ndarray) -> np.ndarray:
        values = values * _HASH_MULTIPLIER
        values ^= values >> 29
        return values

    hashes = mix_bits(sliding_uint64_view(data)[: len(data) - 7])
    hashed_length = 8
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        hashes = mix_bits(hashes[:-step]) + hashes[step:]
        hashed_length = hashed_length + step
    return mix_bits(hashes)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` hashes, by upper 32 bits and leftmost on ties."""
    keys = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width = current_width + step
    return keys.astype(np.uint32)
