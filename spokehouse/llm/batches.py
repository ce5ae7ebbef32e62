"""NumPy views of Arrow batches for executor-side code, with chunking to limit memory usage."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from spokehouse.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the data buffer and the row offsets for an array of non-null strings."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_row_chunks(
    data: np.ndarray, offsets: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row index, data, offsets) for chunks of about ``chunk_size`` elements, without splitting rows."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + chunk_size, "right")) - 1,
        )
        yield start, data[offsets[start] : offsets[end]], offsets[
            start : end + 1
        ] - offsets[start]
        start = end


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets, starting at zero."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def positions_in_runs(is_run_start: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run."""
    index = np.arange(len(is_run_start))
    return index - np.maximum.accumulate(index * is_run_start)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset, including ``len(data)``, zero-padded past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def gather_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Copy the given byte ranges, which may overlap, into an Arrow array."""
    view = memoryview(data)
    joined = b"".join(
        view[start:end]
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    )
    return unflatten_bytes(np.frombuffer(joined, np.uint8), lengths_to_offsets(lengths))
