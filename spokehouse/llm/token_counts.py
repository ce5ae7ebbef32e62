"""Count tokens exactly without materializing them, by running a compiled transducer over chunks in parallel.

Each task concatenates its texts and splits them into fixed-size chunks, ignoring word and document
boundaries. Each chunk becomes a *state map* from every possible entry state to an exit state and a
token count. These maps compose associatively, so a prefix scan gives each chunk's actual entry state and
the number of tokens before it (Mytkowicz, Musuvathi and Schulte, "Data-Parallel Finite-State
Machines", 2014). One long text is therefore as fast as many short ones, and no shuffle is needed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8, octet_length

from spokehouse.llm.batches import flatten_bytes, iter_row_chunks
from spokehouse.llm.columns import null_to_empty
from spokehouse.llm.transducer import END_OF_TEXT, START_STATE, Transducer
from spokehouse.llm.vocabulary import WorkerCache
from spokehouse.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_BYTES = 128
_CHUNKS_PER_BATCH = 8_192


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add each text's UTF-8 ``n_bytes`` and its ``n_tokens``; both are zero for null and empty texts.

    The count matches ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation: a special
    token appearing literally in a text counts as one token. Invalid UTF-8 counts as replacement characters.

    Args:
        tokenizer_path: Path to a byte-level BPE file in ``tokenizers`` format. Defaults to the one in ``TOKENIZER_DIR``.
    """
    transducer_cache = WorkerCache(docs.sparkSession, tokenizer_path, Transducer)

    @arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(count_batch_tokens(transducer_cache.get(), texts))

    text = null_to_empty("text")
    n_bytes = octet_length(text).cast("long")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": n_tokens(make_valid_utf8(text))}
    )


def count_batch_tokens(
    transducer: Transducer, texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> np.ndarray:
    """Return the token count of each text in a batch."""
    counts = np.zeros(len(texts), np.int64)
    batch_bytes = chunk_bytes * _CHUNKS_PER_BATCH
    for first_row, data, bounds in iter_row_chunks(
        *flatten_bytes(texts), 8 * batch_bytes
    ):
        transducer.forget_if_large()
        symbols = np.insert(data, bounds[1:], END_OF_TEXT)
        state = START_STATE
        running_total = 0
        cumulative_counts = []
        for offset in range(0, len(symbols), batch_bytes):
            state, text_end_counts, batch_total = _scan_symbols(
                transducer, symbols[offset : offset + batch_bytes], state, chunk_bytes
            )
            cumulative_counts.append(running_total + text_end_counts)
            running_total += batch_total
        counts[first_row : first_row + len(bounds) - 1] = np.diff(
            np.concatenate(cumulative_counts), prepend=0
        )
    return counts


def _scan_symbols(
    transducer: Transducer, symbols: np.ndarray, state: int, chunk_bytes: int
) -> tuple[int, np.ndarray, int]:
    """Scan ``symbols`` and return the final state, the cumulative token count at each text end, and the total."""
    chunks = np.pad(
        symbols, (0, -len(symbols) % chunk_bytes), constant_values=END_OF_TEXT
    ).reshape(-1, chunk_bytes)
    entry_states, exit_indices, counts = _build_state_maps(transducer, chunks, state)
    exit_indices, counts = _compose_prefixes(exit_indices, counts)
    resolved_states = entry_states[
        np.arange(len(entry_states)), np.append(0, exit_indices[:, 0])
    ]
    token_offsets = np.append(0, counts[:, 0])

    chunk_index, offset = np.divmod(np.flatnonzero(symbols == END_OF_TEXT), chunk_bytes)
    text_end_chunks, lane = np.unique(chunk_index, return_inverse=True)
    _, step_counts = _run_transducer(
        transducer, chunks[text_end_chunks], resolved_states[text_end_chunks]
    )
    return (
        resolved_states[-1],
        token_offsets[chunk_index] + step_counts.cumsum(axis=0)[offset, lane],
        token_offsets[-1],
    )


def _build_state_maps(
    transducer: Transducer, chunks: np.ndarray, state: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each chunk's entry states, exit states (as indices into the next chunk's entries) and token counts.

    Each chunk is run from the start state, then from every possible exit state of the previous chunk.
    The transducer's states converge within a word, so a chunk almost never needs more than two entries.
    """
    entry_states = [np.full(len(chunks) + 1, START_STATE, np.int32)]
    exit_indices = []
    counts = []
    entry_states[0][0] = state
    while len(lanes := np.flatnonzero(entry_states[-1][:-1] >= 0)):
        exit_states, step_counts = _run_transducer(
            transducer, chunks[lanes], entry_states[-1][lanes]
        )
        candidate_states = np.stack(
            [*(entry[lanes + 1] for entry in entry_states), exit_states]
        )
        next_entry_index = (candidate_states == exit_states).argmax(axis=0)
        for columns, values in (
            (exit_indices, next_entry_index),
            (counts, step_counts.sum(axis=0)),
        ):
            columns.append(np.zeros(len(chunks), np.int64))
            columns[-1][lanes] = values
        is_new = next_entry_index == len(entry_states)
        entry_states.append(np.full(len(chunks) + 1, -1, np.int32))
        entry_states[-1][lanes[is_new] + 1] = exit_states[is_new]
    return (
        np.stack(entry_states, axis=1),
        np.stack(exit_indices, axis=1),
        np.stack(counts, axis=1),
    )


def _compose_prefixes(
    exit_indices: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose the chunks' state maps in place with an inclusive prefix scan, doubling the stride at each step."""
    stride = 1
    while stride < len(exit_indices):
        prefix_exits = exit_indices[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], prefix_exits, axis=1
        )
        exit_indices[stride:] = np.take_along_axis(
            exit_indices[stride:], prefix_exits, axis=1
        )
        stride *= 2
    return exit_indices, counts


def _run_transducer(
    transducer: Transducer, chunks: np.ndarray, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run all chunks in lockstep, returning their final states and the token counts by step and chunk."""
    step_counts = np.empty(chunks.shape[::-1], np.int16)
    for step, symbols in enumerate(np.ascontiguousarray(chunks.T)):
        states, step_counts[step] = transducer.step(states, symbols)
    return states, step_counts
