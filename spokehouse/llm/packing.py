"""Pack tokenised documents into as few training sequences as possible, splitting only those that are too long.

Sequences are filled one at a time with the combination of remaining lengths that leaves the least slack
(Fleszar and Hindi, "New heuristics for one-dimensional bin-packing", 2002). Pieces of equal length are
interchangeable, so the search needs only a histogram with at most ``capacity`` entries and is global
at any corpus size. Each piece is then assigned a position based on its rank among pieces of the same length.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from spokehouse.llm.batches import (
    lengths_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    iter_row_chunks,
)
from spokehouse.llm.columns import null_to_empty
from spokehouse.llm.encoding import WordEncoder
from spokehouse.llm.rows import nest_row, unnest_row
from spokehouse.llm.vocabulary import WorkerCache
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.ordered import with_row_number
from spokehouse.runtime.scratch import materialize
from spokehouse.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_BYTES_PER_BATCH = 4 * 1024 * 1024

_PLACEMENT_SCHEMA = "length long, ranks_before long, per_sequence long, sequences long, first_sequence long, first_offset long"


def tokenise_and_split(
    docs: DataFrame, capacity: int, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it into pieces of ``capacity`` tokens.

    Only a document's first piece may be shorter; a null or empty text produces just the end token.
    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers). Duplicate rows produce duplicate pieces.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    encoder = WorkerCache(docs.sparkSession, tokenizer_path, WordEncoder)
    piece_fields = StructType.fromDDL("piece int, start long, length long, ids binary")
    schema = StructType([docs.select("doc_id").schema[0], *piece_fields]).toNullable()
    return docs.select("doc_id", null_to_empty("text")).mapInArrow(
        partial(_tokenise_and_split_batches, encoder, capacity, end_id), schema
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``. Pieces are contiguous within a sequence.

    ``pieces`` requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. All other columns
    are carried through the sort, so drop ``ids`` if only the layout is needed.
    """
    nested_pieces = materialize(nest_row(pieces, length=col("length").cast("long")))
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(nested_pieces.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )

    hashed = nested_pieces.withColumn("lot", xxhash64("row.doc_id", "row.piece"))
    ranked = with_row_number(hashed, "rank", ["lot"], restart_on=["length"])
    placements = materialize(
        pieces.sparkSession.createDataFrame(
            list(_plan_placements(length_counts, capacity)), _PLACEMENT_SCHEMA
        )
    )
    slot_index = col("rank") - 1 - col("ranks_before")
    n_sequences = col("sequences")
    assigned = lookup_join(ranked, placements, ["length"], "inner").filter(
        (slot_index >= 0) & (slot_index < col("per_sequence") * n_sequences)
    )
    # Assign round-robin so that adjacent ranks, such as duplicate documents, go to different sequences where possible.
    return unnest_row(
        assigned,
        sequence_id=col("first_sequence") + slot_index % n_sequences,
        offset=col("first_offset")
        + call_function("div", slot_index, n_sequences) * col("length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    grouped = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return grouped.select(
        "sequence_id", concatenated_ids, "parts.doc_id", "parts.offset"
    ).toDF("sequence_id", "ids", "doc_ids", "offsets")


def minimum_slack_patterns(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield packing patterns (combinations of lengths) and their sequence counts until all pieces are packed.

    Each pattern includes the longest remaining piece, which is the hardest to place. A pattern stays
    optimal while enough pieces of its lengths remain, so all its repetitions are subtracted at once.
    """
    remaining = Counter(dict(sorted(length_counts.items(), reverse=True)))
    while remaining := +remaining:
        max_length = next(iter(remaining))
        pattern = _solve_subset_sum(
            {**remaining, max_length: remaining[max_length] - 1}, capacity - max_length
        )
        pattern[max_length] += 1
        n_sequences = min(
            remaining[length] // count for length, count in pattern.items()
        )
        remaining.subtract(
            {length: count * n_sequences for length, count in pattern.items()}
        )
        yield pattern, n_sequences


def _solve_subset_sum(length_counts: Mapping[int, int], max_sum: int) -> Counter[int]:
    """Return the lengths with the largest sum up to ``max_sum``, using a bitset where bit ``s`` marks sum ``s`` reachable.

    Lengths are expected longest first. The search stops at an exact fit, which saves short pieces for later gaps.
    """
    reachable, mask, steps = 1, (2 << max_sum) - 1, []
    for length, count in length_counts.items():
        for _ in range(min(count, max_sum // length)):
            steps.append((length, reachable))
            reachable |= (reachable << length) & mask
        if reachable >> max_sum:
            break

    selected: Counter[int] = Counter()
    remaining_sum = reachable.bit_length() - 1
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> remaining_sum & 1:
            selected[length] += 1
            remaining_sum -= length
    return selected


def _plan_placements(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield one row per pattern and length, mapping a range of piece ranks to sequences and offsets."""
    assigned_counts: Counter[int] = Counter()
    first_sequence = 0
    for pattern, n_sequences in minimum_slack_patterns(length_counts, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, assigned_counts[
                length
            ], count, n_sequences, first_sequence, offset
            assigned_counts[length] += count * n_sequences
            offset += count * length
        first_sequence += n_sequences


def _tokenise_and_split_batches(
    encoder: WorkerCache[WordEncoder],
    capacity: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Disable tokeniser parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for batch in batches:
        for first_row, data, byte_offsets in iter_row_chunks(
            *flatten_bytes(batch[1]), _BYTES_PER_BATCH
        ):
            ids, id_offsets = encoder.get().encode(data, byte_offsets)
            ids = np.insert(ids, id_offsets[1:], end_id)
            n_tokens = np.diff(id_offsets) + 1
            n_pieces = -(-n_tokens // capacity)
            row_index = np.repeat(np.arange(len(n_tokens)), n_pieces)
            piece_index = (
                np.arange(len(row_index)) - lengths_to_offsets(n_pieces)[row_index]
            )
            end = (
                n_tokens[row_index] - (n_pieces[row_index] - 1 - piece_index) * capacity
            )
            start = np.maximum(end - capacity, 0)
            id_bytes = unflatten_bytes(
                ids.astype("<u4", copy=False).view(np.uint8),
                4 * lengths_to_offsets(end - start),
            )
            columns = [
                batch[0].take(first_row + row_index),
                piece_index.astype(np.int32),
                start,
                end - start,
                id_bytes,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )
