"""Assign documents to shards balanced by byte size, co-locating documents of the same group.

Groups are scheduled longest first, each to the least-loaded shard (Graham, "Bounds on Multiprocessing
Timing Anomalies", 1969). Groups of equal size are interchangeable, so the heap needs only a histogram of
group sizes, and ``n`` bytes allow at most ``sqrt(2 n)`` distinct sizes. The groups themselves are never
collected to the driver: a group's rank among those of the same size determines its shard.
"""

from __future__ import annotations

import heapq
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2, unhex

from spokehouse.functions import ColumnOrName
from spokehouse.llm.columns import null_to_empty
from spokehouse.llm.rows import nest_row, row_key, unnest_row
from spokehouse.operators.joins import salted_join
from spokehouse.operators.ordered import with_row_number, with_running_totals
from spokehouse.runtime.scratch import materialize

# Storage overhead of each document's length field.
RECORD_OVERHEAD_BYTES = 8


def assign_shards(
    docs: DataFrame, n_shards: int, group: ColumnOrName = "text"
) -> DataFrame:
    """Build a manifest with one row per document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Rows with the same ``group`` share a shard, with null treated as empty. Two shards differ in size by
    at most the smallest group in the larger one, so only a group exceeding the average shard size can
    cause significant skew. ``slot`` is the zero-based row number within a shard, ordered by ``doc_id``.
    A null text has zero bytes and checksum 0. No text is shuffled.
    """
    text = null_to_empty("text")
    sized_docs = _with_group_and_size(
        docs, group, key=row_key(), text_crc32=crc32(text.cast("binary"))
    )
    metadata = materialize(sized_docs.drop("row"))
    assigned = materialize(
        salted_join(
            metadata, _assign_groups_to_shards(metadata, n_shards), ["group"]
        ).drop("group")
    )
    numbered = with_row_number(assigned, "slot", ["key"], restart_on=["shard"])
    return numbered.select(
        "key.doc_id", "size", "text_crc32", "shard", (col("slot") - 1).alias("slot")
    )


def write_shards(
    docs: DataFrame, path: str, n_shards: int, group: ColumnOrName = "text"
) -> None:
    """Write documents to new ``path/shard=N`` partitions, using the same assignment as :func:`assign_shards`.

    Multiple tasks write each shard. Reading its files in filename order yields the rows in slot order.
    """
    sized_docs = _with_group_and_size(docs, group, key=row_key())
    sizes = materialize(sized_docs.select("group", "size"))
    assigned = salted_join(
        sized_docs, _assign_groups_to_shards(sizes, n_shards), ["group"], keys=sizes
    )
    unnest_row(assigned.orderBy("shard", "key"), shard=col("shard")).write.partitionBy(
        "shard"
    ).parquet(path)


def schedule_longest_first(
    size_counts: Iterable[tuple[int, int]], n_shards: int
) -> Iterator[Counter[int]]:
    """Yield the number of groups assigned per shard for each (size, count) pair, given in descending size order.

    Equivalent to assigning one group at a time and breaking ties by lowest shard id, but the running
    time does not grow with the counts.
    """
    heap = [(0, shard) for shard in range(n_shards)]
    for size, count in size_counts:
        groups_per_shard: Counter[int] = Counter()
        # Water-filling: assign groups in bulk to bring the least-loaded shards up to a common load.
        underloaded, total_load = [], size * count
        while heap and heap[0][0] * len(underloaded) < total_load:
            underloaded.append(heapq.heappop(heap))
            total_load += underloaded[-1][0]
        for load, shard in underloaded:
            groups_per_shard[shard] = (total_load // len(underloaded) - load) // size
            heapq.heappush(heap, (load + groups_per_shard[shard] * size, shard))
        for _ in range(count - groups_per_shard.total()):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + size, shard))
            groups_per_shard[shard] += 1
        yield +groups_per_shard


def _with_group_and_size(
    docs: DataFrame, group: ColumnOrName, **extra_cols
) -> DataFrame:
    size = octet_length(null_to_empty("text")).cast("long") + RECORD_OVERHEAD_BYTES
    return nest_row(
        docs, group=unhex(sha2(null_to_empty(group), 256)), size=size, **extra_cols
    )


def _assign_groups_to_shards(doc_sizes: DataFrame, n_shards: int) -> DataFrame:
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    groups = materialize(doc_sizes.groupBy("group").agg(F.sum("size").alias("load")))
    ranked = with_running_totals(groups, ["load"], ["group"], rank=lit(1))
    planned = salted_join(
        ranked, _plan_shard_assignments(groups, n_shards), ["load"], keys=groups
    )
    assignment_index = F.size(
        F.filter("last_ranks", lambda last_rank: last_rank < col("rank"))
    )
    return planned.select("group", col("takers")[assignment_index].alias("shard"))


def _plan_shard_assignments(groups: DataFrame, n_shards: int) -> DataFrame:
    """For each group size (``load``), return the target shards (``takers``) and the last rank assigned to each."""
    histogram = (
        groups.groupBy("load").count().toArrow().sort_by([("load", "descending")])
    )
    size_counts = zip(histogram["load"].to_pylist(), histogram["count"].to_pylist())
    offsets = array("i", [0])
    shard_ids = array("i")
    last_ranks = array("q")
    for groups_per_shard in schedule_longest_first(size_counts, n_shards):
        shard_ids.extend(groups_per_shard)
        last_ranks.extend(accumulate(groups_per_shard.values()))
        offsets.append(len(shard_ids))
    columns = {
        "load": histogram["load"],
        "takers": pa.ListArray.from_arrays(offsets, pa.array(shard_ids, pa.int32())),
        "last_ranks": pa.ListArray.from_arrays(
            offsets, pa.array(last_ranks, pa.int64())
        ),
    }
    return groups.sparkSession.createDataFrame(pa.table(columns))
