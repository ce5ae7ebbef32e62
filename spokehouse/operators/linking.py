"""Group linked rows into chains or connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, greatest, least, lit

from spokehouse.operators.joins import (
    fits_broadcast,
    lookup_join,
    salted_join,
    union_all,
)
from spokehouse.runtime.scratch import LoopState, materialize_and_cleanup, materialize

# Broadcast pointer jumps per Spark job; each job multiplies the depth a pointer spans by this value plus one.
_JUMPS_PER_PASS = 5


def find_roots(edges: DataFrame, parent: str, child: str) -> DataFrame:
    """Return each child in an acyclic edge table as ``node``, with its ``root`` and its ``depth`` below that root.

    Uses pointer jumping, so the number of jobs is logarithmic in the length of the longest chain,
    and only unresolved nodes are rewritten. The root of a large tree becomes a hot join key,
    so either the pointers are broadcast or that key is salted.
    ``edges`` is read several times and should be materialized.
    """
    unresolved_df = edges.select(
        col(child).alias("node"),
        col(parent).alias("root"),
        lit(1).cast("long").alias("depth"),
        lit(False).alias("arrived"),
    )
    jump_cols = [
        col("node"),
        coalesce("next_root", "root").alias("root"),
        (col("depth") + coalesce("next_depth", lit(0))).alias("depth"),
        coalesce("next_arrived", lit(True)).alias("arrived"),
    ]
    resolved_dfs: list[DataFrame] = []
    while True:
        pointers = union_all([*resolved_dfs, unresolved_df]).toDF(
            "root", "next_root", "next_depth", "next_arrived"
        )
        if fits_broadcast(pointers):
            for _ in range(_JUMPS_PER_PASS):
                unresolved_df = unresolved_df.join(
                    broadcast(pointers), "root", "left"
                ).select(jump_cols)
        else:
            unresolved_df = salted_join(unresolved_df, pointers, ["root"]).select(
                jump_cols
            )
        updated_df = materialize(unresolved_df)
        resolved_dfs.append(updated_df.filter("arrived"))
        unresolved_df = updated_df.filter(~col("arrived"))
        if unresolved_df.isEmpty():
            return union_all(resolved_dfs).drop("arrived")


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` with the minimum node id of its ``component``. That minimum node itself is omitted.

    Each pass attaches every node to its minimum neighbour and contracts the resulting trees,
    which at least halves the number of remaining nodes every two passes.
    """
    return materialize_and_cleanup(
        edges.sparkSession, lambda: _contract_edges(edges.select(src_col, dst_col))
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    def to_undirected(pairs: DataFrame) -> DataFrame:
        endpoints = pairs.select(
            least(*pairs.columns).alias("low"), greatest(*pairs.columns).alias("high")
        )
        return endpoints.filter(col("low") != col("high")).distinct()

    contractions = []
    with LoopState() as loop_state:
        remaining_edges = loop_state.replace(to_undirected(edges))
        while not contractions or not remaining_edges.isEmpty():
            parent_edges = materialize(
                remaining_edges.groupBy("high").agg(F.min("low").alias("low"))
            )
            roots = find_roots(parent_edges, parent="low", child="high").select(
                "node", "root"
            )
            contractions.append(roots)
            relabelled_df = remaining_edges
            for endpoint in ("low", "high"):
                joined_df = lookup_join(
                    relabelled_df,
                    roots.withColumnRenamed("node", endpoint),
                    [endpoint],
                    keys=remaining_edges,
                )
                relabelled_df = joined_df.withColumn(
                    endpoint, coalesce("root", endpoint)
                ).drop("root")
            remaining_edges = loop_state.replace(to_undirected(relabelled_df))

    node_roots = union_all(contractions)
    if len(contractions) > 1:
        node_roots = find_roots(node_roots, parent="root", child="node")
    return node_roots.select("node", col("root").alias("component"))
