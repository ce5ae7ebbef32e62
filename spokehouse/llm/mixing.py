"""Mix sources to target weights by repeating and sampling whole documents.

Each source first contributes as many full epochs as fit its target. The rest is a weighted sample without
replacement (Efraimidis and Spirakis, "Weighted random sampling with a reservoir", 2006): each document's
sampling key is an exponential variate divided by its quality, and the lowest keys are selected until
their sizes add up to the remainder. Only keys and sizes are sorted, in evenly sized partitions regardless
of source skew. The documents are then joined to one cutoff key per source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from spokehouse.functions import ColumnOrName, as_column
from spokehouse.functions.numbers import total
from spokehouse.llm.columns import count_matches, null_to_empty, build_struct
from spokehouse.llm.rows import nest_row, unnest_row
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.ordered import with_row_number, with_running_totals
from spokehouse.runtime.scratch import materialize

# Documents with unknown or zero quality are sampled last, but can still fill a budget.
_MIN_QUALITY = 1e-9

_UNIFORM_STEPS = 2**52


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    sources = materialize(docs.select("source").distinct())
    numbered = with_row_number(sources, "position", [asc_nulls_last("source")])
    cycle_index = ((col("position") - 1) % len(weight_cycle)).cast("int")
    return numbered.select(
        "source",
        lit([float(weight) for weight in weight_cycle])[cycle_index].alias("weight"),
    )


def plain_text_score(text: ColumnOrName = "text") -> Column:
    """Return a cheap quality score: 1 for plain prose, 0.5 at one run of markup symbols per 100 bytes."""
    markup_runs = count_matches(text, r"[#*$%&|<>!]+")
    return 1 / (1 + 100 * markup_runs / (octet_length(null_to_empty(text)) + 1))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: ColumnOrName,
    quality: ColumnOrName,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size`` and ``target``, and its ``copies`` in the mix.

    The budget is ``budget_share`` of the total size, split across sources by weight. Each target is capped
    at ``max_epochs`` times the source's size, and the excess is redistributed by weight. Each source's
    output is within half a document of its target. The result is deterministic for a given input and ``seed``.

    A null source is treated as its own source. Sources without a positive weight and documents with a
    null or zero size get zero copies. Duplicate rows get the same sampling key, and as many of them
    are selected as fit the budget.

    Args:
        weights: Rows of ``source`` and ``weight``.
        size: A document's token or word count.
        quality: Relative sampling weight, for instance a classifier's score.
    """
    plan = _build_mix_plan(docs, weights, size, quality, budget_share, max_epochs, seed)
    return unnest_row(
        plan,
        **{name: col(name) for name in ("size", "source_size", "target", "copies")},
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: ColumnOrName,
    quality: ColumnOrName,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, with each row repeated unchanged according to its ``copies`` in :func:`plan_mix`."""
    plan = _build_mix_plan(docs, weights, size, quality, budget_share, max_epochs, seed)
    return unnest_row(plan.select("row", explode(array_repeat(lit(0), col("copies")))))


def _build_mix_plan(
    docs: DataFrame,
    weights: DataFrame,
    size: ColumnOrName,
    quality: ColumnOrName,
    budget_share: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    # Wrap the source in a struct to make the join key null-safe.
    source_key = build_struct(name=col("source").cast("string"))
    keyed_docs = nest_row(
        docs,
        source=source_key,
        size=greatest(as_column(size).cast("long"), lit(0)),
        quality=greatest(
            nanvl(as_column(quality).cast("double"), lit(0.0)), lit(_MIN_QUALITY)
        ),
    )
    uniform = (
        pmod(xxhash64(lit(seed), "row.doc_id", "size"), _UNIFORM_STEPS) + 0.5
    ) / _UNIFORM_STEPS
    keyed_docs = keyed_docs.withColumn("key", -log(uniform) / col("quality"))

    sampling_keys = materialize(keyed_docs.select("source", "key", "size"))
    source_weights = weights.groupBy(source_key.alias("source")).agg(
        F.sum("weight").alias("weight")
    )
    targets = _targets(sampling_keys, source_weights, budget_share, max_epochs)
    cutoffs = _compute_sampling_cutoffs(sampling_keys, targets)
    joined = lookup_join(
        keyed_docs,
        materialize(targets.join(cutoffs, "source", "left")),
        ["source"],
        keys=sampling_keys,
    )

    def with_copies(df: DataFrame, is_sampled: Column) -> DataFrame:
        copies = when(
            col("size") > 0, col("epochs") + when(is_sampled, 1).otherwise(0)
        ).otherwise(0)
        return df.select(
            "row", "size", "source_size", "target", copies.cast("int").alias("copies")
        )

    key, cutoff = col("key"), col("cut")
    if cutoffs.filter("splits_tie").isEmpty():
        return with_copies(joined, key <= cutoff)
    is_tied = coalesce(col("splits_tie") & (key == cutoff), lit(False))
    tied_docs = with_running_totals(
        materialize(joined.filter(is_tied)),
        ["source"],
        ["row.doc_id"],
        so_far=col("size"),
    )
    return with_copies(joined.filter(~is_tied), key <= cutoff).unionByName(
        with_copies(tied_docs, _improves_budget_fit(col("before_cut") + col("so_far")))
    )


def _targets(
    sampling_keys: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size, ``target``, full ``epochs`` and the ``remainder`` to be sampled."""
    size = col("source_size")
    weight = greatest(col("weight").cast("double"), lit(0.0))
    source_sizes = sampling_keys.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    sources = materialize(source_sizes.join(weights, "source", "left"))
    size_cap = max_epochs * size

    allocation, prev_n_capped = lit(0.0), None
    while True:
        is_capped = allocation >= size_cap
        totals = sources.agg(
            count_if(is_capped),
            total(size),
            total(size_cap, is_capped),
            total(weight, ~is_capped),
        )
        n_capped, total_size, capped_size, uncapped_weight = totals.first()
        if not uncapped_weight or (
            prev_n_capped is not None and n_capped <= prev_n_capped
        ):
            break
        allocation = (
            weight * (budget_share * total_size - capped_size) / uncapped_weight
        )
        prev_n_capped = n_capped

    target = least(allocation, size_cap.cast("double"))
    epochs = coalesce(floor(try_divide(target, size)), lit(0))
    remainder = target - epochs * size
    return sources.select(
        "source",
        size,
        target.alias("target"),
        epochs.alias("epochs"),
        remainder.alias("remainder"),
    )


def _compute_sampling_cutoffs(
    sampling_keys: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return each sampled source's highest selected key, the total size below it, and whether it splits a tie."""
    budgets = targets.filter(col("remainder") > 0).select("source", "remainder")
    running_totals = with_running_totals(
        lookup_join(sampling_keys, budgets, ["source"], "inner"),
        ["source"],
        ["key"],
        so_far=col("size"),
    )
    is_sampled = _improves_budget_fit(col("so_far"))
    cutoff_candidate = build_struct(
        key=col("key"), minus_before=col("size") - col("so_far")
    )
    boundaries = running_totals.groupBy("source").agg(
        F.max(when(is_sampled, cutoff_candidate)).alias("last"),
        F.min(when(~is_sampled, col("key"))).alias("first_left"),
    )
    return materialize(
        boundaries.select(
            "source",
            col("last.key").alias("cut"),
            (-col("last.minus_before")).alias("before_cut"),
            (col("last.key") == col("first_left")).alias("splits_tie"),
        )
    )


def _improves_budget_fit(cumulative_size: Column) -> Column:
    """Check that adding this document (counted in ``cumulative_size``) leaves the sample no farther from its budget."""
    return cumulative_size - col("size") / 2 <= col("remainder")
