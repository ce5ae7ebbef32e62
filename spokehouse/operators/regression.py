"""Least squares from cross products: Spark aggregates them, and only the small Gram matrix is collected."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit

from spokehouse.functions.numbers import total
from spokehouse.operators.joins import join_null_safe

# Eigenvalues of the scaled Gram matrix at or below this threshold are treated as numerical noise.
_SINGULARITY_TOLERANCE = 1e-13


def cross_products(df: DataFrame, columns: Sequence[Column]) -> np.ndarray:
    """Compute the symmetric Gram matrix: the sums of ``columns[i] * columns[j]`` over all rows."""
    values = df.select(
        *[column.cast("double").alias(f"x{i}") for i, column in enumerate(columns)]
    )
    upper_indices = np.triu_indices(len(columns))
    sums = values.agg(
        *[total(col(f"x{i}") * col(f"x{j}")) for i, j in zip(*upper_indices)]
    ).collect()[0]
    gram = np.zeros((len(columns), len(columns)))
    gram[upper_indices] = gram.T[upper_indices] = sums
    return gram


def fixed_effects_slopes(
    df: DataFrame,
    response: Column,
    terms: Mapping[str, Column],
    group_cols: Sequence[str],
) -> DataFrame:
    """Fit a fixed-effects model and return each ``term``, its ``coefficient`` and the number of ``observations``.

    Subtracting group means absorbs the per-group intercepts. All coefficients are null unless the
    solution is unique.
    """
    variables = {**terms, "_response": response}
    model_df = df.select(
        *group_cols, *[value.alias(name) for name, value in variables.items()]
    )
    means = model_df.groupBy(*group_cols).agg(
        *[avg(name).alias(f"_mean_{name}") for name in variables]
    )
    centred_cols = [col(name) - col(f"_mean_{name}") for name in variables]
    gram = cross_products(
        join_null_safe(model_df, means, group_cols),
        [*centred_cols, *map(col, terms), lit(1)],
    )

    num_terms = len(terms)
    # Scale by the uncentred norms to detect terms that centring reduces to rounding error.
    norms = np.sqrt(
        np.maximum(gram.diagonal()[num_terms + 1 : -1], np.finfo(float).tiny)
    )
    scaled_gram = gram[:num_terms, :num_terms] / norms / norms[:, None]
    is_full_rank = (
        np.isfinite(gram).all()
        and np.linalg.eigvalsh(scaled_gram).min() > _SINGULARITY_TOLERANCE
    )
    slopes = (
        np.linalg.solve(scaled_gram, gram[:num_terms, num_terms] / norms) / norms
        if is_full_rank
        else [None] * num_terms
    )
    result = {
        "term": list(terms),
        "coefficient": pa.array(slopes, pa.float64()),
        "observations": [int(gram[-1, -1])] * num_terms,
    }
    return df.sparkSession.createDataFrame(pa.table(result))
