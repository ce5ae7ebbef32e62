"""Helpers for building document keys and passing input columns through an operator without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from spokehouse.llm.columns import null_to_empty, build_struct


def row_key() -> Column:
    """Build a composite join key from the document id and text hash, safe for null and duplicate ids.

    Identical texts with different ids get different keys, which avoids skew from heavily duplicated texts.
    """
    return build_struct(doc_id=col("doc_id"), text_hash=xxhash64(null_to_empty("text")))


def nest_row(docs: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``working_cols``."""
    return docs.select(
        struct("*").alias("row"),
        *[value.alias(name) for name, value in working_cols.items()],
    )


def unnest_row(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the columns nested by :func:`nest_row` and add ``result_cols``, replacing any with the same name."""
    names = df.schema["row"].dataType.names
    input_cols = {
        name.lower() if name.lower() in result_cols else name: col("row")[name]
        for name in names
    }
    return df.select(
        *[value.alias(name) for name, value in (input_cols | result_cols).items()]
    )
