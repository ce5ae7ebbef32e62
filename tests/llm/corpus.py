"""Small test corpora. All texts, names and numbers are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "row",
    "key",
    "size",
    "spans",
    "kept",
    "count",
    "shard",
    "fingerprint",
    "n_bytes",
    "copies",
    "a.b",
)

_SYLLABLES = ("ba", "ke", "lo", "mi", "nu", "ra", "se", "ti", "vo", "zä", "ñe", "dor")
_COMMON_WORDS = ("the", "of", "and", "a", "in", "to")


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n_words: int = 80) -> str:
    """Generate synthetic sentences with a few common words and many rare ones."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        rare_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.3 else rare_word
        is_sentence_start = not words or words[-1].endswith(".")
        words.append(
            (word.capitalize() if is_sentence_start else word)
            + rng.choices(["", ",", "."], [12, 1, 1])[0]
        )
    return " ".join(words)


def make_near_duplicate(text: str, seed: int, n_edits: int = 2) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = "".join(rng.choices(_SYLLABLES, k=3))
    return " ".join(words)


def junk(seed: int, n_words: int = 80) -> str:
    """Generate low-quality text by applying one of three noise patterns to synthetic prose."""
    words = prose(seed, n_words).split()
    return [" | ".join(words), "!! ".join(words).upper(), "### ".join(words)][seed % 3]


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text, source) rows with nulls, blanks, very long texts, and duplicate texts, IDs and rows."""
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\n\v\f\r ", "web"),
        (4, "One", "books"),
        (5, "naïve 😀  wide　gap İ", "books"),
        (6, prose(6, 30_000), "web"),
        (7, "x" * 50_000, "web"),
        (8, prose(8), "books"),
        (8, prose(8), "books"),
        (9, prose(8), None),
        (10, prose(10), "web"),
        (10, prose(11), "web"),
        (None, prose(12), "web"),
        (None, None, None),
        (-3, prose(13) + "\n" + prose(14, 12) + "\n\n" + prose(14, 12), "über"),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple | str]) -> DataFrame:
    """Create a documents DataFrame from strings (with zero-based IDs) or (doc_id, text[, source]) tuples."""
    rows_with_ids = [
        (doc_id, row) if isinstance(row, str) else row
        for doc_id, row in enumerate(rows)
    ]
    records = [
        (
            row[0],
            row[1],
            "xx",
            (*row, "web")[2],
            None if row[1] is None else len(row[1]),
        )
        for row in rows_with_ids
    ]
    return spark.createDataFrame(records, DOCUMENTS_SCHEMA).coalesce(3)


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns({name: lit("theirs") for name in CLASHING_NAMES})
