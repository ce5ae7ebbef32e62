"""Load a byte-level BPE tokenizer file on the driver and broadcast it to the executors."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from pathlib import Path
from typing import Generic, TypeVar

from pyspark.sql import SparkSession

from spokehouse.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

Built = TypeVar("Built")

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Caps the broadcast size; well above the size of any published vocabulary.
_MAX_FILE_BYTES = 64 * 1024 * 1024


def default_tokenizer_path() -> str:
    """Return the default tokenizer's path in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def read_tokenizer_json(path: str) -> str:
    """The text of a ``tokenizers`` JSON file. It must be plain byte-level BPE with the built-in word split."""
    if Path(path).stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    text = Path(path).read_text(encoding="utf-8")
    definition = json.loads(text)
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = [
        definition.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in definition["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return text


class WorkerCache(Generic[Built]):
    """Build an object from a tokenizer definition once per Python worker and cache it across tasks."""

    def __init__(
        self, spark: SparkSession, path: str | None, factory: Callable[[str], Built]
    ):
        self._shared = spark.sparkContext.broadcast(
            {"definition": read_tokenizer_json(path or default_tokenizer_path())}
        )
        self._build = factory

    def get(self) -> Built:
        # A worker keeps its own copy of a broadcast value for as long as its tasks use it.
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["definition"])
        return cache["built"]
