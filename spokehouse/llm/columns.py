"""Column expressions for strings and arrays. All run in the JVM and scale near-linearly with text length."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    call_function,
    coalesce,
    from_json,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    lpad,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from spokehouse.functions import ColumnOrName, as_column

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression inside a lambda for every array element, which would make
    processing quadratic in the text length.
    """
    return transform(array(value), lambda x: body(x))[0]


def build_struct(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of its size."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def null_to_empty(text: ColumnOrName) -> Column:
    return coalesce(as_column(text).cast("string"), lit(""))


def split_words(text: ColumnOrName) -> Column:
    """Split text into words. Equivalent to matching ``WORD_PATTERN``, but several times faster than the regex."""
    normalized = reduce(
        lambda acc, char: replace(acc, lit(char), lit(" ")),
        "\t\n\v\f\r",
        null_to_empty(text),
    )
    return array_remove(split(normalized, " "), "")


def count_matches(text: ColumnOrName, pattern: str) -> Column:
    return regexp_count(null_to_empty(text), lit(pattern)).cast("long")


def shingle_hashes(words: Column, shingle_size: int) -> Column:
    """Return a 64-bit hash of each shingle of ``shingle_size`` words, preserving order and duplicates.

    Input with fewer words produces one shorter shingle, and empty input produces none.
    """

    def hash_shingles(hashes: Column) -> Column:
        start_hashes = F.slice(
            hashes, 1, greatest(size(hashes) - shingle_size + 1, lit(1))
        )
        return transform(
            start_hashes,
            lambda x, i: xxhash64(
                x, *[get(hashes, i + offset) for offset in range(1, shingle_size)]
            ),
        )

    return let(transform(words, lambda word: xxhash64(word)), hash_shingles)


def count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return let(items, lambda arr: size(arr) - size(array_distinct(arr)))


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. Uses stride doubling (Hillis-Steele) because arrays cannot grow in place."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda value, i: when(
                i >= stride, combine(acc[i - stride], value)
            ).otherwise(value),
        )

    def scan(items: Column) -> Column:
        steps = sequence(lit(0), log2(greatest(size(items), lit(1))).cast("int"))
        return aggregate(steps, items.cast("array<int>"), scan_step)

    return let(numbers, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``start``, ``end`` and ``value``.

    Positions are zero-based code point offsets and ``end`` is exclusive. The pattern must not match the empty string.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, value: length(gap) + length(value)
        )
        ends = prefix_scan(lengths, lambda acc, x: acc + x)
        spans = zip_with(
            matches,
            ends,
            lambda value, end: build_struct(
                start=end - length(value), end=end, value=value
            ),
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)


def hex_64(number: ColumnOrName) -> Column:
    """Format a 64-bit long as 16 lowercase hex digits."""
    return lower(lpad(F.hex(number), 16, "0"))
