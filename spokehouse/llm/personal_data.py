"""Detect and mask personal data (PII), along with co-occurring terms that could re-identify it.

E-mail addresses, IP addresses, card numbers and phone numbers are the protected entities. A term
discloses the fraction ``PMI(entity; term) / IC(entity)`` of an entity's information, both estimated from
document counts over the whole corpus (Sánchez and Batet, "C-sanitized: a privacy model for document
redaction and sanitization", 2016). A surname that appears only with one address fully discloses it,
regardless of the distance between the two in a document.

Only built-in Spark functions are used. Documents without an entity are neither changed nor shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_prepend,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    explode,
    first,
    forall,
    greatest,
    length,
    lit,
    log,
    lower,
    md5,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

from spokehouse.llm.columns import (
    let,
    find_match_spans,
    null_to_empty,
    build_struct,
    prefix_scan,
)
from spokehouse.llm.rows import nest_row, unnest_row
from spokehouse.operators.joins import lookup_join, salted_join
from spokehouse.runtime.scratch import materialize
from spokehouse.runtime.session import task_slots

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"

# Texts with more entities than this are salted to spread their entity-term join across tasks.
_ENTITIES_PER_SHARE = 32


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings that determine which terms are revealing and how they are masked.

    Attributes:
        max_disclosure: A term is masked if it discloses more than this fraction of an entity's information.
        prior_docs: Smoothing pseudo-count. Every term is treated as occurring in this many extra documents,
            which contain the entity at the corpus-wide rate. The effect is strongest for rare terms.
        stem_chars: A term is generalised to this many leading characters and an asterisk.
    """

    max_disclosure: float = 0.9
    prior_docs: float = 0.5
    stem_chars: int = 2


@dataclass(frozen=True)
class Detector:
    """A regex with a validator and normaliser for its matches. Invalid matches are not retried at a shorter length."""

    pattern: str
    is_valid: Callable[[Column], Column]
    identity: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + index_from_right % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(_has_digit_count(value, 14, 19), checksum % 10 == 0).otherwise(False)


def _has_digit_count(value: Column, min_digits: int, max_digits: int) -> Column:
    return let(
        length(_extract_digits(value)),
        lambda count: (count >= min_digits) & (count <= max_digits),
    )


# The possessive quantifiers and lookbehinds do not affect what matches. They prevent Java's regex engine from
# overflowing its stack on a long run of digits, and from rescanning a long word from each of its letters.
DETECTORS = {
    "email": Detector(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        lower,
    ),
    "ip": Detector(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address, lower
    ),
    "card": Detector(r"[0-9](?:[\x20-]?[0-9])++", _is_card_number, _extract_digits),
    "phone": Detector(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: _has_digit_count(value, 10, 15),
        _extract_digits,
    ),
}


def find_entity_spans(text: Column) -> Column:
    """Return protected entity spans sorted by start, then by ``DETECTORS`` order. Different kinds may overlap."""

    def detect_spans(order: int, kind: str, detector: Detector) -> Column:
        valid_matches = F.filter(
            find_match_spans(text, detector.pattern),
            lambda match: detector.is_valid(match["value"]),
        )
        placeholder = lit(f"[{kind.upper()}]")
        return transform(
            valid_matches,
            lambda match: _build_span(
                match, order, kind, detector.identity, placeholder
            ),
        )

    spans = concat(
        *[
            detect_spans(order, *detector)
            for order, detector in enumerate(DETECTORS.items())
        ]
    )
    return when(text.rlike("[0-9@]"), sort_array(spans)).otherwise(array())


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Add each document's ``spans`` of personal data and its ``sanitised_text``.

    A span has a ``start`` and an exclusive ``end`` in code points, a ``kind`` and a ``replacement``.
    Entities are replaced with a placeholder such as ``[EMAIL]``. In a document with an entity,
    every occurrence of a revealing term is a span of kind ``term``: it is generalised to its stem if
    the stem is common enough to be safe, and redacted otherwise.

    Null and empty texts have no spans and are left unchanged. Identical texts produce identical results.
    """
    return unnest_row(
        _sanitise_documents(docs, policy),
        spans=col("spans"),
        sanitised_text=col("text"),
    )


def mask_personal_data(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return all input rows and columns, with ``text`` masked as described in :func:`sanitise`."""
    return unnest_row(_sanitise_documents(docs, policy), text=col("text"))


def _sanitise_documents(docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    text = col("row.text").cast("string")
    scanned_docs = nest_row(docs, entities=find_entity_spans(null_to_empty("text")))
    pii_docs = materialize(
        scanned_docs.filter(size("entities") > 0).withColumn(
            "number", monotonically_increasing_id()
        )
    )

    terms = pii_docs.select(
        "number", explode(find_match_spans(text, TERM_PATTERN)).alias("match")
    )
    revealing_terms = _find_revealing_terms(docs, pii_docs, policy)
    matched_terms = lookup_join(
        terms.withColumn("term", lower("match.value")),
        revealing_terms,
        ["term"],
        "inner",
    )
    term_span = _build_span(
        col("match"), len(DETECTORS), TERM_KIND, lower, col("replacement")
    )
    term_spans_by_doc = matched_terms.groupBy("number").agg(
        collect_list(term_span).alias("terms")
    )

    spans = _drop_terms_inside_entities(
        sort_array(concat("entities", coalesce("terms", array())))
    )
    annotated_docs = pii_docs.join(term_spans_by_doc, "number", "left").select(
        "row", spans.alias("spans")
    )
    masked_docs = annotated_docs.withColumn("text", _replace_spans(text, col("spans")))
    empty_spans = array().cast(annotated_docs.schema["spans"].dataType)
    clean_docs = scanned_docs.filter(size("entities") == 0).select(
        "row", empty_spans.alias("spans"), text.alias("text")
    )
    return clean_docs.unionByName(masked_docs)


def _find_revealing_terms(
    docs: DataFrame, pii_docs: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return each ``term`` that exceeds the disclosure limit for any entity, with its ``replacement``."""
    n_docs = docs.count()
    all_terms = docs.select(
        explode(array_distinct(_extract_terms(null_to_empty("text")))).alias("term")
    )
    term_counts = materialize(
        all_terms.groupBy("term").agg(F.count("*").alias("term_docs"))
    )
    cooccurrences = _count_cooccurrences(
        pii_docs, term_counts, n_docs, policy.max_disclosure
    )

    def information_content(doc_count_col: str) -> Column:
        return log(n_docs / col(doc_count_col))

    # PMI is the entity's information content minus its conditional information content given the term.
    smoothed_joint_count = (
        col("both_docs") + policy.prior_docs * col("entity_docs") / n_docs
    )
    pmi = information_content("entity_docs") - log(
        (col("term_docs") + policy.prior_docs) / smoothed_joint_count
    )
    max_pmi = policy.max_disclosure * information_content("entity_docs")
    stem = substring("term", 1, policy.stem_chars).alias("stem")
    terms_over_limit = (
        cooccurrences.filter(pmi > max_pmi)
        .groupBy("term")
        .agg(F.min(max_pmi).alias("allowed"))
    )
    revealing_terms = materialize(terms_over_limit.select("*", stem))

    # A stem is at least as frequent as its most frequent term, and its information content bounds what it can disclose.
    stem_counts = term_counts.groupBy(stem).agg(F.max("term_docs").alias("stem_docs"))
    is_safe_stem = (information_content("stem_docs") <= col("allowed")) & (
        col("stem") != col("term")
    )
    replacement = when(is_safe_stem, concat("stem", lit("*"))).otherwise(
        REDACTION_PLACEHOLDER
    )
    return materialize(
        lookup_join(revealing_terms, materialize(stem_counts), ["stem"]).select(
            "term", replacement.alias("replacement")
        )
    )


def _count_cooccurrences(
    pii_docs: DataFrame, term_counts: DataFrame, n_docs: int, max_disclosure: float
) -> DataFrame:
    """Compute the document counts ``entity_docs``, ``term_docs`` and ``both_docs`` for candidate entity-term pairs.

    Disclosure is highest when a term occurs in all of an entity's documents. Pairs are pruned if the
    term is too frequent to exceed ``max_disclosure`` even then, which does not affect the result.
    """
    texts = materialize(_deduplicate_texts(pii_docs))
    max_term_docs = ceil(
        col("entity_docs") * F.pow(n_docs / col("entity_docs"), 1 - max_disclosure)
    )
    mentions = materialize(
        _get_entity_mentions(texts).withColumn("most_docs", max_term_docs)
    )
    is_candidate = col("term_docs") <= col("most_docs")

    n_salts = ceil(F.count("*") / _ENTITIES_PER_SHARE).alias("shares")
    text_stats = materialize(
        mentions.groupBy("text_key").agg(n_salts, F.max("most_docs").alias("most_docs"))
    )
    terms = texts.join(text_stats, "text_key").select(
        *text_stats.columns, explode("terms").alias("term")
    )
    term_keys = texts.select(explode("terms").alias("term"))
    candidate_terms = salted_join(
        terms, term_counts, ["term"], "inner", keys=term_keys
    ).filter(is_candidate)

    join_keys = ["text_key", "share"]
    n_partitions = task_slots(pii_docs.sparkSession)
    entity_salt = pmod(xxhash64("entity"), col("shares"))
    all_salts = explode(sequence(lit(0), col("shares") - 1)).alias("share")
    salted_entities = mentions.join(
        text_stats.drop("most_docs"), "text_key"
    ).withColumn("share", entity_salt)
    salted_terms = candidate_terms.select("text_key", "term", "term_docs", all_salts)
    pairs = (
        salted_entities.repartition(n_partitions, *join_keys)
        .join(salted_terms.repartition(n_partitions, *join_keys), join_keys)
        .filter(is_candidate)
    )
    return pairs.groupBy("entity", "entity_docs", "term", "term_docs").agg(
        F.sum("copies").alias("both_docs")
    )


def _deduplicate_texts(pii_docs: DataFrame) -> DataFrame:
    """Return one row per distinct text, with its ``text_key``, ``copies``, and distinct ``entities`` and ``terms``."""
    text = col("row.text").cast("string")
    deduplicated = pii_docs.groupBy(md5(text).alias("text_key")).agg(
        F.count("*").alias("copies"),
        first(text).alias("text"),
        first("entities").alias("spans"),
    )
    entity_hashes = transform(
        "spans", lambda span: md5(concat_ws(":", span["kind"], span["identity"]))
    )
    return deduplicated.select(
        "text_key",
        "copies",
        array_distinct(entity_hashes).alias("entities"),
        array_distinct(_extract_terms(col("text"))).alias("terms"),
    )


def _get_entity_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per ``entity`` and ``text_key``, with the text's ``copies`` and the entity's ``entity_docs``.

    Entities that occur in exactly the same texts have identical co-occurrence counts, so only one
    representative is kept: a list of thousands of addresses produces no more pairs than a single address.
    """
    mentions = texts.select("text_key", "copies", explode("entities").alias("entity"))
    hash_parts = [
        conv(substring("text_key", start, 8), 16, 10).cast("long")
        for start in (1, 9, 17, 25)
    ]
    entities = mentions.groupBy("entity").agg(
        F.sum("copies").alias("entity_docs"),
        array(*map(bit_xor, hash_parts)).alias("texts_digest"),
    )
    representatives = entities.groupBy("texts_digest", "entity_docs").agg(
        F.min("entity").alias("entity")
    )
    return salted_join(
        mentions, representatives.drop("texts_digest"), ["entity"], "inner"
    )


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(TERM_PATTERN), 0)


def _slice_chars(chars: Column, start: Column, end: Column) -> Column:
    """Extract a substring from an array of code points; ``substring`` would rescan from the start on every call."""
    return concat_ws("", F.slice(chars, start + 1, greatest(end - start, lit(0))))


def _build_span(
    match: Column,
    order: int,
    kind: str,
    normalise: Callable[[Column], Column],
    replacement: Column,
) -> Column:
    return build_struct(
        start=match["start"],
        order=lit(order),
        end=match["end"],
        kind=lit(kind),
        identity=normalise(match["value"]),
        replacement=replacement,
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum ``end`` of the preceding spans for each sorted span, followed by the overall maximum."""
    return prefix_scan(array_prepend(spans["end"], 0), greatest)


def _drop_terms_inside_entities(sorted_spans: Column) -> Column:
    """Drop term spans that start inside an entity, and strip internal fields from the rest."""

    def filter_spans(spans: Column, max_ends: Column) -> Column:
        retained_spans = F.filter(
            spans,
            lambda span, i: (span["kind"] != TERM_KIND)
            | (span["start"] >= max_ends[i]),
        )
        return transform(
            retained_spans, lambda span: span.dropFields("order", "identity")
        )

    return let(
        sorted_spans,
        lambda spans: let(
            _running_max_end(spans), lambda max_ends: filter_spans(spans, max_ends)
        ),
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    def build_masked_text(chars: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            segment = concat(
                _slice_chars(chars, max_ends[i], span["start"]), span["replacement"]
            )
            return when(span["end"] > max_ends[i], segment)

        return concat_ws(
            "",
            transform(spans, build_segment),
            _slice_chars(chars, array_max(max_ends), size(chars)),
        )

    return let(
        split(text, ""),
        lambda chars: let(
            _running_max_end(spans), lambda max_ends: build_masked_text(chars, max_ends)
        ),
    )
