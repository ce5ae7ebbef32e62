"""Test PII detection against Python regexes, and quasi-identifier detection on a synthetic corpus.

All addresses, names, card numbers and phone numbers are synthetic.
"""

import math
import random
import re
from collections import Counter
from itertools import chain, product

import pytest

from spokehouse.llm.personal_data import DisclosurePolicy, mask_personal_data, sanitise
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_digits = [
        sum(divmod(digit * (1 + pos % 2), 10))
        for pos, digit in enumerate(extract_digits(value)[::-1])
    ]
    return 14 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_entities(text):
    spans = [
        (match.start(), match.end(), kind)
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(
            pattern, text if re.search("[0-9@]", text or "") else ""
        )
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def reference_terms(text):
    return [
        (match.start(), match.end(), match[0].lower())
        for match in re.finditer(r"[^\W_]+", text)
    ]


def reference_term_spans(texts, policy=DisclosurePolicy()):
    """Return each text's quasi-identifier spans as (start, end) by scoring all co-occurring entity-term pairs."""
    spans = [reference_entities(text) for text in texts]
    entities = [
        {(kind, text[start:end]) for start, end, kind in doc_spans}
        for text, doc_spans in zip(texts, spans)
    ]
    terms = [{term for _, _, term in reference_terms(text)} for text in texts]
    entity_doc_freq = Counter(chain(*entities))
    term_doc_freq = Counter(chain(*terms))
    quasi_identifiers = set()
    for (entity, term), joint_doc_freq in Counter(
        chain(*map(product, entities, terms))
    ).items():
        prior = entity_doc_freq[entity] / len(texts)
        posterior = (joint_doc_freq + policy.prior_docs * prior) / (
            term_doc_freq[term] + policy.prior_docs
        )
        if math.log(posterior / prior) > policy.max_disclosure * -math.log(prior):
            quasi_identifiers.add(term)
    return [
        [
            (start, end)
            for start, end, term in reference_terms(text)
            if doc_spans
            and term in quasi_identifiers
            and not any(
                span_start <= start < span_end for span_start, span_end, _ in doc_spans
            )
        ]
        for text, doc_spans in zip(texts, spans)
    ]


def test_entities_match_reference_regexes(spark):
    fragments = [
        *"@.+- ()_a1é😀\n",
        "b@c.de",
        "10.0.",
        "255.256",
        "007.8",
        "4111 1111-1111 1111",
        "+1 (555) 010-0199",
    ]
    rng = random.Random(3)
    rows = make_edge_case_rows() + [
        (100 + n, "".join(rng.choices(fragments, k=rng.randrange(16))))
        for n in range(1500)
    ]
    actual = sanitise(
        with_clashing_columns(make_documents_df(spark, rows + [(99, "a@b.c_d@e.f")]))
    ).collect()
    assert len(actual) == len(rows) + 1
    assert {span.kind for row in actual for span in row.spans} >= set(
        REFERENCE_PII_RULES
    )
    for row in actual:
        assert [
            span[:3] for span in row.spans if span.kind != "term"
        ] == reference_entities(row.text), row.text
        assert (row.sanitised_text == row.text) == (not row.spans)


def test_overlapping_entities_are_fully_masked(spark):
    texts = [
        "😀 root@10.0.0.1, then 4111111111111111@x.org.",
        "call +1 555 010.2.3.4 now",
    ]
    masked = {
        row.doc_id: row.text
        for row in mask_personal_data(make_documents_df(spark, texts)).collect()
    }
    assert masked == {0: "😀 [EMAIL], then [EMAIL].", 1: "call [PHONE] now"}


def test_handles_long_runs_and_many_entities_without_truncation(spark):
    many_emails = " é ".join(f"u{n}@example.com" for n in range(5000))
    texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "x@" + "a." * 100_000 + "a",
        many_emails,
    ]
    rows_by_id = {
        row.doc_id: row for row in sanitise(make_documents_df(spark, texts)).collect()
    }
    assert [len(rows_by_id[n].spans) for n in range(5)] == [0, 0, 0, 1, 5000]
    assert rows_by_id[4].sanitised_text == " é ".join(["[EMAIL]"] * 5000)


def test_quasi_identifiers_are_generalised_or_removed(spark, at_both_scales):
    filler = [prose(n) + " write to us" for n in range(200)]
    messages = [
        f"Qwyll Thornquist: write to qt@example.org {prose(n)} QWYLL" for n in range(3)
    ]
    duplicates = ["Ulmenried write to 10.1.2.3"] * 5
    masked_df = mask_personal_data(
        make_documents_df(spark, messages + duplicates + filler)
    )
    assert [row.text for row in masked_df.orderBy("doc_id").collect()] == [
        *[f"[REMOVED] th*: write to [EMAIL] {prose(n)} [REMOVED]" for n in range(3)],
        *["[REMOVED] write to [IP]"] * 5,
        *filler,
    ]


def test_masks_single_occurrence_name_but_not_common_words(spark):
    texts = [
        "Ulmenried write to 10.1.2.3",
        *[prose(n) + " write to us" for n in range(200)],
    ]
    assert (
        mask_personal_data(make_documents_df(spark, texts))
        .filter("doc_id = 0")
        .first()
        .text
        == "[REMOVED] write to [IP]"
    )


def test_masks_quasi_identifier_far_from_entity(spark):
    bodies = [prose(n, 300) for n in range(100)]
    messages = [f"Qwyll {body} qt@example.org" for body in bodies[:3]]
    masked_df = (
        mask_personal_data(make_documents_df(spark, messages + bodies))
        .filter("doc_id < 3")
        .orderBy("doc_id")
    )
    assert [row.text for row in masked_df.collect()] == [
        f"[REMOVED] {body} [EMAIL]" for body in bodies[:3]
    ]


def test_quasi_identifiers_match_brute_force(spark, at_both_scales):
    rng = random.Random(5)
    addresses = [f"u{n}@example.com" for n in range(400)]
    mailing_lists = [
        f"{prose(n)} {' '.join(rng.sample(addresses, 150))}" for n in range(10)
    ]
    messages = [
        f"name{n % 9} {prose(20 + n)} {addresses[n % 9]} p{n % 15}@example.org"
        for n in range(40)
    ]
    footers = [f"{prose(100 + n)} helpdesk all@example.net" for n in range(100)]
    texts = (
        mailing_lists
        + messages
        + messages[:2] * 6
        + footers
        + [prose(200 + n) for n in range(150)]
    )
    actual = sanitise(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    expected = reference_term_spans(texts)
    assert (
        any(expected)
        and [[span[:2] for span in row.spans if span.kind == "term"] for row in actual]
        == expected
    )


@pytest.mark.parametrize(
    "texts", [[], [f"{n} a@b.co" for n in "xyz"]], ids=["empty", "everywhere"]
)
def test_entity_with_zero_information_content_adds_no_term_spans(spark, texts):
    assert [
        len(row.spans) for row in sanitise(make_documents_df(spark, texts)).collect()
    ] == [1] * len(texts)
