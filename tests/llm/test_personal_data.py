"""Tests for PII detection and masking. All names, numbers, addresses and keys are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from ledgersync.llm import queries
from ledgersync.llm.personal_data import (
    estimate_accuracies,
    find_personal_data,
    train_span_classifier,
    mask_personal_data,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    junk,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, index_by_key


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    digits = extract_digits(value)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


HIGH_CONFIDENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in HIGH_CONFIDENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


MASKING_CASES = {
    "Write to jo.doe@mail.example.org, 😀 or 10.0.0.7.": "Write to [EMAIL], 😀 or [IP].",
    "Pay with 4111 1111 1111 1111 today": "Pay with [CARD] today",
    "mistyped card no. 4111 1111 1111 1112": "mistyped card no. [ACCOUNT_NUMBER]",
    "ring +1 (017) 555-7713 now": "ring [PHONE] now",
    "or call (202) 555-0143 instead": "or call [LOCAL_PHONE] instead",
    'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"': 'token = "[SECRET]"',
    "IBAN DE89 3704 0044 0532 0130 00 please": "IBAN [IBAN] please",
    "her SSN is 123-45-6789.": "her SSN is [NATIONAL_ID].",
    "mail jo [at] example [dot] com": "mail [SPELT_EMAIL]",
    "Dear John Smith, meet Dr. Zorba Quill": "Dear [NAME], meet Dr. [NAME]",
    "lives at 12 Elm Street now": "lives at [STREET_ADDRESS] now",
    "+4111111111111111@example.com and 1.2.3.4": "[EMAIL] and [IP]",
    "\N{BYTE ORDER MARK}1.1.1.1\N{BYTE ORDER MARK}": "\N{BYTE ORDER MARK}[IP]\N{BYTE ORDER MARK}",
}
PII_FREE_TEXTS = [
    *EDGE_CASE_TEXTS,
    *map(prose, range(5)),
    *map(junk, range(3)),
    "Licensed under the Apache License, Version 2.0. New York had 8 804 190 people in 2020.",
    "See commit 04dbebab91ab85687d33eeaaf9ac699e1188f962, or 999.1.1.1, or pi = 3.1415926535897932",
    "Der Der Der Der",
    "parcel 9807915762804491 is on its way",
]


@pytest.fixture(scope="module")
def classifier():
    return train_span_classifier(make_documents([*MASKING_CASES, *PII_FREE_TEXTS]))


def test_high_confidence_spans_match_reference_on_random_text(classifier):
    rng = random.Random(0)
    fragments = [
        *"ab@.-_+ ()%é😀\n0129",
        "a@b.c",
        "255.",
        "256.",
        "007.",
        "4" + "1" * 15,
        "+49",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(1500)] + [
        "a@b.c_d@e.f"
    ]
    rows_by_id = index_by_key(
        find_personal_data(make_documents(texts), classifier), "doc_id"
    )
    for doc_id, text in enumerate(texts):
        spans = [tuple(span) for span in rows_by_id[doc_id].spans]
        assert [
            span for span in spans if span[0] in HIGH_CONFIDENCE_PII_RULES
        ] == reference_pii_spans(text)
    assert {span.kind for row in rows_by_id.values() for span in row.spans} >= set(
        HIGH_CONFIDENCE_PII_RULES
    )


def test_masks_each_pii_type_and_preserves_clean_text(classifier):
    docs_df = with_conflicting_columns(
        make_documents([*MASKING_CASES, *PII_FREE_TEXTS]), "spans", "kind", "start"
    )
    masked_df = mask_personal_data(docs_df.union(docs_df), classifier)
    assert masked_df.columns == docs_df.columns
    assert_rows(
        masked_df,
        "doc_id text",
        [*enumerate([*MASKING_CASES.values(), *PII_FREE_TEXTS])] * 2,
    )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(masked_df))


def test_long_inputs_and_many_spans_do_not_overflow_or_hang(classifier):
    long_texts = ["7" * 200_000, "1 " * 100_000, "x" * 200_000 + " @", "Ab " * 20_000]
    texts = [*long_texts, "a@b" + ".c" * 100_000, "é a@b.c " * 30_000]
    masked_df = mask_personal_data(make_documents(texts).repartition(6), classifier)
    assert_rows(
        masked_df,
        "doc_id text",
        enumerate([*long_texts, "[EMAIL]", "é [EMAIL] " * 30_000]),
    )


def test_untrained_classifier_falls_back_to_majority_vote():
    untrained_classifier = train_span_classifier(make_documents([]))
    assert find_personal_data(make_documents([]), untrained_classifier).isEmpty()
    docs_df = with_conflicting_columns(
        make_documents([None, "ssn 123-45-6789"]), "spans"
    )
    spans_df = find_personal_data(docs_df, untrained_classifier)
    assert_rows(spans_df, "doc_id spans", [(0, []), (1, [("national_id", 4, 15)])])


def test_expectation_maximization_recovers_labeler_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.94, 0.85, 0.6, 0.6, 0.6])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(rng.random((20_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    estimated_accuracies, pii_probs = estimate_accuracies(votes, np.ones(len(votes)))
    assert estimated_accuracies == pytest.approx(accuracies, abs=0.03)
    majority_vote_accuracy = ((votes.sum(axis=1) > 0) == (true_labels[:, 0] > 0)).mean()
    assert (
        (pii_probs > 0.5) == (true_labels[:, 0] > 0)
    ).mean() > majority_vote_accuracy + 0.05


def test_query_hashes_high_confidence_spans_and_flags_other_texts_only_for_secrets(
    spark, samples
):
    docs_by_id = index_by_key(
        queries.read(spark, f"{samples}/sf0.01", "documents"), "doc_id"
    )
    rows = queries.personal_data_spans(spark, f"{samples}/sf0.01").collect()
    assert len(rows) == len(docs_by_id)
    for row in rows:
        text = docs_by_id[row.doc_id].text
        spans = reference_pii_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in HIGH_CONFIDENCE_PII_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(spans or re.search("(?i)[0-9a-f]{40}", text))
