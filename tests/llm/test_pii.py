"""Tests for PII detection. All names, numbers and keys are synthetic."""

from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import documents, make_edge_case_rows, prose
from walletgrade.llm import weak_labels
from walletgrade.llm.pii import find_personal_data, voted_candidates

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.+-( )\né٣019",
    "b.c",
    "@d.e",
    "255.",
    "256",
    "0.0.",
    "+1 ",
    "0000",
    "4111 1111 ",
]


def is_valid(kind, value):
    digits = [int(char) for char in value if char.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits[::-1])
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def detect_pii_values(spark, texts):
    spans_by_doc = dict(
        find_personal_data(documents(spark, enumerate(texts))).collect()
    )
    return [
        [(s.kind, text[s.start : s.end]) for s in spans_by_doc[n]]
        for n, text in enumerate(texts)
    ]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=30).map("".join))
def test_base_spans_match_reference_regexes(text):
    expected = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    actual = [span[:3] for span in voted_candidates(text) if span[3]]
    assert actual == sorted(expected, key=lambda span: span[1])


@pytest.mark.parametrize("unit", ["a", "7", "1.", "+1(", "a@", "Aa ", "token=", "AB12"])
def test_long_repetitive_text_is_scanned_in_linear_time(unit):
    text = f"{unit * 100_000} [at] me@example.org"
    assert voted_candidates(text)[-1][:3] == ("email", len(text) - 14, len(text))


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.75, 0.6, 0.52])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = true_labels * np.where(rng.random((20_000, 5)) < true_reliabilities, 1, -1)
    votes *= rng.random(votes.shape) < 0.8
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    estimated_reliabilities = weak_labels.estimate_reliabilities(
        patterns, counts, prior_share=0
    )
    targets = weak_labels.soft_labels(patterns, estimated_reliabilities)
    weights = weak_labels.fit_logistic(patterns, targets, counts, np.ones(5))

    np.testing.assert_allclose(estimated_reliabilities, true_reliabilities, atol=0.02)
    model_accuracy, majority_accuracy = (
        (np.sign(votes @ w) == true_labels[:, 0]).mean() for w in (weights, np.ones(5))
    )
    assert model_accuracy > majority_accuracy + 0.05


def test_classifier_adds_spans_and_rejects_false_positives(spark):
    cases = {
        "Write to \U0001f381 kim.7@mail.example.com.": [
            ("email", "kim.7@mail.example.com")
        ],
        "Or kim [at] example [dot] org": [("email", "kim [at] example [dot] org")],
        "Call +1 (202) 555-0143 now": [("phone", "+1 (202) 555-0143")],
        "Her phone is (202) 555-0143.": [("phone", "(202) 555-0143")],
        "Visa card 4123 4567 8901 2340, mistyped": [("card", "4123 4567 8901 2340")],
        "SSN: 123-45-6789": [("national_id", "123-45-6789")],
        "IBAN GB82 WEST 1234 5698 7654 32": [
            ("bank_account", "GB82 WEST 1234 5698 7654 32")
        ],
        "password=0a1b2c3d4e5f6a7b": [("secret", "0a1b2c3d4e5f6a7b")],
        "Dear Jane Doe of 12 Elm Street": [
            ("person", "Jane Doe"),
            ("address", "12 Elm Street"),
        ],
        "Version 1.2.3.4 stays, as a base span": [("ip", "1.2.3.4")],
        "Order 9807915762804491 and part 202-555-0143": [],
        "password: xxxxxxxx": [],
    }
    assert detect_pii_values(spark, list(cases)) == list(cases.values())


def test_handles_edge_case_rows(spark):
    long_text = f"{prose(0, 90_000)} 10.0.0.1"
    actual = find_personal_data(
        documents(spark, [*make_edge_case_rows(), (None, long_text)])
    ).collect()
    assert len(actual) == len(make_edge_case_rows()) + 1
    assert [(s.kind, s.end) for row in actual for s in row.spans] == [
        ("ip", len(long_text))
    ]
    assert detect_pii_values(spark, []) == []
