"""Tests for I-Match fingerprints against reference term sets."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import (
    documents,
    sort_rows,
    make_edge_case_rows,
    get_physical_plan,
    prose,
)
from walletgrade.llm.imatch import Lexicon, fingerprint_similarity
from walletgrade.llm.texts import tokenize_words
from walletgrade.session import create_local_dataframe

ROWS = [(n, f"the {prose(n, 120)}") for n in range(150)] + make_edge_case_rows()
ROWS += [
    (200, f"Typo4711! {prose(0, 120).upper()}"),
    (201, " ".join(prose(1, 120).split()[::-1])),
]
ROWS += [(202, "the"), (203, "unheard")]


@pytest.fixture(scope="module")
def lexicon(spark):
    return Lexicon.fit(documents(spark, ROWS))


def test_fingerprints_match_iff_selected_terms_match(spark, lexicon):
    terms_by_text = {text: frozenset(tokenize_words(text or "")) for _, text in ROWS}
    doc_freqs = Counter(term for _, text in ROWS for term in terms_by_text[text])
    lexicon_terms = {
        t for t, n in doc_freqs.items() if 0.2 <= 1 - math.log(n, len(ROWS) + 1) <= 0.85
    }
    selected_terms = {
        text: terms & lexicon_terms or terms for text, terms in terms_by_text.items()
    }

    fingerprinted_df = lexicon.add_fingerprint(
        documents(spark, ROWS), "text", "fingerprint"
    )
    actual = dict(fingerprinted_df.select("text", "fingerprint").collect())

    assert lexicon.terms.rows == len(lexicon_terms) and b"the" not in lexicon_terms
    assert all(
        (actual[a] == actual[b]) == (selected_terms[a] == selected_terms[b])
        for a, b in combinations(actual, 2)
    )
    assert actual[ROWS[0][1]] == actual[ROWS[-4][1]] and set(actual[None]) == {"0"}
    assert "Exchange" not in get_physical_plan(fingerprinted_df)


def test_large_lexicon_join_matches_broadcast_result(spark, splitting_spark, lexicon):
    docs_df = documents(splitting_spark, ROWS)
    joined_df = Lexicon.fit(docs_df, max_broadcast_terms=10).add_fingerprint(
        docs_df, "text", "fingerprint"
    )
    expected_df = lexicon.add_fingerprint(documents(spark, ROWS), "text", "fingerprint")
    assert sort_rows(joined_df.collect()) == sort_rows(expected_df.collect())


def test_similarity_decreases_as_more_words_are_replaced(spark, lexicon):
    pairs = [
        (
            num_replaced,
            prose(n, 120),
            f"{prose(n, 120 - num_replaced)} {prose(n + 1, num_replaced)}",
        )
        for n in range(40)
        for num_replaced in (0, 6, 60, 120)
    ]
    df = create_local_dataframe(
        spark, [*pairs, (0, None, "")], "replaced int, a string, b string"
    )
    df = lexicon.add_fingerprint(lexicon.add_fingerprint(df, "a", "a"), "b", "b")
    means = dict(
        df.groupBy("replaced")
        .agg(F.avg(fingerprint_similarity(F.col("a"), F.col("b"))))
        .collect()
    )
    assert 1 == means[0] > means[6] > 0.6 > means[60] > 0.1 > 0.03 > means[120]


def test_handles_lexicon_fitted_on_empty_corpus(spark):
    empty_lexicon = Lexicon.fit(documents(spark, []))
    assert empty_lexicon.add_fingerprint(
        documents(spark, []), "text", "signed"
    ).isEmpty()
    assert (
        empty_lexicon.add_fingerprint(documents(spark, ROWS[:1]), "text", "signed")
        .first()
        .signed
    )
