"""Tests for joining per-document results to documents without shuffling unmatched texts."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.made_up import documents, make_edge_case_rows, prose
from tests.reads import get_rows_shuffled
from walletgrade.llm.texts import join_by_document, key_by_document
from walletgrade.storage.scratch import stage


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_join_with_large_right_side_matches_standard_join(splitting_spark, how):
    rows = [
        *((doc_id, prose(doc_id, 5)) for doc_id in range(200)),
        *make_edge_case_rows(),
    ]
    docs_df = key_by_document(documents(splitting_spark, rows))
    results_df = docs_df.filter("doc.doc_id IS NULL OR doc.doc_id % 2 = 1").selectExpr(
        "doc", "1 AS finding"
    )
    staged_results = stage(results_df.distinct(), "findings")
    expected_df = docs_df.join(staged_results.frame, "doc", how)
    assert Counter(join_by_document(docs_df, staged_results, how).collect()) == Counter(
        expected_df.collect()
    )


def test_unmatched_documents_are_not_shuffled(splitting_spark):
    docs_df = key_by_document(
        splitting_spark.range(50_000).selectExpr("id doc_id", "string(id) text")
    )
    staged_results = stage(
        docs_df.filter("doc.doc_id % 100 = 0").select("doc"), "findings"
    )
    shuffled_before = get_rows_shuffled(splitting_spark)
    assert join_by_document(docs_df, staged_results, "left_anti").count() == 49_500
    assert 0 < get_rows_shuffled(splitting_spark) - shuffled_before < 3000
