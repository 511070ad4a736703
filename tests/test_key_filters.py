"""Tests for the Bloom filter that avoids shuffling large tables, standalone and in KeyedTable."""

from __future__ import annotations

import pytest

from tests.reads import get_rows_shuffled
from walletgrade.functions import key_filters
from walletgrade.functions.key_filters import split_by_keys
from walletgrade.session import MAX_GROUP_ROWS_KEY
from walletgrade.storage.tables import KeyedTable


def ids(frame):
    return frame.toArrow()["id"].to_pylist()


@pytest.mark.parametrize(
    ("max_words", "most_passed"), [(2**21, 1500), (100, 6000), (10, 50_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_words, most_passed
):
    monkeypatch.setattr(key_filters, "MAX_WORDS", max_words)
    df = spark.range(50_000).selectExpr("id", "0 AS filter_word", "0 AS filter_bits")
    keys_df = spark.range(0, 50_000, 50).selectExpr("int(id) AS id")
    candidate_ids, excluded_ids = map(ids, split_by_keys(df, keys_df, ["id"], 1000))
    assert sorted(candidate_ids + excluded_ids) == list(range(50_000))
    assert (
        set(candidate_ids) >= set(range(0, 50_000, 50))
        and len(candidate_ids) <= most_passed
    )


def test_empty_key_set_excludes_all_rows(spark):
    candidates_df, excluded_df = split_by_keys(
        spark.range(3), spark.range(0), ["id"], 0
    )
    assert (ids(candidates_df), sorted(ids(excluded_df))) == ([], [0, 1, 2])


def test_batch_too_large_to_broadcast_avoids_full_table_shuffle(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MAX_GROUP_ROWS_KEY, "500")
    table = KeyedTable(session, str(tmp_path), ["id"])
    table.merge(table.compare(session.range(300_000)))
    batch_df = session.range(0, 400_000, 200)
    rows_shuffled_before = get_rows_shuffled(spark)

    pairs = table.compare(batch_df, matching=batch_df).collect()

    assert 0 < get_rows_shuffled(spark) - rows_shuffled_before < 15_000
    assert sorted(pair.before.id for pair in pairs if pair.before) == list(
        range(0, 300_000, 200)
    )
