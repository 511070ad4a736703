"""Tests that features merged from daily summaries match a full recompute from transactions."""

from __future__ import annotations

import random

import pytest

from tests.made_up import entry, create_ledger_df
from tests.reads import get_rows_read
from tests.stops import Stopped, stop_before_publishing
from walletgrade.operators.features import (
    BASE_FEATURES,
    base_features,
    features_from_days,
    stage_history,
    summarise_days,
)
from walletgrade.plans import incremental

ACTIONS = ["deposit", "withdraw", "borrow", "repay", "liquidated_event"]


def entries(wallet, entry_ids, amounts=(0.5, 20.0, 3e6)):
    rng = random.Random(entry_ids[0])
    return [
        entry(
            entry_id,
            wallet,
            f"2024-01-1{rng.choice('1247')}T0{rng.randrange(9)}:{rng.choice('03')}0:00",
            action_type=rng.choice(ACTIONS),
            amount_usd=rng.choice(amounts),
            asset=rng.choice(["AAA", "aaa", ""]),
        )
        for entry_id in entry_ids
    ]


def assert_same_features(actual, expected):
    columns = ["wallet", *BASE_FEATURES]
    actual, expected = (
        sorted(df.select(columns).collect()) for df in (actual, expected)
    )
    assert [row.wallet for row in actual] == [row.wallet for row in expected]
    assert [row[1:] for row in actual] == [
        pytest.approx(row[1:], rel=1e-9) for row in expected
    ]


def test_features_from_daily_summaries_match_full_recompute(spark):
    rows = [
        *entries("usual", range(200)),
        *entries("equal", range(200, 240), [0.1]),
        *entries("huge", range(240, 280), [1e160, -3e159, 1.0]),
        entry(300, "once", "1969-12-31T23:59:59"),
    ]
    history = stage_history(create_ledger_df(spark, rows))
    assert_same_features(
        features_from_days(summarise_days(history)), base_features(history)
    )


def test_hot_wallet_features_stay_exact_after_corrections_and_failures(
    spark, splitting_spark, tmp_path
):
    output_dir = str(tmp_path)

    def refresh_and_verify(batch_id, rows, session=splitting_spark):
        features_df = incremental.run_feature_refresh(
            create_ledger_df(session, rows), batch_id, output_dir
        )
        stored_df = incremental.transaction_table(spark, output_dir).read()
        assert_same_features(features_df, base_features(stage_history(stored_df)))

    refresh_and_verify(
        1,
        [*entries("bot", range(40)), entry(40, "bot", "2024-01-13"), entry(41, "a")],
        spark,
    )
    refresh_and_verify(2, entries("bot", range(50, 53)))
    # A duplicate with an earlier timestamp supersedes the bot's only transaction on 2024-01-13.
    late_rows = [
        entry(60, "a", "2023-12-01", tx_hash="0xh40"),
        entry(61, "bot", "2024-01-12T04:10:00"),
    ]
    with stop_before_publishing("current_features"), pytest.raises(Stopped):
        refresh_and_verify(3, late_rows)
    refresh_and_verify(3, late_rows)
    # With a higher threshold the bot is not a hot wallet, so its summaries miss this batch.
    refresh_and_verify(4, [entry(70, "bot", "2024-02-01", asset="NEW")], spark)
    refresh_and_verify(5, [entry(80, "bot", "2024-03-01")])


def test_refresh_reads_only_affected_days_of_hot_wallet(spark, tmp_path):
    def refresh(batch_id, batch_df):
        return incremental.run_feature_refresh(batch_df, batch_id, str(tmp_path))

    stored_row_count = 200_000
    template_df = create_ledger_df(spark, [entry(0, "bot")]).drop(
        "entry_id", "tx_hash", "ts"
    )
    numbered_df = template_df.selectExpr(
        "*", f"explode(sequence(1L, {stored_row_count})) AS entry_id"
    )
    ts_expr = "timestamp_seconds(1700000000 + 60 * entry_id) AS ts"
    refresh(1, numbered_df.selectExpr("*", "string(entry_id) AS tx_hash", ts_expr))
    refresh(2, create_ledger_df(spark, [entry(-1, "bot", "2024-02-01")]))
    rows_read_before = get_rows_read(spark)
    features_df = refresh(3, create_ledger_df(spark, [entry(-2, "bot", "2024-01-01")]))
    assert get_rows_read(spark) - rows_read_before < 0.1 * stored_row_count
    assert features_df.select("tx_count").collect() == [(stored_row_count + 2,)]
