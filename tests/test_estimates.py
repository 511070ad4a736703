"""Tests that approximate queries stay within their documented error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.compare import run_sql
from walletgrade.queries import features, features_sql, scores, scores_sql


@pytest.fixture(scope="module", params=["large", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return str(data_root / "sf0.1") if request.param == "large" else awkward_dir


def join_with_exact(approx_df, exact_sql, data_dir, join_key):
    exact = run_sql(exact_sql, data_dir).to_pandas()
    joined = approx_df.toPandas().merge(
        exact, on=join_key, suffixes=("", "_exact"), validate="1:1"
    )
    assert len(joined) == len(exact) == approx_df.count()
    return joined


def test_quantile_knots_have_bounded_rank_error_and_exact_endpoints(spark, data_dir):
    knots = scores.approx_quantile_knots(spark, data_dir)
    knots = join_with_exact(
        knots, scores_sql.QUANTILE_KNOTS, data_dir, ["feature", "idx"]
    )
    wallets = features.wallet_features(spark, data_dir).toPandas()
    last_index = len(wallets) - 1
    rank_tolerance = 1 + 0.001 * len(wallets)
    for feature, rows in knots.sort_values("idx").groupby("feature"):
        values = np.sort(wallets[feature])
        assert rows.knot.is_monotonic_increasing
        assert (rows.knot.iloc[0], rows.knot.iloc[-1]) == (values[0], values[-1])
        for knot, rank in zip(rows.knot, np.linspace(0, last_index, len(rows))):
            assert values[max(math.floor(rank - rank_tolerance), 0)] <= knot
            assert knot <= values[min(math.ceil(rank + rank_tolerance), last_index)]


def test_approx_scores_are_within_tolerance_and_penalties_are_exact(spark, data_dir):
    approx_df = scores.approx_wallet_scores(spark, data_dir)
    joined = join_with_exact(approx_df, scores_sql.WALLET_SCORES, data_dir, "wallet")
    knot_count = min(len(joined) // 10, 100)
    error = (joined.score - joined.score_exact).abs()
    assert (error <= 1 + 100 / knot_count).mean() >= 0.99
    assert error.mean() <= 25 / knot_count
    assert joined.ever_liquidated.equals(joined.ever_liquidated_exact)
    assert (joined.repayment_ratio < 0.8).equals(joined.repayment_ratio_exact < 0.8)


def test_approx_activity_of_hot_wallets_is_within_tolerance(
    splitting_spark, awkward_dir
):
    approx_df = features.approx_wallet_activity(splitting_spark, awkward_dir)
    joined = join_with_exact(
        approx_df, features_sql.WALLET_ACTIVITY_FEATURES, awkward_dir, "wallet"
    )
    assert joined.tx_count.equals(joined.tx_count_exact)
    assert joined.unique_active_days.equals(joined.unique_active_days_exact)
    assert ((joined.asset_diversity - joined.asset_diversity_exact).abs() <= 1).all()

    transaction_gaps = run_sql(features_sql.TRANSACTION_GAPS, awkward_dir).to_pandas()
    gaps_by_wallet = transaction_gaps.groupby("wallet").gap_hours
    medians = joined.set_index("wallet").median_tx_gap_hours.sort_index()
    assert (
        gaps_by_wallet.quantile(0.49, interpolation="lower").fillna(0) <= medians
    ).all()
    assert (
        medians <= gaps_by_wallet.quantile(0.51, interpolation="higher").fillna(0)
    ).all()


def test_approx_active_wallet_counts_are_within_tolerance(spark, data_dir):
    approx_df = features.approx_active_wallets(spark, data_dir)
    joined = join_with_exact(
        approx_df, features_sql.EXACT_ACTIVE_WALLETS, data_dir, ["asset", "period"]
    )
    assert joined.transactions.equals(joined.transactions_exact)
    assert (joined.wallets >= 1).all()
    error = (joined.wallets - joined.wallets_exact).abs()
    assert (error <= np.maximum(2, 0.05 * joined.wallets_exact)).all()


@pytest.mark.parametrize(
    "query",
    [
        scores.approx_quantile_knots,
        scores.approx_wallet_scores,
        features.approx_wallet_activity,
        features.approx_active_wallets,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
