"""Tests for features, scaling and scores against hand-calculated values."""

from __future__ import annotations

import logging
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.made_up import entry, create_ledger_df
from walletgrade import Population, clean_ledger, score_wallets, wallet_features
from walletgrade.operators import distribution, scoring, sensitivity
from walletgrade.operators.cleaning import union_sources
from walletgrade.operators.scaling import QuantileScaler, knot_levels
from walletgrade.operators.scoring import FINAL_SCORE
from walletgrade.queries.common import ledger, transactions
from walletgrade.scorecard import ALTERNATIVE_WEIGHTS, MODEL_FEATURES, validate_weights
from walletgrade.session import create_local_dataframe
from walletgrade.sources.feeds import SCHEMAS
from walletgrade.storage.scratch import stage

# Five synthetic wallets in January 2024. Each event is (day and hour, action, USD amount, asset).
HISTORIES = {
    "0xaa": [
        ("01T00", "deposit", 1000, "ETH"),
        ("02T00", "borrow", 400, "DAI"),
        ("11T00", "repay", 500, "DAI"),
        ("31T00", "withdraw", 200, "ETH"),
    ],
    "0xbb": [("01T23", "deposit", 100, "ETH"), ("02T01", "borrow", 80, "USDC")],
    "0xcc": [
        ("01T00", "deposit", 500, "WBTC"),
        ("01T06", "borrow", 400, "DAI"),
        ("03T06", "repay", 100, "DAI"),
        ("06T06", "liquidated_event", 300, "ETH"),
    ],
    "0xdd": [("05T12", "deposit", 50, "DAI")],
    "0xee": [
        ("01T00", "borrow", 100, "DAI"),
        ("01T12", "repay", 80, "DAI"),
        ("04T12", "withdraw", 30, "DAI"),
    ],
}
EXPECTED = {
    "raw_deposits_usd": [1000, 100, 500, 50, 0],
    "raw_borrows_usd": [400, 80, 400, 0, 100],
    "repayment_ratio": [1, 0, 0.25, 1, 0.799999999992],
    "net_collateral_flow": [800, 100, 500, 50, -30],
    "health_factor": [2, 1.25, 1.25, 5e10, -0.3],
    "liquidation_count": [0, 0, 1, 0, 0],
    "ever_liquidated": [0, 0, 1, 0, 0],
    "account_age_days": [30, 0, 5, 0, 3],
    "unique_active_days": [4, 2, 3, 1, 2],
    "tx_count": [4, 2, 4, 1, 3],
    "asset_diversity": [2, 2, 3, 1, 1],
    "usd_amount_std": [340.342964, 14.142136, 170.782513, 0, 36.055513],
    "median_tx_gap_hours": [216, 2, 48, 0, 42],
    "tx_freq_per_day": [1, 1, 1.333333, 1, 1.5],
    "log_net_collateral_flow": [6.704715, 4.875197, 6.274762, 4.394449, 0],
    "log_usd_amount_std": [5.805421, 2.717481, 5.146229, 0, 3.612417],
    "log_account_age_days": [3.368298, 0, 1.791759, 0, 1.386294],
    "log_unique_active_days": [1.600512, 1.098612, 1.386294, 0.693147, 1.098612],
    "log_median_tx_gap_hours": [5.320374, 1.098612, 3.891820, 0, 3.761200],
    "log_tx_freq_per_day": [0.693147, 0.693147, 0.847298, 0.693147, 0.913531],
    "health_score": [0.666667, 0.242377, 0.395291, 0.885142, 0.266667],
    "trust_score": [1, 0.217784, 0.675785, 0, 0.521791],
    "risk_score": [0.625, 0.757977, 0.353521, 0.75, 0.344438],
    "raw_score": [0.775, 0.168445, 0.048511, 0.548314, 0.185757],
    "score": [78, 17, 5, 55, 19],
}


@pytest.fixture(scope="module")
def five_wallets(spark):
    events = [
        (wallet, *event) for wallet, history in HISTORIES.items() for event in history
    ]
    rows = [
        entry(
            n,
            wallet,
            f"2024-01-{day_hour}",
            action_type=action,
            amount_usd=float(usd),
            asset=asset,
        )
        for n, (wallet, day_hour, action, usd, asset) in enumerate(events)
    ]
    return Population.of(clean_ledger(create_ledger_df(spark, rows)))


def test_features_and_scores_match_expected_values(five_wallets):
    scores = five_wallets.scores().orderBy("wallet").toArrow().to_pydict()
    assert list(scores) == ["wallet", *EXPECTED]
    for column, values in EXPECTED.items():
        assert scores[column] == pytest.approx(values, rel=1e-6, abs=1e-6), column


def test_repaying_exactly_eighty_percent_is_penalised(five_wallets):
    assert five_wallets.penalised == {"liquidation_penalty": 1, "repayment_penalty": 3}


@pytest.mark.parametrize(
    ("scenario", "expected"),
    [("alt1", [73, 17, 4, 68, 17]), ("alt2", [79, 17, 5, 50, 19])],
)
def test_scores_with_alternative_weights(five_wallets, scenario, expected):
    scores = five_wallets.scores(ALTERNATIVE_WEIGHTS[scenario]).orderBy("wallet")
    assert [row.score for row in scores.collect()] == expected


def test_stepwise_scoring_matches_combined_fit(spark, awkward_dir):
    clean_df = transactions(spark, awkward_dir)
    assert_same_rows(
        score_wallets(wallet_features(clean_df)), Population.of(clean_df).scores()
    )


def test_scores_ignore_row_order_duplicates_and_address_case(spark, awkward_dir):
    ledger_df = ledger(spark, awkward_dir)
    perturbed_df = (
        ledger_df.union(ledger_df)
        .withColumn("wallet", F.upper("wallet"))
        .repartition(5, "asset")
    )
    expected = Population.of(clean_ledger(ledger_df)).scores()
    assert_same_rows(Population.of(clean_ledger(perturbed_df)).scores(), expected)


@pytest.mark.parametrize(
    "weights",
    [
        {"health": 0.5, "trust": 0.5},
        {"health": 0.4, "trust": 0.3, "risk": 0.2, "luck": 0.1},
        {"health": 0.45, "trust": 0.35, "risk": 0.19},
        {"health": math.nan, "trust": 0.5, "risk": 0.5},
    ],
)
def test_invalid_weights_are_rejected(weights):
    with pytest.raises(ValueError, match="weight"):
        validate_weights(weights)


def test_scoring_requires_model_features_and_penalty_columns(five_wallets):
    with pytest.raises(ValueError, match="none of the model's features"):
        score_wallets(five_wallets.features().select("wallet", "ever_liquidated"))
    with pytest.raises(ValueError, match="ever_liquidated"):
        score_wallets(five_wallets.features().drop("ever_liquidated"))


def test_missing_values_are_excluded_from_fit_and_mean(spark):
    rows = [
        ("a", 0, 0.0, 1.0),
        ("b", 0, 1.0, 3.0),
        ("c", 0, 1.0, None),
        ("d", 0, 0.9, math.nan),
    ]
    schema = "wallet string, ever_liquidated long, repayment_ratio double, health_factor double"
    scores = (
        score_wallets(create_local_dataframe(spark, rows, schema))
        .orderBy("wallet")
        .collect()
    )
    assert [row.health_score for row in scores] == pytest.approx([0, 1, 1, 0.9])
    assert {(row.trust_score, row.risk_score) for row in scores} == {(0, 0)}


def scaled(spark, knots, values):
    df = create_local_dataframe(
        spark, [(float(value),) for value in values], "x double"
    )
    return [
        row.x_scaled
        for row in QuantileScaler({"x": knots}).transform(df, ["x"]).collect()
    ]


def test_scaling_handles_ties_and_boundaries(spark):
    values = [-1, 0, 0.5, 1, 3, 5, 9]
    assert scaled(spark, [0, 1, 1, 1, 5], values) == [0, 0, 0.125, 0.5, 0.875, 1, 1]
    assert scaled(spark, [7, 7], [6, 7, 8]) == [0, 0, 1]


@pytest.mark.parametrize("knot_count", [2, 3, 63, 64, 100])
def test_scaling_averages_forward_and_backward_interpolation(spark, knot_count):
    rng = np.random.default_rng(knot_count)
    knots = np.sort(rng.integers(-20, 20, knot_count)).astype(float)
    values = np.concatenate([knots, rng.uniform(-25, 25, 200)])
    levels = np.linspace(0, 1, knot_count)
    backward_interp = np.interp(-values, -knots[::-1], levels[::-1])
    expected = (np.interp(values, knots, levels) + backward_interp) / 2
    expected[values >= knots[-1]] = 1
    expected[values <= knots[0]] = 0
    assert scaled(spark, knots.tolist(), values) == pytest.approx(expected, abs=1e-12)


def test_knot_count_depends_on_population_size():
    expected = {0: 0, 5: 2, 29: 2, 30: 3, 150: 15, 1000: 100, 5000: 100}
    assert {
        num_wallets: len(knot_levels(num_wallets)) for num_wallets in expected
    } == expected


def test_scaler_save_load_round_trip(spark, five_wallets, tmp_path):
    assert QuantileScaler.load(spark, str(tmp_path)) is None
    five_wallets.scaler.save(spark, str(tmp_path))
    assert QuantileScaler.load(spark, str(tmp_path)) == five_wallets.scaler


def test_scaler_rejects_unfitted_features(five_wallets):
    with pytest.raises(ValueError, match="not fitted on"):
        five_wallets.scores(scaler=QuantileScaler({"health_factor": [0.0, 1.0]}))


def test_scores_are_clipped_and_rounded_half_to_even(spark):
    raw_df = create_local_dataframe(
        spark, [(-0.1,), (0.125,), (0.375,), (1.2,)], "raw_score double"
    )
    assert [row[0] for row in raw_df.selectExpr(FINAL_SCORE).collect()] == [
        0,
        12,
        38,
        100,
    ]


def test_profile_corrects_skewness_for_sample_size(spark):
    rows = [(1.0, 0.1, 1.0), (2.0, 0.1, None), (3.0, 0.1, None), (10.0, 0.1, None)]
    df = create_local_dataframe(
        spark, rows, "skewed double, constant double, single double"
    )
    assert set(distribution.profile_features(df, df.columns).collect()) == {
        ("skewed", 4.0, 4.0825, 1.7636),
        ("constant", 0.1, 0.0, 0.0),
        ("single", 1.0, None, None),
    }


def test_distribution_handles_constant_scores(spark):
    scores = create_local_dataframe(spark, [(40,)] * 3, "score long")
    histogram = sorted(distribution.score_histogram(scores).collect())
    assert (histogram[0].lo, histogram[-1].hi) == (39.5, 40.5)
    assert {row.bin: row.wallets for row in histogram if row.wallets} == {25: 3}
    assert distribution.score_density(scores).isEmpty()


def test_scores_stay_in_range_when_amounts_overflow(spark):
    amounts = [("huge", "deposit", 1.7e308), ("negative", "withdraw", 1e300)]
    amounts += [("both", action, 1.7e308) for action in ("deposit", "withdraw")]
    amounts += [(f"plain{n}", "deposit", float(n)) for n in range(40)]
    rows = [
        entry(n, wallet, action_type=action, amount_usd=amount)
        for n, (wallet, action, amount) in enumerate(amounts * 2)
    ]
    scores = (
        Population.of(clean_ledger(create_ledger_df(spark, rows))).scores().collect()
    )
    assert all(0 <= row.raw_score <= 1 for row in scores)


def test_correlations_are_null_for_single_wallet(spark):
    population = Population.of(clean_ledger(create_ledger_df(spark, [entry(1, "0xa")])))
    correlations = distribution.correlate_features(population.scaled()).collect()
    assert [row.correlation for row in correlations] == [None] * 45


def build_population(spark, amounts):
    rows = [
        entry(n, wallet, action_type=action, amount_usd=amount)
        for n, (wallet, action, amount) in enumerate(amounts)
    ]
    return Population.of(clean_ledger(create_ledger_df(spark, rows)))


def test_features_of_extreme_amounts_are_not_capped(spark):
    amounts = [
        ("a", "deposit", 1e299),
        ("b", "withdraw", 1e299),
        ("d", "deposit", 5e298),
    ]
    amounts += [("c", "deposit", 1e160), ("c", "deposit", 1.0)]
    a, b, c, d = sorted(build_population(spark, amounts).scaled().collect())
    assert (a.health_factor, b.health_factor) == pytest.approx((1e308, -1e308))
    assert c.usd_amount_std == pytest.approx(1e160 / math.sqrt(2))
    assert [row.health_factor_scaled for row in (a, b, c, d)] == pytest.approx(
        [1, 0, 0.5, 0.75]
    )


def test_cure_amount_is_minimum_repayment_to_clear_penalty(spark):
    loans = {
        "half": (100.0, 50.0),
        "edge": (100.0, 80.0),
        "none": (33.333, 0.0),
        "big": (1e9, 0.0),
    }
    amounts = [("fine", "deposit", 1.0)]
    for wallet, (borrowed, repaid) in loans.items():
        amounts += [(wallet, "borrow", borrowed), (wallet, "repay", repaid)]
    population = build_population(spark, amounts)
    cures = scoring.repayment_cures(population.features(), population.scaler).collect()
    cure_amounts = {cure.wallet: cure.usd_to_repay for cure in cures}
    assert cure_amounts == {"half": 30.01, "edge": 0.01, "none": 26.67, "big": 8e8}
    assert all(cure.cured_score > cure.current_score for cure in cures)
    for shortfall, expected_penalties in ((0, 0), (0.01, len(loans))):
        repayments = [
            (wallet, "repay", usd - shortfall) for wallet, usd in cure_amounts.items()
        ]
        assert (
            sum(build_population(spark, amounts + repayments).penalised.values())
            == expected_penalties
        )


def test_scoring_logs_both_penalty_counts(spark, tmp_path, caplog):
    rows = [("a", 1, 0.5), ("b", 0, 0.1), ("c", 0, 1.0)]
    features_df = create_local_dataframe(
        spark, rows, "wallet string, ever_liquidated long, repayment_ratio double"
    )
    with caplog.at_level(logging.INFO, "walletgrade"):
        for _ in ("fitted", "loaded"):
            score_wallets(features_df, scaler_path=str(tmp_path / "scaler"))
    counts = [message.split(" hits ")[1] for message in caplog.messages]
    assert counts == ["1 wallets", "2 wallets"] * 2


@pytest.mark.parametrize(
    ("k", "tie"), [(3, (50, 3, 2, 2)), (4, (50, 3, 3, 0)), (9, (10, 1, 1, 0))]
)
def test_address_tiebreak_applies_only_when_tie_spans_cutoff(spark, k, tie):
    rows = [(str(n), health) for n, health in enumerate([0.9, 0.5, 0.5, 0.5, 0.1])]
    components = create_local_dataframe(
        spark, rows, "wallet string, health_score double"
    ).selectExpr(
        "*",
        "0D trust_score",
        "0D risk_score",
        "0L ever_liquidated",
        "1D repayment_ratio",
    )
    weights = create_local_dataframe(
        spark, [("health", 1.0, 0.0, 0.0)], SCHEMAS["weight_sets"]
    )
    ties_df = sensitivity.cutoff_ties(stage(components, "components"), weights, k)
    assert ties_df.drop("scenario").collect() == [tie]


def test_union_sources_keeps_transactions_with_same_hash(spark):
    sources = [
        clean_ledger(create_ledger_df(spark, [entry(1, w, tx_hash="")])) for w in "aab"
    ]
    counts = wallet_features(union_sources(*sources)).select("wallet", "tx_count")
    assert dict(counts.collect()) == {"a": 2, "b": 1}


def test_explain_score_changes_reports_main_reason(spark):
    def create_scaled_df(rows):
        schema = "wallet string, health_factor_scaled double, ever_liquidated long"
        scaled_exprs = (
            f"0.5D AS {name}_scaled"
            for name in MODEL_FEATURES
            if name != "health_factor"
        )
        unscaled_exprs = (f"1D AS {name}" for name in MODEL_FEATURES)
        return create_local_dataframe(spark, rows, schema).selectExpr(
            "*", *scaled_exprs, *unscaled_exprs
        )

    old_df = create_scaled_df([(wallet, 0.5, 0) for wallet in ("fell", "rose", "same")])
    new_df = create_scaled_df([("fell", 0.9, 1), ("rose", 0.9, 0), ("same", 0.5, 0)])
    decreased, increased = sorted(
        scoring.explain_score_changes(old_df, new_df).collect()
    )
    assert increased == ("rose", 50, 56, "health_factor", pytest.approx(6))
    assert decreased == ("fell", 50, 11, "liquidation_penalty", pytest.approx(-44.8))
