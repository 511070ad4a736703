"""Tests for the ML models against NumPy reference solvers and held-out outcomes."""

from __future__ import annotations

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows, run_sql
from tests.made_up import at, entry, create_ledger_df
from walletgrade import Table, clean_ledger
from walletgrade.functions.times import within
from walletgrade.operators.outcome_models import LogisticModel, compare_rankings
from walletgrade.operators.segments import CENTRE_COLUMNS, Segments, segment_wallets
from walletgrade.plans import learning
from walletgrade.plans.scoring import load_weights
from walletgrade.queries import learning as queries
from walletgrade.queries import monitoring_sql
from walletgrade.queries.common import MID_YEAR, YEAR_START, population, transactions
from walletgrade.scorecard import BASE_WEIGHTS, COMPONENT_SCORES, validate_weights
from walletgrade.session import create_local_dataframe
from walletgrade.storage.scratch import stage


def query_outcomes(cutoff_date, data_dir):
    return run_sql(monitoring_sql.outcomes(str(cutoff_date)), data_dir).to_pandas()


def auc(risk_scores, labels):
    n_pos, n_neg = labels.sum(), (1 - labels).sum()
    return (risk_scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def test_learned_weights_match_reference_solver_and_are_valid(
    spark, sample_dir, tmp_path
):
    transactions_df = transactions(spark, sample_dir)
    terms_pdf = learning.run_weight_learning(
        transactions_df, MID_YEAR, str(tmp_path)
    ).toPandas()

    outcomes_pdf = query_outcomes(MID_YEAR, sample_dir)
    design_matrix = np.column_stack(
        [np.ones(len(outcomes_pdf)), outcomes_pdf[list(COMPONENT_SCORES)]]
    )
    not_liquidated = 1 - outcomes_pdf.later_liquidated
    l2_penalty = np.diag([0, 1, 1, 1])
    coefficients = np.zeros(4)
    for _ in range(30):
        fitted = 1 / (1 + np.exp(-design_matrix @ coefficients))
        hessian = design_matrix.T * (fitted * (1 - fitted)) @ design_matrix + l2_penalty
        coefficients -= np.linalg.solve(
            hessian,
            design_matrix.T @ (fitted - not_liquidated) + l2_penalty @ coefficients,
        )

    assert list(terms_pdf.term) == ["intercept", "health", "trust", "risk"]
    assert list(terms_pdf.coefficient) == pytest.approx(coefficients, abs=1e-2)
    clipped = terms_pdf.coefficient[1:].clip(lower=0)
    saved_weights = load_weights(spark, f"{tmp_path}/learned_weights")
    assert (
        list(saved_weights.values())
        == list(terms_pdf.weight[1:])
        == pytest.approx(clipped / clipped.sum())
    )
    validate_weights(saved_weights)


def test_risk_model_holdout_auc_is_at_least_score_auc(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.1")
    transactions_df = transactions(spark, data_dir)
    predictions_df = learning.run_risk_model(
        transactions_df, YEAR_START, MID_YEAR, str(tmp_path)
    )

    holdout_pdf = query_outcomes(MID_YEAR, data_dir)
    holdout_pdf = holdout_pdf.merge(
        predictions_df.select("wallet", "probability").toPandas(), "outer", "wallet"
    )
    assert holdout_pdf.probability.between(0, 1).all()
    training_base_rate = query_outcomes(YEAR_START, data_dir).later_liquidated.mean()
    assert 0.5 < holdout_pdf.probability.mean() / training_base_rate < 2
    expected = {
        "model": auc(holdout_pdf.probability, holdout_pdf.later_liquidated),
        "score": auc(-holdout_pdf.score, holdout_pdf.later_liquidated),
    }
    assert expected["model"] >= expected["score"]
    auc_df = Table(spark, f"{tmp_path}/risk_quality").read().select("ranking", "auc")
    assert dict(auc_df.collect()) == pytest.approx(expected, abs=1e-3)


def test_risk_model_has_no_temporal_leakage(spark, sample_dir, tmp_path):
    def predict(transactions_df, run_name):
        predictions_df = learning.run_risk_model(
            transactions_df, YEAR_START, MID_YEAR, f"{tmp_path}/{run_name}"
        )
        return predictions_df.selectExpr("wallet", "probability")

    full_df = transactions(spark, sample_dir)
    pre_cutoff_df = full_df.where(within("ts", None, MID_YEAR))
    assert_same_rows(predict(full_df, "everything"), predict(pre_cutoff_df, "past"))
    with pytest.raises(ValueError, match="must end before"):
        learning.run_risk_model(full_df, date(2024, 6, 1), MID_YEAR, str(tmp_path))


@pytest.mark.parametrize("outcome", [0, 1])
def test_model_trained_on_single_class_predicts_that_class(spark, outcome):
    wallets_df = create_local_dataframe(
        spark, [(0.2, outcome), (0.9, outcome)], "x double, later_liquidated int"
    )
    probability = LogisticModel.fit(wallets_df, {"x": "x"}).probability({"x": "x"})
    assert wallets_df.select(probability).collect() == [(outcome,), (outcome,)]


def check_segments(assignments_pdf: pd.DataFrame, segment_count: int) -> None:
    points = assignments_pdf[list(COMPONENT_SCORES)]
    centre_columns = list(CENTRE_COLUMNS)
    centroids = points.groupby(assignments_pdf.segment).mean()
    assert list(centroids.index) == list(range(segment_count))
    np.testing.assert_allclose(
        assignments_pdf[centre_columns],
        centroids.loc[assignments_pdf.segment],
        atol=1e-12,
    )
    assert (centroids @ list(BASE_WEIGHTS.values())).is_monotonic_increasing
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (distances.argmin(axis=1) == assignments_pdf.segment).mean() >= 0.98
    assert (
        assignments_pdf.groupby(list(COMPONENT_SCORES)).segment.nunique() == 1
    ).all()


def test_segments_are_compact_and_saved_centroids_reproduce_assignments(
    spark, sample_dir, tmp_path
):
    scores_df = (
        population(spark, sample_dir).scores().select("wallet", *COMPONENT_SCORES)
    )
    assignments_pdf = learning.run_segmentation(scores_df, str(tmp_path)).toPandas()
    reassigned_pdf = (
        Segments.load(spark, f"{tmp_path}/segment_centres").assign(scores_df).toPandas()
    )
    merged_pdf = assignments_pdf.merge(
        reassigned_pdf, on="wallet", suffixes=("", "_again")
    )
    check_segments(merged_pdf, 3)
    assert len(merged_pdf) == len(reassigned_pdf)
    assert (merged_pdf.segment == merged_pdf.segment_again).mean() >= 0.98


@pytest.mark.parametrize(
    "values",
    [
        [0.1],
        [0.1, 0.9],
        [0.1] * 500,
        [0.1] * 500 + [0.11, 0.9],
        [0.1] * 500 + [0.1 + 1e-16, 0.2],
    ],
)
def test_segmentation_handles_few_distinct_points(spark, values):
    rows = [(str(n), x, x, 0.3) for n, x in enumerate(values)]
    schema = ", ".join(
        ["wallet string", *(f"{name} double" for name in COMPONENT_SCORES)]
    )
    staged_points = stage(create_local_dataframe(spark, rows, schema), "points")
    assignments_df, _ = segment_wallets(staged_points)
    check_segments(
        assignments_df.join(staged_points.frame, "wallet").toPandas(), len(set(values))
    )


def test_injected_bots_and_score_gamers_rank_as_top_anomalies(spark, tmp_path):
    rng, events = random.Random(4), []

    def add_event(wallet, hours, action="deposit", amount=None):
        timestamp = at("2024-01-01") + timedelta(hours=hours)
        amount = rng.uniform(20, 5000) if amount is None else amount
        events.append(
            entry(
                len(events), wallet, ts=timestamp, action_type=action, amount_usd=amount
            )
        )

    for user_id in range(400):
        for _ in range(rng.randint(1, 9)):
            hours = rng.uniform(0, 8000)
            add_event(
                f"person{user_id}", hours, rng.choice(["deposit", "borrow", "repay"])
            )
    for i in range(300):
        add_event("flooder", i / 200)
    for day in rng.sample(range(300), 15):
        add_event("duster", 24 * day, amount=0.01)
        add_event("washer", 24 * day, "borrow")
        add_event("washer", 24 * day + 0.2, "repay")

    transactions_df = clean_ledger(create_ledger_df(spark, events))
    ranked_rows = (
        learning.run_anomaly_ranking(transactions_df, str(tmp_path))
        .orderBy("anomaly_rank")
        .collect()
    )

    assert [row.anomaly_rank for row in ranked_rows] == list(range(1, 404))
    assert {row.wallet: row.suspicion for row in ranked_rows[:3]} == {
        "flooder": "bot",
        "duster": "score_gamer",
        "washer": "score_gamer",
    }
    assert {row.suspicion for row in ranked_rows[3:]} == {None}


def test_model_queries_handle_empty_input(spark, empty_dir):
    terms = queries.learned_component_weights(spark, empty_dir).collect()
    assert [(row.coefficient, row.weight) for row in terms] == [(None, None)] * 4
    assert queries.liquidation_risk_model(spark, empty_dir).isEmpty()
    assert queries.wallet_segments(spark, empty_dir).isEmpty()
    assert queries.anomalous_wallets(spark, empty_dir).isEmpty()


def test_auc_preserves_ranking_of_near_zero_probabilities(splitting_spark):
    rng = random.Random(2)
    risk_levels = [rng.randrange(120) for _ in range(300)]
    rows = [
        (level * 1e-9, 50, int(rng.random() < level / 200)) for level in risk_levels
    ]
    schema = "probability double, score long, later_liquidated long"
    auc_df = compare_rankings(
        create_local_dataframe(splitting_spark, rows, schema)
    ).select("ranking", "auc")
    input_pdf = pd.DataFrame(rows)
    assert dict(auc_df.collect()) == pytest.approx(
        {"model": auc(input_pdf[0], input_pdf[2]), "score": 0.5}
    )
