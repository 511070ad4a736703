"""Jobs that train models and publish their artifacts and results."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from walletgrade.operators.anomalies import rank_anomalies
from walletgrade.operators.features import base_features, stage_history
from walletgrade.operators.history import OUTCOME_DAYS, with_outcomes
from walletgrade.operators.outcome_models import (
    RISK_PREDICTORS,
    LogisticModel,
    calibrate_scores,
    compare_rankings,
    learn_weights,
)
from walletgrade.operators.population import Population
from walletgrade.operators.segments import SEGMENTS, segment_wallets
from walletgrade.plans.scoring import save_weights
from walletgrade.scorecard import COMPONENT_SCORES
from walletgrade.session import run_concurrently
from walletgrade.storage.scratch import scratch_scope, stage
from walletgrade.storage.tables import Table


def scores_with_outcomes(
    transactions: DataFrame, dates: Sequence[date]
) -> list[DataFrame]:
    """Return point-in-time wallet scores for each date, labelled with subsequent liquidation."""
    history = stage_history(transactions)
    return [
        with_outcomes(population.scores(), history.frame, as_of)
        for as_of, population in zip(
            dates, Population.at_dates(history, dates), strict=True
        )
    ]


def run_weight_learning(transactions: DataFrame, as_of: date, output: str) -> DataFrame:
    """Learn component weights from the liquidations after ``as_of``; return the model's terms.

    If the fit yields weights, they are published as ``learned_weights`` for ``load_weights``.
    """
    spark = transactions.sparkSession
    with scratch_scope(spark):
        (outcomes,) = scores_with_outcomes(transactions, [as_of])
        terms, weights = learn_weights(outcomes)
    if weights:
        save_weights(spark, weights, f"{output}/learned_weights", f"learned at {as_of}")
    return terms


def run_calibration(transactions: DataFrame, as_of: date, output: str) -> DataFrame:
    """Publish ``calibration``, which maps each score to a liquidation probability."""
    spark = transactions.sparkSession
    with scratch_scope(spark):
        (outcomes,) = scores_with_outcomes(transactions, [as_of])
        return Table(spark, f"{output}/calibration").publish(calibrate_scores(outcomes))


def run_risk_model(
    transactions: DataFrame, train_at: date, predict_at: date, output: str
) -> DataFrame:
    """Train on wallets as of ``train_at`` and return their predicted risk as of ``predict_at``.

    Publishes ``risk_model``, ``risk_predictions`` from the reloaded model, and ``risk_quality``,
    which compares how well the model and the baseline score rank subsequent liquidations.
    """
    if predict_at < train_at + timedelta(days=OUTCOME_DAYS):
        raise ValueError(
            "the training outcomes must end before the date that is predicted"
        )
    spark = transactions.sparkSession
    model_path = f"{output}/risk_model"
    with scratch_scope(spark):
        train_df, test_df = scores_with_outcomes(transactions, [train_at, predict_at])
        LogisticModel.fit(train_df, RISK_PREDICTORS).save(spark, model_path)
        probability = LogisticModel.load(spark, model_path).probability(RISK_PREDICTORS)
        predictions = Table(spark, f"{output}/risk_predictions").publish(
            test_df.select(
                "wallet", probability.alias("probability"), "score", "later_liquidated"
            )
        )
    Table(spark, f"{output}/risk_quality").replace(compare_rankings(predictions))
    return predictions


def run_segmentation(
    scores: DataFrame, output: str, num_segments: int = SEGMENTS
) -> DataFrame:
    """Publish and return ``segments``, and save ``segment_centres`` for ``Segments.load``."""
    spark = scores.sparkSession
    with scratch_scope(spark):
        points = stage(scores.select("wallet", *COMPONENT_SCORES), "points")
        assignments, model = segment_wallets(points, num_segments)
        model.save(spark, f"{output}/segment_centres")
        return Table(spark, f"{output}/segments").publish(assignments)


def run_anomaly_ranking(transactions: DataFrame, output: str) -> DataFrame:
    """Publish ``anomalies``: the anomaly ranking of all wallets, joined with their scores."""
    spark = transactions.sparkSession
    with scratch_scope(spark):
        history = stage_history(transactions)
        ranked, population = run_concurrently(
            spark,
            lambda: rank_anomalies(history),
            lambda: Population.of_features(base_features(history)),
        )
        scored = ranked.join(population.scores().select("wallet", "score"), "wallet")
        return Table(spark, f"{output}/anomalies").publish(scored)
