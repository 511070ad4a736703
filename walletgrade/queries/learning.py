"""Queries that train models on the transaction ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletgrade.plans import learning
from walletgrade.queries.common import (
    MID_YEAR,
    YEAR_START,
    new_output_dir,
    population,
    transactions,
)


def learned_component_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn component weights from subsequent liquidations to validate the manually set weights."""
    return learning.run_weight_learning(
        transactions(spark, data_dir), MID_YEAR, new_output_dir(spark)
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate scores to liquidation probabilities that are non-increasing in the score."""
    return learning.run_calibration(
        transactions(spark, data_dir), MID_YEAR, new_output_dir(spark)
    )


def liquidation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each wallet's probability of liquidation within 180 days of the mid-year cutoff."""
    transactions_df = transactions(spark, data_dir)
    predictions_df = learning.run_risk_model(
        transactions_df, YEAR_START, MID_YEAR, new_output_dir(spark)
    )
    return predictions_df.select("wallet", "probability")


def wallet_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster wallets into three behavioural segments by their health, trust and risk scores."""
    return learning.run_segmentation(
        population(spark, data_dir).scores(), new_output_dir(spark)
    )


def anomalous_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all wallets by anomaly score, flagging likely bots and score manipulation."""
    return learning.run_anomaly_ranking(
        transactions(spark, data_dir), new_output_dir(spark)
    )
