"""Queries for wallet features, transaction histories and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletgrade.operators import features, summaries
from walletgrade.operators.action_tables import clean_action_tables
from walletgrade.operators.cleaning import EVENT_KEY
from walletgrade.operators.population import Population
from walletgrade.plans.scoring import run_features
from walletgrade.queries.common import new_output_dir, transactions
from walletgrade.sources.feeds import read_action_tables


def wallet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the twenty behavioural features for each wallet."""
    return run_features(transactions(spark, data_dir), new_output_dir(spark))


def wallet_money_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deposit, debt, repayment, collateral health and liquidation features per wallet."""
    return features.money_features(transactions(spark, data_dir))


def wallet_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's age, activity, asset diversity, amount volatility and frequency."""
    return features.activity_features(transactions(spark, data_dir))


def approx_wallet_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the expensive activity features using fixed-size sketches."""
    return features.sketched_activity(transactions(spark, data_dir))


def log_feature_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shift, cap and number of capped wallets for each log feature."""
    return Population.of(transactions(spark, data_dir), fit_scaler=False).log_bounds()


def transaction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with the time elapsed since the wallet's previous transaction."""
    return features.transaction_gaps(transactions(spark, data_dir))


def running_wallet_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's running debt, repayment and collateral health at every transaction."""
    positions_df = features.running_positions(transactions(spark, data_dir))
    return positions_df.drop("raw_deposits_usd", "ever_liquidated")


def wallet_action_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute USD totals and transaction counts for every wallet and action type combination."""
    return summaries.action_totals(transactions(spark, data_dir))


def approx_active_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct wallet count for each asset per month, per year and overall."""
    return summaries.estimate_active_wallets(transactions(spark, data_dir))


def repay_relation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise self-paid and third-party repayments for each borrower."""
    repays = read_action_tables(spark, data_dir, "repays")
    return summaries.repayments_by_payer(clean_action_tables(repays, extra=["payer"]))


def liquidation_party_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each wallet's liquidations as borrower and as liquidator."""
    liquidations = read_action_tables(spark, data_dir, "liquidates")
    return summaries.liquidations_by_party(clean_action_tables(liquidations, EVENT_KEY))
