"""Monitoring queries for score history, feature drift and sensitivity to the deduplication key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletgrade.operators import comparison, history
from walletgrade.operators.cleaning import EVENT_KEY, clean_ledger
from walletgrade.operators.population import Population
from walletgrade.operators.scoring import explain_score_changes
from walletgrade.plans.backfill import run_backfill
from walletgrade.plans.learning import scores_with_outcomes
from walletgrade.queries.common import (
    MID_YEAR,
    QUARTERS,
    ledger,
    mid_year_transactions,
    new_output_dir,
    population,
    transactions,
)
from walletgrade.session import run_concurrently
from walletgrade.storage.scratch import stage


def score_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each wallet's score as of the start of each quarter."""
    return run_backfill(transactions(spark, data_dir), QUARTERS, new_output_dir(spark))


def score_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wallet transitions between score bands across consecutive quarters."""
    return history.band_migration(score_history_backfill(spark, data_dir), QUARTERS)


def borrow_exposure_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly borrow volume by the borrower's point-in-time score band."""
    transactions_df = stage(transactions(spark, data_dir), "transactions").frame
    snapshots_df = run_backfill(transactions_df, QUARTERS, new_output_dir(spark))
    return history.borrow_exposure(transactions_df, snapshots_df, QUARTERS)


def score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest whether low mid-year scores predict liquidations in the next 180 days."""
    (outcomes_df,) = scores_with_outcomes(transactions(spark, data_dir), [MID_YEAR])
    return history.backtest(outcomes_df)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift since mid-year to check whether the mid-year scaler is stale."""
    baseline, current = run_concurrently(
        spark,
        lambda: Population.of(mid_year_transactions(spark, data_dir)),
        lambda: Population.of(transactions(spark, data_dir), fit_scaler=False),
    )
    return comparison.compute_feature_drift(
        baseline.features(), current.features(), baseline.scaler
    )


def score_change_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main factor behind each wallet's score change since the mid-year cutoff."""
    baseline_df, current_df = run_concurrently(
        spark,
        lambda: Population.of(mid_year_transactions(spark, data_dir)).scaled(),
        lambda: population(spark, data_dir).scaled(),
    )
    return explain_score_changes(baseline_df, current_df)


def dedup_key_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores and liquidation penalties when deduplicating by ``tx_hash`` vs. event key."""
    tx_hash_scores_df, event_key_scores_df = run_concurrently(
        spark,
        lambda: population(spark, data_dir).scores(),
        lambda: Population.of(
            clean_ledger(ledger(spark, data_dir), EVENT_KEY)
        ).scores(),
    )
    return comparison.compute_dedup_key_impact(tx_hash_scores_df, event_key_scores_df)
