"""Feature scaling, scoring and ranking queries for wallets in the ledger feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletgrade.operators import distribution, ranking, scoring
from walletgrade.operators.action_tables import clean_action_tables
from walletgrade.operators.cleaning import union_sources
from walletgrade.operators.features import base_features, money_features, stage_history
from walletgrade.operators.population import Population, wallet_features
from walletgrade.operators.scoring import SCORE_COLUMNS
from walletgrade.plans.loading import ExportLoad
from walletgrade.plans.scoring import (
    run_ranking,
    run_scaler_fit,
    run_transaction_scoring,
    score_wallets,
)
from walletgrade.queries.common import (
    export_source,
    new_output_dir,
    population,
    transactions,
)
from walletgrade.scorecard import COMPONENTS, MODEL_FEATURES, PENALTY_FEATURES
from walletgrade.sources.exports import read_exports
from walletgrade.sources.feeds import read_action_tables

# Model features that require reliable event timestamps.
TIME_FEATURES = (*COMPONENTS["trust"], "log_tx_freq_per_day")


def quantile_knots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the scaler, returning evenly spaced exact quantiles of each model feature."""
    return run_scaler_fit(
        transactions(spark, data_dir), f"{new_output_dir(spark)}/scaler"
    )


def approx_quantile_knots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the scaler using a quantile sketch, with bounded rank error and exact min and max."""
    scaler_path = f"{new_output_dir(spark)}/scaler"
    return run_scaler_fit(transactions(spark, data_dir), scaler_path, approximate=True)


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's ten model features scaled to [0, 1], where higher is better."""
    scaled_df = population(spark, data_dir).scaled()
    return scaled_df.select("wallet", *(f"{name}_scaled" for name in MODEL_FEATURES))


def wallet_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's health, trust and risk components and its score from 0 to 100."""
    scores_df = run_transaction_scoring(
        transactions(spark, data_dir), new_output_dir(spark)
    )
    return scores_df.select("wallet", *PENALTY_FEATURES, *SCORE_COLUMNS)


def approx_wallet_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score wallets using approximate caps and knots. The set of penalised wallets is unchanged."""
    transactions_df = transactions(spark, data_dir)
    scores_df = run_transaction_scoring(
        transactions_df, new_output_dir(spark), approximate=True
    )
    return scores_df.select("wallet", *PENALTY_FEATURES, "score")


def scores_with_saved_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the wallets in the action tables using a scaler fitted on the ledger feed."""
    output_dir = new_output_dir(spark)
    run_scaler_fit(transactions(spark, data_dir), f"{output_dir}/scaler")
    actions_df = clean_action_tables(read_action_tables(spark, data_dir))
    scores_df = run_transaction_scoring(
        actions_df, output_dir, scaler_path=f"{output_dir}/scaler"
    )
    return scores_df.select("wallet", *SCORE_COLUMNS)


def scores_from_partial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score wallets without time-based features, as for a source with unreliable timestamps."""
    features_df = wallet_features(transactions(spark, data_dir)).drop(*TIME_FEATURES)
    return score_wallets(features_df).select("wallet", *SCORE_COLUMNS)


def consolidated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score wallets on the union of the ledger feed, action tables and JSON exports."""
    combined_df = union_sources(
        transactions(spark, data_dir),
        clean_action_tables(read_action_tables(spark, data_dir)),
        ExportLoad.of(read_exports(spark, export_source(data_dir))).transactions.frame,
    )
    scores_df = run_transaction_scoring(combined_df, new_output_dir(spark))
    return scores_df.select("wallet", "tx_count", *SCORE_COLUMNS)


def repayment_cures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount needed to clear each wallet's repayment penalty, and the resulting score."""
    wallet_population = population(spark, data_dir)
    return scoring.repayment_cures(
        wallet_population.features(), wallet_population.scaler
    )


def penalty_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the wallets affected by each penalty rule."""
    return scoring.audit_penalties(money_features(transactions(spark, data_dir)))


def score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each score into feature contributions and penalty deductions."""
    return scoring.explain_scores(population(spark, data_dir).scaled())


def score_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all wallets by descending score, with the number of wallets tied at each score."""
    return run_ranking(population(spark, data_dir).scores(), new_output_dir(spark))


def top_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-scoring wallets with their component scores and key features."""
    return ranking.top_cohort(population(spark, data_dir).scores())


def bottom_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 lowest-scoring wallets with their liquidation and repayment features."""
    return ranking.bottom_cohort(population(spark, data_dir).scores())


def asset_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-scoring borrowers of each asset."""
    staged_history = stage_history(transactions(spark, data_dir))
    scores_df = Population.of_features(base_features(staged_history)).scores()
    return ranking.asset_leaderboards(staged_history.frame, scores_df)


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wallet count and the mean, median, minimum and maximum score."""
    return distribution.summarise_scores(population(spark, data_dir).scores())


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wallets in 50 equal-width bins across the observed score range."""
    return distribution.score_histogram(population(spark, data_dir).scores())


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of the score distribution."""
    return distribution.score_density(population(spark, data_dir).scores())


def score_band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate liquidation, repayment and debt metrics by score band."""
    return distribution.profile_bands(population(spark, data_dir).scores())


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations to find redundant features that the score double-counts."""
    return distribution.correlate_features(population(spark, data_dir).scaled())
