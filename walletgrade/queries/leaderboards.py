"""The four end-to-end jobs on the JSON exports, plus leaderboard stability queries."""

from __future__ import annotations

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from walletgrade.functions.times import within
from walletgrade.operators import sensitivity
from walletgrade.plans.loading import NoUsableInput
from walletgrade.plans.scoring import run_scoring
from walletgrade.plans.validation import run_scenarios, run_sensitivity, run_validation
from walletgrade.queries.common import (
    MID_YEAR,
    export_source,
    new_output_dir,
    run_or_empty,
    population,
)
from walletgrade.sources.exports import read_exports
from walletgrade.sources.feeds import read_feed
from walletgrade.storage.leaderboard_csv import LEADERBOARD_SCHEMA
from walletgrade.storage.scratch import StagedTable


def credit_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job and return the CSV rows for the top 1,000 wallets by credit score."""
    job = partial(run_scoring, spark, export_source(data_dir), new_output_dir(spark))
    return run_or_empty(spark, LEADERBOARD_SCHEMA, job)


def credit_leaderboard_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job at the mid-year cutoff, then rerun on all files with the same scaler."""
    source = export_source(data_dir)
    output_dir = new_output_dir(spark)
    mid_year_files_df = read_exports(spark, source).filter(
        within("delivered_at", None, MID_YEAR)
    )
    with suppress(NoUsableInput):
        run_scoring(spark, mid_year_files_df, output_dir)
    return run_or_empty(
        spark, LEADERBOARD_SCHEMA, partial(run_scoring, spark, source, output_dir)
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profiling job for the mean, standard deviation and skew of all twenty features."""
    job = partial(
        run_scoring, spark, export_source(data_dir), new_output_dir(spark), profile=True
    )
    return run_or_empty(
        spark, "feature string, mean double, std double, skew double", job
    )


def weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sensitivity job to check leaderboard stability under two alternative weight sets."""
    try:
        return run_sensitivity(spark, export_source(data_dir), new_output_dir(spark))
    except NoUsableInput:
        return sensitivity.sensitivity_without_wallets(spark)


def model_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation job's five sanity checks on the top and bottom twenty wallets."""
    return run_or_empty(
        spark,
        "check_name string, observed double, passed boolean",
        lambda: run_validation(
            spark, export_source(data_dir), new_output_dir(spark)
        ).checks,
    )


def _stage_score_components(spark: SparkSession, data_dir: str) -> StagedTable:
    return sensitivity.stage_components(population(spark, data_dir).scores())


def scenario_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a top-1,000 leaderboard from the ledger for each valid analyst-defined weight set."""
    weight_sets_df = read_feed(spark, data_dir, "weight_sets")
    return run_scenarios(
        population(spark, data_dir).scores(), weight_sets_df, new_output_dir(spark)
    )


def scenario_overlap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise overlap between scenario leaderboards for the top 5, 20 and 1,000."""
    weight_sets_df = read_feed(spark, data_dir, "weight_sets")
    leaderboards = sensitivity.scenario_leaderboards(
        _stage_score_components(spark, data_dir), weight_sets_df
    )
    return sensitivity.overlap_matrix(
        sensitivity.valid_scenarios(weight_sets_df), leaderboards
    )


def leaderboard_cutoff_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wallets tied at each scenario's cutoff and entries decided by the address tie-break."""
    weight_sets_df = read_feed(spark, data_dir, "weight_sets")
    return sensitivity.cutoff_ties(
        _stage_score_components(spark, data_dir), weight_sets_df
    )


def leaderboard_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wallets that stay on, enter or leave the leaderboard when the weights change."""
    return sensitivity.leaderboard_membership(_stage_score_components(spark, data_dir))


def weight_stability_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find how far each component weight can change before the leaderboard becomes unstable."""
    return sensitivity.stability_margin(_stage_score_components(spark, data_dir))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how removing each model feature affects the scores and the leaderboard."""
    return sensitivity.feature_ablation(population(spark, data_dir).scaled())
