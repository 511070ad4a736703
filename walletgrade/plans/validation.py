"""Model validation jobs: score sanity checks and leaderboard sensitivity to component weights."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from walletgrade.operators import distribution, ranking, sensitivity
from walletgrade.plans.scoring import (
    check_top_k,
    population_of_exports,
    with_saved_scaler,
)
from walletgrade.scorecard import LEADERBOARD_SIZE
from walletgrade.session import run_concurrently
from walletgrade.sources.exports import ExportSource, read_exports
from walletgrade.storage.scratch import scratch_scope, stage
from walletgrade.storage.tables import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationReport:
    """The tables that the validation job publishes, each under the name of its field."""

    checks: DataFrame
    summary: DataFrame
    histogram: DataFrame
    density: DataFrame
    top_cohort: DataFrame
    bottom_cohort: DataFrame


def run_validation(
    spark: SparkSession, source: ExportSource, output: str, epoch_unit: str = "auto"
) -> ValidationReport:
    """Score JSON exports with a newly fitted scaler and publish the validation reports.

    The scaler is not saved. Failed checks are reported in the result and do not raise.
    """
    report_builders = {
        "summary": distribution.summarise_scores,
        "histogram": distribution.score_histogram,
        "density": distribution.score_density,
        "top_cohort": ranking.top_cohort,
        "bottom_cohort": ranking.bottom_cohort,
    }
    with scratch_scope(spark):
        population = population_of_exports(
            read_exports(spark, source), output, epoch_unit
        )
        scores = stage(population.scores(), "scores").frame
        writes = [
            partial(Table(spark, f"{output}/{name}").publish, build_report(scores))
            for name, build_report in report_builders.items()
        ]
        tables = dict(
            zip(report_builders, run_concurrently(spark, *writes), strict=True)
        )
    checks = distribution.check_cohorts(tables["top_cohort"], tables["bottom_cohort"])
    return ValidationReport(Table(spark, f"{output}/checks").publish(checks), **tables)


def run_sensitivity(
    spark: SparkSession,
    source: ExportSource,
    output: str,
    top_k: int = LEADERBOARD_SIZE,
    epoch_unit: str = "auto",
) -> DataFrame:
    """Publish ``sensitivity``: the leaderboard overlap under the alternative weight sets.

    All weight sets share one scaler, ``sensitivity_scaler``, which later runs reuse. It is stored
    separately from the main job's scaler, so an analysis never changes the published scale.
    """
    check_top_k(top_k)
    with scratch_scope(spark):
        population, scaler = with_saved_scaler(
            spark,
            f"{output}/sensitivity_scaler",
            partial(
                population_of_exports, read_exports(spark, source), output, epoch_unit
            ),
        )
        components = sensitivity.stage_components(population.scores(scaler=scaler))
        report = sensitivity.weight_sensitivity(components, k=top_k)
        return Table(spark, f"{output}/sensitivity").publish(report)


def run_scenarios(
    scores: DataFrame,
    weight_sets: DataFrame,
    output: str,
    top_k: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Publish ``scenario_leaderboards`` and ``invalid_scenarios``; return the former."""
    spark = scores.sparkSession
    check_top_k(top_k)
    invalid = Table(spark, f"{output}/invalid_scenarios")
    if count := invalid.replace(sensitivity.invalid_scenarios(weight_sets))["rows"]:
        logger.warning(
            "Skipped %d invalid scenarios; the reasons are in %s", count, invalid.path
        )
    with scratch_scope(spark):
        components = sensitivity.stage_components(scores)
        leaderboards = sensitivity.scenario_leaderboards(components, weight_sets, top_k)
        return Table(spark, f"{output}/scenario_leaderboards").publish(leaderboards)
