"""The scoring jobs: features, scaler, scores and the leaderboard."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from walletgrade.operators.cleaning import HASH_KEY
from walletgrade.operators.distribution import profile_features
from walletgrade.operators.documents import LIQUIDATED_FIELD
from walletgrade.operators.features import HISTORY_COLUMNS, base_features
from walletgrade.operators.population import ALL_FEATURES, Population, wallet_features
from walletgrade.operators.ranking import best_first, rank_all
from walletgrade.operators.scaling import QuantileScaler
from walletgrade.operators.scoring import (
    PENALTY_COUNTS,
    model_features_of,
    score_features,
)
from walletgrade.plans.loading import ExportLoad
from walletgrade.scorecard import (
    BASE_WEIGHTS,
    COMPONENTS,
    LEADERBOARD_SIZE,
    MODEL_FEATURES,
    Weights,
    validate_weights,
)
from walletgrade.session import create_local_dataframe, run_concurrently
from walletgrade.sources.exports import ExportSource, read_exports
from walletgrade.sources.feeds import SCHEMAS
from walletgrade.storage.leaderboard_csv import (
    LEADERBOARD_SCHEMA,
    read_leaderboard_csv,
    write_leaderboard_csv,
)
from walletgrade.storage.scratch import scratch_scope, stage
from walletgrade.storage.tables import Table

logger = logging.getLogger(__name__)


def run_scoring(
    spark: SparkSession,
    source: ExportSource,
    output: str,
    weights: Weights = BASE_WEIGHTS,
    top_k: int = LEADERBOARD_SIZE,
    epoch_unit: str = "auto",
    profile: bool = False,
    key: Sequence[str] = HASH_KEY,
    liquidated_field: str = LIQUIDATED_FIELD,
) -> DataFrame:
    """The main job: from JSON exports to ``top_<k>_wallets.csv``, whose rows it returns.

    The first run into an output folder fits the scaler and saves it there. Later runs reuse it,
    so that their scores are on the same scale. Without transactions neither is written.

    With ``profile`` the job stops after the features and returns their mean, deviation and skew.
    ``epoch_unit``, ``key`` and ``liquidated_field`` are those of ``load_transactions``.

    Raises ``ValueError`` for bad options and ``NoUsableInput`` if no bucket can be loaded.
    """
    validate_weights(weights)
    check_top_k(top_k)
    files = read_exports(spark, source)
    load = partial(
        population_of_exports, files, output, epoch_unit, key, liquidated_field
    )
    if profile:
        return profile_features(load(fit_scaler=False).features(), ALL_FEATURES)
    with scratch_scope(spark):
        population, scaler = with_saved_scaler(spark, f"{output}/scaler", load)
        if not population.wallets:
            logger.warning(
                "There are no complete transactions, so no leaderboard is written"
            )
            return create_local_dataframe(spark, [], LEADERBOARD_SCHEMA)
        report_penalties(population.penalised)
        ranked = population.scores(weights, scaler).orderBy(*best_first())
        return read_leaderboard_csv(spark, write_leaderboard_csv(ranked, output, top_k))


def check_top_k(top_k: int) -> None:
    """Raise ``ValueError`` for a leaderboard without places."""
    if top_k < 1:
        raise ValueError(f"a leaderboard needs at least one place, not {top_k}")


def population_of_exports(
    files: DataFrame,
    output: str,
    epoch_unit: str,
    key: Sequence[str] = HASH_KEY,
    liquidated_field: str = LIQUIDATED_FIELD,
    fit_scaler: bool = True,
) -> Population:
    """The wallets of delivered files. What had to be skipped is published in ``output``."""
    load = ExportLoad.of(
        files, epoch_unit, key, liquidated_field, HISTORY_COLUMNS
    ).or_stop()
    population, _ = run_concurrently(
        files.sparkSession,
        lambda: Population.of_features(base_features(load.transactions), fit_scaler),
        lambda: load.report_skipped(output),
    )
    load.transactions.release()
    return population


def with_saved_scaler(
    spark: SparkSession, scaler_path: str | None, build: Callable[..., Population]
) -> tuple[Population, QuantileScaler]:
    """A population and the scaler to use: the saved one, or else its own, which is then saved.

    ``build`` is told by ``fit_scaler`` whether it has to fit one.
    """
    saved = QuantileScaler.load(spark, scaler_path) if scaler_path else None
    population = build(fit_scaler=saved is None)
    if saved:
        logger.info("Using the scaler saved in %s", scaler_path)
    elif scaler_path:
        population.scaler.save(spark, scaler_path)
    return population, saved or population.scaler


def report_penalties(counts: Mapping[str, int]) -> None:
    """Log how many wallets each penalty hits."""
    for name in PENALTY_COUNTS:
        logger.info("The %s hits %d wallets", name.replace("_", " "), counts[name])


def score_wallets(
    features: DataFrame, weights: Weights = BASE_WEIGHTS, scaler_path: str | None = None
) -> DataFrame:
    """Add the five score columns to any feature table with at least one of the model's features.

    The scaler saved at ``scaler_path`` is used if there is one. Otherwise one is fitted on these
    wallets, and saved if a path is given. The number of wallets that each penalty hits is logged.
    """
    spark = features.sparkSession
    validate_weights(weights)
    present = model_features_of(features)
    scaler = QuantileScaler.load(spark, scaler_path) if scaler_path else None
    if scaler is None:
        # Scaling jumps at tied knots, so fit and transform must see the very same values.
        staged = stage(features, "features", PENALTY_COUNTS)
        features = staged.frame
        penalised = staged.measures
        scaler = QuantileScaler.fit(features, present)
        if scaler_path:
            scaler.save(spark, scaler_path)
    else:
        penalised = features.selectExpr(
            *(f"{s} AS {n}" for n, s in PENALTY_COUNTS.items())
        ).first()
    report_penalties(penalised)
    return score_features(features, scaler, weights)


def publish_scores(scores: DataFrame, output: str) -> DataFrame:
    """Publish a score table as ``scores`` and report how many wallets each penalty hits."""
    table = Table(scores.sparkSession, f"{output}/scores")
    report_penalties(table.replace(scores, measures=PENALTY_COUNTS))
    return table.read()


def run_features(transactions: DataFrame, output: str) -> DataFrame:
    """Publish ``features``: the twenty features of each wallet of any clean transaction table."""
    spark = transactions.sparkSession
    with scratch_scope(spark):
        return Table(spark, f"{output}/features").publish(wallet_features(transactions))


def run_scaler_fit(
    transactions: DataFrame, scaler_path: str, approximate: bool = False
) -> DataFrame:
    """Fit a scaler on all wallets, save it in place of any earlier one, and return its knots.

    ``approximate`` takes the knots from a sketch. The features that they describe stay exact.
    """
    spark = transactions.sparkSession
    with scratch_scope(spark):
        if approximate:
            features = wallet_features(transactions)
            scaler = QuantileScaler.fit(features, MODEL_FEATURES, approximate=True)
        else:
            scaler = Population.of(transactions).scaler
    scaler.save(spark, scaler_path)
    return (
        Table(spark, scaler_path).read() if scaler.is_fitted else scaler.to_frame(spark)
    )


def run_transaction_scoring(
    transactions: DataFrame,
    output: str,
    weights: Weights = BASE_WEIGHTS,
    scaler_path: str | None = None,
    approximate: bool = False,
) -> DataFrame:
    """Publish ``scores``: the twenty features and five score columns of each wallet.

    The result is that of ``score_wallets(wallet_features(transactions), ...)``, but the caps and
    the knots are found in the same passes. ``approximate`` takes both from a sketch.
    """
    spark = transactions.sparkSession
    validate_weights(weights)
    with scratch_scope(spark):
        population, scaler = with_saved_scaler(
            spark,
            scaler_path,
            partial(Population.of, transactions, approximate=approximate),
        )
        return publish_scores(population.scores(weights, scaler), output)


def run_ranking(scores: DataFrame, output: str) -> DataFrame:
    """Publish ``ranking``: every wallet's place, best first."""
    spark = scores.sparkSession
    with scratch_scope(spark):
        return Table(spark, f"{output}/ranking").publish(rank_all(scores))


def save_weights(
    spark: SparkSession, weights: Weights, path: str, scenario: str
) -> None:
    """Publish a weighting as a one-row table in the form of the analysts' scenarios."""
    row = (scenario, *(weights[name] for name in COMPONENTS))
    Table(spark, path).replace(
        create_local_dataframe(spark, [row], SCHEMAS["weight_sets"])
    )


def load_weights(spark: SparkSession, path: str) -> Weights:
    """A saved weighting, ready to be passed to any scoring job."""
    return Table(spark, path).read().select(*COMPONENTS).first().asDict()
