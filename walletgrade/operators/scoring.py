"""Row-wise computation of component scores, penalties and the final score from scaled features."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletgrade.functions.numbers import sql_double
from walletgrade.operators.features import EPSILON
from walletgrade.operators.scaling import QuantileScaler
from walletgrade.scorecard import (
    BASE_WEIGHTS,
    COMPONENT_SCORES,
    COMPONENTS,
    LIQUIDATION_PENALTY,
    LOWER_IS_BETTER,
    MODEL_FEATURES,
    PENALTIES,
    PENALTY_FEATURES,
    REPAYMENT_PENALTY,
    SUFFICIENT_REPAYMENT_RATIO,
    Weights,
    validate_weights,
)

SCORE_COLUMNS = (*COMPONENT_SCORES, "raw_score", "score")
# The features and penalties that contribute to the score, in the order they are applied.
FACTORS = (*MODEL_FEATURES, *(penalty.name for penalty in PENALTIES))

# SQL for the published score: 0 to 100, rounded half to even.
FINAL_SCORE = "bigint(rint(least(greatest(raw_score, 0D), 1D) * 100))"
# SQL for a score's ten-point band; a score of 100 belongs to the top band.
SCORE_BAND = "least(score DIV 10, 9L)"
# SQL aggregates that count the wallets subject to each penalty.
PENALTY_COUNTS = {
    penalty.name: f"count_if({penalty.condition})" for penalty in PENALTIES
}


def model_features_of(features: DataFrame) -> list[str]:
    """Return the model features in a DataFrame. Raises ``ValueError`` if it cannot be scored."""
    columns = set(features.columns)
    available = [name for name in MODEL_FEATURES if name in columns]
    if not available:
        raise ValueError("the table has none of the model's features")
    if missing := [name for name in PENALTY_FEATURES if name not in columns]:
        raise ValueError(f"the penalty rules need {', '.join(missing)}")
    return available


def component_sql(component: str, available: Collection[str]) -> str:
    """Build SQL for the mean of a component's available non-null scaled features, or 0 if none."""
    scaled_columns = [
        f"{name}_scaled" for name in COMPONENTS[component] if name in available
    ]
    if not scaled_columns:
        return "0D"
    total = " + ".join(f"coalesce({name}, 0D)" for name in scaled_columns)
    non_null_count = " + ".join(f"int({name} IS NOT NULL)" for name in scaled_columns)
    return f"(({total}) / greatest({non_null_count}, 1))"


def raw_score_sql(
    weights: Mapping[str, str], components: Mapping[str, str] | None = None
) -> str:
    """Build SQL for the weighted score with penalties applied.

    ``weights`` and ``components`` map component names to SQL expressions. An omitted component
    defaults to its ``<component>_score`` column.
    """
    component_exprs = {name: f"{name}_score" for name in COMPONENTS} | dict(
        components or {}
    )
    weighted_sum = " + ".join(
        f"{component_exprs[name]} * {weights[name]}" for name in COMPONENTS
    )
    multipliers = (
        f"if({rule.condition}, {sql_double(rule.factor)}, 1D)" for rule in PENALTIES
    )
    return " * ".join([f"({weighted_sum})", *multipliers])


def weights_sql(weights: Weights) -> dict[str, str]:
    """Validate the weights and convert them to SQL literals."""
    validate_weights(weights)
    return {component: sql_double(weight) for component, weight in weights.items()}


def scale_features(features: DataFrame, scaler: QuantileScaler) -> DataFrame:
    """Add ``<feature>_scaled`` for each model feature, oriented so that higher is always better."""
    available = model_features_of(features)
    inverted_columns = [
        f"{name}_scaled" for name in available if name in LOWER_IS_BETTER
    ]
    scaled = scaler.transform(features, available)
    return scaled.withColumns(
        {name: F.expr(f"1 - {name}") for name in inverted_columns}
    )


def score_features(
    features: DataFrame, scaler: QuantileScaler, weights: Weights = BASE_WEIGHTS
) -> DataFrame:
    """Add the three component scores, ``raw_score`` (penalties included) and ``score``."""
    scored = add_scores(scale_features(features, scaler), weights)
    return scored.drop(*(f"{name}_scaled" for name in MODEL_FEATURES))


def add_scores(scaled: DataFrame, weights: Weights = BASE_WEIGHTS) -> DataFrame:
    """Add the five score columns to features that are already scaled."""
    available = model_features_of(scaled)
    means = {
        f"{name}_score": F.expr(component_sql(name, available)) for name in COMPONENTS
    }
    return (
        scaled.withColumns(means)
        .withColumn("raw_score", F.expr(raw_score_sql(weights_sql(weights))))
        .withColumn("score", F.expr(FINAL_SCORE))
    )


def _with_points(scaled: DataFrame, weights: Weights) -> DataFrame:
    """Add ``<factor>_points`` for each of ``FACTORS``. ``scaled`` must have all model features."""
    validate_weights(weights)
    feature_points = [
        f"{name}_scaled * {sql_double(100 * weights[component] / len(names))} AS {name}_points"
        for component, names in COMPONENTS.items()
        for name in names
    ]
    points = scaled.selectExpr("*", *feature_points)
    for rule in PENALTIES:
        subtotal = " + ".join(
            f"{factor}_points" for factor in FACTORS[: FACTORS.index(rule.name)]
        )
        penalty_points = (
            f"if({rule.condition}, {sql_double(rule.factor - 1)} * ({subtotal}), 0D)"
        )
        points = points.withColumn(f"{rule.name}_points", F.expr(penalty_points))
    return points


def explain_scores(scaled: DataFrame, weights: Weights = BASE_WEIGHTS) -> DataFrame:
    """Break down each wallet's score into ``points`` per ``factor`` (feature or penalty).

    Features add points and penalties deduct them, summing to 100 times the wallet's ``raw_score``.
    """
    factor_structs = ", ".join(
        f"('{factor}' AS factor, {factor}_points AS points)" for factor in FACTORS
    )
    return _with_points(scaled, weights).selectExpr(
        "wallet", f"inline(array({factor_structs}))"
    )


def explain_score_changes(
    old_scaled: DataFrame, new_scaled: DataFrame, weights: Weights = BASE_WEIGHTS
) -> DataFrame:
    """For each changed score, return the factor that contributed most in the change's direction."""

    def score_snapshot(scaled: DataFrame, prefix: str) -> DataFrame:
        points = ", ".join(f"{factor}_points" for factor in FACTORS)
        return add_scores(_with_points(scaled, weights), weights).selectExpr(
            "wallet", f"score AS {prefix}_score", f"array({points}) AS {prefix}_points"
        )

    # Break ties between equal contributions by choosing the first factor in model order.
    contribution_structs = ", ".join(
        f"""(round(sign(new_score - old_score) * (new_points[{i}] - old_points[{i}]), 6) AS push,
            {-i} AS precedence, '{factor}' AS main_factor,
            new_points[{i}] - old_points[{i}] AS factor_points)"""
        for i, factor in enumerate(FACTORS)
    )
    return (
        score_snapshot(old_scaled, "old")
        .join(score_snapshot(new_scaled, "new"), "wallet")
        .filter("old_score != new_score")
        .selectExpr("*", f"greatest({contribution_structs}) AS main")
        .select(
            "wallet", "old_score", "new_score", "main.main_factor", "main.factor_points"
        )
    )


def repayment_cures(
    features: DataFrame, scaler: QuantileScaler, weights: Weights = BASE_WEIGHTS
) -> DataFrame:
    """Compute the payment that clears each wallet's repayment penalty, and the resulting score.

    The payment is the minimum sufficient amount in whole cents. Only the repayment ratio is
    updated; the scaler and the wallet's other features are held constant.
    """
    threshold = sql_double(SUFFICIENT_REPAYMENT_RATIO)
    debt = f"(raw_borrows_usd + {EPSILON})"

    def build_ratio_sql(payment_usd: str) -> str:
        return f"least((repayment_ratio * {debt} + {payment_usd}) / {debt}, 1D)"

    # Rounding can leave the estimate off by a cent, so check adjacent amounts against the formula.
    estimated_cents = f"rint(100 * ({threshold} - repayment_ratio) * {debt})"
    candidates = [f"({estimated_cents} + {offset}) / 100" for offset in (-1, 0, 1)]
    when_clauses = " ".join(
        f"WHEN {build_ratio_sql(usd)} >= {threshold} THEN {usd}"
        for usd in candidates[:-1]
    )
    repaid = (
        score_features(features.filter(REPAYMENT_PENALTY.condition), scaler, weights)
        .withColumnRenamed("score", "current_score")
        .withColumn(
            "usd_to_repay", F.expr(f"CASE {when_clauses} ELSE {candidates[-1]} END")
        )
        .withColumn("repayment_ratio", F.expr(build_ratio_sql("usd_to_repay")))
    )
    return score_features(repaid, scaler, weights).selectExpr(
        "wallet", "usd_to_repay", "current_score", "score AS cured_score"
    )


def audit_penalties(features: DataFrame) -> DataFrame:
    """Return one row counting the wallets subject to each penalty, to both and to neither."""
    liquidated = LIQUIDATION_PENALTY.condition
    low_repayment = REPAYMENT_PENALTY.condition
    return features.selectExpr(
        "count(*) AS wallets",
        f"count_if({liquidated}) AS liquidated",
        f"count_if({low_repayment}) AS low_repayment",
        f"count_if({liquidated} AND {low_repayment}) AS both_penalties",
        f"count_if(NOT ({liquidated} OR {low_repayment})) AS unpenalised",
    )
