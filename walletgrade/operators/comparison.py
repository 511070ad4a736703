"""Compare wallet populations to measure feature drift or the impact of the deduplication key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletgrade.functions.numbers import sql_double
from walletgrade.operators.scaling import QuantileScaler
from walletgrade.scorecard import MODEL_FEATURES

DRIFT_BINS = 10
# Lower bound on a bin's share, which keeps the PSI logarithm finite for empty bins.
SMALLEST_SHARE = 0.0001


def compute_feature_drift(
    baseline: DataFrame, current: DataFrame, scaler: QuantileScaler
) -> DataFrame:
    """Compute each model feature's drift since ``scaler`` was fitted on ``baseline``.

    ``psi`` is the population stability index over ten equal-width bins of the scaled values; above
    about 0.2 the scaler is usually considered stale. ``out_of_range`` counts the wallets in
    ``current`` that fall outside the scaler's knot range.
    """

    def build_out_of_range_sql(name: str) -> str:
        knots = scaler.knots[name] or [0.0]
        return f"{name} NOT BETWEEN {sql_double(knots[0])} AND {sql_double(knots[-1])}"

    combined = baseline.withColumn("is_new", F.lit(False)).unionByName(
        current.withColumn("is_new", F.lit(True))
    )
    feature_structs = ", ".join(
        f"('{name}' AS feature, {name}_scaled AS scaled, {build_out_of_range_sql(name)} AS beyond)"
        for name in MODEL_FEATURES
    )
    bin_counts = (
        scaler.transform(combined, MODEL_FEATURES)
        .selectExpr("is_new", f"inline(array({feature_structs}))")
        .groupBy(
            "feature",
            F.expr(f"least(floor({DRIFT_BINS} * scaled), {DRIFT_BINS - 1}) AS bin"),
        )
        .agg(
            F.expr("count_if(NOT is_new) AS old"),
            F.expr("count_if(is_new) AS new"),
            F.expr("count_if(is_new AND beyond) AS beyond"),
        )
    )
    bin_shares = bin_counts.selectExpr(
        "*",
        *(
            f"""greatest(try_divide({count_col}, sum({count_col}) OVER (PARTITION BY feature)),
                {sql_double(SMALLEST_SHARE)}) AS {count_col}_share"""
            for count_col in ("old", "new")
        ),
    )
    return (
        bin_shares.groupBy("feature")
        .agg(
            F.expr("sum((new_share - old_share) * ln(new_share / old_share)) AS psi"),
            F.sum("beyond").alias("out_of_range"),
        )
        .filter(F.lit(scaler.is_fitted))
    )


def compute_dedup_key_impact(
    hash_key_scores: DataFrame, event_key_scores: DataFrame
) -> DataFrame:
    """Compare scores and liquidations when deduplicating by hash (narrow) versus event (wide)."""
    baseline = hash_key_scores.selectExpr(
        "wallet", "score AS narrow_score", "liquidation_count AS visible"
    )
    return event_key_scores.join(baseline, "wallet", "left").selectExpr(
        "wallet",
        "narrow_score",
        "score AS wide_score",
        "liquidation_count - coalesce(visible, 0) AS hidden_liquidations",
        "liquidation_count > 0 AND coalesce(visible, 0) = 0 AS escaped_penalty",
    )
