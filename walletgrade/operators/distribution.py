"""Population profiling: feature statistics, the score distribution and sanity checks."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletgrade.operators.scoring import SCORE_BAND
from walletgrade.scorecard import MODEL_FEATURES, POOR_REPAYMENT_RATIO

HISTOGRAM_BINS = 50
DENSITY_POINTS = 200

# Model sanity checks for the top and bottom cohorts: check name -> (metric, pass condition).
TOP_CHECKS = {
    "top_min_score": ("min(score)", "> 80"),
    "top_liquidated": ("count_if(ever_liquidated = 1)", "= 0"),
    "top_mean_repayment": ("avg(repayment_ratio)", "> 0.98D"),
}
BOTTOM_CHECKS = {
    "bottom_max_score": ("max(score)", "< 30"),
    "bottom_risky": (
        f"count_if(ever_liquidated = 1 OR repayment_ratio < {POOR_REPAYMENT_RATIO})",
        "> 0",
    ),
}


def profile_features(
    features: DataFrame, columns: Sequence[str], decimals: int = 4
) -> DataFrame:
    """Compute the mean, sample standard deviation and bias-corrected skewness of each column."""
    moments = (
        features.selectExpr(*(f"double({name}) AS {name}" for name in columns))
        .unpivot([], None, "feature", "value")
        .groupBy("feature")
        .agg(
            F.expr("double(count(value)) AS n"),
            F.expr("min(value) = max(value) AS constant"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std"),
            F.skewness("value").alias("skew"),
        )
    )
    std = "CASE WHEN n < 2 THEN NULL WHEN constant THEN 0D ELSE std END"
    corrected_skew = "skew * sqrt(n * (n - 1)) / (n - 2)"
    skew = f"CASE WHEN n < 3 THEN NULL WHEN constant THEN 0D ELSE {corrected_skew} END"
    statistics = {"mean": "mean", "std": std, "skew": skew}
    return moments.selectExpr(
        "feature",
        *(f"bround({sql}, {decimals}) AS {name}" for name, sql in statistics.items()),
    )


def correlate_features(scaled: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of scaled model features; null if either is constant.

    All sums and cross products are computed in one aggregation. Values lie in [0, 1], so after
    centring on 0.5 the precision loss of the one-pass formula is negligible.
    """
    names = sorted(MODEL_FEATURES)
    centred = scaled.selectExpr(
        *(f"{name}_scaled - 0.5D AS x{i}" for i, name in enumerate(names))
    )
    indices = range(len(names))
    moments = centred.selectExpr(
        *(f"avg(x{i}) AS m{i}" for i in indices),
        *(
            f"sum(x{i} * x{j}) / count(*) AS m{i}_{j}"
            for i, j in combinations_with_replacement(indices, 2)
        ),
    )

    def covariance_sql(i: int, j: int) -> str:
        return f"(m{i}_{j} - m{i} * m{j})"

    pair_structs = ", ".join(
        f"""('{names[i]}' AS feature_a, '{names[j]}' AS feature_b,
            {covariance_sql(i, j)} AS joint, {covariance_sql(i, i)} * {covariance_sql(j, j)} AS separate)"""
        for i, j in combinations(indices, 2)
    )
    correlation = (
        "if(separate > 0, greatest(least(joint / sqrt(separate), 1D), -1D), NULL)"
    )
    return (
        moments.filter("m0 IS NOT NULL")
        .selectExpr(f"inline(array({pair_structs}))")
        .selectExpr("feature_a", "feature_b", f"{correlation} AS correlation")
    )


def summarise_scores(scores: DataFrame) -> DataFrame:
    """Return one row with the wallet count and the mean, median, minimum and maximum score."""
    # The exact median keeps one counter per distinct score, so at most 101.
    return scores.selectExpr(
        "count(*) AS wallets",
        "avg(score) AS mean_score",
        "median(score) AS median_score",
        "min(score) AS min_score",
        "max(score) AS max_score",
    )


def _aggregate_score_counts(scores: DataFrame) -> DataFrame:
    """Aggregate the per-score wallet counts (at most 101) into one row; no row for empty input."""
    return (
        scores.groupBy("score")
        .agg(F.count("*").alias("wallets"))
        .selectExpr(
            "sort_array(collect_list((score, wallets))) AS tally",
            "sum(wallets) AS n",
            "min(score) AS lowest",
            "max(score) AS highest",
            "sum(score * wallets) / sum(wallets) AS mean",
        )
        .filter("n > 0")
    )


def score_histogram(scores: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count wallets in equal-width bins over the observed range, or a constant score +/- 0.5."""
    # Half-point units allow integer arithmetic, so a score on a bin edge is never misassigned.
    bin_rows = _aggregate_score_counts(scores).selectExpr(
        "tally",
        "2 * lowest - int(lowest = highest) AS start",
        "greatest(2 * (highest - lowest), 2) AS span",
        f"explode(sequence(0L, {bins - 1}L)) AS bin",
    )
    bin_index = f"least({bins} * (2 * entry.score - start) DIV span, {bins - 1})"
    return bin_rows.selectExpr(
        "bin",
        f"(start + bin * span / {bins}) / 2 AS lo",
        f"(start + (bin + 1) * span / {bins}) / 2 AS hi",
        f"""aggregate(tally, 0L, (total, entry) ->
            total + if({bin_index} = bin, entry.wallets, 0L)) AS wallets""",
    )


def score_density(
    scores: DataFrame, points: int = DENSITY_POINTS, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute a Gaussian kernel density estimate, using Scott's rule for the bandwidth.

    ``scaled_density`` is the same curve in wallets per histogram bin. Returns no rows if all
    scores are equal.
    """
    sum_of_squares = (
        "aggregate(tally, 0D, (total, e) -> total + e.wallets * pow(e.score - mean, 2))"
    )
    kernel_sum = """aggregate(tally, 0D, (total, e) ->
        total + e.wallets * exp(-pow((x - e.score) / bandwidth, 2) / 2))"""
    return (
        _aggregate_score_counts(scores)
        .filter("highest > lowest")
        .selectExpr(
            "*", f"sqrt({sum_of_squares} / (n - 1)) * pow(n, -0.2D) AS bandwidth"
        )
        .selectExpr("*", f"explode(sequence(0L, {points - 1}L)) AS idx")
        .selectExpr("*", f"lowest + idx * (highest - lowest) / {points - 1} AS x")
        .selectExpr("*", f"{kernel_sum} / (n * bandwidth * sqrt(2 * pi())) AS density")
        .selectExpr(
            "idx",
            "x",
            "density",
            f"density * n * (highest - lowest) / {bins} AS scaled_density",
        )
    )


def profile_bands(scores: DataFrame) -> DataFrame:
    """Summarise liquidations, repayment, account age and borrowing per ten-point score band."""
    return scores.groupBy(F.expr(SCORE_BAND).alias("band")).agg(
        F.count("*").alias("wallets"),
        F.expr("count_if(ever_liquidated = 1) AS liquidated"),
        F.expr(f"count_if(repayment_ratio < {POOR_REPAYMENT_RATIO}) AS poor_repayment"),
        F.avg("repayment_ratio").alias("mean_repayment"),
        # The exact median keeps one counter per distinct age in days, so cardinality is bounded.
        F.median("account_age_days").alias("median_age_days"),
        F.sum("raw_borrows_usd").alias("borrowed_usd"),
    )


def check_cohorts(top: DataFrame, bottom: DataFrame) -> DataFrame:
    """Run the sanity checks on the top and bottom cohorts. An empty cohort produces no rows."""

    def run_checks(cohort: DataFrame, checks: dict[str, tuple[str, str]]) -> DataFrame:
        check_structs = ", ".join(
            f"('{name}' AS check_name, double({metric}) AS observed, {metric} {condition} AS passed)"
            for name, (metric, condition) in checks.items()
        )
        results = cohort.selectExpr(
            f"if(count(*) > 0, array({check_structs}), NULL) AS results"
        )
        return results.selectExpr("inline(results)")

    return run_checks(top, TOP_CHECKS).unionByName(run_checks(bottom, BOTTOM_CHECKS))
