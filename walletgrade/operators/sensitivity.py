"""Sensitivity analysis of the leaderboard to component weights and individual features.

Components and penalties do not depend on the weights, so the population is fitted once and all
model variants are scored in the same pass. Variants are identified by index; variant 0 is the
baseline.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from walletgrade.functions.arrays import constant
from walletgrade.operators.ranking import top_per_group
from walletgrade.operators.scoring import (
    FINAL_SCORE,
    component_sql,
    raw_score_sql,
    weights_sql,
)
from walletgrade.operators.skew import number_rows
from walletgrade.scorecard import (
    ALTERNATIVE_WEIGHTS,
    BASE_WEIGHTS,
    COMPONENT_SCORES,
    COMPONENTS,
    LEADERBOARD_SIZE,
    MODEL_FEATURES,
    PENALTY_FEATURES,
    JACCARD_STABILITY_THRESHOLD,
    WEIGHT_SUM_TOLERANCE,
    Weights,
    validate_weights,
)
from walletgrade.session import create_local_dataframe
from walletgrade.storage.scratch import StagedTable, stage

OVERLAP_DEPTHS = (5, 20, LEADERBOARD_SIZE)
# Weights are inlined as literals in the query plan, so fetch and score only this many at a time.
SCENARIOS_PER_PASS = 256

_JACCARD = "coalesce(try_divide(shared_wallets, union_wallets), 0D) AS jaccard"
# Initial steps per direction in the stability margin search; the batch size doubles each iteration.
_FIRST_STEPS = 16


def stage_components(scores: DataFrame) -> StagedTable:
    """Stage only the columns needed to score a wallet under any set of weights."""
    return stage(
        scores.select("wallet", *COMPONENT_SCORES, *PENALTY_FEATURES), "components"
    )


def score_weightings(components: DataFrame, weightings: Sequence[Weights]) -> DataFrame:
    """Compute each wallet's ``score`` per weighting; ``variant`` is the weighting's index."""
    for weights in weightings:
        validate_weights(weights)
    fields = ", ".join(f"{name}: double" for name in COMPONENTS)
    weights_array = constant(
        [dict(weights) for weights in weightings], f"array<struct<{fields}>>"
    )
    return (
        components.select("*", F.posexplode(weights_array).alias("variant", "weights"))
        .withColumn(
            "raw_score", F.expr(raw_score_sql({n: f"weights.{n}" for n in COMPONENTS}))
        )
        .withColumn("score", F.expr(FINAL_SCORE))
        .drop("weights", "raw_score")
    )


def qualifying_scores(scored: DataFrame, k: int) -> DataFrame:
    """Return each variant's cutoff score, its tie count and how many ties make the top ``k``.

    The window runs over per-score counts, so each partition has at most 101 rows.
    """
    score_window = Window.partitionBy("variant").orderBy(F.desc("score"))
    return (
        scored.groupBy("variant", "score")
        .agg(F.count("*").alias("wallets"))
        .withColumn(
            "free_places", k - (F.sum("wallets").over(score_window) - F.col("wallets"))
        )
        .filter("free_places > 0")
        .groupBy("variant")
        .agg(
            F.min("score").alias("qualifying_score"),
            F.min_by("wallets", "score").alias("tied_wallets"),
            F.min_by(F.least("wallets", "free_places"), "score").alias("tied_listed"),
        )
    )


def variant_leaderboards(scored: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` wallets for each variant, with their rank in ``place``.

    Only wallets at or above a variant's cutoff score are sorted or shuffled, so this scales to
    hundreds of variants. The broadcast table has one row per variant.
    """
    cutoffs = F.broadcast(
        qualifying_scores(scored, k).select("variant", "qualifying_score")
    )
    candidates = scored.join(cutoffs, "variant").filter("score >= qualifying_score")
    return top_per_group(candidates.drop("qualifying_score"), "variant", k)


def overlap_with_base(leaderboards: DataFrame) -> DataFrame:
    """Compare each other variant with variant 0 by intersection size, union size and Jaccard index."""
    # A wallet has at most one row per variant.
    in_baseline = F.bool_or(F.col("variant") == 0).over(Window.partitionBy("wallet"))
    return (
        leaderboards.select("variant", in_baseline.alias("on_base"))
        .filter("variant > 0")
        .groupBy("variant")
        .agg(
            F.expr("count_if(on_base) AS shared_wallets"),
            # All leaderboards of one population have the same length.
            F.expr("2 * count(*) - count_if(on_base) AS union_wallets"),
        )
        .selectExpr("*", _JACCARD)
    )


def _with_invalid_reason(weight_sets: DataFrame) -> DataFrame:
    cases = [
        f"WHEN {name} IS NULL OR abs({name}) >= double('inf') THEN '{name} is not a finite number'"
        for name in COMPONENTS
    ]
    invalid_sum = f"abs({' + '.join(COMPONENTS)} - 1) > {WEIGHT_SUM_TOLERANCE}"
    reason = f"CASE {' '.join(cases)} WHEN {invalid_sum} THEN 'the weights do not add up to 1' END"
    return weight_sets.withColumn("reason", F.expr(reason))


def valid_scenarios(weight_sets: DataFrame) -> DataFrame:
    """Return the scenarios whose weights are finite and sum to 1."""
    return _with_invalid_reason(weight_sets).filter("reason IS NULL").drop("reason")


def invalid_scenarios(weight_sets: DataFrame) -> DataFrame:
    """Return the scenarios that fail weight validation, with a ``reason`` column."""
    return _with_invalid_reason(weight_sets).filter("reason IS NOT NULL")


def _report_per_scenario(
    components: StagedTable,
    weight_sets: DataFrame,
    report_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Score all valid scenarios in batches, apply ``report_fn`` to each and union the results."""

    def process_batch(scenarios: list[Row]) -> DataFrame:
        weightings = [{name: row[name] for name in COMPONENTS} for row in scenarios]
        name = constant([row.scenario for row in scenarios], "array<string>")[
            F.col("variant")
        ]
        batch_report = report_fn(score_weightings(components.frame, weightings))
        return batch_report.select(name.alias("scenario"), "*").drop("variant")

    scenario_iter = valid_scenarios(weight_sets).toLocalIterator()
    reports = process_batch(list(islice(scenario_iter, SCENARIOS_PER_PASS)))
    while scenarios := list(islice(scenario_iter, SCENARIOS_PER_PASS)):
        reports = reports.unionByName(
            stage(process_batch(scenarios), "scenarios").frame
        )
    return reports


def scenario_leaderboards(
    components: StagedTable, weight_sets: DataFrame, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Build the leaderboard for every valid scenario in ``weight_sets``."""
    leaderboards = _report_per_scenario(
        components, weight_sets, partial(variant_leaderboards, k=k)
    )
    return leaderboards.select("scenario", "wallet", "place", "score")


def cutoff_ties(
    components: StagedTable, weight_sets: DataFrame, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Report ties at the leaderboard cutoff score for every valid scenario.

    ``decided_by_address`` counts the places decided by the address tie-breaker, and is 0 if all
    tied wallets make the leaderboard.
    """
    ties = _report_per_scenario(
        components, weight_sets, partial(qualifying_scores, k=k)
    )
    tie_break_count = F.expr("if(tied_listed < tied_wallets, tied_listed, 0)")
    return ties.withColumn("decided_by_address", tie_break_count)


def weight_sensitivity(
    components: StagedTable,
    alternatives: Mapping[str, Weights] = ALTERNATIVE_WEIGHTS,
    k: int = LEADERBOARD_SIZE,
    base: Weights = BASE_WEIGHTS,
) -> DataFrame:
    """Compute each alternative's overlap with the baseline leaderboard and whether all are stable."""
    if not components.rows:
        return sensitivity_without_wallets(components.frame.sparkSession, alternatives)
    scored = score_weightings(components.frame, [base, *alternatives.values()])
    name = constant([None, *alternatives], "array<string>")[F.col("variant")]
    # The unpartitioned window holds only one row per alternative.
    all_stable = (
        F.min("jaccard").over(Window.partitionBy()) > JACCARD_STABILITY_THRESHOLD
    )
    return overlap_with_base(variant_leaderboards(scored, k)).select(
        name.alias("scenario"),
        "shared_wallets",
        "union_wallets",
        "jaccard",
        all_stable.alias("stable"),
    )


def sensitivity_without_wallets(
    spark: SparkSession, alternatives: Mapping[str, Weights] = ALTERNATIVE_WEIGHTS
) -> DataFrame:
    """Return the sensitivity report for empty leaderboards: zero overlap, so not stable."""
    return create_local_dataframe(
        spark,
        [(name, 0, 0, 0.0, False) for name in alternatives],
        "scenario string, shared_wallets long, union_wallets long, jaccard double, stable boolean",
    )


def leaderboard_membership(
    components: StagedTable,
    alternatives: Mapping[str, Weights] = ALTERNATIVE_WEIGHTS,
    k: int = LEADERBOARD_SIZE,
    base: Weights = BASE_WEIGHTS,
) -> DataFrame:
    """Return the wallets that stay on, enter or leave the leaderboard under each alternative."""
    weightings = [base, *alternatives.values()]
    top_wallets = (
        variant_leaderboards(score_weightings(components.frame, weightings), k)
        .groupBy(*components.frame.columns)
        .agg(F.collect_set("variant").alias("boards"))
        .withColumn("raw_score", F.expr(raw_score_sql(weights_sql(base))))
        .withColumn("base_score", F.expr(FINAL_SCORE))
    )
    status = """CASE
        WHEN array_contains(boards, variant) THEN if(array_contains(boards, 0), 'stays', 'enters')
        WHEN array_contains(boards, 0) THEN 'leaves'
    END AS status"""
    name = constant([None, *alternatives], "array<string>")[F.col("variant")].alias(
        "scenario"
    )
    return (
        score_weightings(top_wallets, weightings)
        .select(
            name,
            "wallet",
            F.expr(status),
            "base_score",
            F.expr("score AS scenario_score"),
        )
        .dropna(subset=["scenario", "status"])
    )


def overlap_matrix(
    scenarios: DataFrame,
    leaderboards: DataFrame,
    depths: Sequence[int] = OVERLAP_DEPTHS,
) -> DataFrame:
    """Compute the pairwise top-``k`` overlap of scenario leaderboards for each ``k`` in ``depths``.

    Leaderboards are small, so each is collected into one array. The join then produces only the
    cells of the matrix, with no per-wallet intermediate rows.
    """
    num_scenarios = scenarios.count()
    ranked_wallets = leaderboards.groupBy("scenario").agg(
        F.expr("sort_array(collect_list((place, wallet))).wallet AS wallets")
    )
    wallet_lists = (
        number_rows(scenarios.select("scenario"), ["scenario"], num_scenarios, "number")
        .join(ranked_wallets, "scenario", "left")
        .withColumn("wallets", F.expr("coalesce(wallets, array())"))
    )
    left = wallet_lists.filter(f"number < {num_scenarios}").selectExpr(
        "scenario AS scenario_a",
        "wallets AS wallets_a",
        f"explode(sequence(number + 1, {num_scenarios}L)) AS number",
    )
    right = wallet_lists.selectExpr(
        "number", "scenario AS scenario_b", "wallets AS wallets_b"
    )
    top_k_sql = "slice(wallets_a, 1, int(k)), slice(wallets_b, 1, int(k))"
    return (
        left.join(right, "number")
        .withColumn("k", F.explode(constant(list(depths), "array<bigint>")))
        .selectExpr(
            "scenario_a",
            "scenario_b",
            "k",
            f"bigint(size(array_intersect({top_k_sql}))) AS shared_wallets",
            f"bigint(size(array_union({top_k_sql}))) AS union_wallets",
        )
        .selectExpr("*", _JACCARD)
        .withColumn("stable", F.col("jaccard") > JACCARD_STABILITY_THRESHOLD)
    )


def feature_ablation(
    scaled_features: DataFrame,
    weights: Weights = BASE_WEIGHTS,
    k: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Measure the score change, in points, and leaderboard overlap when each feature is excluded."""
    required_cols = [
        "wallet",
        *PENALTY_FEATURES,
        *(f"{name}_scaled" for name in MODEL_FEATURES),
    ]
    means = {
        f"{name}_score": F.expr(component_sql(name, MODEL_FEATURES))
        for name in COMPONENTS
    }
    staged = stage(
        scaled_features.select(*required_cols).withColumns(means), "scaled"
    ).frame
    weight_literals = weights_sql(weights)
    raw_scores = [raw_score_sql(weight_literals)] + [
        raw_score_sql(
            weight_literals,
            {component: component_sql(component, set(features) - {excluded})},
        )
        for component, features in COMPONENTS.items()
        for excluded in features
    ]
    scored = staged.selectExpr(
        "wallet",
        f"{raw_scores[0]} AS full_model",
        f"posexplode(array({', '.join(raw_scores)})) AS (variant, raw_score)",
    ).selectExpr(
        "wallet",
        "variant",
        f"{FINAL_SCORE} AS score",
        "100 * abs(raw_score - full_model) AS moved",
    )
    score_changes = scored.groupBy("variant").agg(
        F.avg("moved").alias("mean_abs_change"), F.max("moved").alias("max_abs_change")
    )
    overlap = overlap_with_base(variant_leaderboards(scored.drop("moved"), k))
    name = constant([None, *MODEL_FEATURES], "array<string>")[F.col("variant")].alias(
        "feature"
    )
    return score_changes.join(overlap, "variant").select(
        name, "mean_abs_change", "max_abs_change", "jaccard"
    )


def stability_margin(
    components: StagedTable,
    k: int = LEADERBOARD_SIZE,
    base: Weights = BASE_WEIGHTS,
    step: float = 0.01,
) -> DataFrame:
    """Sweep each component's weight up and down to find where the leaderboard becomes unstable.

    All sweeps run together in batches of increasing size, and each stops at its first unstable
    weight. The result columns are null for a sweep that stays stable all the way to 1 or 0.
    """
    remaining = {
        (component, direction): _weight_path(base, component, signed_step)
        for component in (COMPONENTS if components.rows else ())
        for direction, signed_step in (("up", step), ("down", -step))
    }
    breakpoints = dict.fromkeys(remaining, (None, None))
    batch_size = _FIRST_STEPS
    while trials := [
        (sweep, weights)
        for sweep, path in remaining.items()
        for weights in path[:batch_size]
    ]:
        scored = score_weightings(
            components.frame, [base, *(weights for _, weights in trials)]
        )
        overlap = overlap_with_base(variant_leaderboards(scored, k))
        remaining = {sweep: path[batch_size:] for sweep, path in remaining.items()}
        for variant, jaccard in sorted(overlap.select("variant", "jaccard").collect()):
            sweep, weights = trials[variant - 1]
            if (
                jaccard <= JACCARD_STABILITY_THRESHOLD
                and remaining.pop(sweep, None) is not None
            ):
                breakpoints[sweep] = (weights[sweep[0]], jaccard)
        batch_size *= 2
    return create_local_dataframe(
        components.frame.sparkSession,
        [(*sweep, *result) for sweep, result in breakpoints.items()],
        "component string, direction string, breaking_weight double, jaccard double",
    )


def _weight_path(base: Weights, component: str, step: float) -> list[Weights]:
    """Generate weightings that step one weight towards 1 or 0 and rescale the rest proportionally."""
    others = {name: weight for name, weight in base.items() if name != component}
    total = sum(others.values())
    shares = {
        name: weight / total if total else 1 / len(others)
        for name, weight in others.items()
    }
    path: list[Weights] = []
    while 0 <= (new_weight := round(base[component] + (len(path) + 1) * step, 12)) <= 1:
        rescaled = {name: (1 - new_weight) * share for name, share in shares.items()}
        path.append({component: abs(new_weight), **rescaled})
    return path
