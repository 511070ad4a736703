"""Aggregations of cleaned transactions by wallet, action, payer and asset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletgrade.functions.arrays import constant
from walletgrade.functions.times import utc_date
from walletgrade.operators.skew import lookup_join, number_rows
from walletgrade.storage.scratch import stage

# Maximum number of action types to inline as literals in the query plan.
FEW_ACTIONS = 1000
# HyperLogLog sketches use 2**14 registers, for a standard error below 1%.
_SKETCH_BITS = 14


def action_totals(transactions: DataFrame) -> DataFrame:
    """Return USD totals and transaction counts per wallet and observed action type, zero-filled."""
    totals = transactions.groupBy("wallet", "action_type").agg(
        F.expr("(sum(amount_usd) AS total_usd, count(*) AS transactions) AS cell")
    )
    staged_totals = stage(totals, "action-totals").frame
    actions = staged_totals.select("action_type").distinct()
    action_types = [row.action_type for row in actions.limit(FEW_ACTIONS + 1).collect()]
    if len(action_types) <= FEW_ACTIONS:
        matrix = (
            staged_totals.groupBy("wallet")
            .agg(F.expr("map_from_entries(collect_list((action_type, cell))) AS cells"))
            .withColumn(
                "action_type", F.explode(constant(action_types, "array<string>"))
            )
            .withColumn("cell", F.expr("cells[action_type]"))
        )
    else:
        all_pairs = _build_wallet_action_matrix(
            staged_totals.select("wallet").distinct(), actions
        )
        matrix = all_pairs.join(staged_totals, ["wallet", "action_type"], "left")
    return matrix.selectExpr(
        "wallet",
        "action_type",
        "coalesce(cell.total_usd, 0D) AS total_usd",
        "coalesce(cell.transactions, 0L) AS transactions",
    )


def _build_wallet_action_matrix(wallets: DataFrame, actions: DataFrame) -> DataFrame:
    """Build all wallet-action pairs, using a row number lookup to support any number of actions."""
    staged = stage(actions, "actions")
    action_lookup = stage(
        number_rows(staged.frame, ["action_type"], staged.rows, "number"), "actions"
    )
    exploded_wallets = wallets.withColumn(
        "number", F.expr(f"explode(sequence(1L, {staged.rows}L))")
    )
    return lookup_join(exploded_wallets, action_lookup, ["number"], "inner").drop(
        "number"
    )


def repayments_by_payer(repayments: DataFrame) -> DataFrame:
    """Aggregate self-paid and third-party repayments per borrower. Requires a ``payer`` column.

    ``case_only_count`` counts payments classified as third-party only because the payer and wallet
    addresses differ in letter case.
    """
    return repayments.groupBy("wallet").agg(
        F.expr("count_if(relation = 'self_pay') AS self_count"),
        F.expr("count_if(relation != 'self_pay') AS third_party_count"),
        F.expr("sum(if(relation = 'self_pay', amount_usd, 0D)) AS self_usd"),
        F.expr("sum(if(relation != 'self_pay', amount_usd, 0D)) AS third_party_usd"),
        F.expr(
            "count_if(relation != 'self_pay' AND lower(payer) = wallet) AS case_only_count"
        ),
        F.expr("count(DISTINCT nullif(lower(payer), wallet)) AS other_payers"),
    )


def liquidations_by_party(liquidations: DataFrame) -> DataFrame:
    """Aggregate each wallet's liquidations as the borrower and as the liquidator."""
    is_borrower = "action_type = 'liquidated_event'"
    is_liquidator = "action_type = 'liquidator_action'"
    return liquidations.groupBy("wallet").agg(
        F.expr(f"count_if({is_borrower}) AS times_liquidated"),
        F.expr(f"sum(if({is_borrower}, amount_usd, 0D)) AS liquidated_usd"),
        F.expr(f"count_if({is_liquidator}) AS times_liquidator"),
        F.expr(f"sum(if({is_liquidator}, amount_usd, 0D)) AS liquidator_usd"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def estimate_active_wallets(transactions: DataFrame) -> DataFrame:
    """Count transactions and approximate distinct wallets per asset by month, by year and overall.

    Only the monthly HyperLogLog sketches are built from rows; longer periods are unions of those.
    """
    month = F.trunc(utc_date("ts"), "month").alias("month")
    monthly = transactions.groupBy("asset", month).agg(
        F.count("*").alias("transactions"),
        # Wallets are hashed because the sketch would skip an empty string.
        F.hll_sketch_agg(F.xxhash64("wallet"), _SKETCH_BITS).alias("sketch"),
    )
    periods = """explode(array(
        format_string('%04d-%02d', year(month), month(month)),
        format_string('%04d', year(month)),
        'all'
    )) AS period"""
    return (
        monthly.selectExpr("*", periods)
        .groupBy("asset", "period")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("wallets"),
        )
    )
