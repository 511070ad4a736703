"""Ranking by descending integer score, with ties broken by wallet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletgrade.operators.skew import number_rows
from walletgrade.scorecard import COMPONENT_SCORES
from walletgrade.storage.scratch import stage

COHORT_SIZE = 20

# Number of shards per group in the first phase of the top-k selection.
_SHARDS = 64


def best_first() -> list[Column]:
    """Return the leaderboard sort order."""
    return [F.desc("score"), F.asc("wallet")]


def worst_first() -> list[Column]:
    """Return the exact reverse of the leaderboard sort order."""
    return [F.asc("score"), F.desc("wallet")]


def _take_top_k(
    scores: DataFrame, order_by: list[Column], k: int, rank_column: str
) -> DataFrame:
    # Each task keeps only its local top k, and the window runs over just the final k rows.
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return scores.orderBy(*order_by).limit(k).withColumn(rank_column, row_number)


def top_wallets(scores: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` highest-scoring wallets in order, with their ``place``."""
    return _take_top_k(scores, best_first(), k, "place")


def top_cohort(scores: DataFrame, k: int = COHORT_SIZE) -> DataFrame:
    """Return the top ``k`` wallets with their component scores and supporting features."""
    feature_columns = [
        "ever_liquidated",
        "repayment_ratio",
        "account_age_days",
        "unique_active_days",
    ]
    return top_wallets(scores, k).select(
        "wallet", "place", "score", *COMPONENT_SCORES, *feature_columns
    )


def bottom_cohort(scores: DataFrame, k: int = COHORT_SIZE) -> DataFrame:
    """Return the bottom ``k`` wallets, lowest first, with liquidation and repayment features."""
    feature_columns = ["ever_liquidated", "liquidation_count", "repayment_ratio"]
    bottom = _take_top_k(scores, worst_first(), k, "place_from_bottom")
    return bottom.select(
        "wallet", "place_from_bottom", "score", *COMPONENT_SCORES, *feature_columns
    )


def top_per_group(scores: DataFrame, group_column: str, k: int) -> DataFrame:
    """Return the top ``k`` wallets in each group, with their ``place``.

    The top ``k`` are first selected within each shard of a group, so the final ranking processes
    a bounded number of rows regardless of group size.
    """
    shard = F.pmod(F.xxhash64("wallet"), F.lit(_SHARDS))
    for partition_keys in ([group_column, shard], [group_column]):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*best_first())
        )
        scores = scores.withColumn("place", row_number).filter(F.col("place") <= k)
    return scores.withColumn("place", F.col("place").cast("long"))


def asset_leaderboards(
    transactions: DataFrame, scores: DataFrame, k: int = COHORT_SIZE
) -> DataFrame:
    """Return each asset's ``k`` highest-scoring borrowers, with their USD borrowed in it."""
    borrowed = (
        transactions.filter("action_type = 'borrow'")
        .groupBy("wallet", "asset")
        .agg(F.sum("amount_usd").alias("borrowed_usd"))
    )
    leaders = top_per_group(
        borrowed.join(scores.select("wallet", "score"), "wallet"), "asset", k
    )
    return leaders.select("asset", "wallet", "place", "score", "borrowed_usd")


def rank_all(scores: DataFrame) -> DataFrame:
    """Rank all wallets best first, with ``place``, score rank, tie count and share scoring lower."""
    staged = stage(scores.select("wallet", "score"), "scores")
    # There are at most 101 distinct scores, so this window and its broadcast are tiny.
    cumulative_count = F.sum("tied_wallets").over(Window.orderBy(F.desc("score")))
    score_stats = (
        staged.frame.groupBy("score")
        .agg(F.count("*").alias("tied_wallets"))
        .withColumn("score_rank", cumulative_count - F.col("tied_wallets") + 1)
        .withColumn(
            "share_below", (staged.rows - cumulative_count) / max(staged.rows, 1)
        )
    )
    return (
        number_rows(staged.frame, best_first(), staged.rows, "place")
        .join(F.broadcast(score_stats), "score")
        .select("wallet", "score", "place", "score_rank", "tied_wallets", "share_below")
    )
