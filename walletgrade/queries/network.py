"""Graph queries on addresses linked by third-party loan repayments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletgrade.operators import payer_graph
from walletgrade.operators.components import find_connected_components
from walletgrade.queries.common import ledger, population, transactions
from walletgrade.session import run_concurrently


def payer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's connected component in the payer graph and that component's lowest score."""
    clusters_df, scores_df = run_concurrently(
        spark,
        lambda: find_connected_components(
            payer_graph.payer_links(ledger(spark, data_dir))
        ),
        lambda: population(spark, data_dir).scores(),
    )
    return payer_graph.describe_clusters(clusters_df, scores_df)


def liquidation_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hop count from each address in the payer graph to the nearest liquidated wallet."""
    edges = payer_graph.payer_links(ledger(spark, data_dir))
    liquidations_df = transactions(spark, data_dir).filter(
        "action_type = 'liquidated_event'"
    )
    distances_df = payer_graph.nearest_sources(edges, liquidations_df)
    return distances_df.withColumnRenamed("nearest", "nearest_liquidated")
