"""Incrementally update transactions, features and the leaderboard from the ledger stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from walletgrade.operators.cleaning import (
    HASH_KEY,
    LEDGER_ORDER,
    TRANSACTION_COLUMNS,
    filter_complete_rows,
    first_per_key,
    incomplete_rows,
    with_relation,
)
from walletgrade.operators.population import Population
from walletgrade.operators.ranking import top_wallets
from walletgrade.operators.scaling import QuantileScaler
from walletgrade.plans.incremental import run_feature_refresh, transaction_table
from walletgrade.scorecard import (
    BASE_WEIGHTS,
    LEADERBOARD_SIZE,
    Weights,
    validate_weights,
)
from walletgrade.storage.scratch import StagedTable
from walletgrade.storage.tables import Table
from walletgrade.streaming.batches import start, start_stateful_query


def get_leaderboard_table(spark: SparkSession, output: str) -> Table:
    """Return the leaderboard table that the streaming job publishes under ``output``."""
    return Table(spark, f"{output}/leaderboard")


def start_clean_ledger(
    ledger: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert deduplicated transactions and append incomplete rows to ``incomplete_rows``.

    A higher-priority row replaces the stored one, however late it arrives. State holds the current
    row for each hash, so the table is never read; superseded rows are retracted by hash alone.
    """
    columns = ["entry_id", *TRANSACTION_COLUMNS]
    tombstone = F.struct(
        *(F.when(F.lit(name in HASH_KEY), F.col(name)).alias(name) for name in columns)
    )
    deduplicated = first_per_key(
        filter_complete_rows(with_relation(ledger)).withColumn(
            "batch_time", F.current_timestamp()
        ),
        HASH_KEY,
        [*LEDGER_ORDER, "batch_time"],
        [*columns, "batch_time"],
        first_seen="min(batch_time)",
        last_seen="max(batch_time)",
    )
    changes = deduplicated.filter("batch_time = last_seen").select(
        F.when(F.expr("first_seen < last_seen"), tombstone).alias("before"),
        F.struct(*columns).alias("after"),
    )
    rejected_rows = incomplete_rows(ledger).select(F.struct("*").alias("incomplete"))

    def upsert(staged_batch: StagedTable, batch_id: int) -> None:
        spark = staged_batch.frame.sparkSession
        incomplete = staged_batch.frame.filter("after IS NULL").select("incomplete.*")
        Table(spark, f"{output}/incomplete_rows").append(incomplete, batch_id)
        if not (transactions := transaction_table(spark, output)).has_batch(batch_id):
            transactions.merge(staged_batch.frame, batch_id)

    combined_stream = changes.unionByName(rejected_rows, allowMissingColumns=True)
    table = transaction_table(ledger.sparkSession, output)
    return start_stateful_query("ledger_winners", combined_stream, upsert, table, every)


def start_wallet_features(
    ledger: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates transactions and features, recomputing only affected wallets."""

    def refresh_features(batch_df: DataFrame, batch_id: int) -> None:
        run_feature_refresh(batch_df, batch_id, output)

    transactions = transaction_table(ledger.sparkSession, output)
    return start("wallet_features", ledger, refresh_features, transactions, every)


def start_leaderboard(
    ledger: DataFrame,
    scaler_path: str,
    output: str,
    weights: Weights = BASE_WEIGHTS,
    top_k: int = LEADERBOARD_SIZE,
    every: str | None = None,
) -> StreamingQuery:
    """Overwrite the leaderboard after every batch, scoring with a previously saved scaler.

    Features are recomputed for affected wallets only. Any wallet can change the net flow shift and
    the caps, so all wallets are rescored. Rescoring reads the feature table, not the transactions.
    """
    validate_weights(weights)
    scaler = QuantileScaler.load(ledger.sparkSession, scaler_path)
    if scaler is None:
        raise FileNotFoundError(f"no scaler has been saved at {scaler_path}")

    def refresh_leaderboard(batch_df: DataFrame, batch_id: int) -> None:
        population = Population.of_features(
            run_feature_refresh(batch_df, batch_id, output), False
        )
        leaderboard = top_wallets(population.scores(weights, scaler), top_k)
        get_leaderboard_table(batch_df.sparkSession, output).replace(
            leaderboard.select("wallet", "place", "score"), batch_id
        )

    transactions = transaction_table(ledger.sparkSession, output)
    return start("leaderboard", ledger, refresh_leaderboard, transactions, every)
