"""Queries that run a streaming job over all available input and return its sink table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletgrade.functions.times import within
from walletgrade.plans.incremental import feature_table, transaction_table
from walletgrade.plans.scoring import run_scaler_fit, run_transaction_scoring
from walletgrade.queries.common import (
    MID_YEAR,
    export_source,
    mid_year_transactions,
    new_output_dir,
)
from walletgrade.session import create_local_dataframe
from walletgrade.sources.exports import stream_exports
from walletgrade.sources.feeds import stream_feed
from walletgrade.storage.tables import Table
from walletgrade.streaming import activity, exports, ledger, liquidations


def _read_ledger_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_feed(spark, data_dir, "tx_ledger")


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append complete events from the JSON exports to the landing table as files arrive."""
    output_dir = new_output_dir(spark)
    files_df = stream_exports(spark, export_source(data_dir))
    exports.start_file_ingest(files_df, output_dir).awaitTermination()
    return exports.get_landing_table(spark, output_dir).read()


def stream_clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ledger stream into the transaction table, upserting late corrections."""
    output_dir = new_output_dir(spark)
    ledger.start_clean_ledger(
        _read_ledger_stream(spark, data_dir), output_dir
    ).awaitTermination()
    return transaction_table(spark, output_dir).read()


def stream_wallet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each wallet's monetary and activity features from the ledger stream."""
    output_dir = new_output_dir(spark)
    ledger.start_wallet_features(
        _read_ledger_stream(spark, data_dir), output_dir
    ).awaitTermination()
    return feature_table(spark, output_dir).read().drop("refreshed_in")


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ledger stream's volume, active wallets and late arrivals by day and action."""
    output_dir = new_output_dir(spark)
    activity.start_daily_activity(
        _read_ledger_stream(spark, data_dir), output_dir
    ).awaitTermination()
    return activity.get_daily_activity_table(spark, output_dir).read()


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 1,000 wallets, scored with the mid-year scaler.

    Return an empty DataFrame if there is no mid-year data to fit the scaler on.
    """
    output_dir = new_output_dir(spark)
    scaler_path = f"{output_dir}/scaler"
    run_scaler_fit(mid_year_transactions(spark, data_dir), scaler_path)
    if not Table(spark, scaler_path).exists():
        return create_local_dataframe(
            spark, [], "wallet string, place bigint, score bigint"
        )
    ledger.start_leaderboard(
        _read_ledger_stream(spark, data_dir), scaler_path, output_dir
    ).awaitTermination()
    return ledger.get_leaderboard_table(spark, output_dir).read()


def stream_liquidation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per liquidation ingested since mid-year, with the published mid-year score."""
    output_dir = new_output_dir(spark)
    run_transaction_scoring(mid_year_transactions(spark, data_dir), output_dir)
    new_entries_df = _read_ledger_stream(spark, data_dir).filter(
        within("ingested_at", MID_YEAR, None)
    )
    liquidations.start_alerts(
        new_entries_df, f"{output_dir}/scores", output_dir
    ).awaitTermination()
    return liquidations.get_alert_table(spark, output_dir).read()


def stream_liquidations_after_borrow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match borrows to liquidations in the following 30 days using a stream-stream join."""
    output_dir = new_output_dir(spark)
    streams = [stream_feed(spark, data_dir, name) for name in ("borrows", "liquidates")]
    liquidations.start_loan_matching(*streams, output_dir).awaitTermination()
    return liquidations.get_match_table(spark, output_dir).read()
