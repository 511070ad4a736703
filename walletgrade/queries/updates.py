"""Queries that replay the input through the incremental jobs, one delivery period at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletgrade.functions.times import within
from walletgrade.operators.cleaning import TRANSACTION_COLUMNS
from walletgrade.operators.features import BASE_FEATURES
from walletgrade.operators.population import Population
from walletgrade.plans import incremental
from walletgrade.queries.common import (
    DELIVERY_PERIODS,
    MID_YEAR,
    export_source,
    ledger,
    mid_year_transactions,
    new_output_dir,
    population,
)
from walletgrade.session import run_concurrently
from walletgrade.sources.exports import read_exports


def incremental_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new files at the end of each delivery period and return the transaction table."""
    files_df = read_exports(spark, export_source(data_dir))
    output_dir = new_output_dir(spark)
    for run_no, (_, period_end) in enumerate(DELIVERY_PERIODS, start=1):
        delivered_df = files_df.filter(within("delivered_at", None, period_end))
        incremental.run_file_ingest(spark, delivered_df, output_dir, run_no=run_no)
    transactions_df = incremental.transaction_table(spark, output_dir).read()
    return transactions_df.select(*TRANSACTION_COLUMNS, "file_name", "run_no")


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one ledger batch per delivery period and return the metrics for each batch."""
    ledger_df = ledger(spark, data_dir)
    batches = [
        ledger_df.filter(within("ingested_at", *period)) for period in DELIVERY_PERIODS
    ]
    return incremental.run_ledger_upsert(
        spark, enumerate(batches, start=1), new_output_dir(spark)
    )


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the mid-year feature table with all later rows in one batch, flagging refreshed wallets."""
    ledger_df = ledger(spark, data_dir)
    output_dir = new_output_dir(spark)
    incremental.run_feature_refresh(
        ledger_df.filter(within("ingested_at", None, MID_YEAR)), 1, output_dir
    )
    new_entries_df = ledger_df.filter(within("ingested_at", MID_YEAR, None))
    features_df = incremental.run_feature_refresh(new_entries_df, 2, output_dir)
    return features_df.selectExpr(
        "wallet", *BASE_FEATURES, "refreshed_in = 2 AS refreshed"
    )


def score_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge current scores into the mid-year table and return the inserts, updates and deletes."""
    output_dir = new_output_dir(spark)

    def publish_mid_year_scores() -> None:
        baseline = Population.of(mid_year_transactions(spark, data_dir))
        incremental.run_score_merge(baseline.scores(), output_dir)

    _, current = run_concurrently(
        spark, publish_mid_year_scores, lambda: population(spark, data_dir)
    )
    return incremental.run_score_merge(current.scores(), output_dir)
