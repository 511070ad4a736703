"""Inputs and reporting dates shared by the predefined queries."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from walletgrade.functions.times import within
from walletgrade.operators.cleaning import clean_ledger
from walletgrade.operators.history import quarter_starts
from walletgrade.operators.population import Population
from walletgrade.plans.loading import NoUsableInput
from walletgrade.session import create_local_dataframe
from walletgrade.sources.feeds import read_feed
from walletgrade.storage.scratch import create_scratch_folder

# Reporting calendar: the start of the reporting year, the mid-year cutoff, the three delivery
# periods bounded by those dates, and the quarterly score snapshot dates.
YEAR_START = date(2024, 1, 1)
MID_YEAR = date(2024, 7, 1)
DELIVERY_PERIODS = ((None, YEAR_START), (YEAR_START, MID_YEAR), (MID_YEAR, None))
QUARTERS = quarter_starts(date(2023, 4, 1), date(2025, 1, 1))


def export_source(data_dir: str) -> str:
    """Return the path of the Parquet table that holds the landing folder's JSON exports."""
    return f"{data_dir}/chunk_files.parquet"


def new_output_dir(spark: SparkSession) -> str:
    """Return the path of a new, empty output folder in scratch space."""
    return create_scratch_folder(spark, "output").path


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ledger feed."""
    return read_feed(spark, data_dir, "tx_ledger")


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean transactions from the ledger."""
    return clean_ledger(ledger(spark, data_dir))


def mid_year_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean transactions from ledger rows ingested before the mid-year cutoff."""
    return clean_ledger(
        ledger(spark, data_dir).filter(within("ingested_at", None, MID_YEAR))
    )


def population(spark: SparkSession, data_dir: str) -> Population:
    """Build the population of all ledger wallets, with a scaler fitted on them."""
    return Population.of(transactions(spark, data_dir))


def run_or_empty(
    spark: SparkSession, schema: str, job: Callable[[], DataFrame]
) -> DataFrame:
    """Return the result of ``job``, or an empty DataFrame if it raises ``NoUsableInput``."""
    try:
        return job()
    except NoUsableInput:
        return create_local_dataframe(spark, [], schema)
