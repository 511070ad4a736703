"""Queries for loans, prospective borrowers and coordinated wallet clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletgrade.operators import peers
from walletgrade.operators.cleaning import clean_ledger, union_sources
from walletgrade.operators.fleets import find_fleets
from walletgrade.plans.lending import run_loan_book
from walletgrade.queries.common import new_output_dir, population, transactions
from walletgrade.sources.feeds import read_feed


def loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's outstanding balance, days open and payoff time, if repaid."""
    return run_loan_book(transactions(spark, data_dir), new_output_dir(spark))


def comparable_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most similar borrowers and their outcomes for each non-borrowing wallet."""
    return peers.comparable_borrowers(population(spark, data_dir))


def lockstep_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coordinated wallet clusters across both markets, with the total each has borrowed."""
    campaign_df = clean_ledger(read_feed(spark, data_dir, "campaign_ledger"))
    return find_fleets(union_sources(transactions(spark, data_dir), campaign_df))
