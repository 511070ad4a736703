"""Jobs that build loan-level tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from walletgrade.operators.loans import loan_book
from walletgrade.storage.scratch import scratch_scope
from walletgrade.storage.tables import Table


def run_loan_book(transactions: DataFrame, output: str) -> DataFrame:
    """Publish ``loan_book``: every loan in a clean transaction table, with repayment progress."""
    spark = transactions.sparkSession
    with scratch_scope(spark):
        return Table(spark, f"{output}/loan_book").publish(loan_book(transactions))
