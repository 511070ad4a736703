"""Score history analysis: band migration, exposure at loan origination, and backtests."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletgrade.functions.times import utc_date, within
from walletgrade.operators.scoring import SCORE_BAND

# Sentinel band for a wallet that has not been scored yet.
UNSCORED_BAND = -1
# Outcome window: the number of days after a scoring date in which a liquidation is counted.
OUTCOME_DAYS = 180


def quarter_starts(start_date: date, end_date: date) -> list[date]:
    """Return the quarter start dates between ``start_date`` and ``end_date``, inclusive."""
    years = range(start_date.year, end_date.year + 1)
    starts = (date(year, month, 1) for year in years for month in (1, 4, 7, 10))
    return [day for day in starts if start_date <= day <= end_date]


def band_migration(history: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Count the wallets in each band-to-band transition between consecutive snapshots."""
    # A wallet has one row per date and, once scored, appears in every later snapshot.
    previous_band = (
        f"lag(to_band, 1, {UNSCORED_BAND}) OVER (PARTITION BY wallet ORDER BY as_of)"
    )
    return (
        history.selectExpr("as_of", "wallet", f"{SCORE_BAND} AS to_band")
        .withColumn("from_band", F.expr(previous_band))
        .filter(F.col("as_of") > min(dates))
        .groupBy("as_of", "from_band", "to_band")
        .agg(F.count("*").alias("wallets"))
        .selectExpr(
            "*", "wallets / sum(wallets) OVER (PARTITION BY as_of, from_band) AS share"
        )
    )


def borrow_exposure(
    transactions: DataFrame, history: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Aggregate borrowing by month and band, using the latest score before each loan.

    The snapshot dates are known, so this as-of join reduces to an equi-join. Loans are aggregated
    before the join, so even a bot has only about one row per month.
    """
    dates_desc = sorted(dates, reverse=True)
    snapshot_date = F.coalesce(
        *(F.when(F.col("day") >= day, day) for day in dates_desc)
    )
    loans = (
        transactions.filter("action_type = 'borrow'")
        .withColumn("day", utc_date("ts"))
        .groupBy(
            "wallet",
            F.trunc("day", "month").alias("month_start"),
            snapshot_date.alias("as_of"),
        )
        .agg(F.count("*").alias("borrows"), F.sum("amount_usd").alias("borrowed_usd"))
    )
    bands = history.selectExpr("as_of", "wallet", f"{SCORE_BAND} AS band")
    return (
        loans.join(bands, ["as_of", "wallet"], "left")
        .fillna({"band": UNSCORED_BAND})
        .groupBy("month_start", "band")
        .agg(
            F.sum("borrows").alias("borrows"),
            F.count_distinct("wallet").alias("wallets"),
            F.sum("borrowed_usd").alias("borrowed_usd"),
        )
    )


def with_outcomes(
    wallets: DataFrame, transactions: DataFrame, as_of: date, days: int = OUTCOME_DAYS
) -> DataFrame:
    """Add ``later_liquidated``: 1 if the wallet is liquidated within ``days`` from ``as_of``."""
    liquidated = (
        transactions.filter("action_type = 'liquidated_event'")
        .filter(within("ts", as_of, as_of + timedelta(days=days)))
        .select("wallet")
        .distinct()
        .withColumn("later_liquidated", F.lit(1))
    )
    return wallets.join(liquidated, "wallet", "left").fillna({"later_liquidated": 0})


def backtest(outcomes: DataFrame) -> DataFrame:
    """Compute each band's liquidation rate and the share of liquidated wallets at or below it."""
    # The unpartitioned windows are safe because there are at most ten bands.
    liquidated_sum = "sum(later_liquidated)"
    cumulative_share = (
        f"try_divide({liquidated_sum} OVER (ORDER BY band), {liquidated_sum} OVER ())"
    )
    return (
        outcomes.groupBy(F.expr(SCORE_BAND).alias("band"))
        .agg(
            F.count("*").alias("wallets"),
            F.sum("later_liquidated").alias("later_liquidated"),
        )
        .selectExpr(
            "*",
            "later_liquidated / wallets AS liquidation_rate",
            f"{cumulative_share} AS captured_share",
        )
    )
