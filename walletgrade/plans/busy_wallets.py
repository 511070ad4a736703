"""Incremental feature refresh for high-volume (busy) wallets, without rescanning their histories.

A bot appears in nearly every batch and may account for a large share of all transactions, so its
daily summaries are stored in a separate table. Each batch recomputes only the affected days, and
the features are aggregated from the summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletgrade.functions.times import MICROS_PER_DAY, utc_date
from walletgrade.operators.features import (
    DAY_KEY,
    features_from_days,
    stage_history,
    summarise_days,
)
from walletgrade.operators.skew import lookup_join, max_rows_per_task
from walletgrade.storage.scratch import StagedTable, stage
from walletgrade.storage.tables import MAX_SOUGHT_VALUES, KeyedTable


def read_wallet_rows(table: KeyedTable, wallets: StagedTable) -> DataFrame:
    """Read the current rows for the given wallets from a table stored by wallet."""
    return table.read(
        lambda frame: lookup_join(frame, wallets, ["wallet"], "left_semi"),
        wallets.frame,
    )


def find_busy_wallets(
    histories: KeyedTable, features: KeyedTable, affected_wallets: StagedTable
) -> StagedTable | None:
    """Return the affected wallets already over the per-task row limit, or ``None`` if there are none."""
    row_limit = max_rows_per_task(histories.spark, histories.stored_rows)
    if histories.stored_rows <= row_limit:
        return None
    busy_features = read_wallet_rows(features, affected_wallets).filter(
        F.col("tx_count") > row_limit
    )
    busy_wallets = stage(busy_features.select("wallet", "refreshed_in"), "busy")
    return busy_wallets if busy_wallets.rows else None


def refresh_busy_features(
    histories: KeyedTable,
    changes: DataFrame,
    busy_wallets: StagedTable,
    output_dir: str,
) -> DataFrame:
    """Idempotently apply the latest ``changes`` to ``busy_wallet_days`` and return the features."""
    summaries = KeyedTable(histories.spark, f"{output_dir}/busy_wallet_days", DAY_KEY)
    if not summaries.has_batch(histories.last_batch):
        _update_daily_summaries(summaries, histories, changes, busy_wallets)
    return features_from_days(
        stage(read_wallet_rows(summaries, busy_wallets), "days").frame
    )


def _update_daily_summaries(
    summaries: KeyedTable,
    histories: KeyedTable,
    changes: DataFrame,
    busy_wallets: StagedTable,
) -> None:
    # Summaries are valid only if they were written by the batch that last changed the features.
    # Otherwise the wallet has just become busy, or has missed batches, and needs a full refresh.
    stale_wallets = busy_wallets.frame
    if summaries.exists():
        existing_summaries = read_wallet_rows(summaries, busy_wallets)
        last_refresh = existing_summaries.groupBy("wallet").agg(
            F.max("refreshed_in").alias("refreshed_in")
        )
        stale_wallets = stale_wallets.join(
            last_refresh, ["wallet", "refreshed_in"], "left_anti"
        )
    full_refresh_wallets = stage(stale_wallets.select("wallet"), "unsummarised")
    incremental_wallets = F.broadcast(
        busy_wallets.frame.join(full_refresh_wallets.frame, "wallet", "left_anti")
    )
    changes = changes.join(incremental_wallets, "wallet", "left_semi")
    affected_days = stage(
        changes.select("wallet", utc_date("ts").alias("day")).distinct(), "touched"
    )

    def filter_affected_days(frame: DataFrame) -> DataFrame:
        with_day = frame.filter(_day_range_predicate(affected_days.frame)).withColumn(
            "day", utc_date("ts")
        )
        return lookup_join(with_day, affected_days, ["wallet", "day"], "left_semi")

    transactions = histories.read(filter_affected_days, busy_wallets.frame).unionByName(
        read_wallet_rows(histories, full_refresh_wallets)
    )
    batch_id = histories.last_batch
    new_summaries = summarise_days(stage_history(transactions)).withColumn(
        "refreshed_in", F.expr(f"{batch_id}L")
    )
    stale_keys = None
    if summaries.exists():
        affected_summaries = lookup_join(
            existing_summaries, affected_days, ["wallet", "day"], "left_semi"
        )
        keys = affected_summaries.unionByName(
            read_wallet_rows(summaries, full_refresh_wallets)
        ).select(*DAY_KEY)
        stale_keys = stage(keys, "outdated").frame
    summaries.merge(summaries.compare(new_summaries, matching=stale_keys), batch_id)


def _day_range_predicate(days: DataFrame) -> str:
    """Build a SQL predicate covering ``days``, as timestamp ranges for Parquet page-level pushdown."""
    epoch_days = days.select(F.unix_date("day")).distinct().take(MAX_SOUGHT_VALUES + 1)
    if len(epoch_days) > MAX_SOUGHT_VALUES:
        return "true"
    ranges = (
        (day * MICROS_PER_DAY, (day + 1) * MICROS_PER_DAY) for (day,) in epoch_days
    )
    predicates = (
        f"ts >= timestamp_micros({start}) AND ts < timestamp_micros({end})"
        for start, end in ranges
    )
    return " OR ".join(predicates) or "false"
