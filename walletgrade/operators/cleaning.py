"""Clean raw events into transactions: check completeness, normalise wallets and deduplicate."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRANSACTION_COLUMNS = (
    "wallet",
    "tx_hash",
    "ts",
    "action_type",
    "amount_usd",
    "asset",
    "relation",
)

# Deduplication keys. One row per hash is the published rule, but it drops one party of every
# liquidation and any additional events in a transaction; the event key preserves them.
HASH_KEY = ("tx_hash",)
EVENT_KEY = ("tx_hash", "wallet", "action_type")

# Ledger deduplication order: keep the earliest row, breaking ties by entry ID.
LEDGER_ORDER = ("ts", "entry_id")

# Required-field checks, keyed by rejection reason. Empty strings count as present. Spark orders
# NaN above infinity, so the amount check rejects both.
_REQUIRED = {
    "no_wallet": "wallet IS NOT NULL",
    "no_hash": "tx_hash IS NOT NULL",
    "no_time": "ts IS NOT NULL",
    "no_amount": "amount_usd IS NOT NULL AND abs(amount_usd) < double('inf')",
    "no_asset": "asset IS NOT NULL",
}
IS_COMPLETE = f"({' AND '.join(_REQUIRED.values())})"


def incomplete_rows(events: DataFrame) -> DataFrame:
    """Return the incomplete events, with the first failed check as ``reason``."""
    cases = " ".join(
        f"WHEN NOT ({condition}) THEN '{reason}'"
        for reason, condition in _REQUIRED.items()
    )
    return events.filter(f"NOT {IS_COMPLETE}").withColumn(
        "reason", F.expr(f"CASE {cases} END")
    )


def filter_complete_rows(events: DataFrame) -> DataFrame:
    """Return the complete events, with wallet addresses lowercased."""
    return events.filter(IS_COMPLETE).withColumn("wallet", F.lower("wallet"))


def relation(is_repayment: Column, paid_by_wallet: Column) -> Column:
    """Classify repayments as ``self_pay`` or ``third_party_pay``, and other actions as ``none``."""
    payer_type = F.when(paid_by_wallet, "self_pay").otherwise("third_party_pay")
    return F.when(is_repayment, payer_type).otherwise("none")


def first_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    **extra_aggs: str,
) -> DataFrame:
    """Return ``columns`` from the first row per key, ordered by ``order_by``.

    ``extra_aggs`` are SQL aggregates over all rows of a key. Rows that tie must be exact
    duplicates. Partial aggregation reduces each partition before the shuffle, so a task shuffles
    only one row per key regardless of the number of duplicates.
    """
    value_columns = ", ".join(name for name in columns if name not in key)
    aggregates = {
        "first": f"min_by(struct({value_columns}), struct({', '.join(order_by)}))",
        **extra_aggs,
    }
    return (
        df.groupBy(*key)
        .agg(*(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()))
        .selectExpr(
            *(name if name in key else f"first.{name}" for name in columns), *extra_aggs
        )
    )


def keep_earliest(
    events: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the earliest complete transaction per key, with its ``extra_columns`` first."""
    return first_per_key(
        filter_complete_rows(events),
        key,
        order_by,
        [*extra_columns, *TRANSACTION_COLUMNS],
    )


def with_relation(ledger: DataFrame) -> DataFrame:
    """Add the payer ``relation`` to ledger rows, comparing addresses in their original case."""
    payer_relation = relation(
        F.col("action_type") == "repay", F.col("payer") == F.col("wallet")
    )
    return ledger.withColumn("relation", payer_relation)


def clean_ledger(ledger: DataFrame, key: Sequence[str] = HASH_KEY) -> DataFrame:
    """Return clean, deduplicated ledger transactions, each with its source ``entry_id``."""
    return keep_earliest(with_relation(ledger), key, LEDGER_ORDER, ["entry_id"])


def union_sources(*sources: DataFrame) -> DataFrame:
    """Union clean transactions from sources that may share wallets but not transactions."""
    return reduce(
        DataFrame.unionByName, (df.select(*TRANSACTION_COLUMNS) for df in sources)
    )


def audit_duplicates(ledger: DataFrame) -> DataFrame:
    """Return a one-row summary that counts every ledger row as incomplete, kept or duplicate.

    Duplicates are split into ``repeats`` of an entry, entries ``resent`` for the kept wallet and
    action, and ``other_events`` dropped only because they share a hash. The ledger is scanned once
    and rolled up from entries to events to hashes. Incomplete rows form a single null-key group.
    """
    entry = F.struct(
        "tx_hash", F.lower("wallet").alias("wallet"), "action_type", *LEDGER_ORDER
    )
    entry_counts = (
        ledger.select(F.when(F.expr(IS_COMPLETE), entry).alias("entry"))
        .select("entry.*")
        .groupBy(*EVENT_KEY, *LEDGER_ORDER)
        .agg(F.count("*").alias("copies"))
    )
    event_counts = entry_counts.groupBy(*EVENT_KEY).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("entries"),
        F.min(F.struct(*LEDGER_ORDER)).alias("earliest"),
    )
    hash_counts = event_counts.groupBy("tx_hash").agg(
        F.sum("copies").alias("copies"),
        F.sum("entries").alias("entries"),
        F.min_by("entries", "earliest").alias("kept_entries"),
    )
    per_hash_metrics = {
        "kept": "1",
        "duplicates": "copies - 1",
        "repeats": "copies - entries",
        "resent": "kept_entries - 1",
        "other_events": "entries - kept_entries",
    }
    return hash_counts.selectExpr(
        "coalesce(sum(copies), 0) AS ledger_rows",
        "coalesce(sum(if(tx_hash IS NULL, copies, 0)), 0) AS incomplete",
        *(
            f"coalesce(sum(if(tx_hash IS NULL, 0, {sql})), 0) AS {name}"
            for name, sql in per_hash_metrics.items()
        ),
    )
