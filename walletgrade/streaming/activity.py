"""Daily volume, active wallet and late arrival metrics for the ledger stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from walletgrade.functions.times import MICROS_PER_HOUR, utc_date
from walletgrade.operators.cleaning import filter_complete_rows
from walletgrade.storage.scratch import StagedTable, stage
from walletgrade.storage.tables import KeyedTable
from walletgrade.streaming.batches import deduplicate_stream, start_stateful_query

LATE_AFTER_HOURS = 24

_DAILY_KEY_COLUMNS = ("event_date", "action_type")
_MEASURE_COLUMNS = ("entries", "wallets", "total_usd", "late_entries")


def get_daily_activity_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of entries, distinct wallets, USD and late entries by UTC date and action."""
    return KeyedTable(spark, f"{output}/daily_activity", _DAILY_KEY_COLUMNS)


def start_daily_activity(
    ledger: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates daily activity, counting each entry once on its event date.

    Entries and each day's wallets are deduplicated in streaming state, so a batch only increments
    the totals and the distinct wallet count stays exact.
    """

    def update_daily_totals(new_facts: StagedTable, batch_id: int) -> None:
        daily_table = get_daily_activity_table(new_facts.frame.sparkSession, output)
        if not daily_table.has_batch(batch_id):
            _merge_increments(
                daily_table, _aggregate_daily_increments(new_facts.frame), batch_id
            )

    table = get_daily_activity_table(ledger.sparkSession, output)
    return start_stateful_query(
        "daily_counts",
        deduplicate_stream(_extract_activity_facts(ledger)),
        update_daily_totals,
        table,
        every,
    )


def _extract_activity_facts(rows: DataFrame) -> DataFrame:
    """Explode each complete row into an entry fact and a daily active wallet fact."""
    delay_micros = F.unix_micros("ingested_at") - F.unix_micros("ts")
    is_late = (delay_micros > LATE_AFTER_HOURS * MICROS_PER_HOUR).alias("late")
    entry_or_null = F.explode(
        F.array(F.struct("entry_id", "amount_usd", is_late), F.lit(None))
    ).alias("entry")
    event_date = utc_date("ts").alias("event_date")
    facts = filter_complete_rows(rows).select(
        event_date, "action_type", "wallet", entry_or_null
    )
    return facts.selectExpr(
        *_DAILY_KEY_COLUMNS, "entry.*", "if(entry IS NULL, wallet, NULL) AS wallet"
    )


def _aggregate_daily_increments(new_facts: DataFrame) -> DataFrame:
    return new_facts.groupBy(*_DAILY_KEY_COLUMNS).agg(
        F.count("entry_id").alias("entries"),
        F.count("wallet").alias("wallets"),
        F.sum("amount_usd").alias("total_usd"),
        F.count_if("late").alias("late_entries"),
    )


def _merge_increments(
    daily_table: KeyedTable, increments: DataFrame, batch_id: int
) -> None:
    if daily_table.exists():
        increments = stage(increments, "increments").frame
    fields = [f"after.{name} AS {name}" for name in _DAILY_KEY_COLUMNS]
    fields += [
        f"after.{name} + coalesce(before.{name}, 0) AS {name}"
        for name in _MEASURE_COLUMNS
    ]
    row_pairs = daily_table.compare(
        increments, matching=increments.select(*_DAILY_KEY_COLUMNS)
    )
    daily_table.merge(
        row_pairs.selectExpr("before", f"struct({', '.join(fields)}) AS after"),
        batch_id,
    )
