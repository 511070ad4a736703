"""Streaming jobs that alert on new liquidations and match them to preceding loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from walletgrade.functions.numbers import parse_number
from walletgrade.functions.times import (
    MICROS_PER_HOUR,
    MILLISECOND_THRESHOLD,
    epoch_to_timestamp,
)
from walletgrade.operators.cleaning import filter_complete_rows
from walletgrade.operators.loan_matching import match_loans
from walletgrade.operators.skew import skew_join
from walletgrade.storage.scratch import StagedTable
from walletgrade.storage.tables import Table
from walletgrade.streaming.batches import deduplicate_stream, start_stateful_query

# Match each liquidation to loans from the preceding 30 days.
MATCH_WINDOW_HOURS = 720


def get_alert_table(spark: SparkSession, output: str) -> Table:
    """Return the alert table, with one row per liquidated wallet and transaction hash."""
    return Table(spark, f"{output}/alerts")


def get_match_table(spark: SparkSession, output: str) -> Table:
    """Return the match table, with one row per loan and subsequent liquidation of the same wallet."""
    return Table(spark, f"{output}/matches")


def start_alerts(
    ledger: DataFrame, scores_path: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Emit one alert per liquidation, enriched with the wallet's published score.

    ``scores_path`` points to a published score table. Each batch reads its latest version.
    """

    def append_alerts(staged_batch: StagedTable, batch_id: int) -> None:
        spark = staged_batch.frame.sparkSession
        alert_table = get_alert_table(spark, output)
        if alert_table.has_batch(batch_id):
            return
        published_scores = (
            Table(spark, scores_path)
            .read()
            .select("wallet", "score", "ever_liquidated")
        )
        matched_scores = published_scores.join(
            staged_batch.frame.select("wallet"), "wallet", "left_semi"
        )
        alerts = skew_join(
            staged_batch.frame, matched_scores, ["wallet"], "left", staged_batch.rows
        ).selectExpr(
            "tx_hash",
            "wallet",
            "score AS published_score",
            "ever_liquidated <=> 1 AS already_penalised",
        )
        alert_table.append(alerts, batch_id)

    liquidations = filter_complete_rows(
        ledger.filter("action_type = 'liquidated_event'")
    )
    table = get_alert_table(ledger.sparkSession, output)
    new_liquidations = deduplicate_stream(liquidations.select("tx_hash", "wallet"))
    return start_stateful_query(
        "new_liquidations", new_liquidations, append_alerts, table, every
    )


def start_loan_matching(
    borrow_stream: DataFrame,
    liquidation_stream: DataFrame,
    output: str,
    window_hours: int = MATCH_WINDOW_HOURS,
    every: str | None = None,
) -> StreamingQuery:
    """Join streaming loans to liquidations of the same wallet up to ``window_hours`` later.

    Either side may arrive first, with unbounded lateness. Each batch appends exactly the pairs
    that have a new record on at least one side.
    """

    def append_matches(staged_batch: StagedTable, batch_id: int) -> None:
        get_match_table(staged_batch.frame.sparkSession, output).append(
            staged_batch.frame, batch_id
        )

    loans = _parse_timestamped_records(borrow_stream, "account.id", "block_timestamp")
    liquidations = _parse_timestamped_records(
        liquidation_stream, "liquidated_user.id", "epoch_time"
    )
    matches = match_loans(loans, liquidations, window_hours * MICROS_PER_HOUR)
    table = get_match_table(borrow_stream.sparkSession, output)
    return start_stateful_query(
        "loan_join", matches, append_matches, table, every, "append"
    )


def _parse_timestamped_records(
    stream: DataFrame, wallet_column: str, epoch_column: str
) -> DataFrame:
    """Parse wallets and timestamps, drop incomplete rows and deduplicate by ``record_id``.

    The epoch unit is inferred per record because a stream cannot wait for the rest of a bucket.
    """
    epoch = F.col("epoch")
    return (
        stream.withColumn("epoch", parse_number(F.col(epoch_column).cast("string")))
        .select(
            "record_id",
            F.lower(wallet_column).alias("wallet"),
            epoch_to_timestamp(epoch, epoch > MILLISECOND_THRESHOLD).alias("ts"),
        )
        .dropna()
        .dropDuplicates(["record_id"])
    )
