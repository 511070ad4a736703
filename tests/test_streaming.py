"""Tests that streaming jobs match the batch SQL despite out-of-order input and mid-run failures."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.compare import assert_same_rows, run_sql
from tests.reads import get_rows_read
from tests.stops import stop_after_publishing, stop_before_publishing
from walletgrade import Table
from walletgrade.functions.times import within
from walletgrade.plans.incremental import feature_table, transaction_table
from walletgrade.plans.scoring import run_scaler_fit, run_transaction_scoring
from walletgrade.queries import loading_sql, streams_sql
from walletgrade.queries.common import MID_YEAR, mid_year_transactions
from walletgrade.sources.exports import stream_exports
from walletgrade.sources.feeds import stream_feed
from walletgrade.streaming import activity, exports, ledger, liquidations

NUM_BATCHES = 3


class MicroBatchFeed:
    """Writes the edge-case tables in micro-batches, shuffled out of event-time order."""

    def __init__(self, spark, base_dir: Path) -> None:
        self.spark = spark
        self.folder = base_dir / "feed"
        self.output = str(base_dir / "out")
        self.tables = made_up.generate_edge_case_tables()
        for name, rows in self.tables.items():
            random.Random(name).shuffle(rows)

    def deliver(self, batch_index: int) -> None:
        for name in ("tx_ledger", "borrows", "liquidates"):
            table_dir = self.folder / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            batch = made_up.to_arrow(name, self.tables[name][batch_index::NUM_BATCHES])
            pq.write_table(batch, table_dir / "_arriving")
            # Backdate the modification time so later batches appear years older than earlier ones.
            os.utime(table_dir / "_arriving", (1.5e9 - batch_index * 1e8,) * 2)
            (table_dir / "_arriving").rename(table_dir / f"piece-{batch_index}.parquet")
        made_up.write_exports(
            self.folder / "exports",
            self.tables["chunk_files"][batch_index::NUM_BATCHES],
        )

    def stream(self, name: str = "tx_ledger"):
        return stream_feed(self.spark, str(self.folder), name, files_per_batch=1)

    def run_with_a_stop(
        self, start_query, table_name: str, inject_failure=stop_before_publishing
    ) -> None:
        """Process one batch, fail while writing ``table_name`` in the next, then restart."""
        self.deliver(0)
        start_query().awaitTermination()
        self.deliver(1)
        with inject_failure(table_name), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            start_query().awaitTermination()
        self.deliver(2)
        start_query().awaitTermination()


@pytest.fixture
def feed(spark, tmp_path):
    return MicroBatchFeed(spark, tmp_path)


def test_file_ingest(spark, feed, awkward_dir):
    def start_query():
        files_df = stream_exports(spark, str(feed.folder / "exports"))
        return exports.start_file_ingest(files_df, feed.output)

    feed.run_with_a_stop(start_query, "incomplete_events")

    landing_df = exports.get_landing_table(spark, feed.output).read()
    assert_same_rows(landing_df, run_sql(streams_sql.STREAM_FILE_INGEST, awkward_dir))
    incomplete_df = Table(spark, f"{feed.output}/incomplete_events").read()
    events = run_sql(loading_sql.PARTY_EVENTS, awkward_dir)
    assert landing_df.count() + incomplete_df.count() == len(events)
    skipped = Table(spark, f"{feed.output}/skipped_inputs").read().collect()
    assert skipped.count(("cut.json", None, "corrupt")) == 1
    assert skipped.count(("unreadable.json", None, "corrupt")) == 1


def test_clean_ledger(spark, feed, awkward_dir):
    feed.run_with_a_stop(
        lambda: ledger.start_clean_ledger(feed.stream(), feed.output),
        "current_transactions",
    )
    actual = transaction_table(spark, feed.output).read()
    assert_same_rows(actual, run_sql(streams_sql.STREAM_CLEAN_LEDGER, awkward_dir))
    (audit,) = run_sql(loading_sql.DUPLICATE_AUDIT, awkward_dir).to_pylist()
    assert (
        Table(spark, f"{feed.output}/incomplete_rows").read().count()
        == audit["incomplete"]
    )


def test_wallet_features(spark, feed, awkward_dir):
    feed.run_with_a_stop(
        lambda: ledger.start_wallet_features(feed.stream(), feed.output),
        "current_features",
    )
    actual = feature_table(spark, feed.output).read().drop("refreshed_in")
    assert_same_rows(actual, run_sql(streams_sql.STREAM_WALLET_FEATURES, awkward_dir))


@pytest.mark.parametrize("stop", [stop_before_publishing, stop_after_publishing])
def test_daily_activity(spark, feed, awkward_dir, stop):
    feed.run_with_a_stop(
        lambda: activity.start_daily_activity(feed.stream(), feed.output),
        "daily_activity",
        stop,
    )
    actual = activity.get_daily_activity_table(spark, feed.output).read()
    assert_same_rows(actual, run_sql(streams_sql.STREAM_DAILY_ACTIVITY, awkward_dir))


@pytest.mark.parametrize(
    "start", [ledger.start_clean_ledger, activity.start_daily_activity]
)
def test_small_batch_does_not_scan_history(spark, feed, start):
    feed.deliver(0)
    start(feed.stream(), feed.output).awaitTermination()
    new_batch = made_up.to_arrow("tx_ledger", [made_up.entry(-1, "0xnew")])
    pq.write_table(new_batch, feed.folder / "tx_ledger.parquet" / "one-row.parquet")
    rows_read_before = get_rows_read(spark)
    query = start(feed.stream(), feed.output)
    query.awaitTermination()
    daily_table = activity.get_daily_activity_table(spark, feed.output)
    # The daily totals fit in a single page, which must be read to update them.
    assert get_rows_read(spark) - rows_read_before < 15 + (
        daily_table.exists() and daily_table.read().count()
    )
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics


def test_leaderboard(spark, feed, awkward_dir):
    scaler_path = f"{feed.output}/scaler"
    run_scaler_fit(mid_year_transactions(spark, awkward_dir), scaler_path)
    feed.run_with_a_stop(
        lambda: ledger.start_leaderboard(feed.stream(), scaler_path, feed.output),
        "leaderboard",
    )
    actual = ledger.get_leaderboard_table(spark, feed.output).read()
    assert_same_rows(actual, run_sql(streams_sql.STREAM_LEADERBOARD, awkward_dir))


def test_leaderboard_requires_saved_scaler(feed):
    feed.deliver(0)
    with pytest.raises(FileNotFoundError, match="no scaler"):
        ledger.start_leaderboard(feed.stream(), f"{feed.output}/scaler", feed.output)


def test_job_rejects_table_written_by_another_job(feed):
    feed.deliver(0)
    ledger.start_clean_ledger(feed.stream(), feed.output).awaitTermination()
    with pytest.raises(FileExistsError, match="another job"):
        ledger.start_wallet_features(feed.stream(), feed.output)


def test_liquidation_alerts(spark, feed, awkward_dir):
    def start_query():
        recent_df = feed.stream().filter(within("ingested_at", MID_YEAR, None))
        return liquidations.start_alerts(
            recent_df, f"{feed.output}/scores", feed.output
        )

    run_transaction_scoring(mid_year_transactions(spark, awkward_dir), feed.output)
    feed.run_with_a_stop(start_query, "alerts")
    actual = liquidations.get_alert_table(spark, feed.output).read()
    assert_same_rows(
        actual, run_sql(streams_sql.STREAM_LIQUIDATION_ALERTS, awkward_dir)
    )


def test_loan_matching(splitting_spark, tmp_path, awkward_dir):
    feed = MicroBatchFeed(splitting_spark, tmp_path)

    def start_query():
        streams = feed.stream("borrows"), feed.stream("liquidates")
        return liquidations.start_loan_matching(*streams, feed.output)

    feed.run_with_a_stop(start_query, "matches")
    actual = liquidations.get_match_table(splitting_spark, feed.output).read()
    assert_same_rows(
        actual, run_sql(streams_sql.STREAM_LIQUIDATIONS_AFTER_BORROW, awkward_dir)
    )


def test_running_query_picks_up_new_files(spark, feed, awkward_dir):
    feed.deliver(0)
    query = ledger.start_clean_ledger(
        feed.stream(), feed.output, every="100 milliseconds"
    )
    try:
        for batch_index in range(1, NUM_BATCHES):
            query.processAllAvailable()
            feed.deliver(batch_index)
        query.processAllAvailable()
    finally:
        query.stop()
    actual = transaction_table(spark, feed.output).read()
    assert_same_rows(actual, run_sql(streams_sql.STREAM_CLEAN_LEDGER, awkward_dir))
