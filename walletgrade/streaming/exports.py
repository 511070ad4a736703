"""Streaming ingestion of JSON exports into the landing table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from walletgrade.operators import documents
from walletgrade.operators.cleaning import filter_complete_rows, incomplete_rows
from walletgrade.session import run_concurrently
from walletgrade.storage.scratch import stage
from walletgrade.storage.tables import Table
from walletgrade.streaming.batches import start


def get_landing_table(spark: SparkSession, output: str) -> Table:
    """Return the table of complete events from all accepted files, including duplicates."""
    return Table(spark, f"{output}/landing")


def start_file_ingest(
    file_stream: DataFrame,
    output: str,
    epoch_unit: str = "auto",
    every: str | None = None,
) -> StreamingQuery:
    """Append complete events to ``landing`` and the rest to ``incomplete_events``.

    Corrupt files and buckets without assets go to ``skipped_inputs``. Each file is parsed once.
    """
    documents.check_epoch_unit(epoch_unit)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        parsed_exports = stage(
            documents.scan_exports(batch_df, epoch_unit), "events"
        ).frame
        events = documents.party_events(parsed_exports).select(*documents.EVENT_COLUMNS)
        writes = [
            (get_landing_table(spark, output), filter_complete_rows(events)),
            (Table(spark, f"{output}/incomplete_events"), incomplete_rows(events)),
            (
                Table(spark, f"{output}/skipped_inputs"),
                documents.skipped_inputs(parsed_exports),
            ),
        ]
        run_concurrently(
            spark, *(partial(table.append, rows, batch_id) for table, rows in writes)
        )

    return start(
        "file_ingest",
        file_stream,
        ingest_batch,
        get_landing_table(file_stream.sparkSession, output),
        every,
    )
