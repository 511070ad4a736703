"""Jobs that load each export format into a published table of clean transactions."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from walletgrade.operators import documents
from walletgrade.operators.action_tables import clean_action_tables
from walletgrade.operators.cleaning import (
    HASH_KEY,
    TRANSACTION_COLUMNS,
    clean_ledger,
    incomplete_rows,
)
from walletgrade.operators.documents import LIQUIDATED_FIELD
from walletgrade.operators.reconciliation import (
    rejected_events,
    deduplicate_with_load_stats,
)
from walletgrade.session import run_concurrently
from walletgrade.sources.exports import ExportSource, read_exports
from walletgrade.storage.scratch import StagedTable, scratch_scope, stage
from walletgrade.storage.tables import Table

logger = logging.getLogger(__name__)


class NoUsableInput(RuntimeError):
    """Raised when no input file has a bucket from which transactions can be loaded."""


@dataclass(frozen=True)
class ExportLoad:
    """JSON exports that have been parsed once, cleaned and staged."""

    transactions: StagedTable
    skipped: DataFrame

    @classmethod
    def of(
        cls,
        files: DataFrame,
        epoch_unit: str = "auto",
        key: Sequence[str] = HASH_KEY,
        liquidated_field: str = LIQUIDATED_FIELD,
        columns: Sequence[str] = TRANSACTION_COLUMNS,
    ) -> ExportLoad:
        """Load transactions from export files, selecting the SQL expressions in ``columns``.

        Invalid files and buckets are recorded in ``skipped`` and never fail the load.
        """
        scanned = documents.scan_exports(files, epoch_unit, liquidated_field)
        stats_columns = ["events", "skipped", "usable"]
        metrics = {
            "kept": "count_if(events > 0)",
            "duplicates": "coalesce(sum(greatest(events - 1, 0)), 0)",
            "skipped": "count(skipped)",
            "usable": "bool_or(usable)",
        }
        staged = stage(
            deduplicate_with_load_stats(scanned, key).selectExpr(
                *columns, *stats_columns
            ),
            "load",
            metrics,
        )
        row_count = staged.measures["kept"]
        duplicate_count = staged.measures["duplicates"]
        logger.info(
            "Kept %d transactions and dropped %d duplicates", row_count, duplicate_count
        )
        return cls(
            replace(
                staged,
                frame=staged.frame.filter("events > 0").drop(*stats_columns),
                rows=row_count,
            ),
            staged.frame.filter("skipped.reason IS NOT NULL").select("skipped.*"),
        )

    def or_stop(self) -> ExportLoad:
        """Return this load, or raise ``NoUsableInput`` if every file or bucket was skipped."""
        if not self.transactions.measures["usable"]:
            self.report_skipped()
            raise NoUsableInput("no delivered file has a bucket of records with assets")
        return self

    def report_skipped(self, output: str | None = None) -> None:
        """Log rejected files and buckets without assets, and publish them if ``output`` is set."""
        skipped = self.skipped
        if output is not None:
            skipped = Table(skipped.sparkSession, f"{output}/skipped_inputs").publish(
                skipped
            )
        if self.transactions.measures["skipped"] and logger.isEnabledFor(
            logging.WARNING
        ):
            for *origin, reason in skipped.toLocalIterator(prefetchPartitions=True):
                logger.warning(
                    "Skipped %s (%s)", "/".join(filter(None, origin)), reason
                )


def load_transactions(
    spark: SparkSession,
    source: ExportSource,
    epoch_unit: str = "auto",
    key: Sequence[str] = HASH_KEY,
    liquidated_field: str = LIQUIDATED_FIELD,
    report_to: str | None = None,
) -> DataFrame:
    """Load clean transactions from a folder of JSON exports.

    ``epoch_unit`` is ``s``, ``ms``, or ``auto`` to detect it for each bucket. ``key`` is the
    deduplication key: ``HASH_KEY``, or ``EVENT_KEY`` to keep every party to a transaction.
    ``liquidated_field`` is the liquidation record field that identifies the liquidated wallet.
    Every skipped input is logged, and published as ``skipped_inputs`` under ``report_to`` if set.
    """
    load = ExportLoad.of(
        read_exports(spark, source), epoch_unit, key, liquidated_field
    ).or_stop()
    load.report_skipped(report_to)
    return load.transactions.frame


def run_export_load(
    spark: SparkSession,
    source: ExportSource,
    output: str,
    epoch_unit: str = "auto",
    key: Sequence[str] = HASH_KEY,
    liquidated_field: str = LIQUIDATED_FIELD,
) -> DataFrame:
    """Publish ``transactions``, sorted by timestamp, and ``skipped_inputs``; return the former."""
    table = Table(spark, f"{output}/transactions")
    files = read_exports(spark, source)
    with scratch_scope(spark):
        load = ExportLoad.of(files, epoch_unit, key, liquidated_field).or_stop()
        run_concurrently(
            spark,
            lambda: table.replace(load.transactions.frame.orderBy("ts", *key)),
            lambda: load.report_skipped(output),
        )
    return table.read()


def run_intake_report(
    spark: SparkSession, source: ExportSource, output: str
) -> DataFrame:
    """Publish the per-file ``intake_report`` and ``rejected_files``; return the former."""
    report = documents.intake_report(read_exports(spark, source))
    report = Table(spark, f"{output}/intake_report").publish(report)
    rejected = report.filter(documents.IS_REJECTED_FILE).selectExpr(
        "file_name", "status AS reason"
    )
    Table(spark, f"{output}/rejected_files").replace(rejected)
    return report


def run_event_quarantine(
    spark: SparkSession, source: ExportSource, output: str, epoch_unit: str = "auto"
) -> DataFrame:
    """Publish ``rejected_events``: records dropped by a load, with lineage, reason and JSON."""
    with scratch_scope(spark):
        scanned = documents.scan_exports(
            read_exports(spark, source), epoch_unit, with_json=True
        )
        rejected = rejected_events(scanned).select(
            *documents.LINEAGE_COLUMNS,
            "action_type",
            "tx_hash",
            "reason",
            "kept_file",
            "record_json",
        )
        return Table(spark, f"{output}/rejected_events").publish(rejected)


def run_ledger_load(
    ledger: DataFrame, output: str, key: Sequence[str] = HASH_KEY
) -> DataFrame:
    """Publish the ledger as ``transactions`` and ``incomplete_rows``; return the former."""
    spark = ledger.sparkSession
    table = Table(spark, f"{output}/transactions")
    valid_metrics, quarantine_metrics = run_concurrently(
        spark,
        lambda: table.replace(clean_ledger(ledger, key)),
        lambda: Table(spark, f"{output}/incomplete_rows").replace(
            incomplete_rows(ledger)
        ),
    )
    logger.info(
        "Kept %d transactions and quarantined %d rows",
        valid_metrics["rows"],
        quarantine_metrics["rows"],
    )
    return table.read()


def run_action_table_load(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    output: str,
    key: Sequence[str] = HASH_KEY,
) -> DataFrame:
    """Combine the action tables, keyed by name, and publish them as ``transactions``."""
    with scratch_scope(spark):
        return Table(spark, f"{output}/transactions").publish(
            clean_action_tables(tables, key)
        )
