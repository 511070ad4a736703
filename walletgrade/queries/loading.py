"""Ingestion queries covering delivered files, loaded records and rejection reasons."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletgrade.operators import documents
from walletgrade.operators.cleaning import EVENT_KEY, HASH_KEY, audit_duplicates
from walletgrade.operators.reconciliation import reconcile_files
from walletgrade.plans import loading
from walletgrade.queries.common import (
    export_source,
    ledger,
    new_output_dir,
    run_or_empty,
)
from walletgrade.session import run_concurrently
from walletgrade.sources.exports import read_exports
from walletgrade.sources.feeds import read_action_tables

_TRANSACTION_SCHEMA = (
    "wallet string, tx_hash string, ts timestamp_ltz, action_type string, amount_usd double, "
    "asset string, relation string"
)


def _read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_exports(spark, export_source(data_dir))


def _load_export_transactions(
    spark: SparkSession, data_dir: str, epoch_unit: str, key: Sequence[str]
) -> DataFrame:
    source = export_source(data_dir)
    output_dir = new_output_dir(spark)
    job = partial(loading.run_export_load, spark, source, output_dir, epoch_unit, key)
    return run_or_empty(spark, _TRANSACTION_SCHEMA, job)


def file_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's status (accepted, ignored or rejected) and bucket and record counts."""
    return loading.run_intake_report(
        spark, export_source(data_dir), new_output_dir(spark)
    )


def action_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every JSON export record with field aliases, assets and numbers normalised."""
    return documents.action_records(_read_export_files(spark, data_dir))


def party_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's wallet, action, payer relation and time; liquidations yield two rows."""
    scanned_exports = documents.scan_exports(_read_export_files(spark, data_dir))
    return documents.party_events(scanned_exports).select(*documents.EVENT_COLUMNS)


def bucket_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each bucket's epoch unit, flagging missing assets and mixed seconds/milliseconds."""
    return documents.bucket_report(_read_export_files(spark, data_dir))


def record_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count field occurrences by bucket and JSON type to detect schema drift."""
    return documents.field_census(_read_export_files(spark, data_dir))


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event dropped by the loader, with its source and rejection reason."""
    quarantine_df = loading.run_event_quarantine(
        spark, export_source(data_dir), new_output_dir(spark)
    )
    return quarantine_df.drop("record_json")


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each accepted file's events into incomplete, duplicate and loaded counts."""
    return reconcile_files(documents.scan_exports(_read_export_files(spark, data_dir)))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON exports into one typed table, keeping the earliest complete event per hash."""
    return _load_export_transactions(spark, data_dir, "auto", HASH_KEY)


def clean_transactions_all_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON exports, retaining liquidated borrowers and other events that share a hash."""
    return _load_export_transactions(spark, data_dir, "auto", EVENT_KEY)


def clean_transactions_fixed_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON exports twice, parsing all epochs once as seconds and once as milliseconds."""

    def load_with_unit(unit: str) -> DataFrame:
        return _load_export_transactions(spark, data_dir, unit, HASH_KEY).select(
            F.lit(unit).alias("epoch_unit"), "*"
        )

    seconds_df, millis_df = run_concurrently(
        spark, partial(load_with_unit, "s"), partial(load_with_unit, "ms")
    )
    return seconds_df.unionByName(millis_df)


def union_action_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the five nested action tables into one table of cleaned transactions."""
    tables = read_action_tables(spark, data_dir)
    return loading.run_action_table_load(spark, tables, new_output_dir(spark))


def clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete ledger rows and deduplicate by hash, keeping the earliest row."""
    return loading.run_ledger_load(ledger(spark, data_dir), new_output_dir(spark))


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped ledger rows, separating true duplicates from distinct events sharing a hash."""
    return audit_duplicates(ledger(spark, data_dir))
