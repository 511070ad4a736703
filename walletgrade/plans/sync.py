"""Sync stored transactions with an export folder as files are added, modified and removed.

A duplicate dropped in favour of another file's record must be restored when that file is removed.
The job therefore stores each file's top-ranked event per hash as a candidate, and deduplicates the
candidates again for the hashes affected by each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletgrade.functions.key_filters import split_by_keys
from walletgrade.operators.cleaning import HASH_KEY, TRANSACTION_COLUMNS, first_per_key
from walletgrade.operators.documents import EXPORT_ORDER, IS_EXPORT, check_epoch_unit
from walletgrade.plans.incremental import transaction_table
from walletgrade.plans.loading import ExportLoad
from walletgrade.session import create_local_dataframe, get_max_group_rows
from walletgrade.sources.exports import (
    ExportSource,
    list_exports,
    read_selected_exports,
)
from walletgrade.storage.scratch import scratch_scope, stage
from walletgrade.storage.tables import KeyedTable, Table

_CANDIDATE_KEY = ("tx_hash", "file_name")
_COLUMNS = list(dict.fromkeys([*TRANSACTION_COLUMNS, *EXPORT_ORDER]))
_REPORT_SCHEMA = (
    "file_name string, delivered_at timestamp, bytes long, status string, reason string"
)


def file_report(spark: SparkSession, output: str, run_no: int) -> Table:
    """Return a run's file statuses: loaded, unchanged, removed, ignored or rejected with reason."""
    return Table(spark, f"{output}/runs/{run_no}/files")


def change_log(spark: SparkSession, output: str) -> Table:
    """Return the log of each run's inserts, updates and deletes, with their last stored values."""
    return Table(spark, f"{output}/transaction_changes")


def run_folder_sync(
    spark: SparkSession, source: ExportSource, output: str, epoch_unit: str = "auto"
) -> DataFrame:
    """Sync ``current_transactions`` to match a full reload of the folder; return the changes.

    Only files that are new, or whose timestamp or size has changed, are read. A run is committed
    once its candidates are stored. If it fails after that, the next run completes it first.
    """
    check_epoch_unit(epoch_unit)
    candidates = KeyedTable(spark, f"{output}/file_candidates", _CANDIDATE_KEY)
    with scratch_scope(spark):
        _merge_candidates(candidates, output)
        _ingest_files(candidates, source, output, epoch_unit)
        _merge_candidates(candidates, output)
    return change_log(spark, output).last_written()


def _ingest_files(
    candidates: KeyedTable, source: ExportSource, output: str, epoch_unit: str
) -> None:
    spark = candidates.spark
    run_no = max(candidates.last_batch, 0) + 1
    previous_report = create_local_dataframe(spark, [], _REPORT_SCHEMA)
    if candidates.exists():
        previous_report = (
            file_report(spark, output, run_no - 1).read().filter("status != 'removed'")
        )
    status_expr = f"""CASE
        WHEN listed IS NULL THEN 'removed'
        WHEN NOT {IS_EXPORT} THEN 'ignored'
        WHEN was.delivered_at = delivered_at AND was.bytes <=> bytes THEN 'unchanged'
        ELSE 'loaded' END AS status"""
    listing = list_exports(spark, source).withColumn("listed", F.lit(True))
    previous_files = previous_report.select("file_name", F.struct("*").alias("was"))
    files = listing.join(previous_files, "file_name", "full").selectExpr(
        "*", status_expr
    )
    is_stale = "was IS NOT NULL AND status IN ('removed', 'loaded')"
    files = stage(files, "files", {"stale": f"count_if({is_stale})"})

    files_to_load = read_selected_exports(
        source, files.frame.filter("status = 'loaded'").select(*listing.columns)
    )
    load = ExportLoad.of(files_to_load, epoch_unit, _CANDIDATE_KEY, columns=_COLUMNS)
    load.report_skipped(f"{output}/runs/{run_no}")
    reason_expr = "if(status = 'unchanged', was.reason, reason)"
    report = files.frame.join(
        load.skipped.filter("bucket IS NULL"), "file_name", "left"
    ).selectExpr(
        "file_name",
        "delivered_at",
        "bytes",
        f"if({reason_expr} IS NULL, status, 'rejected') AS status",
        f"{reason_expr} AS reason",
    )
    file_report(spark, output, run_no).replace(report)

    stale_candidates = load.transactions.frame.limit(0)
    if files.measures["stale"]:
        stale_files = stage(
            files.frame.filter(is_stale).select("file_name"), "stale"
        ).frame
        stale_candidates = candidates.read(
            lambda df: df.join(stale_files, "file_name", "left_semi")
        )
    candidates.exchange(stale_candidates, load.transactions.frame, run_no)


def _merge_candidates(candidates: KeyedTable, output: str) -> None:
    """Apply the latest run's candidates to the transaction table and change log, at most once."""
    spark = candidates.spark
    run_no = candidates.last_batch
    transactions = transaction_table(spark, output)
    log = change_log(spark, output)
    if not transactions.has_batch(run_no):
        # One shuffle deduplicates the candidates, matches them to stored rows and range-partitions
        # the output. A hash has at most one candidate per file, however often it is duplicated.
        row_expr = f"struct({', '.join(_COLUMNS)})"
        comparison = first_per_key(
            transactions.in_ranges(_get_affected_candidates(candidates, transactions)),
            HASH_KEY,
            ["stored", *EXPORT_ORDER],
            ["stored", *_COLUMNS],
            before=f"max(if(stored, {row_expr}, NULL))",
        ).selectExpr("before", f"if(stored, NULL, {row_expr}) AS after")
        transactions.merge(
            comparison.filter("NOT before <=> after"), run_no, ranged=True
        )
    if not log.has_batch(run_no):
        changes = _net_changes(transactions.last_changes())
        log.append(changes.withColumn("run_no", F.lit(run_no).cast("long")), run_no)


def _get_affected_candidates(
    candidates: KeyedTable, transactions: KeyedTable
) -> DataFrame:
    """Return the candidates and ``stored`` transaction for each hash affected by the latest run."""
    changes = candidates.last_changes()
    affected_keys = changes.select(*HASH_KEY)
    if transactions.exists() and affected_keys.count() <= get_max_group_rows(
        candidates.spark
    ):
        affected_keys = stage(affected_keys.distinct(), "touched").frame

    def filter_affected(df: DataFrame) -> DataFrame:
        return df.join(affected_keys, "tx_hash", "left_semi")

    candidate_rows = changes.filter("change = 'add'").drop("change")
    if len(candidates.folders) > 1:
        # A file's candidates are retracted together, so drop them by file name before any shuffle.
        stale_files = stage(
            changes.filter("change = 'retract'").select("file_name").distinct(), "stale"
        )
        previous_candidates = candidates.read(
            lambda df: filter_affected(
                df.join(stale_files.frame, "file_name", "left_anti")
            ),
            affected_keys,
            latest=False,
        )
        candidate_rows = candidate_rows.unionByName(previous_candidates)
    candidate_rows = candidate_rows.selectExpr(*_COLUMNS, "false AS stored")
    if not transactions.exists():
        return candidate_rows
    stored_rows = transactions.read(filter_affected, affected_keys)
    return candidate_rows.union(stored_rows.selectExpr(*_COLUMNS, "true AS stored"))


def _net_changes(changes: DataFrame) -> DataFrame:
    """Return one row per hash with its ``change_type``. Only possible updates are shuffled."""
    columns = ["file_name", *TRANSACTION_COLUMNS]
    hashed = changes.withColumn("mark", F.xxhash64(*HASH_KEY))
    repeated_hashes = stage(
        hashed.groupBy("mark").count().filter("count > 1"), "updated"
    )
    possible_updates, inserts_and_deletes = split_by_keys(
        hashed, repeated_hashes.frame, ["mark"], repeated_hashes.rows
    )
    change_type_expr = "CASE WHEN count(*) = 2 THEN 'update' WHEN min(change) = 'add' THEN 'insert' END"
    return first_per_key(
        possible_updates,
        HASH_KEY,
        ["change"],
        columns,
        change_type=f"coalesce({change_type_expr}, 'delete')",
    ).union(
        inserts_and_deletes.selectExpr(
            *columns, "if(change = 'add', 'insert', 'delete')"
        )
    )
