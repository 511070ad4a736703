"""Jobs that update stored tables incrementally instead of rebuilding them.

Each step writes one table and is idempotent, so a job that fails at any point can simply be
rerun. The streaming jobs run the same steps once per micro-batch.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletgrade.operators.cleaning import (
    HASH_KEY,
    LEDGER_ORDER,
    TRANSACTION_COLUMNS,
    clean_ledger,
)
from walletgrade.operators.documents import EXPORT_ORDER, check_epoch_unit
from walletgrade.operators.features import base_features, stage_history
from walletgrade.plans.busy_wallets import (
    refresh_busy_features,
    find_busy_wallets,
    read_wallet_rows,
)
from walletgrade.plans.loading import ExportLoad
from walletgrade.session import run_concurrently
from walletgrade.sources.exports import (
    ExportSource,
    list_exports,
    read_selected_exports,
)
from walletgrade.storage.scratch import scratch_scope, stage
from walletgrade.storage.tables import KeyedTable, Table

logger = logging.getLogger(__name__)


def transaction_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the clean transaction table maintained by the incremental and streaming jobs."""
    return KeyedTable(spark, f"{output}/current_transactions", HASH_KEY)


def history_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the copy of the transaction table clustered by wallet and time for data locality."""
    return KeyedTable(
        spark, f"{output}/wallet_histories", HASH_KEY, ["wallet", "ts", *HASH_KEY]
    )


def feature_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the incrementally maintained table of monetary and activity features."""
    return KeyedTable(spark, f"{output}/current_features", ["wallet"])


def score_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of published scores, keyed by wallet."""
    return KeyedTable(spark, f"{output}/current_scores", ["wallet"])


def upsert_earliest(
    table: KeyedTable,
    candidates: DataFrame,
    order: Sequence[str],
    batch: int | None = None,
) -> None:
    """Upsert candidates, replacing an existing row only if the candidate sorts before it.

    The candidates should be staged so that Spark knows their size. If they are small enough, it
    then shuffles only the existing rows with a matching key.
    """
    old_order, new_order = (
        ", ".join(f"{side}.{name}" for name in order) for side in ("before", "after")
    )
    comparison = table.compare(candidates, matching=candidates.select(*table.key))
    table.merge(
        comparison.filter(f"before IS NULL OR ({new_order}) < ({old_order})"), batch
    )


def merge_ledger_batch(
    transactions: KeyedTable, batch_df: DataFrame, batch: int
) -> None:
    """Merge a ledger batch into the transaction table, unless it has already been applied."""
    if transactions.has_batch(batch):
        return
    candidates = clean_ledger(batch_df)
    if transactions.exists():
        candidates = stage(candidates, "candidates").frame
    upsert_earliest(transactions, candidates, LEDGER_ORDER, batch)


def refresh_features(transactions: KeyedTable, output: str) -> None:
    """Recompute features for the wallets affected by the latest batch, at most once per batch.

    Wallets with no remaining transactions are deleted. ``refreshed_in`` is the batch that last
    changed a wallet. If the feature table is more than one batch behind, it is fully recomputed.
    """
    spark = transactions.spark
    batch = transactions.last_batch
    histories = history_table(spark, output)
    features = feature_table(spark, output)
    update_histories = partial(histories.mirror, transactions, TRANSACTION_COLUMNS)

    def merge_features(recomputed: DataFrame, wallets: DataFrame | None = None) -> None:
        recomputed = recomputed.withColumn("refreshed_in", F.lit(batch).cast("long"))
        features.merge(features.compare(recomputed, matching=wallets), batch)

    def recompute_all() -> None:
        merge_features(base_features(stage_history(transactions.read())))

    if features.has_batch(batch):
        update_histories()
    elif features.exists() and transactions.follows(features.last_batch):
        changes = transactions.last_changes()
        changed_wallets = changes.select("wallet").distinct()
        affected, _ = run_concurrently(
            spark, partial(stage, changed_wallets, "affected"), update_histories
        )
        regular = affected
        busy = find_busy_wallets(histories, features, affected)
        if busy is not None:
            regular = stage(
                affected.frame.join(busy.frame, "wallet", "left_anti"), "ordinary"
            )
        recomputed = base_features(stage_history(read_wallet_rows(histories, regular)))
        if busy is not None:
            recomputed = recomputed.unionByName(
                refresh_busy_features(histories, changes, busy, output)
            )
        merge_features(recomputed, affected.frame)
    else:
        run_concurrently(spark, recompute_all, update_histories)


def run_file_ingest(
    spark: SparkSession,
    source: ExportSource,
    output: str,
    epoch_unit: str = "auto",
    run_no: int | None = None,
) -> DataFrame:
    """Merge unprocessed JSON files into the transaction table and return the table.

    ``processed_files`` records every file with its run, and ``runs/<run_no>`` records skipped
    inputs. Each transaction stores its position in the source file, as a tiebreaker for later
    merges, and the ``run_no`` that ingested it. By default, runs that find new files are numbered
    from 1; other runs are no-ops.
    """
    check_epoch_unit(epoch_unit)
    transactions = transaction_table(spark, output)
    processed = Table(spark, f"{output}/processed_files")
    batch = max(processed.last_batch, 0) + 1
    run_no = batch if run_no is None else run_no
    run_no_expr = f"{run_no}L AS run_no"
    columns = list(dict.fromkeys([*TRANSACTION_COLUMNS, *EXPORT_ORDER, run_no_expr]))
    with scratch_scope(spark):
        listing = list_exports(spark, source)
        if processed.exists():
            listing = listing.join(processed.read(), "file_name", "left_anti")
        new_files = stage(listing, "new-files")
        if processed.exists() and not new_files.rows:
            logger.info("There are no new files")
            return transactions.read()
        load = ExportLoad.of(
            read_selected_exports(source, new_files.frame), epoch_unit, columns=columns
        )
        # Mark files as processed last. After a failure they are reprocessed, possibly with newer
        # files, which is safe because both the upsert and the report overwrite are idempotent.
        run_concurrently(
            spark,
            partial(
                upsert_earliest, transactions, load.transactions.frame, EXPORT_ORDER
            ),
            partial(load.report_skipped, f"{output}/runs/{run_no}"),
        )
        processed.append(
            new_files.frame.selectExpr("file_name", "delivered_at", run_no_expr), batch
        )
    return transactions.read()


def run_ledger_upsert(
    spark: SparkSession, batches: Iterable[tuple[int, DataFrame]], output: str
) -> DataFrame:
    """Upsert numbered ledger batches in order and return the log of per-batch merge metrics.

    Batches that are already in ``upsert_log`` are skipped, so a restart resumes at the first
    unfinished one.
    """
    transactions = transaction_table(spark, output)
    log = Table(spark, f"{output}/upsert_log")
    for batch, batch_df in batches:
        if log.has_batch(batch):
            logger.info("Batch %d has been applied before", batch)
            continue
        with scratch_scope(spark):
            merge_ledger_batch(transactions, batch_df, batch)
        log.append(_build_upsert_log_row(transactions, batch_df, log), batch)
    return log.read()


def _build_upsert_log_row(
    transactions: KeyedTable, batch_df: DataFrame, log: Table
) -> DataFrame:
    """Build the latest merge's log row from persisted state, so it is recoverable after a failure.

    Table totals are the last logged totals plus the changes. If the log has missed a merge, they
    are recomputed from the full table.
    """
    changes = transactions.last_changes()
    if log.exists() and transactions.follows(log.last_batch):
        sign = "if(change = 'add', 1L, -1L)"
        previous_totals = log.last_written().select("table_rows", "table_usd")
        totals = previous_totals.union(changes.selectExpr(sign, f"{sign} * amount_usd"))
    else:
        totals = transactions.read().selectExpr(
            "1L AS table_rows", "amount_usd AS table_usd"
        )
    tagged = batch_df.selectExpr("'delivered' AS change").union(
        changes.select("change")
    )
    return tagged.unionByName(totals, allowMissingColumns=True).selectExpr(
        f"{transactions.last_batch}L AS batch_no",
        "count_if(change = 'delivered') AS batch_rows",
        "count_if(change = 'add') - count_if(change = 'retract') AS inserted",
        "count_if(change = 'retract') AS replaced",
        "count_if(change = 'delivered') - count_if(change = 'add') AS ignored",
        "coalesce(sum(table_rows), 0L) AS table_rows",
        "coalesce(sum(table_usd), 0D) AS table_usd",
    )


def run_feature_refresh(batch_df: DataFrame, batch: int, output: str) -> DataFrame:
    """Apply one numbered ledger batch to the transaction and feature tables.

    Returns the feature table. Batches must arrive in ascending order; replayed ones are skipped.
    """
    spark = batch_df.sparkSession
    transactions = transaction_table(spark, output)
    with scratch_scope(spark):
        # Complete any run that failed between table writes before its changes are superseded.
        refresh_features(transactions, output)
        merge_ledger_batch(transactions, batch_df, batch)
        refresh_features(transactions, output)
    return feature_table(spark, output).read()


def run_score_merge(scores: DataFrame, output: str) -> DataFrame:
    """Sync the published score table to ``scores`` and return the inserts, updates and deletes.

    The changes are also appended to ``score_changes`` under the next ``merge_no``. Merging the
    same scores again produces no changes.
    """
    spark = scores.sparkSession
    published = score_table(spark, output)
    log = Table(spark, f"{output}/score_changes")
    # Backfill the log if the previous merge failed before logging its changes.
    _log_score_changes(published, log)
    comparison = published.compare(scores.select("wallet", "score"))
    published.merge(
        comparison.filter("NOT before <=> after"), max(published.last_batch, 0) + 1
    )
    _log_score_changes(published, log)
    return log.last_written().drop("merge_no")


def _log_score_changes(published: KeyedTable, log: Table) -> None:
    merge_no = published.last_batch
    if log.has_batch(merge_no):
        return
    change_type_expr = """CASE
        WHEN old_score IS NULL THEN 'insert' WHEN new_score IS NULL THEN 'delete' ELSE 'update'
    END AS change_type"""
    changes = (
        published.last_changes()
        .groupBy("wallet")
        .agg(
            F.expr("max(if(change = 'retract', score, NULL)) AS old_score"),
            F.expr("max(if(change = 'add', score, NULL)) AS new_score"),
        )
        .selectExpr(
            f"{merge_no}L AS merge_no",
            "wallet",
            change_type_expr,
            "old_score",
            "new_score",
        )
    )
    log.append(changes, merge_no)
