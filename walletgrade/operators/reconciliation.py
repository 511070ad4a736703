"""Reconciliation of the JSON exports, classifying each event as loaded, incomplete or duplicate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletgrade.operators.cleaning import (
    HASH_KEY,
    IS_COMPLETE,
    TRANSACTION_COLUMNS,
    first_per_key,
    incomplete_rows,
)
from walletgrade.operators.documents import EXPORT_ORDER, SKIPPED_INPUT, party_events
from walletgrade.operators.skew import lookup_join
from walletgrade.storage.scratch import stage


def deduplicate_with_load_stats(
    scanned: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate scanned transactions and compute load statistics in a single read.

    Returns one row per transaction, with its count of complete ``events``; one per ``skipped``
    input; and one for all other incomplete records. ``usable`` indicates whether any of a row's
    events came from a bucket with assets.
    """
    normalised = scanned.withColumn("wallet", F.lower("wallet")).withColumns(
        {"skipped": F.expr(SKIPPED_INPUT)}
        | {name: F.expr(f"if({IS_COMPLETE}, {name}, NULL)") for name in key_columns}
    )
    return first_per_key(
        normalised,
        [*key_columns, "skipped"],
        EXPORT_ORDER,
        list(dict.fromkeys([*TRANSACTION_COLUMNS, *EXPORT_ORDER, "skipped"])),
        events=f"count_if({IS_COMPLETE})",
        usable="bool_or(has_asset)",
    )


def rejected_events(scanned: DataFrame) -> DataFrame:
    """Return the events a load drops, with the ``reason`` and, for duplicates, ``kept_file``."""
    events = stage(party_events(scanned), "events").frame
    complete = events.filter(IS_COMPLETE)
    sort_key = F.struct(*EXPORT_ORDER)
    duplicate_hashes = (
        complete.groupBy("tx_hash")
        .agg(F.min(sort_key).alias("kept"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    duplicates = (
        lookup_join(
            complete, stage(duplicate_hashes, "contested-hashes"), HASH_KEY, "inner"
        )
        .filter(sort_key != F.col("kept"))
        .selectExpr(
            *events.columns, "'duplicate' AS reason", "kept.file_name AS kept_file"
        )
    )
    return duplicates.unionByName(incomplete_rows(events), allowMissingColumns=True)


def reconcile_files(scanned: DataFrame) -> DataFrame:
    """Count the incomplete, duplicate and loaded events in each accepted file."""
    scanned = stage(scanned, "events").frame
    is_event = F.col("bucket").isNotNull()
    source_counts = (
        scanned.filter("status = 'accepted'")
        .groupBy("file_name")
        .agg(
            F.count_if(is_event).alias("events"),
            F.count_if(is_event & ~F.expr(IS_COMPLETE)).alias("incomplete"),
        )
    )
    complete = scanned.filter(IS_COMPLETE)
    loaded_totals = (
        first_per_key(complete, HASH_KEY, EXPORT_ORDER, ["file_name", "amount_usd"])
        .groupBy("file_name")
        .agg(F.count("*").alias("loaded"), F.sum("amount_usd").alias("loaded_usd"))
    )
    return (
        source_counts.join(loaded_totals, "file_name", "left")
        .fillna(0, ["loaded", "loaded_usd"])
        .withColumn("duplicates", F.expr("events - incomplete - loaded"))
        .select(
            "file_name", "events", "incomplete", "duplicates", "loaded", "loaded_usd"
        )
    )
