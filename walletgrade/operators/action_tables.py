"""Normalise the five nested action tables to one schema and clean them like the JSON exports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletgrade.functions.numbers import parse_number
from walletgrade.functions.times import MILLISECOND_THRESHOLD, epoch_to_timestamp
from walletgrade.operators.cleaning import HASH_KEY, keep_earliest, relation
from walletgrade.operators.skew import lookup_join
from walletgrade.storage.scratch import stage

# Each table's parties, as a mapping from action type to wallet column, in order of precedence.
_PARTY_FIELDS = {
    "deposits": {"deposit": "account.id"},
    "withdraws": {"withdraw": "account.id"},
    "borrows": {"borrow": "account.id"},
    "repays": {"repay": "account.id"},
    "liquidates": {
        "liquidator_action": "liquidator.id",
        "liquidated_event": "liquidated_user.id",
    },
}
# Default source expressions for the remaining fields, with per-table overrides.
_DEFAULT_FIELDS = {
    "tx_hash": "tx_hash",
    "epoch": "epoch_time",
    "asset": "asset.symbol",
    "payer": "NULL",
}
_FIELD_OVERRIDES = {
    "withdraws": {"asset": "asset"},
    "borrows": {"tx_hash": "transaction_hash", "epoch": "block_timestamp"},
    "repays": {"payer": "payer"},
}

# Rows from the same table and source file share an epoch unit.
_BUCKET_COLUMNS = ("table_name", "source_file")
_ORDER_COLUMNS = ("ts", "table_name", "party_pos", "record_id")


def extract_table_events(table_name: str, df: DataFrame) -> DataFrame:
    """Explode an action table to one row per party, parsing the epoch and amount as numbers."""
    fields = _DEFAULT_FIELDS | _FIELD_OVERRIDES.get(table_name, {})
    party_structs = ", ".join(
        f"({position} AS party_pos, '{action}' AS action_type, {wallet_col} AS wallet)"
        for position, (action, wallet_col) in enumerate(
            _PARTY_FIELDS[table_name].items()
        )
    )
    events = df.selectExpr(
        f"'{table_name}' AS table_name",
        "source_file",
        "record_id",
        "amount_usd",
        *(f"string({source}) AS {field}" for field, source in fields.items()),
        f"inline(array({party_structs}))",
    )
    return events.withColumns(
        {c: parse_number(F.col(c)) for c in ("epoch", "amount_usd")}
    )


def clean_action_tables(
    tables: Mapping[str, DataFrame],
    key: Sequence[str] = HASH_KEY,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Return clean, deduplicated transactions from any of the action tables, keyed by name."""
    events = reduce(
        DataFrame.unionByName, (extract_table_events(*item) for item in tables.items())
    )
    millis_buckets = (
        events.filter(F.col("epoch") > MILLISECOND_THRESHOLD)
        .select(*_BUCKET_COLUMNS)
        .distinct()
    )
    unit_lookup = stage(
        millis_buckets.withColumn("in_millis", F.lit(True)), "millisecond-buckets"
    )
    enriched_events = lookup_join(
        events, unit_lookup, _BUCKET_COLUMNS, "left"
    ).withColumns(
        {
            "ts": epoch_to_timestamp(F.col("epoch"), F.col("in_millis")),
            "relation": relation(
                F.expr("table_name = 'repays'"), F.expr("payer = wallet")
            ),
        }
    )
    return keep_earliest(enriched_events, key, _ORDER_COLUMNS, extra)
