"""Parquet schemas and readers for the ledger feed, five action tables and analysts' weight sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PARTY_TYPE = "struct<id: string>"
_ASSET_TYPE = "struct<id: string, symbol: string>"
_COMMON_RECORD_FIELDS = "record_id bigint, source_file string, amount_usd string"
_LEDGER_SCHEMA = (
    "entry_id bigint, wallet string, tx_hash string, ts timestamp_ltz, action_type string, "
    "amount_usd double, asset string, payer string, ingested_at timestamp_ltz"
)

SCHEMAS = {
    "tx_ledger": _LEDGER_SCHEMA,
    "campaign_ledger": _LEDGER_SCHEMA,
    "chunk_files": "file_name string, delivered_at timestamp_ltz, body string",
    "deposits": f"{_COMMON_RECORD_FIELDS}, tx_hash string, epoch_time string, account {_PARTY_TYPE}, asset {_ASSET_TYPE}",
    "withdraws": f"{_COMMON_RECORD_FIELDS}, tx_hash string, epoch_time string, account {_PARTY_TYPE}, asset string",
    "borrows": (
        f"{_COMMON_RECORD_FIELDS}, transaction_hash string, block_timestamp bigint, "
        f"account {_PARTY_TYPE}, asset {_ASSET_TYPE}"
    ),
    "repays": (
        f"{_COMMON_RECORD_FIELDS}, tx_hash string, epoch_time string, "
        f"account {_PARTY_TYPE}, asset {_ASSET_TYPE}, payer string"
    ),
    "liquidates": (
        f"{_COMMON_RECORD_FIELDS}, tx_hash string, epoch_time string, "
        f"liquidator {_PARTY_TYPE}, liquidated_user {_PARTY_TYPE}, asset {_ASSET_TYPE}"
    ),
    "weight_sets": "scenario string, health double, trust double, risk double",
}
ACTION_TABLES = ("deposits", "withdraws", "borrows", "repays", "liquidates")


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_action_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read the given action tables (all five by default) into a dict keyed by table name."""
    return {name: read_feed(spark, data_dir, name) for name in names or ACTION_TABLES}


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file, or a directory that receives new files, as a stream."""
    # The default maxFileAge would skip files over a week older than the newest file.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain streaming path must be a directory, so use a glob, which can also match a single file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def stream_feed(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream."""
    return stream_parquet(
        spark, f"{data_dir}/{name}.parquet", SCHEMAS[name], files_per_batch
    )
