"""Flatten JSON exports: files to buckets, buckets to records, and records to party events.

An export is a JSON object whose top-level fields, called buckets, are arrays of records.
Bucket-level rules, such as epoch unit detection, are evaluated on the array before it is exploded,
so only ``field_census`` requires a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletgrade.functions.numbers import parse_number
from walletgrade.functions.times import MILLISECOND_THRESHOLD, epoch_to_timestamp
from walletgrade.functions.variants import (
    json_type,
    member_or_self,
    parse_lists_by_name,
    string_or_null,
)
from walletgrade.operators.cleaning import TRANSACTION_COLUMNS, relation

EPOCH_UNITS = ("auto", "s", "ms")

_PARTY_SCHEMA = "struct<id: string>"
# Fields read from each record. Those whose type varies, or whose presence alone matters, stay
# variants so that a JSON null can be distinguished from a missing field.
_RECORD_FIELDS = {
    **dict.fromkeys(("tx_hash", "hash", "transactionHash", "wallet"), "string"),
    **dict.fromkeys(("timestamp", "blockTimestamp", "amountUSD"), "string"),
    **dict.fromkeys(("asset", "account", "payer"), "variant"),
    "liquidator": _PARTY_SCHEMA,
}
# The field that holds the liquidated wallet in most exports.
LIQUIDATED_FIELD = "user"

LINEAGE_COLUMNS = ("file_name", "bucket", "record_pos")
EVENT_COLUMNS = (*LINEAGE_COLUMNS, *TRANSACTION_COLUMNS)
_BUCKET_COLUMNS = (
    "file_name",
    "delivered_at",
    "status",
    "bucket",
    "bucket_pos",
    "has_asset",
)
# Deduplication order: keep the earliest row, breaking ties by read order. Within a bucket, all
# liquidators (party 0) sort before all liquidated wallets (party 1).
EXPORT_ORDER = ("ts", "file_name", "bucket_pos", "party_pos", "record_pos")

IS_EXPORT = "(endswith(file_name, '.json') AND NOT contains(file_name, '/'))"
IS_REJECTED_FILE = "status IN ('corrupt', 'not_object', 'beyond_limits')"
# SQL that reports each rejected file or bucket without assets once, on its first row in a scan.
SKIPPED_INPUT = f"""if(
    {IS_REJECTED_FILE} OR (NOT has_asset AND record_pos = 0 AND party_pos = 0),
    (file_name, bucket, if(bucket IS NULL, status, 'no_assets') AS reason),
    NULL
)"""


def check_epoch_unit(epoch_unit: str) -> None:
    """Raise ``ValueError`` unless ``epoch_unit`` is ``auto``, ``s`` or ``ms``."""
    if epoch_unit not in EPOCH_UNITS:
        raise ValueError(
            f"the epoch unit must be one of {EPOCH_UNITS}, not {epoch_unit!r}"
        )


def _record_schema(fields: dict[str, str]) -> str:
    return f"struct<{', '.join(f'`{name}`: {data_type}' for name, data_type in fields.items())}>"


def _parse_files(files: DataFrame, record_type: str) -> DataFrame:
    """Parse each file into a ``status`` and, if accepted, an array of ``buckets``."""
    parsed = parse_lists_by_name(
        files.withColumn("body", F.expr(f"if({IS_EXPORT}, body, NULL)")),
        "body",
        record_type,
    )
    is_oversized = "oversized" if "oversized" in files.columns else "false"
    status = f"""CASE
        WHEN NOT {IS_EXPORT} THEN 'ignored'
        WHEN {is_oversized} THEN 'beyond_limits'
        WHEN form = 'invalid' THEN 'corrupt'
        WHEN form = 'object' THEN 'accepted'
        ELSE form
    END AS status"""
    buckets = """if(form = 'object', transform(
        filter(lists, list -> array_size(list.elements) > 0),
        list -> (list.name AS bucket, list.position AS bucket_pos, list.elements AS records)
    ), NULL) AS buckets"""
    return parsed.selectExpr("file_name", "delivered_at", status, buckets)


def _explode_buckets(
    files: DataFrame, record_type: str, keep_empty_files: bool = False
) -> DataFrame:
    """Return one row per bucket, with its name, ``bucket_pos`` and ``records``."""
    generator = "inline_outer" if keep_empty_files else "inline"
    # Exploding an expression instead of a bare column stops Spark from inferring a filter that
    # would parse each file a second time.
    return _parse_files(files, record_type).selectExpr(
        "file_name",
        "delivered_at",
        "status",
        f"{generator}(coalesce(buckets, array()))",
    )


def _parse_epoch(record: Column) -> Column:
    return parse_number(F.coalesce(record["timestamp"], record["blockTimestamp"]))


def _any_record_has(field: str) -> Column:
    return F.expr(f"exists(records, record -> record.{field} IS NOT NULL)")


def _normalised_record_columns() -> list[Column]:
    record = F.col("record")
    return [
        F.expr(
            "coalesce(record.tx_hash, record.hash, record.transactionHash) AS tx_hash"
        ),
        _parse_epoch(record).alias("epoch"),
        parse_number(record["amountUSD"]).alias("amount_usd"),
        F.expr(f"{member_or_self('record.asset', 'symbol')} AS asset"),
    ]


def intake_report(files: DataFrame) -> DataFrame:
    """Report each file's status, bucket count and record count.

    The status is one of accepted, ignored, corrupt, not_object or beyond_limits.
    """
    return _parse_files(files, "boolean").selectExpr(
        "file_name",
        "status",
        "coalesce(bigint(array_size(buckets)), 0L) AS buckets",
        "coalesce(aggregate(buckets, 0L, (n, bucket) -> n + size(bucket.records)), 0L) AS records",
    )


def bucket_report(files: DataFrame) -> DataFrame:
    """Report each bucket's record count, epoch unit, and whether it lacks assets or mixes units."""
    buckets = _explode_buckets(files, _record_schema(_RECORD_FIELDS)).select(
        "file_name",
        "bucket",
        _any_record_has("asset").alias("has_asset"),
        F.transform("records", _parse_epoch).alias("epochs"),
    )
    has_millis = f"array_max(epochs) > {MILLISECOND_THRESHOLD}"
    seconds_epoch_count = (
        f"size(filter(epochs, epoch -> epoch <= {MILLISECOND_THRESHOLD}))"
    )
    return buckets.selectExpr(
        "file_name",
        "bucket",
        "bigint(size(epochs)) AS records",
        "has_asset",
        f"CASE {has_millis} WHEN true THEN 'ms' WHEN false THEN 's' END AS epoch_unit",
        f"bigint(if({has_millis}, {seconds_epoch_count}, 0)) AS misread_epochs",
    )


def action_records(files: DataFrame) -> DataFrame:
    """Return one row per record, with field aliases, assets and numbers normalised."""
    records = _explode_buckets(files, _record_schema(_RECORD_FIELDS)).selectExpr(
        "file_name", "bucket", "posexplode(records) AS (record_pos, record)"
    )
    position = F.col("record_pos").cast("long")
    return records.select(
        "file_name", "bucket", position, *_normalised_record_columns()
    )


def scan_exports(
    files: DataFrame,
    epoch_unit: str = "auto",
    liquidated_field: str = LIQUIDATED_FIELD,
    with_json: bool = False,
) -> DataFrame:
    """Extract the events and metadata needed for a load, parsing each file once.

    Returns one row per party of each record, including incomplete records. A file without records
    gets a placeholder row with a null ``bucket``, so that its ``status`` is still reported.
    ``with_json`` adds the original record as ``record_json``.
    """
    check_epoch_unit(epoch_unit)
    if (
        not liquidated_field.isidentifier()
        or _RECORD_FIELDS.get(liquidated_field) == "string"
    ):
        raise ValueError(f"{liquidated_field!r} cannot name a party")
    schema = _record_schema({liquidated_field: _PARTY_SCHEMA} | _RECORD_FIELDS)
    metadata_columns = [
        *_BUCKET_COLUMNS,
        "record_pos",
        "party_pos",
        *(["record_json"] if with_json else []),
    ]
    return (
        _records_with_bucket_metadata(files, schema, epoch_unit, with_json)
        .select(
            "*",
            *_normalised_record_columns(),
            F.expr(f"{string_or_null('record.payer')} AS payer"),
        )
        .selectExpr(
            "*", f"posexplode({_parties_sql(liquidated_field)}) AS (party_pos, party)"
        )
        .select("*", "party.*")
        .withColumns(
            {
                "record_pos": F.expr("bigint(record_pos)"),
                "ts": epoch_to_timestamp(F.col("epoch"), F.col("in_millis")),
                "relation": relation(
                    F.expr("bucket = 'repays'"), F.expr("payer = wallet")
                ),
            }
        )
        .select(*metadata_columns, *TRANSACTION_COLUMNS)
    )


def _records_with_bucket_metadata(
    files: DataFrame, schema: str, epoch_unit: str, with_json: bool
) -> DataFrame:
    """Return one row per ``record``, with the bucket metadata needed to interpret it."""
    buckets = _explode_buckets(
        files, "variant" if with_json else schema, keep_empty_files=True
    )
    if with_json:
        typed_records = F.col("records").try_cast(f"array<{schema}>")
        buckets = buckets.withColumns(
            {"originals": F.col("records"), "records": typed_records}
        )
    has_millis = F.exists(
        "records", lambda record: _parse_epoch(record) > MILLISECOND_THRESHOLD
    )
    buckets = buckets.withColumns(
        {
            "has_asset": _any_record_has("asset"),
            "has_account": _any_record_has("account"),
            "in_millis": (
                has_millis if epoch_unit == "auto" else F.lit(epoch_unit == "ms")
            ),
        }
    )
    metadata_columns = [*_BUCKET_COLUMNS, "has_account", "in_millis"]
    if not with_json:
        return buckets.selectExpr(
            *metadata_columns, "posexplode_outer(records) AS (record_pos, record)"
        )
    explode_pairs_sql = (
        "posexplode_outer(arrays_zip(records, originals)) AS (record_pos, pair)"
    )
    return buckets.selectExpr(*metadata_columns, explode_pairs_sql).selectExpr(
        *metadata_columns,
        "record_pos",
        "pair.records AS record",
        "to_json(pair.originals) AS record_json",
    )


def _parties_sql(liquidated_field: str) -> str:
    """Build SQL for an array of a record's parties, each with ``wallet`` and ``action_type``."""
    owner_wallet = "if(has_account, try_variant_get(record.account, '$.id', 'string'), record.wallet)"
    liquidated_wallet = f"try_cast(record.`{liquidated_field}` AS {_PARTY_SCHEMA}).id"
    return f"""if(
        bucket = 'liquidates',
        array(
            (record.liquidator.id AS wallet, 'liquidator_action' AS action_type),
            ({liquidated_wallet} AS wallet, 'liquidated_event' AS action_type)
        ),
        array(({owner_wallet} AS wallet, trim(TRAILING 's' FROM bucket) AS action_type))
    )"""


def party_events(scanned: DataFrame) -> DataFrame:
    """Return the events in a scan, dropping the placeholder rows for files without records."""
    return scanned.filter("bucket IS NOT NULL")


def skipped_inputs(scanned: DataFrame) -> DataFrame:
    """Return a scan's rejected files and buckets without assets, each with its ``reason``."""
    skip_details = scanned.selectExpr(f"{SKIPPED_INPUT} AS skipped")
    return skip_details.filter("skipped IS NOT NULL").select("skipped.*")


def field_census(files: DataFrame) -> DataFrame:
    """Report record count, file count and first delivery time per bucket, field and JSON type."""
    explode_records_sql = (
        "explode(try_cast(records AS array<map<string, variant>>)) AS record"
    )
    fields = (
        _explode_buckets(files, "variant")
        .selectExpr("file_name", "delivered_at", "bucket", explode_records_sql)
        .selectExpr(
            "file_name", "delivered_at", "bucket", "explode(record) AS (field, value)"
        )
    )
    return fields.groupBy(
        "bucket", "field", F.expr(f"{json_type('value')} AS json_type")
    ).agg(
        F.count("*").alias("records"),
        F.count_distinct("file_name").alias("files"),
        F.min("delivered_at").alias("first_delivered"),
    )
