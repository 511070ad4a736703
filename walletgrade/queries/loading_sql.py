"""DuckDB reference SQL for ``queries.loading``."""

from __future__ import annotations

from walletgrade.queries import common_sql as sql

# DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so check for those separately.
_FILE_STATUS = rf"""
SELECT *, CASE
    WHEN contains(file_name, '/') OR NOT ends_with(file_name, '.json') THEN 'ignored'
    WHEN body IS NULL OR NOT json_valid(body) THEN 'corrupt'
    WHEN regexp_matches(
        regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}}]|(?i:nan|inf)') THEN 'corrupt'
    WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
    ELSE 'accepted' END AS status
FROM ({sql.FILES})"""

_RECORDS = f"""
SELECT file_name, delivered_at, bucket, bucket_pos,
    generate_subscripts(items, 1) - 1 AS record_pos, unnest(items) AS record
FROM (
    SELECT * EXCLUDE (member), json_extract(member, '$[*]') AS items
    FROM (
        SELECT file_name, delivered_at, unnest(names) AS bucket,
            generate_subscripts(names, 1) AS bucket_pos, unnest(members) AS member
        FROM (
            SELECT *, json_keys(document) AS names, json_extract(document, '$.*') AS members
            FROM (SELECT *, if(status = 'accepted', body, '{{}}') AS document
                  FROM ({_FILE_STATUS})))))"""

_FIELDS = f"""
SELECT *,
    coalesce(record ->> 'tx_hash', record ->> 'hash', record ->> 'transactionHash') AS tx_hash,
    {sql.number("coalesce(record ->> 'timestamp', record ->> 'blockTimestamp')")} AS epoch,
    {sql.number("(record ->> 'amountUSD')")} AS amount_usd,
    if(json_type(record, '$.asset') = 'OBJECT', record ->> '$.asset.symbol', record ->> 'asset')
        AS asset
FROM ({_RECORDS})"""

_DETECTED = "max(epoch) OVER same_bucket > 1e12"
_PRECEDENCE = "ts, file_name, bucket_pos, action_type = 'liquidated_event', record_pos"


def events(in_millis: str = _DETECTED) -> str:
    """Build SQL for one row per record and party, with ``in_millis`` selecting the epoch unit."""
    return f"""
WITH timed AS MATERIALIZED (
    SELECT *, {sql.epoch_to_timestamp(in_millis)} AS ts,
        bool_or(json_exists(record, '$.account')) OVER same_bucket AS has_account
    FROM ({_FIELDS}) WINDOW same_bucket AS (PARTITION BY file_name, bucket))
SELECT *, CASE
    WHEN bucket <> 'repays' THEN 'none'
    WHEN json_type(record, '$.payer') = 'VARCHAR' AND (record ->> 'payer') = wallet THEN 'self_pay'
    ELSE 'third_party_pay' END AS relation
FROM (
    SELECT *, rtrim(bucket, 's') AS action_type,
        if(has_account, record ->> '$.account.id', record ->> 'wallet') AS wallet
    FROM timed WHERE bucket <> 'liquidates'
    UNION ALL
    SELECT *, 'liquidator_action', record ->> '$.liquidator.id' FROM timed
    WHERE bucket = 'liquidates'
    UNION ALL
    SELECT *, 'liquidated_event', record ->> '$.user.id' FROM timed WHERE bucket = 'liquidates')"""


def deduplicated_events(in_millis: str = _DETECTED, key: str = "tx_hash") -> str:
    """Build SQL for the earliest complete event per key."""
    return f"""
FROM (SELECT * REPLACE (lower(wallet) AS wallet) FROM ({events(in_millis)}) WHERE {sql.IS_COMPLETE})
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {_PRECEDENCE}) = 1"""


def deduplicated_actions(table: str = "%", key: str = "tx_hash") -> str:
    """Build SQL for the earliest complete event per key in action tables matching ``table``."""
    return f"""
WITH actions (table_name, action_type, record_id, source_file, tx_hash, time_text, wallet, asset,
              amount_text, payer) AS (
    SELECT 'deposits', 'deposit', record_id, source_file, tx_hash, epoch_time, account.id,
        asset.symbol, amount_usd, NULL::VARCHAR FROM deposits
    UNION ALL
    SELECT 'withdraws', 'withdraw', record_id, source_file, tx_hash, epoch_time, account.id,
        asset, amount_usd, NULL FROM withdraws
    UNION ALL
    SELECT 'borrows', 'borrow', record_id, source_file, transaction_hash, block_timestamp::VARCHAR,
        account.id, asset.symbol, amount_usd, NULL FROM borrows
    UNION ALL
    SELECT 'repays', 'repay', record_id, source_file, tx_hash, epoch_time, account.id,
        asset.symbol, amount_usd, payer FROM repays
    UNION ALL
    SELECT 'liquidates', 'liquidator_action', record_id, source_file, tx_hash, epoch_time,
        liquidator.id, asset.symbol, amount_usd, NULL FROM liquidates
    UNION ALL
    SELECT 'liquidates', 'liquidated_event', record_id, source_file, tx_hash, epoch_time,
        liquidated_user.id, asset.symbol, amount_usd, NULL FROM liquidates),
typed AS (
    SELECT *, {sql.number("time_text")} AS epoch, {sql.number("amount_text")} AS amount_usd,
        CASE WHEN table_name <> 'repays' THEN 'none'
             WHEN payer = wallet THEN 'self_pay' ELSE 'third_party_pay' END AS relation
    FROM actions WHERE table_name LIKE '{table}'),
timed AS (
    SELECT * REPLACE (lower(wallet) AS wallet), {sql.epoch_to_timestamp(_DETECTED)} AS ts
    FROM typed WINDOW same_bucket AS (PARTITION BY table_name, source_file))
FROM timed WHERE {sql.IS_COMPLETE}
QUALIFY row_number() OVER (
    PARTITION BY {key} ORDER BY ts, table_name, action_type = 'liquidated_event', record_id) = 1"""


_FATES = f"""
SELECT *, first_value(file_name) OVER rivals AS first_file, CASE
    WHEN wallet IS NULL THEN 'no_wallet'
    WHEN tx_hash IS NULL THEN 'no_hash'
    WHEN ts IS NULL THEN 'no_time'
    WHEN amount_usd IS NULL THEN 'no_amount'
    WHEN asset IS NULL THEN 'no_asset'
    WHEN row_number() OVER rivals > 1 THEN 'duplicate'
    ELSE 'loaded' END AS fate
FROM ({events()})
WINDOW rivals AS (PARTITION BY tx_hash, {sql.IS_COMPLETE} ORDER BY {_PRECEDENCE})"""

FILE_INTAKE_REPORT = f"""
SELECT file_name, status, count(DISTINCT bucket) AS buckets, count(bucket) AS records
FROM (SELECT file_name, status FROM ({_FILE_STATUS})) LEFT JOIN ({_RECORDS}) USING (file_name)
GROUP BY ALL"""

ACTION_RECORDS = f"""
SELECT file_name, bucket, record_pos, tx_hash, epoch, amount_usd, asset FROM ({_FIELDS})"""

PARTY_EVENTS = (
    f"SELECT file_name, bucket, record_pos, {sql.TRANSACTION_COLUMNS} FROM ({events()})"
)

BUCKET_REPORT = f"""
SELECT file_name, bucket, count(*) AS records,
    coalesce(bool_or(json_exists(record, '$.asset')), false) AS has_asset,
    CASE WHEN max(epoch) > 1e12 THEN 'ms' WHEN max(epoch) <= 1e12 THEN 's' END AS epoch_unit,
    if(max(epoch) > 1e12, count(*) FILTER (epoch <= 1e12), 0) AS misread_epochs
FROM ({_FIELDS}) GROUP BY file_name, bucket"""

RECORD_FIELD_CENSUS = f"""
SELECT bucket, field, CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS records, count(DISTINCT file_name) AS files, min(delivered_at) AS first_delivered
FROM (
    SELECT *, unnest(json_keys(record)) AS field, unnest(json_type(record, '$.*')) AS kind
    FROM ({_RECORDS}) WHERE json_type(record) = 'OBJECT')
GROUP BY ALL"""

REJECTED_EVENTS = f"""
SELECT file_name, bucket, record_pos, action_type, tx_hash, fate AS reason,
    if(fate = 'duplicate', first_file, NULL) AS kept_file
FROM ({_FATES}) WHERE fate <> 'loaded'"""

INGEST_RECONCILIATION = f"""
SELECT file_name, count(fate) AS events, count(*) FILTER (fate LIKE 'no%') AS incomplete,
    count(*) FILTER (fate = 'duplicate') AS duplicates, count(*) FILTER (fate = 'loaded') AS loaded,
    coalesce(sum(amount_usd) FILTER (fate = 'loaded'), 0) AS loaded_usd
FROM (SELECT file_name FROM ({_FILE_STATUS}) WHERE status = 'accepted')
LEFT JOIN ({_FATES}) USING (file_name)
GROUP BY file_name"""

CLEAN_TRANSACTIONS = f"SELECT {sql.TRANSACTION_COLUMNS} FROM ({deduplicated_events()})"

CLEAN_TRANSACTIONS_ALL_PARTIES = f"""
SELECT {sql.TRANSACTION_COLUMNS} FROM ({deduplicated_events(key="tx_hash, wallet, action_type")})"""

CLEAN_TRANSACTIONS_FIXED_UNIT = f"""
SELECT 's' AS epoch_unit, {sql.TRANSACTION_COLUMNS} FROM ({deduplicated_events(in_millis="false")})
UNION ALL
SELECT 'ms', {sql.TRANSACTION_COLUMNS} FROM ({deduplicated_events(in_millis="true")})"""

UNION_ACTION_TABLES = (
    f"SELECT {sql.TRANSACTION_COLUMNS} FROM ({deduplicated_actions()})"
)

CLEAN_LEDGER = sql.TRANSACTIONS

DUPLICATE_AUDIT = f"""
WITH complete AS (FROM tx_ledger WHERE {sql.IS_COMPLETE}),
kept AS ({sql.TRANSACTIONS}),
lost AS (
    SELECT DISTINCT c.entry_id, lower(c.wallet) = k.wallet AND c.action_type = k.action_type AS same
    FROM complete c JOIN kept k USING (tx_hash) WHERE c.entry_id <> k.entry_id)
SELECT (SELECT count(*) FROM tx_ledger) AS ledger_rows,
    (SELECT count(*) FROM tx_ledger WHERE NOT {sql.IS_COMPLETE}) AS incomplete,
    (SELECT count(*) FROM kept) AS kept,
    (SELECT count(*) - count(DISTINCT tx_hash) FROM complete) AS duplicates,
    (SELECT count(*) - count(DISTINCT entry_id) FROM complete) AS repeats,
    (SELECT count(*) FROM lost WHERE same) AS resent,
    (SELECT count(*) FROM lost WHERE NOT same) AS other_events"""
