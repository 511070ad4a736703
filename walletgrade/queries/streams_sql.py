"""DuckDB reference SQL for the sink tables of ``queries.streams``, computed in a single batch."""

from __future__ import annotations

from walletgrade.queries import common_sql as sql
from walletgrade.queries.loading_sql import PARTY_EVENTS


def _timestamped_records_sql(table: str, wallet_expr: str, epoch_expr: str) -> str:
    return f"""
SELECT DISTINCT record_id, wallet, {sql.epoch_to_timestamp("epoch > 1e12")} AS ts
FROM (SELECT record_id, lower({wallet_expr}) AS wallet, {sql.number(epoch_expr)} AS epoch FROM {table})"""


STREAM_FILE_INGEST = f"""
SELECT * REPLACE (lower(wallet) AS wallet) FROM ({PARTY_EVENTS}) WHERE {sql.IS_COMPLETE}"""

STREAM_CLEAN_LEDGER = sql.TRANSACTIONS

STREAM_WALLET_FEATURES = sql.base_features(sql.TRANSACTIONS)

STREAM_DAILY_ACTIVITY = f"""
SELECT ts::DATE AS event_date, action_type, count(*) AS entries,
    count(DISTINCT lower(wallet)) AS wallets, sum(amount_usd) AS total_usd,
    count(*) FILTER (ingested_at > ts + INTERVAL 24 HOUR) AS late_entries
FROM (SELECT DISTINCT * FROM ({sql.LEDGER}) WHERE {sql.IS_COMPLETE}) GROUP BY ALL"""

_SCORES_ON_MID_YEAR_SCALE = sql.scores(
    sql.scaled(sql.TRANSACTIONS, fitted_on=sql.MID_YEAR_TRANSACTIONS)
)

STREAM_LEADERBOARD = f"""
SELECT wallet, place, score FROM ({sql.leaders(_SCORES_ON_MID_YEAR_SCALE, 1000)})
WHERE EXISTS ({sql.MID_YEAR_TRANSACTIONS})"""

STREAM_LIQUIDATION_ALERTS = f"""
SELECT tx_hash, wallet, score AS published_score,
    coalesce(ever_liquidated = 1, false) AS already_penalised
FROM (
    SELECT DISTINCT tx_hash, lower(wallet) AS wallet FROM ({sql.LEDGER})
    WHERE action_type = 'liquidated_event' AND ingested_at >= {sql.MID_YEAR} AND {sql.IS_COMPLETE})
LEFT JOIN ({sql.MID_YEAR_SCORES}) USING (wallet)"""

STREAM_LIQUIDATIONS_AFTER_BORROW = f"""
SELECT loan.record_id AS borrow_id, liquidation.record_id AS liquidation_id, wallet,
    (epoch_us(liquidation.ts) - epoch_us(loan.ts)) / 3.6e9 AS hours_between
FROM ({_timestamped_records_sql("borrows", "account.id", "block_timestamp::VARCHAR")}) AS loan
JOIN ({_timestamped_records_sql("liquidates", "liquidated_user.id", "epoch_time")}) AS liquidation
    USING (wallet)
WHERE liquidation.ts BETWEEN loan.ts AND loan.ts + INTERVAL 720 HOUR"""
