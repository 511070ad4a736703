"""DuckDB reference SQL giving exact results for ``queries.features``."""

from __future__ import annotations

from walletgrade.queries import common_sql as sql
from walletgrade.queries.loading_sql import deduplicated_actions

WALLET_FEATURES = sql.features(sql.TRANSACTIONS)

WALLET_MONEY_FEATURES = f"""
SELECT wallet, {sql.money_columns()} FROM ({sql.TRANSACTIONS}) GROUP BY wallet"""

WALLET_ACTIVITY_FEATURES = f"""
SELECT wallet, {sql.ACTIVITY_COLUMNS} FROM ({sql.gaps(sql.TRANSACTIONS)}) GROUP BY wallet"""

LOG_FEATURE_BOUNDS = f"""
SELECT feature, shift, cap, count(*) FILTER (uncapped > cap) AS capped_wallets
FROM ({sql.uncapped_logs(sql.base_features(sql.TRANSACTIONS))}) GROUP BY ALL"""

TRANSACTION_GAPS = f"""
SELECT tx_hash, wallet, ts, previous_hash, gap_hours FROM ({sql.gaps(sql.TRANSACTIONS)})"""

RUNNING_WALLET_POSITIONS = f"""
SELECT * EXCLUDE (raw_deposits_usd, ever_liquidated)
FROM (
    SELECT tx_hash, wallet, ts, {sql.money_columns("OVER (PARTITION BY wallet ORDER BY ts)")}
    FROM ({sql.TRANSACTIONS}))"""

WALLET_ACTION_TOTALS = f"""
WITH tx AS MATERIALIZED ({sql.TRANSACTIONS}),
cells AS (
    SELECT wallet, unnest((SELECT list(DISTINCT action_type) FROM tx)) AS action_type
    FROM (SELECT DISTINCT wallet FROM tx))
SELECT wallet, action_type, coalesce(sum(amount_usd), 0) AS total_usd,
    count(DISTINCT tx_hash) AS transactions
FROM cells LEFT JOIN tx USING (wallet, action_type) GROUP BY ALL"""

# Exact baseline for validating the approximate active wallet counts.
EXACT_ACTIVE_WALLETS = f"""
SELECT asset, period, count(*) AS transactions, count(DISTINCT wallet) AS wallets
FROM (
    SELECT *, unnest([strftime(ts, '%Y-%m'), strftime(ts, '%Y'), 'all']) AS period
    FROM ({sql.TRANSACTIONS}))
GROUP BY ALL"""

REPAY_RELATION_SUMMARY = f"""
SELECT wallet,
    count(*) FILTER (relation = 'self_pay') AS self_count,
    count(*) FILTER (relation = 'third_party_pay') AS third_party_count,
    coalesce(sum(amount_usd) FILTER (relation = 'self_pay'), 0) AS self_usd,
    coalesce(sum(amount_usd) FILTER (relation = 'third_party_pay'), 0) AS third_party_usd,
    count(*) FILTER (relation = 'third_party_pay' AND lower(payer) = wallet) AS case_only_count,
    count(DISTINCT lower(payer)) FILTER (lower(payer) <> wallet) AS other_payers
FROM ({deduplicated_actions("repays")}) GROUP BY wallet"""

LIQUIDATION_PARTY_SUMMARY = f"""
SELECT wallet,
    count(*) FILTER (action_type = 'liquidated_event') AS times_liquidated,
    coalesce(sum(amount_usd) FILTER (action_type = 'liquidated_event'), 0) AS liquidated_usd,
    count(*) FILTER (action_type = 'liquidator_action') AS times_liquidator,
    coalesce(sum(amount_usd) FILTER (action_type = 'liquidator_action'), 0) AS liquidator_usd,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM ({deduplicated_actions("liquidates", "tx_hash, wallet, action_type")}) GROUP BY wallet"""
