"""DuckDB reference SQL for ``queries.network``, using label propagation in recursive CTEs."""

from __future__ import annotations

from walletgrade.queries import common_sql as sql

_LINKS = f"""
SELECT DISTINCT unnest([wallet, payer]) AS wallet, unnest([payer, wallet]) AS neighbour
FROM (
    SELECT lower(wallet) AS wallet, lower(payer) AS payer FROM tx_ledger
    WHERE action_type = 'repay' AND {sql.IS_COMPLETE})
WHERE wallet <> payer AND wallet <> '' AND payer <> ''"""

PAYER_CLUSTERS = f"""
WITH RECURSIVE links AS MATERIALIZED ({_LINKS}),
labels (wallet, label) AS (
    SELECT wallet, wallet FROM links
    UNION
    SELECT neighbour, label FROM labels JOIN links USING (wallet) WHERE label < neighbour)
SELECT wallet, cluster_id, count(*) OVER cluster AS cluster_size,
    min(score) OVER cluster AS lowest_score
FROM (SELECT wallet, min(label) AS cluster_id FROM labels GROUP BY wallet)
LEFT JOIN ({sql.SCORES}) USING (wallet)
WINDOW cluster AS (PARTITION BY cluster_id)"""

LIQUIDATION_PROXIMITY = f"""
WITH RECURSIVE links AS MATERIALIZED ({_LINKS}),
reached (wallet, hops, nearest_liquidated) USING KEY (wallet) AS (
    SELECT DISTINCT wallet, 0::BIGINT, wallet FROM ({sql.TRANSACTIONS})
    WHERE action_type = 'liquidated_event'
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(nearest_liquidated)
    FROM reached JOIN links USING (wallet)
    WHERE neighbour NOT IN (SELECT wallet FROM recurring.reached) GROUP BY neighbour)
SELECT * FROM (SELECT DISTINCT wallet FROM links) LEFT JOIN reached USING (wallet)"""
