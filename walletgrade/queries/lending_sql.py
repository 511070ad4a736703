"""DuckDB reference SQL for ``queries.lending``."""

from __future__ import annotations

from walletgrade.queries import common_sql as sql

LOAN_BOOK = f"""
WITH transactions AS MATERIALIZED ({sql.TRANSACTIONS}),
totals AS (
    SELECT *, sum(if(action_type = 'borrow', amount, 0)) OVER so_far AS borrowed,
        sum(if(action_type = 'repay', amount, 0)) OVER so_far AS repaid
    FROM (
        SELECT *, round_even(amount_usd * 1e6, 0)::HUGEINT AS amount FROM transactions
        WHERE action_type IN ('borrow', 'repay') AND amount > 0)
    WINDOW so_far AS (PARTITION BY wallet, asset ORDER BY ts, action_type, tx_hash)),
flows AS MATERIALIZED (
    SELECT *, repaid - max(greatest(repaid - borrowed, 0)) OVER so_far AS applied FROM totals
    WINDOW so_far AS (PARTITION BY wallet, asset ORDER BY ts, action_type, tx_hash))
SELECT loan.tx_hash, wallet, asset, loan.ts AS opened_at, loan.amount / 1e6 AS principal_usd,
    least(loan.amount, greatest(loan.borrowed - max(flow.applied), 0)) / 1e6 AS outstanding_usd,
    min(flow.ts) FILTER (flow.applied >= loan.borrowed) AS closed_at,
    (epoch_us(coalesce(closed_at, latest)) - epoch_us(loan.ts)) // 86400000000 AS days_open
FROM flows loan JOIN flows flow USING (wallet, asset), (SELECT max(ts) AS latest FROM transactions)
WHERE loan.action_type = 'borrow'
GROUP BY loan.tx_hash, wallet, asset, loan.ts, loan.amount, loan.borrowed, latest"""

_CAMPAIGN_TRANSACTIONS = sql.TRANSACTIONS.replace("tx_ledger", "campaign_ledger")

LOCKSTEP_WALLETS = f"""
WITH RECURSIVE pooled AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id, count(*) OVER (PARTITION BY wallet) AS transactions
    FROM (({sql.TRANSACTIONS}) UNION ALL ({_CAMPAIGN_TRANSACTIONS})) WHERE wallet <> ''),
shadowed AS MATERIALIZED (
    SELECT own.wallet, other.wallet AS shadow
    FROM pooled own JOIN pooled other USING (action_type, asset)
    WHERE own.wallet <> other.wallet AND abs(epoch_us(own.ts) - epoch_us(other.ts)) <= 60000000
    GROUP BY own.wallet, other.wallet, own.transactions
    HAVING 2 * count(DISTINCT own.id) >= own.transactions AND count(DISTINCT own.ts::DATE) >= 5),
pairs AS MATERIALIZED (FROM (FROM shadowed INTERSECT SELECT shadow, wallet FROM shadowed)),
reachable (wallet, member) AS (
    SELECT wallet, wallet FROM pairs
    UNION SELECT reachable.wallet, shadow FROM reachable JOIN pairs ON member = pairs.wallet)
SELECT wallet, partners, min(member) AS fleet_id, count(*) AS fleet_size,
    sum(borrowed) AS fleet_borrowed_usd
FROM reachable
JOIN (SELECT wallet, count(*) AS partners FROM pairs GROUP BY wallet) USING (wallet)
JOIN (
    SELECT wallet AS member, sum(if(action_type = 'borrow', amount_usd, 0)) AS borrowed
    FROM pooled GROUP BY wallet) USING (member)
GROUP BY wallet, partners"""
