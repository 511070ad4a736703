"""DuckDB reference SQL for ``queries.updates``, using a full recompute for each result."""

from __future__ import annotations

from walletgrade.queries import common_sql as sql
from walletgrade.queries.loading_sql import deduplicated_events


def _delivery_period_sql(column: str) -> str:
    return f"(1 + ({column} >= {sql.YEAR_START})::BIGINT + ({column} >= {sql.MID_YEAR})::BIGINT)"


def _upsert_metrics_sql(batch_no: int) -> str:
    period_expr = _delivery_period_sql("ingested_at")
    return f"""
SELECT {batch_no}::BIGINT AS batch_no, batch_rows, inserted, replaced,
    batch_rows - inserted - replaced AS ignored, table_rows, table_usd
FROM (
    SELECT (SELECT count(*) FROM ({sql.LEDGER}) WHERE {period_expr} = {batch_no}) AS batch_rows,
        count(*) FILTER (earlier.entry_id IS NULL) AS inserted,
        count(*) FILTER (earlier.entry_id <> later.entry_id) AS replaced,
        count(*) AS table_rows, coalesce(sum(later.amount_usd), 0) AS table_usd
    FROM ({sql.clean_ledger(f"{period_expr} <= {batch_no}")}) AS later
    LEFT JOIN ({sql.clean_ledger(f"{period_expr} < {batch_no}")}) AS earlier USING (tx_hash))"""


INCREMENTAL_FILE_INGEST = f"""
SELECT {sql.TRANSACTION_COLUMNS}, file_name, {_delivery_period_sql("delivered_at")} AS run_no FROM ({deduplicated_events()})"""

LEDGER_UPSERT = " UNION ALL ".join(
    _upsert_metrics_sql(batch_no) for batch_no in (1, 2, 3)
)

INCREMENTAL_FEATURE_REFRESH = f"""
SELECT features.*, earlier.entries IS DISTINCT FROM later.entries AS refreshed
FROM ({sql.base_features(sql.TRANSACTIONS)}) AS features
JOIN (SELECT wallet, list_sort(list(entry_id)) AS entries FROM ({sql.TRANSACTIONS}) GROUP BY ALL)
    AS later USING (wallet)
LEFT JOIN (
    SELECT wallet, list_sort(list(entry_id)) AS entries FROM ({sql.MID_YEAR_TRANSACTIONS})
    GROUP BY ALL) AS earlier USING (wallet)"""

SCORE_TABLE_MERGE = f"""
SELECT wallet,
    CASE WHEN earlier.score IS NULL THEN 'insert'
         WHEN later.score IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    earlier.score AS old_score, later.score AS new_score
FROM ({sql.MID_YEAR_SCORES}) AS earlier FULL JOIN ({sql.SCORES}) AS later USING (wallet)
WHERE earlier.score IS DISTINCT FROM later.score"""
