"""DuckDB reference SQL for ``queries.monitoring``."""

from __future__ import annotations

from walletgrade.queries import common_sql as sql
from walletgrade.queries.scores_sql import explanations

_QUARTERS = (
    "2023-04-01",
    "2023-07-01",
    "2023-10-01",
    "2024-01-01",
    "2024-04-01",
    "2024-07-01",
    "2024-10-01",
    "2025-01-01",
)


def _scores_before(as_of: str) -> str:
    return sql.scores(
        sql.scaled(f"FROM ({sql.TRANSACTIONS}) WHERE ts < DATE '{as_of}'")
    )


def outcomes(as_of: str) -> str:
    """Build SQL for scores as of a date, with ``later_liquidated`` = 1 if liquidated within 180 days."""
    return f"""
SELECT *, (wallet IN (
    SELECT wallet FROM ({sql.TRANSACTIONS})
    WHERE action_type = 'liquidated_event' AND ts >= DATE '{as_of}' AND ts < DATE '{as_of}' + 180
))::BIGINT AS later_liquidated
FROM ({_scores_before(as_of)})"""


SCORE_HISTORY_BACKFILL = " UNION ALL ".join(
    f"SELECT DATE '{as_of}' AS as_of, wallet, {sql.SCORE_COLUMNS} FROM ({_scores_before(as_of)})"
    for as_of in _QUARTERS
)

SCORE_BAND_MIGRATION = f"""
WITH bands AS MATERIALIZED (
    SELECT as_of, wallet, {sql.SCORE_BAND} AS band FROM ({SCORE_HISTORY_BACKFILL}))
SELECT *, wallets / sum(wallets) OVER (PARTITION BY as_of, from_band) AS share
FROM (
    SELECT later.as_of, coalesce(earlier.band, -1) AS from_band, later.band AS to_band,
        count(*) AS wallets
    FROM bands later LEFT JOIN bands earlier
        ON earlier.wallet = later.wallet AND earlier.as_of + INTERVAL 3 MONTH = later.as_of
    WHERE later.as_of > DATE '{_QUARTERS[0]}' GROUP BY ALL)"""

BORROW_EXPOSURE_BY_SCORE = f"""
SELECT date_trunc('month', ts)::DATE AS month_start, if(score IS NULL, -1, {sql.SCORE_BAND}) AS band,
    count(*) AS borrows, count(DISTINCT loans.wallet) AS wallets, sum(amount_usd) AS borrowed_usd
FROM (FROM ({sql.TRANSACTIONS}) WHERE action_type = 'borrow') AS loans
ASOF LEFT JOIN ({SCORE_HISTORY_BACKFILL}) AS history
    ON loans.wallet = history.wallet AND ts >= as_of::TIMESTAMP
GROUP BY ALL"""

SCORE_BACKTEST = f"""
SELECT *, later_liquidated / wallets AS liquidation_rate,
    sum(later_liquidated) OVER (ORDER BY band) / nullif(sum(later_liquidated) OVER (), 0)
        AS captured_share
FROM (
    SELECT {sql.SCORE_BAND} AS band, count(*) AS wallets,
        sum(later_liquidated)::BIGINT AS later_liquidated
    FROM ({outcomes("2024-07-01")}) GROUP BY band)"""

FEATURE_DRIFT = f"""
WITH earlier AS MATERIALIZED ({sql.features(sql.MID_YEAR_TRANSACTIONS)}),
scale AS MATERIALIZED ({sql.knots("FROM earlier")}),
bins AS (
    SELECT feature, least(floor(10 * place), 9) AS bin, count(*) FILTER (NOT is_new) AS before,
        count(*) FILTER (is_new) AS now, count(*) FILTER (is_new AND beyond) AS beyond
    FROM (
        SELECT *, false AS is_new FROM ({sql.placed("FROM earlier", "FROM scale")})
        UNION ALL
        SELECT *, true FROM ({sql.placed(sql.features(sql.TRANSACTIONS), "FROM scale")}))
    GROUP BY feature, bin)
SELECT feature, sum((q - p) * ln(q / p)) AS psi, sum(beyond)::BIGINT AS out_of_range
FROM (
    SELECT *, greatest(before / sum(before) OVER (PARTITION BY feature), 1e-4) AS p,
        greatest(now / sum(now) OVER (PARTITION BY feature), 1e-4) AS q
    FROM bins)
GROUP BY feature"""

SCORE_CHANGE_REASONS = f"""
SELECT wallet, earlier.score AS old_score, later.score AS new_score, factor AS main_factor,
    now.points - before.points AS factor_points
FROM ({sql.MID_YEAR_SCORES}) AS earlier
JOIN ({sql.SCORES}) AS later USING (wallet)
JOIN ({explanations(sql.scaled(sql.MID_YEAR_TRANSACTIONS))}) AS before USING (wallet)
JOIN ({explanations(sql.SCALED)}) AS now USING (wallet, factor)
WHERE old_score <> new_score
QUALIFY row_number() OVER (
    PARTITION BY wallet
    ORDER BY round(sign(new_score - old_score) * factor_points, 6) DESC,
        list_position({[*sql.MODEL_FEATURES, "liquidation_penalty", "repayment_penalty"]}, factor)) = 1"""

DEDUP_KEY_IMPACT = f"""
SELECT wallet, narrow.score AS narrow_score, wide.score AS wide_score,
    wide.liquidation_count - coalesce(narrow.liquidation_count, 0) AS hidden_liquidations,
    wide.ever_liquidated > coalesce(narrow.ever_liquidated, 0) AS escaped_penalty
FROM ({sql.scores(sql.scaled(sql.clean_ledger(key="tx_hash, wallet, action_type")))}) AS wide
LEFT JOIN ({sql.SCORES}) AS narrow USING (wallet)"""
