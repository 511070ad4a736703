"""DuckDB reference SQL for calibration, the only closed-form result in ``queries.learning``."""

from __future__ import annotations

from walletgrade.queries.monitoring_sql import outcomes

# Min-max formula for isotonic regression: for each range start at or below the score, take the
# highest liquidation rate among ranges ending at or above it, then take the minimum over starts.
SCORE_CALIBRATION = f"""
WITH by_score AS MATERIALIZED (
    SELECT score, count(*) AS wallets, sum(later_liquidated)::BIGINT AS later_liquidated
    FROM ({outcomes("2024-07-01")}) GROUP BY score),
ranges AS (
    SELECT low.score AS first_score, high.score AS last_score,
        sum(high.later_liquidated) OVER upwards / sum(high.wallets) OVER upwards AS rate
    FROM by_score low JOIN by_score high ON low.score <= high.score
    WINDOW upwards AS (PARTITION BY low.score ORDER BY high.score))
SELECT score, wallets, later_liquidated, min(rate) AS probability
FROM (
    SELECT score, wallets, later_liquidated, first_score, max(rate) AS rate
    FROM by_score JOIN ranges ON score BETWEEN first_score AND last_score GROUP BY ALL)
GROUP BY ALL"""
