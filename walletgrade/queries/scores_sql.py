"""DuckDB reference SQL for the exact (non-approximate) queries in ``queries.scores``."""

from __future__ import annotations

from walletgrade.queries import common_sql as sql
from walletgrade.queries.loading_sql import CLEAN_TRANSACTIONS, UNION_ACTION_TABLES


def _scaled_values(scaled_sql: str) -> str:
    return f"""
FROM (SELECT wallet, ever_liquidated = 1 AS liquidated, repayment_ratio < 0.8e0 AS low_repayment,
          {", ".join(f"{name}_scaled AS {name}" for name in sql.MODEL_FEATURES)}
      FROM ({scaled_sql}))
    UNPIVOT (scaled FOR feature IN ({", ".join(sql.MODEL_FEATURES)}))"""


def explanations(scaled_sql: str) -> str:
    """Build SQL for the score contribution (``points``) per wallet and ``factor``."""
    return f"""
WITH earned AS MATERIALIZED (
    SELECT *, scaled * CASE WHEN feature IN {sql.HEALTH_FEATURES} THEN 45 / 3
                            WHEN feature IN {sql.TRUST_FEATURES} THEN 35 / 3 ELSE 20 / 4 END AS points
    FROM ({_scaled_values(scaled_sql)})),
totals AS (
    SELECT wallet, low_repayment, sum(points) AS total,
        if(liquidated, -0.8e0 * sum(points), 0) AS lost
    FROM earned GROUP BY wallet, liquidated, low_repayment)
SELECT wallet, feature AS factor, points FROM earned
UNION ALL SELECT wallet, 'liquidation_penalty', lost FROM totals
UNION ALL SELECT wallet, 'repayment_penalty', if(low_repayment, -(total + lost) / 2, 0) FROM totals
"""


QUANTILE_KNOTS = f"""
SELECT feature, generate_subscripts(knots, 1) - 1 AS idx, unnest(knots) AS knot
FROM ({sql.knots(sql.features(sql.TRANSACTIONS))})"""

SCALED_FEATURES = f"""
SELECT wallet, {", ".join(f"{name}_scaled" for name in sql.MODEL_FEATURES)} FROM ({sql.SCALED})"""

WALLET_SCORES = f"SELECT wallet, ever_liquidated, repayment_ratio, {sql.SCORE_COLUMNS} FROM ({sql.SCORES})"

SCORES_WITH_SAVED_SCALER = f"""
SELECT wallet, {sql.SCORE_COLUMNS}
FROM ({sql.scores(sql.scaled(UNION_ACTION_TABLES, fitted_on=sql.TRANSACTIONS))})"""

SCORES_FROM_PARTIAL_FEATURES = f"""
SELECT wallet, {sql.SCORE_COLUMNS}
FROM ({sql.scores(sql.SCALED, left_out=(*sql.TRUST_FEATURES, "log_tx_freq_per_day"))})"""

PENALTY_AUDIT = f"""
SELECT count(*) AS wallets,
    count(*) FILTER (ever_liquidated = 1) AS liquidated,
    count(*) FILTER (repayment_ratio < 0.8e0) AS low_repayment,
    count(*) FILTER (ever_liquidated = 1 AND repayment_ratio < 0.8e0) AS both_penalties,
    count(*) FILTER (ever_liquidated = 0 AND repayment_ratio >= 0.8e0) AS unpenalised
FROM ({sql.base_features(sql.TRANSACTIONS)})"""

SCORE_EXPLANATIONS = explanations(sql.SCALED)

_ALL_SOURCES = f"""
SELECT {sql.TRANSACTION_COLUMNS} FROM ({sql.TRANSACTIONS})
UNION ALL FROM ({UNION_ACTION_TABLES})
UNION ALL FROM ({CLEAN_TRANSACTIONS})"""

CONSOLIDATED_SCORES = f"""
SELECT wallet, tx_count, {sql.SCORE_COLUMNS} FROM ({sql.scores(sql.scaled(_ALL_SOURCES))})"""

_REQUIRED_REPAYMENTS = f"""
SELECT wallet, min(usd) AS usd_to_repay, least((repaid + min(usd)) / debt, 1) AS cured_ratio
FROM (
    SELECT *, (floor(100 * (0.8e0 * debt - repaid)) + unnest(range(-2, 3))) / 100 AS usd
    FROM (
        SELECT wallet, sum(if(action_type = 'borrow', amount_usd, 0)) + 1e-9 AS debt,
            sum(if(action_type = 'repay', amount_usd, 0)) AS repaid
        FROM ({sql.TRANSACTIONS}) GROUP BY wallet))
WHERE (repaid + usd) / debt >= 0.8e0 GROUP BY wallet, repaid, debt"""

_FEATURES_AFTER_REPAYMENT = f"""
SELECT repaid.* EXCLUDE ({sql.SCORE_COLUMNS}) REPLACE (cured.place AS repayment_ratio_scaled),
    score AS current_score
FROM repaid JOIN cured ON repaid.wallet = cured.wallet AND cured.feature = 'repayment_ratio'"""

REPAYMENT_CURES = f"""
WITH scores AS MATERIALIZED ({sql.SCORES}),
repaid AS MATERIALIZED (
    SELECT * REPLACE (cured_ratio AS repayment_ratio)
    FROM scores JOIN ({_REQUIRED_REPAYMENTS}) USING (wallet) WHERE scores.repayment_ratio < 0.8e0),
cured AS ({sql.placed("FROM repaid", sql.knots("FROM scores"))})
SELECT wallet, usd_to_repay, current_score, score AS cured_score FROM ({sql.scores(_FEATURES_AFTER_REPAYMENT)})"""

SCORE_RANKS = f"""
SELECT wallet, score,
    row_number() OVER (ORDER BY score DESC, wallet) AS place,
    rank() OVER (ORDER BY score DESC) AS score_rank,
    count(*) OVER (PARTITION BY score) AS tied_wallets,
    (rank() OVER (ORDER BY score) - 1) / count(*) OVER () AS share_below
FROM ({sql.SCORES})"""

TOP_COHORT = f"""
SELECT wallet, place, score, health_score, trust_score, risk_score,
    ever_liquidated, repayment_ratio, account_age_days, unique_active_days
FROM ({sql.leaders(sql.SCORES, 20)})"""

BOTTOM_COHORT = f"""
SELECT wallet, row_number() OVER (ORDER BY score, wallet DESC) AS place_from_bottom,
    score, health_score, trust_score, risk_score,
    ever_liquidated, liquidation_count, repayment_ratio
FROM ({sql.SCORES}) QUALIFY place_from_bottom <= 20"""

_BORROWERS = f"""
SELECT asset, wallet, score, sum(amount_usd) AS borrowed_usd
FROM ({sql.TRANSACTIONS}) JOIN ({sql.SCORES}) USING (wallet)
WHERE action_type = 'borrow' GROUP BY ALL"""

ASSET_LEADERBOARDS = f"""
SELECT asset, wallet, place, score, borrowed_usd FROM ({sql.leaders(_BORROWERS, 20, "asset")})"""

SCORE_SUMMARY = f"""
SELECT count(*) AS wallets, avg(score) AS mean_score, median(score) AS median_score,
    min(score) AS min_score, max(score) AS max_score
FROM ({sql.SCORES})"""

SCORE_HISTOGRAM = f"""
WITH ranged AS MATERIALIZED (
    SELECT score, lowest - pad AS low, highest + pad AS high
    FROM (SELECT score, min(score) OVER () AS lowest, max(score) OVER () AS highest,
              if(min(score) OVER () = max(score) OVER (), 0.5e0, 0) AS pad
          FROM ({sql.SCORES}))),
counts AS (
    SELECT least(floor(50 * (score - low) / (high - low)), 49)::BIGINT AS bin, count(*) AS wallets
    FROM ranged GROUP BY ALL)
SELECT bin, low + bin * (high - low) / 50 AS lo, low + (bin + 1) * (high - low) / 50 AS hi,
    coalesce(wallets, 0) AS wallets
FROM (SELECT *, unnest(range(50)) AS bin FROM (SELECT DISTINCT low, high FROM ranged))
LEFT JOIN counts USING (bin)"""

SCORE_DENSITY = f"""
SELECT idx, x, density, density * n * (high - low) / 50 AS scaled_density
FROM (
    SELECT idx, x, n, low, high,
        avg(exp(-pow((x - score) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM (
        SELECT *, low + idx * (high - low) / 199 AS x
        FROM (
            SELECT *, unnest(range(200)) AS idx
            FROM (
                SELECT score, count(*) OVER () AS n, min(score) OVER () AS low,
                    max(score) OVER () AS high,
                    stddev_samp(score) OVER () * pow(count(*) OVER (), -0.2e0) AS h
                FROM ({sql.SCORES}))
            WHERE high > low))
    GROUP BY ALL)"""

SCORE_BAND_PROFILE = f"""
SELECT {sql.SCORE_BAND} AS band, count(*) AS wallets,
    count(*) FILTER (ever_liquidated = 1) AS liquidated,
    count(*) FILTER (repayment_ratio < 0.5e0) AS poor_repayment,
    avg(repayment_ratio) AS mean_repayment, median(account_age_days) AS median_age_days,
    sum(raw_borrows_usd) AS borrowed_usd
FROM ({sql.SCORES}) GROUP BY band"""

FEATURE_CORRELATIONS = f"""
WITH scaled_values AS MATERIALIZED ({_scaled_values(sql.SCALED)})
SELECT a.feature AS feature_a, b.feature AS feature_b,
    if(min(a.scaled) < max(a.scaled) AND min(b.scaled) < max(b.scaled),
       corr(a.scaled, b.scaled), NULL) AS correlation
FROM scaled_values a JOIN scaled_values b ON a.wallet = b.wallet AND a.feature < b.feature
GROUP BY ALL"""
