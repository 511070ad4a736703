"""DuckDB reference SQL for ``queries.leaderboards``."""

from __future__ import annotations

from walletgrade.queries import common_sql as sql
from walletgrade.queries.loading_sql import CLEAN_TRANSACTIONS

_EXPORT_SCORES = sql.scores(sql.scaled(CLEAN_TRANSACTIONS))
_EARLY_EXPORTS = CLEAN_TRANSACTIONS.replace(
    sql.FILES, f"FROM ({sql.FILES}) WHERE delivered_at < {sql.MID_YEAR}"
)

_STANDARD_WEIGHTS = """
FROM (VALUES ('base', 0.45e0, 0.35e0, 0.2e0), ('alt1', 0.6e0, 0.2e0, 0.2e0),
             ('alt2', 0.4e0, 0.4e0, 0.2e0)) AS weights (scenario, health, trust, risk)"""
_VALID_WEIGHTS = "FROM weight_sets WHERE abs(health + trust + risk - 1) <= 1e-6"


def _rescore_sql(score_table: str, weight_table: str) -> str:
    """Build SQL that rescores and ranks every wallet under each weight set."""
    return f"""
SELECT *, row_number() OVER (PARTITION BY scenario ORDER BY score DESC, wallet) AS place
FROM (
    SELECT w.scenario, wallet,
        {sql.round_score(sql.raw_score("w.health", "w.trust", "w.risk"))} AS score
    FROM (
        SELECT *, unnest((SELECT list(weighting) FROM ({weight_table}) AS weighting)) AS w
        FROM ({score_table})))"""


CREDIT_LEADERBOARD = f"SELECT wallet, score FROM ({sql.leaders(_EXPORT_SCORES, 1000)})"

CREDIT_LEADERBOARD_RERUN = f"""
SELECT wallet, score
FROM ({sql.leaders(sql.scores(sql.scaled(CLEAN_TRANSACTIONS, fitted_on=_EARLY_EXPORTS)), 1000)})"""

FEATURE_PROFILE = f"""
SELECT feature, round_even(avg(x), 4) AS mean, round_even(stddev_samp(x), 4) AS std,
    CASE WHEN count(*) < 3 THEN NULL
         WHEN min(x) = max(x) THEN 0 ELSE round_even(skewness(x - centre), 4) END AS skew
FROM (
    SELECT *, avg(x) OVER (PARTITION BY feature) AS centre
    FROM (SELECT COLUMNS(* EXCLUDE (wallet))::DOUBLE FROM ({sql.features(CLEAN_TRANSACTIONS)}))
        UNPIVOT (x FOR feature IN (COLUMNS(*))))
GROUP BY feature"""

WEIGHT_SENSITIVITY = f"""
WITH boards AS MATERIALIZED (
    FROM ({_rescore_sql(_EXPORT_SCORES, _STANDARD_WEIGHTS)}) WHERE place <= 1000),
sizes AS (
    SELECT name AS scenario, count(wallet) - count(DISTINCT wallet) AS shared_wallets,
        count(DISTINCT wallet) AS union_wallets
    FROM (VALUES ('alt1'), ('alt2')) AS alternatives (name)
    LEFT JOIN boards ON boards.scenario IN (name, 'base') GROUP BY name)
SELECT *, min(jaccard) OVER () > 0.8e0 AS stable
FROM (SELECT *, coalesce(shared_wallets / nullif(union_wallets, 0), 0) AS jaccard FROM sizes)"""

MODEL_VALIDATION = f"""
WITH scores AS MATERIALIZED ({_EXPORT_SCORES}),
best AS (FROM scores ORDER BY score DESC, wallet LIMIT 20),
worst AS (FROM scores ORDER BY score, wallet DESC LIMIT 20)
FROM (
    SELECT 'top_min_score' AS check_name, min(score)::DOUBLE AS observed, min(score) > 80 AS passed
    FROM best
    UNION ALL SELECT 'top_liquidated', sum(ever_liquidated), sum(ever_liquidated) = 0 FROM best
    UNION ALL
    SELECT 'top_mean_repayment', avg(repayment_ratio), avg(repayment_ratio) > 0.98e0 FROM best
    UNION ALL SELECT 'bottom_max_score', max(score), max(score) < 30 FROM worst
    UNION ALL
    SELECT 'bottom_risky', count(*), count(*) > 0 FROM worst
    WHERE ever_liquidated = 1 OR repayment_ratio < 0.5e0)
WHERE EXISTS (FROM scores)"""

SCENARIO_LEADERBOARDS = f"""
SELECT scenario, wallet, place, score
FROM ({_rescore_sql(sql.SCORES, _VALID_WEIGHTS)}) WHERE place <= 1000"""

SCENARIO_OVERLAP_MATRIX = f"""
WITH boards AS MATERIALIZED ({SCENARIO_LEADERBOARDS}),
cells AS (
    SELECT a.scenario AS scenario_a, b.scenario AS scenario_b, unnest([5, 20, 1000])::BIGINT AS k
    FROM ({_VALID_WEIGHTS}) a JOIN ({_VALID_WEIGHTS}) b ON a.scenario < b.scenario),
sizes AS (
    SELECT scenario_a, scenario_b, k, count(wallet) - count(DISTINCT wallet) AS shared_wallets,
        count(DISTINCT wallet) AS union_wallets
    FROM cells LEFT JOIN boards ON scenario IN (scenario_a, scenario_b) AND place <= k
    GROUP BY ALL)
SELECT *, jaccard > 0.8e0 AS stable
FROM (SELECT *, coalesce(shared_wallets / nullif(union_wallets, 0), 0) AS jaccard FROM sizes)"""

LEADERBOARD_CUTOFF_TIES = f"""
SELECT scenario, score AS qualifying_score, count(*) AS tied_wallets,
    count(*) FILTER (place <= 1000) AS tied_listed,
    if(max(place) > 1000, tied_listed, 0) AS decided_by_address
FROM ({_rescore_sql(sql.SCORES, _VALID_WEIGHTS)})
GROUP BY scenario, score HAVING tied_listed > 0
QUALIFY score = min(score) OVER (PARTITION BY scenario)"""

LEADERBOARD_MEMBERSHIP = f"""
WITH ranked AS MATERIALIZED ({_rescore_sql(sql.SCORES, _STANDARD_WEIGHTS)})
SELECT other.scenario, wallet,
    CASE WHEN base.place > 1000 THEN 'enters'
         WHEN other.place > 1000 THEN 'leaves' ELSE 'stays' END AS status,
    base.score AS base_score, other.score AS scenario_score
FROM ranked base JOIN ranked other USING (wallet)
WHERE base.scenario = 'base' AND other.scenario <> 'base' AND least(base.place, other.place) <= 1000
"""

_PERTURBED_WEIGHTS = """
SELECT {'component': component, 'direction': direction, 'step': step, 'weight': moved} AS scenario,
    if(component = 'health', moved, (1 - moved) * 45 / (100 - own)) AS health,
    if(component = 'trust', moved, (1 - moved) * 35 / (100 - own)) AS trust,
    if(component = 'risk', moved, (1 - moved) * 20 / (100 - own)) AS risk
FROM (
    SELECT *, if(percentage > own, 'up', 'down') AS direction, abs(percentage - own) AS step,
        percentage / 100 AS moved
    FROM (
        SELECT *, unnest(range(101)) AS percentage
        FROM (VALUES ('health', 45), ('trust', 35), ('risk', 20)) AS base (component, own))
    WHERE percentage <> own)"""

WEIGHT_STABILITY_MARGIN = f"""
WITH scores AS MATERIALIZED ({sql.SCORES}),
base AS MATERIALIZED (SELECT wallet FROM scores ORDER BY score DESC, wallet LIMIT 1000),
boards AS MATERIALIZED (FROM ({_rescore_sql("FROM scores", _PERTURBED_WEIGHTS)}) WHERE place <= 1000),
listed AS MATERIALIZED (SELECT scenario, wallet IN (FROM base) AS stays FROM boards),
trials AS (
    SELECT scenario.component, scenario.direction, scenario.step, scenario.weight,
        count(*) FILTER (stays) / (count(*) + count(*) FILTER (NOT stays)) AS overlap
    FROM listed GROUP BY ALL)
SELECT component, direction, arg_min(weight, step) FILTER (overlap <= 0.8e0) AS breaking_weight,
    arg_min(overlap, step) FILTER (overlap <= 0.8e0) AS jaccard
FROM trials GROUP BY ALL"""

_ABLATED_SCORES = " UNION ALL ".join(
    f"SELECT '{name}' AS feature, wallet, raw_score, score "
    f"FROM ({sql.scores('FROM scaled', [name])})"
    for name in ("nothing", *sql.MODEL_FEATURES)
)

FEATURE_ABLATION = f"""
WITH scaled AS MATERIALIZED ({sql.SCALED}),
ranked AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY feature ORDER BY score DESC, wallet) <= 1000 AS listed
    FROM ({_ABLATED_SCORES}))
SELECT reduced.feature,
    100 * avg(abs(reduced.raw_score - whole.raw_score)) AS mean_abs_change,
    100 * max(abs(reduced.raw_score - whole.raw_score)) AS max_abs_change,
    count(*) FILTER (reduced.listed AND whole.listed)
        / count(*) FILTER (reduced.listed OR whole.listed) AS jaccard
FROM ranked reduced JOIN ranked whole USING (wallet)
WHERE whole.feature = 'nothing' AND reduced.feature <> 'nothing' GROUP BY ALL"""
