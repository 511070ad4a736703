"""Shared DuckDB SQL for the cleaning rules and credit model, used by the other ``*_sql`` modules.

Each function takes the SQL for its input and returns the SQL for the next step. The statements
favour easy verification over scalability, using plain window functions and sorted lists. They
deliberately share no code or constants with the Spark implementation.
"""

from __future__ import annotations

from collections.abc import Collection

HEALTH_FEATURES = ("health_factor", "repayment_ratio", "log_net_collateral_flow")
TRUST_FEATURES = (
    "log_account_age_days",
    "log_unique_active_days",
    "log_median_tx_gap_hours",
)
RISK_FEATURES = (
    "liquidation_count",
    "log_tx_freq_per_day",
    "log_usd_amount_std",
    "asset_diversity",
)
MODEL_FEATURES = (*HEALTH_FEATURES, *TRUST_FEATURES, *RISK_FEATURES)
INVERTED_FEATURES = ("liquidation_count", "log_tx_freq_per_day", "log_usd_amount_std")
LOG_INPUT_FEATURES = (
    "net_collateral_flow",
    "usd_amount_std",
    "account_age_days",
    "unique_active_days",
    "median_tx_gap_hours",
    "tx_freq_per_day",
)

TRANSACTION_COLUMNS = "wallet, tx_hash, ts, action_type, amount_usd, asset, relation"
SCORE_COLUMNS = "health_score, trust_score, risk_score, raw_score, score"
IS_COMPLETE = """(wallet IS NOT NULL AND tx_hash IS NOT NULL AND ts IS NOT NULL
    AND asset IS NOT NULL AND coalesce(isfinite(amount_usd), false))"""
SCORE_BAND = "least(score // 10, 9)"
YEAR_START = "TIMESTAMP '2024-01-01'"
MID_YEAR = "TIMESTAMP '2024-07-01'"

# Convert to naive UTC timestamps first so results do not depend on the connection's time zone.
LEDGER = """
SELECT * REPLACE (
    make_timestamp(epoch_us(ts)) AS ts, make_timestamp(epoch_us(ingested_at)) AS ingested_at)
FROM tx_ledger"""
FILES = """
SELECT * REPLACE (make_timestamp(epoch_us(delivered_at)) AS delivered_at) FROM chunk_files"""


def number(expr: str) -> str:
    """Parse a decimal string as a finite double, or null if it is invalid."""
    return f"""CASE
        WHEN regexp_full_match({expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast({expr} AS DOUBLE))
        THEN try_cast({expr} AS DOUBLE) END"""


def epoch_to_timestamp(in_millis: str) -> str:
    """Convert the ``epoch`` column to a timestamp, or null if it is out of range."""
    return f"""CASE WHEN abs(epoch) <= if({in_millis}, 9223372036000, 9223372036)
        THEN make_timestamp(round(epoch * if({in_millis}, 1e3, 1e6))::BIGINT) END"""


def clean_ledger(condition: str = "true", key: str = "tx_hash") -> str:
    """Deduplicate complete ledger rows matching ``condition``, keeping the earliest per key."""
    return f"""
SELECT entry_id, {TRANSACTION_COLUMNS}
FROM (
    SELECT * REPLACE (lower(wallet) AS wallet),
        CASE WHEN action_type <> 'repay' THEN 'none'
             WHEN payer = wallet THEN 'self_pay' ELSE 'third_party_pay' END AS relation
    FROM ({LEDGER}) WHERE {IS_COMPLETE} AND {condition})
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY ts, entry_id) = 1"""


def money_columns(over_clause: str = "") -> str:
    """Build the seven monetary features as aggregates, or window functions with ``over_clause``."""
    deposits, withdrawals, borrows, repayments = (
        f"sum(if(action_type = '{action}', amount_usd, 0)) {over_clause}"
        for action in ("deposit", "withdraw", "borrow", "repay")
    )
    liquidations = (
        f"count(if(action_type = 'liquidated_event', tx_hash, NULL)) {over_clause}"
    )
    return f"""
    {deposits} AS raw_deposits_usd,
    {borrows} AS raw_borrows_usd,
    if({borrows} < 1e-9, 1, least({repayments} / ({borrows} + 1e-9), 1)) AS repayment_ratio,
    {deposits} - {withdrawals} AS net_collateral_flow,
    coalesce(({deposits} - {withdrawals}) / nullif({borrows} + 1e-9, 0), 0) AS health_factor,
    {liquidations} AS liquidation_count,
    ({liquidations} > 0)::BIGINT AS ever_liquidated"""


def gaps(transactions: str) -> str:
    """Add the wallet's previous transaction hash and the hours elapsed since that transaction."""
    return f"""
SELECT *, lag(tx_hash) OVER timeline AS previous_hash,
    (epoch_us(ts) - epoch_us(lag(ts) OVER timeline)) / 3.6e9 AS gap_hours
FROM ({transactions})
WINDOW timeline AS (PARTITION BY wallet ORDER BY ts, tx_hash)"""


ACTIVITY_COLUMNS = """
    (epoch_us(max(ts)) - epoch_us(min(ts))) // 86400000000 AS account_age_days,
    count(DISTINCT ts::DATE) AS unique_active_days,
    count(*) AS tx_count,
    count(DISTINCT asset) AS asset_diversity,
    if(count(DISTINCT amount_usd) = 1, 0, stddev_samp(amount_usd)) AS usd_amount_std,
    coalesce(median(gap_hours), 0) AS median_tx_gap_hours,
    count(*) / count(DISTINCT ts::DATE) AS tx_freq_per_day"""


def base_features(transactions: str) -> str:
    """Compute the fourteen monetary and activity features per wallet."""
    return f"""
SELECT wallet, {money_columns()}, {ACTIVITY_COLUMNS} FROM ({gaps(transactions)}) GROUP BY wallet"""


def quantile(numerator: str, denominator: str) -> str:
    """Interpolate a quantile of the ``sorted`` list, using integer arithmetic for the index."""
    index_numerator = f"({numerator} * (len(sorted) - 1))"
    lower = f"sorted[{index_numerator} // {denominator} + 1]"
    upper = f"coalesce(sorted[{index_numerator} // {denominator} + 2], {lower})"
    return f"({lower} + ({index_numerator} % {denominator}) / {denominator} * ({upper} - {lower}))"


def uncapped_logs(base_table: str) -> str:
    """Compute ``shift``, ``uncapped`` and ``cap`` for each wallet and log feature."""
    return f"""
WITH logs AS MATERIALIZED (
    SELECT wallet, 'log_' || name AS feature, shift, ln(1 + (plain + shift)) AS uncapped
    FROM (
        SELECT *, 1e-9 - if(name = 'net_collateral_flow', min(plain) OVER (PARTITION BY name), 0)
            AS shift
        FROM (SELECT wallet, {", ".join(f"{name}::DOUBLE AS {name}" for name in LOG_INPUT_FEATURES)}
              FROM ({base_table}))
            UNPIVOT (plain FOR name IN ({", ".join(LOG_INPUT_FEATURES)}))))
SELECT * FROM logs JOIN (
    SELECT feature, {quantile("99", "100")} AS cap
    FROM (SELECT feature, list_sort(list(uncapped)) AS sorted FROM logs GROUP BY feature)
) USING (feature)"""


def features(transactions: str) -> str:
    """Compute all twenty features per wallet."""
    capped_columns = ", ".join(
        f"max(least(uncapped, cap)) FILTER (feature = 'log_{name}') AS log_{name}"
        for name in LOG_INPUT_FEATURES
    )
    return f"""
WITH base AS MATERIALIZED ({base_features(transactions)})
SELECT * FROM base
JOIN (SELECT wallet, {capped_columns} FROM ({uncapped_logs("FROM base")}) GROUP BY wallet) USING (wallet)"""


def model_values(feature_table: str) -> str:
    """Unpivot to one row per wallet and model feature, with the value in ``x``."""
    return f"""
FROM (SELECT wallet, {", ".join(f"{name}::DOUBLE AS {name}" for name in MODEL_FEATURES)}
      FROM ({feature_table}))
    UNPIVOT (x FOR feature IN ({", ".join(MODEL_FEATURES)}))"""


def knots(feature_table: str) -> str:
    """Compute the list of quantile ``knots`` for each model feature."""
    return f"""
SELECT feature, list_transform(range(m), lambda i: {quantile("i", "(m - 1)")}) AS knots
FROM (
    SELECT feature, list_sort(list(x)) AS sorted, least(greatest(count(*) // 10, 2), 100) AS m
    FROM ({model_values(feature_table)}) GROUP BY feature)"""


def placed(feature_table: str, knot_table: str) -> str:
    """Interpolate the quantile rank (``place``, 0 to 1) for each wallet and model feature."""
    return f"""
SELECT wallet, feature, x < knots[1] OR x > knots[m] AS beyond,
    CASE WHEN x <= knots[1] THEN 0
         WHEN x >= knots[m] THEN 1
         WHEN hi > lo THEN (lo + hi - 1) / (2 * (m - 1))
         ELSE (lo - 1 + (x - knots[lo]) / (knots[lo + 1] - knots[lo])) / (m - 1) END AS place
FROM (
    SELECT *, len(knots) AS m,
        len(list_filter(knots, lambda k: k < x)) AS lo,
        len(list_filter(knots, lambda k: k <= x)) AS hi
    FROM ({model_values(feature_table)}) JOIN ({knot_table}) USING (feature))"""


def scaled(transactions: str, fitted_on: str | None = None) -> str:
    """Compute raw and scaled features, fitting the scaler on ``fitted_on`` if it has wallets."""
    knot_table = knots("FROM wallets")
    if fitted_on:
        knot_table = f"""
            WITH saved AS MATERIALIZED ({knots(features(fitted_on))})
            FROM saved UNION ALL FROM ({knot_table}) WHERE NOT EXISTS (FROM saved)"""
    scaled_columns = ", ".join(
        f"max({'1 - place' if name in INVERTED_FEATURES else 'place'}) FILTER (feature = '{name}')"
        f" AS {name}_scaled"
        for name in MODEL_FEATURES
    )
    return f"""
WITH wallets AS MATERIALIZED ({features(transactions)})
SELECT * FROM wallets
JOIN (SELECT wallet, {scaled_columns} FROM ({placed("FROM wallets", knot_table)}) GROUP BY wallet)
    USING (wallet)"""


def raw_score(
    health_weight: str = "0.45e0",
    trust_weight: str = "0.35e0",
    risk_weight: str = "0.2e0",
) -> str:
    """Compute the weighted score with liquidation and low-repayment penalties applied."""
    return f"""((health_score * {health_weight} + trust_score * {trust_weight} + risk_score * {risk_weight})
        * if(ever_liquidated = 1, 0.2e0, 1) * if(repayment_ratio < 0.8e0, 0.5e0, 1))"""


def round_score(score_expr: str) -> str:
    """Clamp, scale and round a raw score to an integer from 0 to 100."""
    return f"round_even(least(greatest({score_expr}, 0), 1) * 100, 0)::BIGINT"


def scores(scaled_table: str, left_out: Collection[str] = ()) -> str:
    """Add the five score columns to a scaled table, ignoring the features in ``left_out``."""

    def build_mean_expr(feature_names: Collection[str]) -> str:
        columns = [f"{name}_scaled" for name in feature_names if name not in left_out]
        return f"({' + '.join(columns)}) / {len(columns)}" if columns else "0e0"

    return f"""
SELECT *, {raw_score()} AS raw_score, {round_score(raw_score())} AS score
FROM (
    SELECT *, {build_mean_expr(HEALTH_FEATURES)} AS health_score, {build_mean_expr(TRUST_FEATURES)} AS trust_score,
        {build_mean_expr(RISK_FEATURES)} AS risk_score
    FROM ({scaled_table}))"""


def leaders(score_table: str, k: int, partition_by: str = "1") -> str:
    """Select the top ``k`` rows by score in each partition, with their rank as ``place``."""
    return f"""
SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY score DESC, wallet) AS place
FROM ({score_table}) QUALIFY place <= {k}"""


TRANSACTIONS = clean_ledger()
MID_YEAR_TRANSACTIONS = clean_ledger(f"ingested_at < {MID_YEAR}")
SCALED = scaled(TRANSACTIONS)
SCORES = scores(SCALED)
MID_YEAR_SCORES = scores(scaled(MID_YEAR_TRANSACTIONS))
