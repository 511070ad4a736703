"""The fourteen features computed solely from a wallet's own transactions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletgrade.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    start_of,
    utc_date,
)
from walletgrade.operators.skew import running_in_slices
from walletgrade.operators.timelines import Timelines
from walletgrade.storage.scratch import StagedTable, stage

# Added to divisors and logarithm arguments to avoid division by zero and log(0).
EPSILON = 1e-9

# Transaction columns required by the features. tx_hash dominates the row size and is only used as
# a tiebreaker, so it is replaced with a 32-bit hash.
HISTORY_COLUMNS = (
    "wallet",
    "ts",
    "action_type",
    "amount_usd",
    "asset",
    "hash(tx_hash) AS tie",
)

# Each transaction's contribution to its wallet's totals. A clean table has at most one
# liquidation per wallet and hash, so the row count equals the distinct liquidation count.
_CONTRIBUTIONS = {
    "deposited": "if(action_type = 'deposit', amount_usd, 0D)",
    "withdrawn": "if(action_type = 'withdraw', amount_usd, 0D)",
    "borrowed": "if(action_type = 'borrow', amount_usd, 0D)",
    "repaid": "if(action_type = 'repay', amount_usd, 0D)",
    "liquidations": "if(action_type = 'liquidated_event', 1L, 0L)",
}
_TOTALS = {name: f"sum({amount})" for name, amount in _CONTRIBUTIONS.items()}

MONEY_FEATURES = {
    "raw_deposits_usd": "deposited",
    "raw_borrows_usd": "borrowed",
    "repayment_ratio": f"if(borrowed < {EPSILON}, 1D, least(repaid / (borrowed + {EPSILON}), 1D))",
    "net_collateral_flow": "deposited - withdrawn",
    "health_factor": f"coalesce(try_divide(deposited - withdrawn, borrowed + {EPSILON}), 0D)",
    "liquidation_count": "liquidations",
    "ever_liquidated": "if(liquidations > 0, 1L, 0L)",
}
ACTIVITY_FEATURES = {
    "account_age_days": f"lifetime_micros DIV {MICROS_PER_DAY}",
    "unique_active_days": "days",
    "tx_count": "transactions",
    "asset_diversity": "assets",
    "usd_amount_std": "amount_std",
    "median_tx_gap_hours": f"coalesce(median_gap_micros / {MICROS_PER_HOUR}, 0D)",
    "tx_freq_per_day": "transactions / days",
}
BASE_FEATURES = (*MONEY_FEATURES, *ACTIVITY_FEATURES)

# Order-independent aggregates with constant-size state, regardless of wallet size.
_WALLET_AGGREGATES = {
    **_TOTALS,
    "transactions": "count(*)",
    "lifetime_micros": "unix_micros(max(ts)) - unix_micros(min(ts))",
    # Merging partial aggregates adds rounding error even when all amounts are equal. Amounts whose
    # squares would overflow are scaled by a power of two, which loses no precision.
    "amount_std": """CASE
        WHEN min(amount_usd) = max(amount_usd) THEN 0D
        WHEN greatest(max(amount_usd), -min(amount_usd)) < 1e140 THEN stddev_samp(amount_usd)
        ELSE stddev_samp(amount_usd * pow(2, -600)) * pow(2, 600) END""",
}

# Grouping key for daily summaries. gap_micros is the time since the wallet's previous transaction,
# or -1 for its first transaction of the day.
DAY_KEY = ("wallet", "day", "asset", "gap_micros")


def _aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    return [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def money_features(transactions: DataFrame) -> DataFrame:
    """Compute deposit, debt, repayment, collateral health and liquidation features per wallet."""
    totals = transactions.groupBy("wallet").agg(*_aliased_columns(_TOTALS))
    return totals.select("wallet", *_aliased_columns(MONEY_FEATURES))


def stage_history(transactions: DataFrame) -> StagedTable:
    """Stage the transaction columns required to compute the features."""
    return stage(transactions.selectExpr(*HISTORY_COLUMNS), "history")


def base_features(history: StagedTable, as_of: Sequence[date] = ()) -> DataFrame:
    """Compute the money and activity features for each wallet in a staged history.

    Regular wallets need a single shuffle, shared by the gap window and the aggregation.

    With ``as_of``, return one row per wallet and date, using only transactions before that date;
    ``cohort`` is the date's index in the list. A gap never depends on later transactions, so
    the window is computed once for all dates.
    """
    keys = ["wallet", "cohort"] if as_of else ["wallet"]
    timelines = Timelines.of(history)
    # For hot wallets, only the timestamps need to be sorted.
    ordered = timelines.with_hot_columns("wallet", "ts", "tie").with_previous("tie")
    summary = _aggregate_regular_wallets(
        _explode_as_of_dates(ordered.ordinary, as_of), keys
    )
    if timelines.hot is not None:
        hot_df = _explode_as_of_dates(timelines.hot, as_of)
        gaps_df = _explode_as_of_dates(ordered.hot, as_of)
        summary = summary.unionByName(_aggregate_hot_wallets(hot_df, gaps_df, keys))
    return summary.select(
        *keys, *_aliased_columns({**MONEY_FEATURES, **ACTIVITY_FEATURES})
    )


def _explode_as_of_dates(df: DataFrame, as_of: Sequence[date]) -> DataFrame:
    if not as_of:
        return df
    dates = F.posexplode(F.array(*map(start_of, as_of))).alias("cohort", "as_of")
    return df.select("*", dates).filter("ts < as_of")


def _aggregate_regular_wallets(df: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate regular wallets in one pass; their assets and gaps fit in memory."""
    activity_aggs = {
        "days": "count_if(starts_day)",
        "assets": "bigint(size(collect_set(asset)))",
        "median_gap_micros": "median(gap_micros)",
    }
    return df.groupBy(*keys).agg(*_aliased_columns(_WALLET_AGGREGATES | activity_aggs))


def _aggregate_hot_wallets(
    df: DataFrame, gaps_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Aggregate hot wallets exactly, without collecting a wallet's values in memory or one task."""
    totals = df.groupBy(*keys).agg(
        *_aliased_columns(_WALLET_AGGREGATES | {"assets": "count(DISTINCT asset)"})
    )
    count_aggs = _aliased_columns(
        {"gaps": "count(gap_micros)", "days": "count_if(starts_day)"}
    )
    return totals.join(
        _aggregate_gap_stats(
            gaps_df.groupBy(*keys, "gap_micros").agg(*count_aggs), keys
        ),
        keys,
    )


def _aggregate_gap_stats(gap_counts: DataFrame, keys: list[str]) -> DataFrame:
    """Compute active days and the median gap using a sliced running count over distinct gaps."""
    staged = stage(gap_counts, "gap-counts")
    running_aggs = {"up_to": (F.sum, "gaps")}
    cumulative = running_in_slices(
        staged.frame, keys, ["gap_micros"], running_aggs, staged.rows
    )
    # Safe to broadcast: one row per hot wallet and date, and hot wallets are few by definition.
    gap_totals = F.broadcast(
        staged.frame.groupBy(*keys).agg(F.sum("gaps").alias("in_all"))
    )
    lower, upper = (
        f"min(if(2 * up_to {op} in_all, gap_micros, NULL))" for op in (">=", ">")
    )
    gap_aggs = {"days": "sum(days)", "median_gap_micros": f"({lower} + {upper}) / 2"}
    return (
        cumulative.join(gap_totals, keys)
        .groupBy(*keys)
        .agg(*_aliased_columns(gap_aggs))
    )


def summarise_days(history: StagedTable) -> DataFrame:
    """Pre-aggregate each wallet's transactions into UTC daily summaries keyed by ``DAY_KEY``.

    Days are independent, so a late-arriving transaction only changes the rows for its own day.
    """
    needs_scaling = "greatest(max(amount_usd), -min(amount_usd)) >= 1e140"
    agg_template = f"if({needs_scaling}, {{0}}(amount_usd * pow(2, -600)) * pow(2, 600), {{0}}(amount_usd))"
    daily_aggs = {
        **_TOTALS,
        "transactions": "count(*)",
        "first_micros": "unix_micros(min(ts))",
        "last_micros": "unix_micros(max(ts))",
        "lowest": "min(amount_usd)",
        "highest": "max(amount_usd)",
        "mean": agg_template.format("avg"),
        "spread": agg_template.format("stddev_pop"),
    }
    day_columns = {
        "day": utc_date("ts"),
        "gap_micros": F.expr("if(starts_day, -1L, gap_micros)"),
    }
    df = Timelines.of(history).with_previous("tie").rows().withColumns(day_columns)
    return df.groupBy(*DAY_KEY).agg(*_aliased_columns(daily_aggs))


def features_from_days(daily_df: DataFrame) -> DataFrame:
    """Compute the ``base_features`` output from all daily summaries of a few hot wallets."""
    needs_scaling = "greatest(max(highest), -min(lowest)) >= 1e140"
    scaled_sum = f"if({needs_scaling}, sum(mean * pow(2, -600) * transactions), sum(mean * transactions))"
    wallet_aggs = {
        **{name: f"sum({name})" for name in (*_TOTALS, "transactions")},
        "lifetime_micros": "max(last_micros) - min(first_micros)",
        "assets": "count(DISTINCT asset)",
        "all_equal": "min(lowest) = max(highest)",
        "scale": f"if({needs_scaling}, pow(2, -600), 1D)",
        "centre": f"{scaled_sum} / sum(transactions)",
    }
    totals = stage(
        daily_df.groupBy("wallet").agg(*_aliased_columns(wallet_aggs)), "day-totals"
    ).frame
    sum_of_squares = (
        "sum(transactions * (pow(spread * scale, 2) + pow(mean * scale - centre, 2)))"
    )
    with_wallet_mean = daily_df.join(
        F.broadcast(totals.select("wallet", "scale", "centre")), "wallet"
    )
    amount_std = F.expr("if(all_equal, 0D, sqrt(squares / (transactions - 1)) / scale)")
    return (
        totals.join(
            with_wallet_mean.groupBy("wallet").agg(
                F.expr(f"{sum_of_squares} AS squares")
            ),
            "wallet",
        )
        .withColumn("amount_std", amount_std)
        .join(_aggregate_gap_stats(_gap_counts(daily_df), ["wallet"]), "wallet")
        .select("wallet", *_aliased_columns({**MONEY_FEATURES, **ACTIVITY_FEATURES}))
    )


def _gap_counts(daily_df: DataFrame) -> DataFrame:
    """Count intraday gaps and gaps between consecutive active days, by wallet and gap length."""
    day_bounds = _aliased_columns(
        {"opens": "min(first_micros)", "closes": "max(last_micros)"}
    )
    previous_day_end = F.lag("closes").over(Window.partitionBy("wallet").orderBy("day"))
    interday_gaps = (
        daily_df.groupBy("wallet", "day")
        .agg(*day_bounds)
        .withColumn("gap_micros", F.col("opens") - previous_day_end)
        .selectExpr(
            "wallet", "gap_micros", "nvl2(gap_micros, 1L, 0L) AS gaps", "1L AS days"
        )
    )
    intraday_gaps = daily_df.filter("gap_micros >= 0").selectExpr(
        "wallet", "gap_micros", "transactions", "0L"
    )
    count_aggs = _aliased_columns({"gaps": "sum(gaps)", "days": "sum(days)"})
    return (
        interday_gaps.union(intraday_gaps)
        .groupBy("wallet", "gap_micros")
        .agg(*count_aggs)
    )


def activity_features(transactions: DataFrame) -> DataFrame:
    """Compute age, activity, asset diversity, amount volatility and timing features per wallet."""
    return base_features(stage_history(transactions)).select(
        "wallet", *ACTIVITY_FEATURES
    )


def sketched_activity(transactions: DataFrame) -> DataFrame:
    """Compute exact counts per wallet, plus approximate asset diversity and median gap.

    Estimates use fixed-size, mergeable sketches, so the slices of a hot wallet need no shuffle
    by asset or by gap.
    """
    activity_aggs = {
        "tx_count": "count(*)",
        "unique_active_days": "count_if(starts_day)",
        # Hash the assets because the HLL sketch ignores empty strings.
        "asset_diversity": "hll_sketch_estimate(hll_sketch_agg(xxhash64(asset), 14))",
        "median_tx_gap_hours": (
            f"coalesce(percentile_approx(gap_micros, 0.5D, 1000) / {MICROS_PER_HOUR}, 0D)"
        ),
    }
    ordered = Timelines.of(stage_history(transactions)).with_previous("tie")
    parts = (part for part in (ordered.ordinary, ordered.hot) if part is not None)
    return reduce(
        DataFrame.union,
        (df.groupBy("wallet").agg(*_aliased_columns(activity_aggs)) for df in parts),
    )


def transaction_gaps(transactions: DataFrame) -> DataFrame:
    """Return each transaction with the wallet's previous transaction hash and the gap in hours.

    Both are null for a wallet's first transaction.
    """
    staged = stage(transactions.select("tx_hash", "wallet", "ts"), "timeline")
    ordered = Timelines.of(staged).with_previous("tx_hash").rows()
    return ordered.selectExpr(
        "tx_hash",
        "wallet",
        "ts",
        "previous.tx_hash AS previous_hash",
        f"gap_micros / {MICROS_PER_HOUR} AS gap_hours",
    )


def running_positions(transactions: DataFrame) -> DataFrame:
    """Compute the money features as of each transaction, including any with the same timestamp."""
    id_columns = ["tx_hash", "wallet", "ts"]
    staged = stage(
        transactions.select(*id_columns, *_aliased_columns(_CONTRIBUTIONS)),
        "contributions",
    )
    totals = Timelines.of(staged).running_totals(list(_CONTRIBUTIONS))
    return totals.select(*id_columns, *_aliased_columns(MONEY_FEATURES))
