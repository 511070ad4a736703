"""Anomaly detection for wallets that show signs of bot activity or score gaming."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletgrade.functions.arrays import constant
from walletgrade.functions.numbers import sql_double
from walletgrade.functions.times import MICROS_PER_HOUR
from walletgrade.operators.skew import number_rows
from walletgrade.operators.timelines import Timelines
from walletgrade.storage.scratch import StagedTable, stage

_DUST_COUNT = "count_if(abs(amount_usd) < 1)"
_REPAYMENT_COUNT = "count_if(action_type = 'repay')"
_INSTANT_REPAYMENT_COUNT = "count_if(action_type = 'repay' AND previous.action_type = 'borrow' AND gap_hours < 1)"
_REGULARITY = "greatest(1 - try_divide(stddev_samp(gap_hours), avg(gap_hours)), 0D)"

# Signal name -> (category a high value suggests, SQL aggregate over a wallet's transactions).
# Counts are log-transformed because they are heavy-tailed. A pattern is weighted by its share of
# the wallet's activity, because any high-volume wallet occasionally shows it by chance.
SIGNALS = {
    "volume": ("bot", "ln(count(*))"),
    "daily_pace": ("bot", "ln(count(*) / count_if(starts_day))"),
    "rapid_fire": ("bot", "log1p(count_if(gap_hours < 1 / 60))"),
    # Transaction gaps have a coefficient of variation of at least 1 for humans, near 0 for timers.
    "clockwork": ("bot", f"{_REGULARITY} * ln(greatest(count(*) - 2, 1))"),
    # Dust transactions inflate account age, active days and asset diversity at no cost.
    "dust": ("score_gamer", f"log1p({_DUST_COUNT}) * {_DUST_COUNT} / count(*)"),
    # Repaying loans immediately gives a perfect repayment ratio at no risk.
    "instant_repayment": (
        "score_gamer",
        f"log1p({_INSTANT_REPAYMENT_COUNT}) * {_INSTANT_REPAYMENT_COUNT} / greatest({_REPAYMENT_COUNT}, 1)",
    ),
}

# Wallets more than this many standard deviations from the baseline are flagged.
FLAG_DISTANCE = 8.0
# Added to each signal's variance so that a near-constant signal cannot dominate the distance.
_VARIANCE_FLOOR = 0.05


@dataclass(frozen=True)
class _BehaviourBaseline:
    """The mean vector and precision (inverse covariance) matrix of the signals."""

    mean: np.ndarray
    precision: np.ndarray

    @classmethod
    def fit(cls, signals: DataFrame) -> _BehaviourBaseline:
        products = [f"{a} * {b}" for a, b in combinations_with_replacement(SIGNALS, 2)]
        moments = signals.selectExpr(
            *(f"coalesce(avg({x}), 0D)" for x in [*SIGNALS, *products])
        )
        mean, upper_triangle = np.split(np.array(moments.first()), [len(SIGNALS)])
        second_moments = np.zeros((len(mean), len(mean)))
        second_moments[np.triu_indices(len(mean))] = upper_triangle
        covariance = (
            second_moments + np.triu(second_moments, 1).T - np.outer(mean, mean)
        )
        return cls(
            mean, np.linalg.inv(covariance + _VARIANCE_FLOOR * np.eye(len(mean)))
        )

    def measure(self, signals: DataFrame) -> DataFrame:
        """Add the Mahalanobis distance and each signal's contribution to the squared distance."""
        deviations = [
            f"({n} - {sql_double(m)})" for n, m in zip(SIGNALS, self.mean, strict=True)
        ]

        def build_contribution(deviation: str, weights: np.ndarray) -> str:
            weighted_sum = " + ".join(
                f"{sql_double(w)} * {x}"
                for w, x in zip(weights, deviations, strict=True)
            )
            return f"{deviation} * ({weighted_sum})"

        contributions = f"array({', '.join(map(build_contribution, deviations, self.precision))}) AS parts"
        squared_distance = " + ".join(
            f"parts[{position}]" for position in range(len(SIGNALS))
        )
        distance = f"sqrt(greatest({squared_distance}, 0D)) AS anomaly_score"
        return signals.selectExpr("*", contributions).selectExpr("*", distance)


def compute_behaviour_signals(history: StagedTable) -> DataFrame:
    """Compute the transaction count and signals for each wallet in a staged history."""
    lagged = Timelines.of(history).with_previous("action_type", "tie")
    aggregates = [F.expr(f"{sql} AS {name}") for name, (_, sql) in SIGNALS.items()]

    def aggregate_by_wallet(df: DataFrame) -> DataFrame:
        with_gap_hours = df.withColumn(
            "gap_hours", F.col("gap_micros") / MICROS_PER_HOUR
        )
        return with_gap_hours.groupBy("wallet").agg(
            F.count("*").alias("tx_count"), *aggregates
        )

    ordinary_signals = aggregate_by_wallet(lagged.ordinary)
    return (
        ordinary_signals
        if lagged.hot is None
        else ordinary_signals.unionByName(aggregate_by_wallet(lagged.hot))
    )


def rank_anomalies(history: StagedTable) -> DataFrame:
    """Rank all wallets by descending anomaly score.

    The baseline is fitted twice, the second time excluding wallets flagged by the first fit, so
    that bots do not bias it. ``main_signal`` is the largest contributor to a wallet's distance,
    and ``suspicion`` is that signal's category if the wallet is flagged.
    """
    signals = stage(compute_behaviour_signals(history), "signals")
    initial_scores = _BehaviourBaseline.fit(signals.frame).measure(signals.frame)
    baseline = _BehaviourBaseline.fit(
        initial_scores.filter(F.col("anomaly_score") <= FLAG_DISTANCE)
    )
    main_signal_index = F.expr("array_position(parts, array_max(parts)) - 1")
    suspicion = constant(
        [category for category, _ in SIGNALS.values()], "array<string>"
    )[main_signal_index]
    scores = baseline.measure(signals.frame).select(
        "wallet",
        "tx_count",
        "anomaly_score",
        constant(list(SIGNALS), "array<string>")[main_signal_index].alias(
            "main_signal"
        ),
        F.when(F.col("anomaly_score") > FLAG_DISTANCE, suspicion).alias("suspicion"),
    )
    return number_rows(
        scores, [F.desc("anomaly_score"), "wallet"], signals.rows, "anomaly_rank"
    )
