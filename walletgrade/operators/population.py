"""Transformations fitted on the whole wallet population: log features and the scaler."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletgrade.functions.arrays import constant
from walletgrade.functions.numbers import sql_double
from walletgrade.operators.features import (
    BASE_FEATURES,
    EPSILON,
    base_features,
    stage_history,
)
from walletgrade.operators.quantiles import as_series, clamp_to_finite, quantiles
from walletgrade.operators.scaling import QuantileScaler, knot_levels
from walletgrade.operators.scoring import PENALTY_COUNTS, scale_features, score_features
from walletgrade.scorecard import BASE_WEIGHTS, MODEL_FEATURES, Weights
from walletgrade.storage.scratch import StagedTable, stage

# Heavy-tailed features that also get a log transform, and the quantile at which the logs are
# capped. Net flow is the only one that can be negative.
NET_FLOW = "net_collateral_flow"
LOG_INPUT_FEATURES = (
    NET_FLOW,
    "usd_amount_std",
    "account_age_days",
    "unique_active_days",
    "median_tx_gap_hours",
    "tx_freq_per_day",
)
CAP_QUANTILE = Fraction(99, 100)

LOG_FEATURES = tuple(f"log_{name}" for name in LOG_INPUT_FEATURES)
ALL_FEATURES = (*BASE_FEATURES, *LOG_FEATURES)

_TOTALS = {
    "wallets": "count(*)",
    "transactions": "sum(tx_count)",
    "lowest_flow": f"min(nanvl({NET_FLOW}, 0D))",
    **PENALTY_COUNTS,
}


@dataclass(frozen=True)
class Population:
    """The staged base features of a set of wallets, and the statistics fitted on them.

    Fitting is eager and runs all passes over the data. Features and scores are then projections of
    the staged table, so they are cheap to recompute and always consistent with the fit.
    """

    base: DataFrame
    wallets: int
    transactions: int
    penalised: Mapping[str, int]
    flow_shift: float
    caps: Mapping[str, float]
    scaler: QuantileScaler

    @classmethod
    def of(
        cls, transactions: DataFrame, fit_scaler: bool = True, approximate: bool = False
    ) -> Population:
        """Build a population from cleaned transactions.

        Pass ``fit_scaler=False`` if only features are needed or a saved scaler will be used.
        ``approximate`` estimates caps and knots from a quantile sketch, in one pass at any scale.
        """
        history = stage_history(transactions)
        population = cls.of_features(base_features(history), fit_scaler, approximate)
        history.release()
        return population

    @classmethod
    def of_features(
        cls, features: DataFrame, fit_scaler: bool = True, approximate: bool = False
    ) -> Population:
        """Build a population from precomputed monetary and activity features."""
        base = stage(features.select("wallet", *BASE_FEATURES), "wallets", _TOTALS)
        return _fit_populations(
            base.frame, "0", [base.measures], fit_scaler, approximate
        )[0]

    @classmethod
    def at_dates(cls, history: StagedTable, dates: Sequence[date]) -> list[Population]:
        """Build a population as of the start of each UTC date, sharing passes across dates."""
        if len(dates) == 1:
            return [cls.of_features(base_features(history, dates))]
        base = stage(
            base_features(history, dates), "wallets", partition_by=["cohort"]
        ).frame
        totals_df = base.groupBy("cohort").agg(
            *(F.expr(f"{sql} AS {name}") for name, sql in _TOTALS.items())
        )
        totals = {row.cohort: row.asDict() for row in totals_df.collect()}
        return _fit_populations(
            base, "cohort", [totals.get(i, {}) for i in range(len(dates))], True, False
        )

    def features(self) -> DataFrame:
        """Return all twenty features for each wallet."""
        capped = {
            name: F.expr(f"least({name}, {sql_double(cap)})")
            for name, cap in self.caps.items()
        }
        return _with_log_features(self.base, F.lit(self.flow_shift)).withColumns(capped)

    def scaled(self) -> DataFrame:
        """Return the features plus each model feature scaled by this population's scaler."""
        return scale_features(self.features(), self.scaler)

    def scores(
        self, weights: Weights = BASE_WEIGHTS, scaler: QuantileScaler | None = None
    ) -> DataFrame:
        """Return the features and five score columns, using this population's scaler by default."""
        return score_features(self.features(), scaler or self.scaler, weights)

    def log_bounds(self) -> DataFrame:
        """Return the shift, cap and number of capped wallets for each log feature."""
        shifts = dict.fromkeys(self.caps, EPSILON) | {
            f"log_{NET_FLOW}": self.flow_shift
        }
        bound_structs = ", ".join(
            f"""('{name}' AS feature, {sql_double(shifts[name])} AS shift, {sql_double(cap)} AS cap,
                count_if({name} > {sql_double(cap)}) AS capped_wallets)"""
            for name, cap in self.caps.items()
        )
        log_features = _with_log_features(self.base, F.lit(self.flow_shift))
        bounds = log_features.selectExpr(
            f"if(count(*) > 0, array({bound_structs}), NULL) AS bounds"
        )
        return bounds.selectExpr("inline(bounds)")


def wallet_features(transactions: DataFrame) -> DataFrame:
    """Compute the twenty behavioural features for each wallet from cleaned transactions."""
    return Population.of(transactions, fit_scaler=False).features()


def _with_log_features(base: DataFrame, flow_shift: Column) -> DataFrame:
    log_columns = {
        f"log_{name}": F.expr(f"log1p({name} + {EPSILON})")
        for name in LOG_INPUT_FEATURES
    }
    # Overflowing sums can make the net flow NaN or negative infinity, which no shift can offset.
    shifted = F.greatest(F.expr(f"nanvl({NET_FLOW}, 0D)") + flow_shift, F.lit(0.0))
    return base.withColumns(log_columns | {f"log_{NET_FLOW}": F.log1p(shifted)})


def _fit_populations(
    base: DataFrame,
    cohort_sql: str,
    totals: Sequence[Mapping[str, Any]],
    fit_scaler: bool,
    approximate: bool,
) -> list[Population]:
    """Fit one population per cohort; ``cohort_sql`` evaluates to the zero-based cohort index."""
    totals = [{name: stats.get(name) or 0 for name in _TOTALS} for stats in totals]
    shifts = [EPSILON - clamp_to_finite(stats["lowest_flow"]) for stats in totals]
    levels = [knot_levels(stats["wallets"]) if fit_scaler else [] for stats in totals]

    # Capping preserves order, so one quantile computation on the uncapped logs yields both the
    # caps and the knots of the capped features.
    columns = MODEL_FEATURES if fit_scaler else LOG_FEATURES
    series_ids = range(len(totals) * len(columns))
    log_features = _with_log_features(
        base, constant(shifts, "array<double>")[F.expr(cohort_sql)]
    )
    series_quantiles = quantiles(
        as_series(log_features, columns, cohort_sql).fillna(0, ["value"]),
        sizes={
            series: totals[series // len(columns)]["wallets"] for series in series_ids
        },
        levels={
            series: [CAP_QUANTILE, *levels[series // len(columns)]]
            for series in series_ids
        },
        approximate=approximate,
    )

    def build_population(index: int) -> Population:
        stats = totals[index]
        feature_quantiles = {
            name: series_quantiles[index * len(columns) + offset]
            for offset, name in enumerate(columns)
        }
        caps = {
            name: (
                feature_quantiles[name][CAP_QUANTILE].value
                if stats["wallets"]
                else math.inf
            )
            for name in LOG_FEATURES
        }
        knots = {
            name: [
                feature_quantiles[name][level].capped(caps.get(name, math.inf)).value
                for level in levels[index]
            ]
            for name in columns
        }
        return Population(
            base=base.filter(f"{cohort_sql} = {index}").select(
                "wallet", *BASE_FEATURES
            ),
            wallets=stats["wallets"],
            transactions=stats["transactions"],
            penalised={name: stats[name] for name in PENALTY_COUNTS},
            flow_shift=shifts[index],
            caps=caps,
            scaler=QuantileScaler(knots if fit_scaler else {}),
        )

    return [build_population(index) for index in range(len(totals))]
