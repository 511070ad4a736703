"""Credit scorecard definition: model features, component weights and penalty rules."""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

Weights = Mapping[str, float]

# The features that are averaged into each component of the score.
COMPONENTS = {
    "health": ("health_factor", "repayment_ratio", "log_net_collateral_flow"),
    "trust": (
        "log_account_age_days",
        "log_unique_active_days",
        "log_median_tx_gap_hours",
    ),
    "risk": (
        "liquidation_count",
        "log_tx_freq_per_day",
        "log_usd_amount_std",
        "asset_diversity",
    ),
}
MODEL_FEATURES = tuple(
    feature for features in COMPONENTS.values() for feature in features
)
COMPONENT_SCORES = tuple(f"{component}_score" for component in COMPONENTS)

# Features where lower is better. They are inverted, so a high risk score means low risk.
LOWER_IS_BETTER = ("liquidation_count", "log_tx_freq_per_day", "log_usd_amount_std")

# The published weights, and two alternatives used to test their stability.
BASE_WEIGHTS: Weights = {"health": 0.45, "trust": 0.35, "risk": 0.20}
ALTERNATIVE_WEIGHTS: Mapping[str, Weights] = {
    "alt1": {"health": 0.60, "trust": 0.20, "risk": 0.20},
    "alt2": {"health": 0.40, "trust": 0.40, "risk": 0.20},
}
WEIGHT_SUM_TOLERANCE = 1e-6

# Leaderboard size, and the Jaccard similarity above which two leaderboards count as equivalent.
LEADERBOARD_SIZE = 1000
JACCARD_STABILITY_THRESHOLD = 0.8


class Penalty(NamedTuple):
    """A rule that multiplies the score by ``factor`` when a feature meets a condition."""

    name: str
    feature: str
    test: str
    factor: float

    @property
    def condition(self) -> str:
        """The rule as a SQL predicate."""
        return f"{self.feature} {self.test}"


# Minimum fraction of its debt that a wallet must repay to avoid the repayment penalty.
SUFFICIENT_REPAYMENT_RATIO = 0.8

# Penalty rules, applied cumulatively in this order.
LIQUIDATION_PENALTY = Penalty("liquidation_penalty", "ever_liquidated", "= 1", 0.2)
REPAYMENT_PENALTY = Penalty(
    "repayment_penalty", "repayment_ratio", f"< {SUFFICIENT_REPAYMENT_RATIO}D", 0.5
)
PENALTIES = (LIQUIDATION_PENALTY, REPAYMENT_PENALTY)
PENALTY_FEATURES = tuple(penalty.feature for penalty in PENALTIES)

# Repayment ratio below which reports flag a wallet for poor repayment.
POOR_REPAYMENT_RATIO = 0.5


def get_weights_error(weights: Weights) -> str | None:
    """Return an error message for invalid weights, else ``None``. Negative weights are allowed."""
    if weights.keys() != COMPONENTS.keys():
        return f"weights must name exactly {', '.join(COMPONENTS)}"
    for component, weight in weights.items():
        if weight is None or not math.isfinite(weight):
            return f"the {component} weight is not a finite number"
    total = sum(weights[component] for component in COMPONENTS)
    if abs(total - 1) > WEIGHT_SUM_TOLERANCE:
        return f"weights add up to {total:.9g}, not 1"
    return None


def validate_weights(weights: Weights) -> None:
    """Raise ``ValueError`` if the weights are invalid."""
    if error := get_weights_error(weights):
        raise ValueError(error)
