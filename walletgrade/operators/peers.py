"""Peer comparison for wallets that never borrowed, using the outcomes of similar borrowers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletgrade.operators.features import EPSILON
from walletgrade.operators.neighbours import nearest_targets
from walletgrade.operators.population import Population
from walletgrade.operators.scoring import add_scores
from walletgrade.scorecard import MODEL_FEATURES
from walletgrade.storage.scratch import stage

# Features that only change through borrowing are excluded from the distance calculation.
_BORROWING_FEATURES = ("health_factor", "repayment_ratio", "liquidation_count")
BEHAVIOUR_FEATURES = tuple(
    f"{name}_scaled" for name in MODEL_FEATURES if name not in _BORROWING_FEATURES
)
_OUTCOME_COLUMNS = ("score", "repayment_ratio", "ever_liquidated")


def comparable_borrowers(population: Population, k: int = 10) -> DataFrame:
    """Return each non-borrower's ``k`` nearest borrowers by scaled behavioural features."""
    wallets = add_scores(population.scaled()).select(
        "wallet",
        F.array(*BEHAVIOUR_FEATURES).alias("point"),
        (F.col("raw_borrows_usd") >= EPSILON).alias("borrows"),
        *(F.col(name).alias(f"peer_{name}") for name in _OUTCOME_COLUMNS),
    )
    wallets = stage(wallets, "points")
    borrowers = wallets.frame.filter("borrows").withColumnRenamed("wallet", "target")
    non_borrowers = wallets.frame.filter("NOT borrows").select("wallet", "point")
    outcome_columns = [f"peer_{name}" for name in _OUTCOME_COLUMNS]
    peers = nearest_targets(
        non_borrowers, borrowers, k, of_points=["wallet"], of_targets=outcome_columns
    )
    return peers.selectExpr(
        "wallet",
        "bigint(place) AS place",
        "target AS peer",
        "distance",
        *outcome_columns,
    )
