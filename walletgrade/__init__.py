"""Explainable credit scoring for lending protocol wallets, built on PySpark."""

from walletgrade.operators.cleaning import EVENT_KEY, HASH_KEY, clean_ledger
from walletgrade.operators.population import Population, wallet_features
from walletgrade.plans.loading import NoUsableInput, load_transactions
from walletgrade.plans.scoring import run_scoring, score_wallets
from walletgrade.plans.validation import run_sensitivity, run_validation
from walletgrade.session import build_session
from walletgrade.storage.scratch import scratch_scope
from walletgrade.storage.tables import Table

__all__ = [
    "EVENT_KEY",
    "HASH_KEY",
    "NoUsableInput",
    "Population",
    "Table",
    "build_session",
    "clean_ledger",
    "load_transactions",
    "run_scoring",
    "run_sensitivity",
    "run_validation",
    "score_wallets",
    "scratch_scope",
    "wallet_features",
]
