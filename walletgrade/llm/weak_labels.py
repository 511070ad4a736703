"""Weak supervision: learn from noisy labeler votes without ground-truth labels.

Both models are fitted on distinct vote patterns weighted by their counts, so training uses the
whole corpus while the input table stays small.
"""

from __future__ import annotations

import numpy as np

_TOLERANCE = 1e-9


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def soft_labels(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return each row's positive-class probability, assuming independent votes and equal priors."""
    return _sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, prior: float = 0.8, prior_share: float = 0.2
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    Agreement with other labelers raises the estimate and disagreement lowers it. The estimate is
    shrunk towards ``prior`` by a pseudocount of five plus ``prior_share`` of the observed votes,
    because labelers are not fully independent and would otherwise reinforce each other unchecked.
    """
    vote_counts = counts @ (votes != 0)
    pseudocounts = 5 + prior_share * vote_counts
    reliabilities = np.full(votes.shape[1], prior)
    delta = 1.0
    while delta > _TOLERANCE:
        positive_prob = soft_labels(votes, reliabilities)[:, None]
        expected_correct = counts @ (
            (votes > 0) * positive_prob + (votes < 0) * (1 - positive_prob)
        )
        updated = (expected_correct + prior * pseudocounts) / (
            vote_counts + pseudocounts
        )
        reliabilities, delta = updated, np.abs(updated - reliabilities).max()
    return reliabilities


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit soft-label logistic regression by Newton's method, L2-regularised to ``prior_weights``."""

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        log_loss = counts @ (np.logaddexp(0, log_odds) - targets * log_odds)
        return log_loss + 0.5 * np.sum((weights - prior_weights) ** 2)

    weights, step = prior_weights, np.ones(1)
    while np.abs(step).max() > 1e-7:
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + weights - prior_weights
        hessian = (features.T * (counts * probs * (1 - probs))) @ features + np.eye(
            len(prior_weights)
        )
        step = np.linalg.solve(hessian, gradient)
        while np.abs(step).max() > _TOLERANCE and compute_loss(
            weights - step
        ) >= compute_loss(weights):
            step = step / 2
        weights = weights - step
    return weights
