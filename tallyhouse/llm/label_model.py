"""Estimate labelling function accuracies from their agreement alone (Dawid and Skene, 1979)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

GOOD, ABSTAIN, BAD = 1, 0, -1

# Priors: a heuristic rarely rejects a good document, but detects only some of the bad ones.
# The pseudo-count is their weight in documents, which stops a small corpus from overriding them.
PRIOR_GOOD = 0.8
PRIOR_ACCURACY_ON_GOOD = 0.98
PRIOR_ACCURACY_ON_BAD = 0.3
PRIOR_PSEUDO_COUNT = 20
MAX_ROUNDS, TOLERANCE = 1000, 1e-9


class LabelModel(NamedTuple):
    """The fraction of good documents and each labelling function's per-class accuracy.

    Accuracies exclude abstentions.
    """

    share_good: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of being good and the weights of each good and bad vote."""
        return (
            np.log(self.share_good / (1 - self.share_good)),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good for each row of votes."""
        prior, good_weights, bad_weights = self.log_odds()
        return sigmoid(
            prior + (votes == GOOD) @ good_weights + (votes == BAD) @ bad_weights
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the model by expectation-maximisation over distinct vote patterns and their counts."""

    def smoothed_rate(successes, trials, prior: float):
        return (successes + PRIOR_PSEUDO_COUNT * prior) / (trials + PRIOR_PSEUDO_COUNT)

    def m_step(good_counts: np.ndarray, bad_counts: np.ndarray) -> LabelModel:
        voted = votes != ABSTAIN
        return LabelModel(
            smoothed_rate(
                good_counts.sum(), good_counts.sum() + bad_counts.sum(), PRIOR_GOOD
            ),
            smoothed_rate(
                good_counts @ (votes == GOOD),
                good_counts @ voted,
                PRIOR_ACCURACY_ON_GOOD,
            ),
            smoothed_rate(
                bad_counts @ (votes == BAD), bad_counts @ voted, PRIOR_ACCURACY_ON_BAD
            ),
        )

    model = m_step(np.zeros(len(votes)), np.zeros(len(votes)))
    posterior = model.posterior(votes)
    for _ in range(MAX_ROUNDS):
        model = m_step(counts * posterior, counts * (1 - posterior))
        prev_posterior = posterior
        posterior = model.posterior(votes)
        if np.abs(posterior - prev_posterior).max(initial=0) < TOLERANCE:
            break
    return model
