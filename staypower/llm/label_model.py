"""A generative model of possibly correlated labeling functions (LFs), fitted by expectation-maximisation.

Given the true class, each LF fires with a probability that may depend on one parent LF. The dependency
structure is learnt as the tree that maximises conditional mutual information (Chow and Liu, 1968), so
correlated LFs are not double-counted. The LFs are initially treated as independent, so that agreement
explained by the class is not attributed to dependence.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

# The prior adds this many pseudo-documents per class. An LF's prior firing rate in class 1 is its rate on
# documents with at least one vote; in class 0 that rate is scaled by the false-positive factor.
_PRIOR_DOCUMENTS, _PRIOR_FALSE_ALARMS = 2, 0.02
_MAX_TREES, _MAX_STEPS, _SETTLED = 5, 200, 1e-6


@dataclass(frozen=True)
class LabelModel:
    """A fitted model. `joint[c, i, a, j, b]` is the weight of class c documents where LF i votes a and LF j votes b."""

    joint: np.ndarray
    parents: list[int | None]

    @classmethod
    def fit(
        cls, votes: np.ndarray, pattern_counts: np.ndarray, labels: np.ndarray
    ) -> Self:
        """Fit on patterns of boolean `votes` and their counts. `labels` is 0, 1, or NaN where unknown."""
        positive_probs = np.where(votes.any(axis=1), 0.9, 0.01)
        parents = [None] * votes.shape[1]
        for _ in range(_MAX_TREES):
            for _ in range(_MAX_STEPS):
                soft_labels = np.where(np.isnan(labels), positive_probs, labels)
                model = cls(
                    _compute_joint_weights(
                        votes, np.stack([1 - soft_labels, soft_labels]) * pattern_counts
                    ),
                    parents,
                )
                previous_probs = positive_probs
                positive_probs = model.posterior(votes)
                if np.abs(positive_probs - previous_probs).max(initial=0) < _SETTLED:
                    break
            if (parents := _build_dependency_tree(model.joint)) == model.parents:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each vote pattern."""
        states = votes.astype(int)
        marginals = _compute_marginal_weights(self.joint)
        class_totals = marginals[:, 0].sum(axis=1, keepdims=True)
        likelihood = np.tile(class_totals, len(votes))
        for lf, parent in enumerate(self.parents):
            if parent is None:
                likelihood *= marginals[:, lf, states[:, lf]] / class_totals
            else:
                pair_weights = self.joint[
                    :, lf, states[:, lf], parent, states[:, parent]
                ]
                likelihood *= pair_weights / marginals[:, parent, states[:, parent]]
        return likelihood[1] / likelihood.sum(axis=0)

    def accuracies(self) -> np.ndarray:
        """Return each LF's estimated precision: how often it is correct when it fires."""
        firing_weights = _compute_marginal_weights(self.joint)[:, :, 1]
        return firing_weights[1] / firing_weights.sum(axis=0)

    def correlations(self) -> dict[tuple[int, int], float]:
        """Return the within-class correlation between each LF and its parent."""
        pair_correlations = {}
        for lf, parent in enumerate(self.parents):
            if parent is not None:
                pair = self.joint[:, lf, :, parent, :]
                weights = pair.sum(axis=(1, 2))
                covariance = (
                    (pair[:, 0, 0] * pair[:, 1, 1] - pair[:, 0, 1] * pair[:, 1, 0])
                    / weights
                ).sum()
                variances = [
                    (pair.sum(axis=axis).prod(axis=1) / weights).sum()
                    for axis in (1, 2)
                ]
                pair_correlations[lf, parent] = float(
                    covariance / np.sqrt(np.prod(variances))
                )
        return pair_correlations


def _compute_joint_weights(votes: np.ndarray, class_weights: np.ndarray) -> np.ndarray:
    states = np.stack([~votes, votes], axis=2).astype(float)
    pattern_counts = class_weights.sum(axis=0)
    firing_rates = np.outer(
        [_PRIOR_FALSE_ALARMS, 1],
        (pattern_counts @ votes + 0.1) / (pattern_counts @ votes.any(axis=1) + 1),
    )
    prior = np.stack([1 - firing_rates, firing_rates], axis=2)
    pseudo_counts = _PRIOR_DOCUMENTS * np.einsum("cia,cjb->ciajb", prior, prior)
    return np.einsum("cp,pia,pjb->ciajb", class_weights, states, states) + pseudo_counts


def _compute_marginal_weights(joint: np.ndarray) -> np.ndarray:
    return joint[:, :, :, 0, :].sum(axis=3)


def _build_dependency_tree(joint: np.ndarray) -> list[int | None]:
    """Build a maximum spanning forest with Prim's algorithm. An edge's gain must exceed its two-parameter BIC penalty."""
    marginals = _compute_marginal_weights(joint)
    class_totals = marginals[:, 0].sum(axis=1)
    independent = np.einsum("cia,cjb,c->ciajb", marginals, marginals, 1 / class_totals)
    gains = (joint * np.log(joint / independent)).sum(axis=(0, 2, 4))
    parents = [None] * len(gains)
    unvisited = dict.fromkeys(range(len(gains)), np.log(class_totals.sum()))
    while unvisited:
        current = max(unvisited, key=unvisited.get)
        del unvisited[current]
        for lf, best_gain in unvisited.items():
            if gains[lf, current] > best_gain:
                unvisited[lf], parents[lf] = gains[lf, current], current
    return parents
