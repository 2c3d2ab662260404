"""A generative model of labelling function (LF) votes given a latent binary label.

Each LF has a firing rate per class, which captures its accuracy. LFs that fire together more often
than the label explains are linked in a Chow-Liu forest to avoid double-counting correlated votes.
The structure and rates are learned by expectation-maximisation from the number of texts with each
vote pattern, which is a sufficient statistic for the model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ITERATIONS = 200
# Add dependencies gradually, strongest first, so they don't absorb signal the label should explain.
_ADMISSION_DECAY = 0.95
# The prior assumes an LF fires on very few negatives and a moderate fraction of positives.
_PRIOR_FIRING_RATES = np.array([0.001, 0.2])
_PRIOR_PSEUDOCOUNT = 2.0


@dataclass(frozen=True)
class LabelModel:
    """``firing[lf, label, parent_vote]`` is an LF's firing rate. A root is its own parent."""

    positive_share: float
    parents: np.ndarray
    firing: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> LabelModel:
        """Fit the model to boolean vote patterns weighted by ``counts``. Unknown labels are NaN.

        All labels may be unknown. Any known labels anchor the meaning of the latent classes.
        """
        is_unlabeled = np.isnan(labels)
        positive_probs = np.where(is_unlabeled, 1 - 0.5 ** votes.sum(axis=1), labels)
        for iteration in range(1, _ITERATIONS + 1):
            weights = counts * np.array([1 - positive_probs, positive_probs])
            model = cls._most_likely(votes, weights, _ADMISSION_DECAY**iteration)
            positive_probs = np.where(is_unlabeled, model.posterior(votes), labels)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of a positive label for each row of votes."""
        lf_ids = np.arange(len(self.parents))
        parent_votes = (votes[:, self.parents] & (self.parents != lf_ids)).astype(int)
        rates = self.firing[lf_ids, :, parent_votes]
        log_likelihood = np.log(np.where(votes[:, :, None], rates, 1 - rates)).sum(
            axis=1
        )
        log_joint = log_likelihood + np.log(
            [1 - self.positive_share, self.positive_share]
        )
        return np.exp(log_joint[:, 1] - np.logaddexp.reduce(log_joint, axis=1))

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, weights: np.ndarray, threshold: float
    ) -> LabelModel:
        one_hot = np.c_[~votes, votes].astype(float)
        num_lfs = votes.shape[1]
        # joint[label, a, b, i, j] counts the texts on which LF a votes i and LF b votes j.
        joint = np.array(
            [one_hot.T * label_weights @ one_hot for label_weights in weights]
        )
        joint = joint.reshape(2, 2, num_lfs, 2, num_lfs).transpose(0, 2, 4, 1, 3)
        parents = _fit_dependency_forest(joint, weights.sum(), threshold)
        lf_ids = np.arange(len(parents))
        counts = joint[:, parents, lf_ids].transpose(1, 0, 2, 3)
        is_root = parents == lf_ids
        counts[is_root] = counts[is_root].sum(axis=2, keepdims=True)
        firing_counts = (
            counts[..., 1] + _PRIOR_PSEUDOCOUNT * _PRIOR_FIRING_RATES[:, None]
        )
        class_prior = (weights[1].sum() + 1) / (weights.sum() + 2)
        return cls(
            class_prior,
            parents,
            firing_counts / (counts.sum(axis=3) + _PRIOR_PSEUDOCOUNT),
        )


def _fit_dependency_forest(
    joint: np.ndarray, num_texts: float, threshold: float
) -> np.ndarray:
    """Return each LF's parent in the forest that maximises mutual information given the label.

    An edge adds two parameters, so its gain must exceed their Bayesian information criterion (BIC)
    penalty. It must also exceed ``threshold`` times the gain of the best edge.
    """
    joint = joint + 1e-9
    marginal_product = joint.sum(axis=3, keepdims=True) * joint.sum(
        axis=4, keepdims=True
    )
    expected = marginal_product / joint.sum(axis=(3, 4), keepdims=True)
    gain = (joint * np.log(joint / expected)).sum(axis=(0, 3, 4))
    np.fill_diagonal(gain, 0)
    gain -= max(np.log(num_texts + 2), threshold * gain.max())

    parents = np.arange(len(gain))
    best = np.zeros(len(gain))
    unvisited = np.ones(len(gain), bool)
    while unvisited.any():
        node = np.argmax(np.where(unvisited, best, -1))
        unvisited[node] = False
        improved = unvisited & (gain[node] > best)
        parents[improved], best[improved] = node, gain[node, improved]
    return parents
