"""Generative label model that converts labeling function (LF) votes into toxicity probabilities.

The class is latent. Given the class, each LF depends on at most one other, following a forest of
the strongest correlations (Chow and Liu, 1968), so correlated LFs are not double-counted. Firing
rates are estimated by expectation-maximization from the number of texts with each vote mask.
Known labels are used when available but are not required.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Additive smoothing per class, which keeps rates away from 0 and 1.
_PRIOR_PSEUDOCOUNT = 0.1
_INITIAL_ODDS_PER_VOTE = 50.0
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters, in labeling function order.

    ``rates[c, v, p]`` is the probability that LF ``v`` fires on a text of class ``c``, given that
    its parent fired (``p`` is 1) or abstained (``p`` is 0). A root LF is its own parent.
    ``accuracies`` holds how often each LF is correct when it fires, and ``correlations`` holds the
    pairwise within-class correlations.
    """

    toxic_share: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, vote_masks: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each vote mask."""
        log_clean, log_toxic = self.log_joint(vote_masks)
        return np.exp(log_toxic - np.logaddexp(log_clean, log_toxic))

    def log_joint(self, vote_masks: np.ndarray) -> np.ndarray:
        """Return the joint log-probability of each vote mask with the clean and toxic classes."""
        fired = _unpack_votes(vote_masks, len(self.parents))
        rates = self.rates[:, np.arange(len(self.parents)), fired[:, self.parents]]
        class_priors = np.array([[1 - self.toxic_share], [self.toxic_share]])
        return np.log(np.where(fired, rates, 1 - rates)).sum(axis=2) + np.log(
            class_priors
        )


def fit_label_model(
    vote_masks: np.ndarray,
    labels: np.ndarray,
    n_texts: np.ndarray,
    is_toxic_lf: Sequence[bool],
) -> LabelModel:
    """Fit the model to the counts ``n_texts`` per (vote mask, label) pair. Missing labels are NaN.

    EM starts from a soft majority vote, since a firing rate of zero would stay at zero, and runs
    until the likelihood stops improving. The dependency forest is always learned from hard class
    assignments. With soft assignments all LFs appear correlated, and the forest would absorb the
    agreement that the latent class should explain.
    """
    fired = _unpack_votes(vote_masks, len(is_toxic_lf))
    polarity = np.where(is_toxic_lf, 1, -1)
    is_labeled = ~np.isnan(labels)

    def run_m_step(
        posterior: np.ndarray, parents: np.ndarray | None = None
    ) -> LabelModel:
        posterior = np.where(is_labeled, labels, posterior)
        return _estimate_parameters(
            fired, np.stack([1 - posterior, posterior]) * n_texts, is_toxic_lf, parents
        )

    posterior = 1 / (1 + _INITIAL_ODDS_PER_VOTE ** (0.5 - fired @ polarity))
    best_log_likelihood = -np.inf
    while True:
        model = run_m_step(posterior, run_m_step(posterior.round()).parents)
        log_clean, log_toxic = model.log_joint(vote_masks)
        log_labeled = np.where(labels > 0, log_toxic, log_clean)
        log_observed = np.where(
            is_labeled, log_labeled, np.logaddexp(log_clean, log_toxic)
        )
        log_likelihood = n_texts @ log_observed / max(n_texts.sum(), 1)
        if log_likelihood - best_log_likelihood < _TOLERANCE:
            return model
        best_log_likelihood, posterior = log_likelihood, model.posterior(vote_masks)


def _unpack_votes(vote_masks: np.ndarray, n_lfs: int) -> np.ndarray:
    return (vote_masks[:, None] >> np.arange(n_lfs)) & 1


def _estimate_parameters(
    fired: np.ndarray,
    weights: np.ndarray,
    is_toxic_lf: Sequence[bool],
    parents: np.ndarray | None,
) -> LabelModel:
    """Estimate the model from votes and per-class ``weights``, learning ``parents`` if not given."""
    states = np.stack([1 - fired, fired]).astype(float)
    # pair_counts[c, a, b, u, v]: number of class c texts with LF u in state a and LF v in state b.
    pair_counts = np.array(
        [
            [
                [(state_a.T * weight) @ state_b for state_b in states]
                for state_a in states
            ]
            for weight in weights
        ]
    )
    class_totals = weights.sum(axis=1) + _PRIOR_PSEUDOCOUNT
    # Smooth towards the corpus-wide firing rate, so an LF that never fires is uninformative.
    n_fired = weights @ fired
    base_rates = (n_fired.sum(axis=0) + _PRIOR_PSEUDOCOUNT) / class_totals.sum()
    class_rates = (n_fired + _PRIOR_PSEUDOCOUNT * base_rates) / class_totals[:, None]

    marginals = np.stack([1 - class_rates, class_rates], axis=1)
    independent_joint = np.einsum("cau,cbv->cabuv", marginals, marginals)
    pair_counts += _PRIOR_PSEUDOCOUNT * independent_joint
    joint = pair_counts / class_totals[:, None, None, None, None]
    if parents is None:
        mutual_info = (pair_counts * np.log(joint / independent_joint)).sum(
            axis=(0, 1, 2)
        )
        parents = _max_spanning_forest(mutual_info, np.log1p(class_totals.sum()))

    parent_child_counts = pair_counts[:, :, :, parents, np.arange(len(parents))]
    rates = (parent_child_counts[:, :, 1] / parent_child_counts.sum(axis=2)).transpose(
        0, 2, 1
    )
    is_root = parents == np.arange(len(parents))
    rates[:, is_root] = class_rates[:, is_root, None]

    covariance = np.tensordot(
        class_totals, joint[:, 1, 1] - independent_joint[:, 1, 1], 1
    )
    std = np.sqrt(class_totals @ (class_rates * (1 - class_rates)))
    precision = (n_fired[1] + _PRIOR_PSEUDOCOUNT) / (
        n_fired.sum(axis=0) + 2 * _PRIOR_PSEUDOCOUNT
    )
    return LabelModel(
        toxic_share=float(class_totals[1] / class_totals.sum()),
        parents=parents,
        rates=rates.clip(1e-12, 1 - 1e-12),
        accuracies=np.where(is_toxic_lf, precision, 1 - precision),
        correlations=covariance / np.outer(std, std),
    )


def _max_spanning_forest(mutual_info: np.ndarray, noise_threshold: float) -> np.ndarray:
    """Return each LF's parent in a maximum spanning tree, pruning edges explainable by chance."""
    parents = np.zeros(len(mutual_info), int)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        crossing_edges = np.where(in_tree[:, None] & ~in_tree, mutual_info, -np.inf)
        parent, child = np.unravel_index(crossing_edges.argmax(), crossing_edges.shape)
        parents[child] = (
            parent if mutual_info[parent, child] > noise_threshold else child
        )
        in_tree[child] = True
    return parents
