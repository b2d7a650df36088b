"""A generative label model that combines noisy votes into the probability of a latent label.

Based on Ratner et al., "Data programming", NeurIPS 2016, with voters as the labelling functions.
Given the label, the votes follow a dependency tree (Chow and Liu, 1968), so correlated voters are
not treated as independent evidence. The rates and tree are fitted by expectation maximisation.
"""

from typing import NamedTuple

import numpy as np

from tillvoice.llm.logistic import sigmoid

# Prior probability that a voter fires under label 0 and label 1.
_PRIOR_RATES = np.array([0.01, 0.3])


class LabelModel(NamedTuple):
    """Parameters of a fitted label model.

    ``rates[label, voter]`` is the probability that a voter fires given the label.
    ``parents[voter]`` is its parent in the dependency tree, or -1 for the root.
    ``firing[label, voter, parent_vote]`` is its firing probability, also given the parent's vote.
    """

    prior: float
    rates: np.ndarray
    parents: np.ndarray
    firing: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each voter: the probability of label 1 given that it fires."""
        false_positives, true_positives = self.rates * [[1 - self.prior], [self.prior]]
        return true_positives / (true_positives + false_positives)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``votes`` (true where a voter fires)."""
        firing_probs = self.firing[
            :, np.arange(votes.shape[1]), votes[:, self.parents].astype(int)
        ]
        log_likelihood_0, log_likelihood_1 = np.log(
            np.where(votes, firing_probs, 1 - firing_probs)
        ).sum(axis=2)
        return sigmoid(
            log_likelihood_1 - log_likelihood_0 + np.log(self.prior / (1 - self.prior))
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, max_steps: int = 200
) -> LabelModel:
    """Fit the model on distinct rows of ``votes``, their ``counts`` and ``labels`` (NaN if unknown).

    Labels are optional, but known labels anchor the meaning of the latent label: the total weight
    of unlabelled rows is capped at that of the labelled rows or 1,000, whichever is greater.
    """
    is_unlabelled = np.isnan(labels)
    unlabelled_scale = max(counts[~is_unlabelled].sum(), 1000) / max(
        counts[is_unlabelled].sum(), 1
    )
    weights = counts * np.where(is_unlabelled, min(unlabelled_scale, 1.0), 1.0)
    posterior = np.where(is_unlabelled, sigmoid(3.0 * votes.sum(axis=1) - 4.5), labels)
    for _ in range(max_steps):
        model = _run_m_step(votes, np.stack([1 - posterior, posterior]) * weights)
        prev_posterior = posterior
        posterior = np.where(is_unlabelled, model.posterior(votes), labels)
        if np.allclose(prev_posterior, posterior, rtol=0, atol=1e-5):
            break
    return model


def _run_m_step(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Estimate the most likely model, weighting row ``r`` by ``weights[label, r]`` under each label."""
    totals = weights.sum(axis=1)
    rates = (weights @ votes + _PRIOR_RATES[:, None]) / (totals[:, None] + 1)
    voters = np.arange(votes.shape[1])
    outcomes = (
        np.stack([~votes, votes], axis=2)
        .reshape(len(votes), 2 * len(voters))
        .astype(float)
    )
    # Indexed as joint[label, voter_i, vote_i, voter_j, vote_j].
    joint = (outcomes.T * weights[:, None, :] @ outcomes).reshape(
        2, len(voters), 2, len(voters), 2
    )

    parents = _build_max_spanning_tree(_conditional_mutual_information(joint))
    parent_joint = joint[:, voters, :, parents, :].transpose(1, 0, 2, 3)
    firing_probs = (parent_joint[:, :, 1] + rates[:, :, None]) / (
        parent_joint.sum(axis=2) + 1
    )
    firing_probs[:, parents < 0] = rates[:, parents < 0, None]
    prior = (totals[1] + 0.1) / (totals.sum() + 1)
    return LabelModel(float(prior), rates, parents, firing_probs.clip(1e-12, 1 - 1e-12))


def _conditional_mutual_information(joint: np.ndarray) -> np.ndarray:
    """Return the mutual information of each voter pair given the label, scaled by the row count."""
    joint = joint + 1e-9
    expected = joint.sum(axis=2, keepdims=True) * joint.sum(axis=4, keepdims=True)
    expected /= joint.sum(axis=(2, 4), keepdims=True)
    return (joint * np.log(joint / expected)).sum(axis=(0, 2, 4))


def _build_max_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return the parent array of a maximum spanning tree rooted at voter 0 (Prim's algorithm)."""
    parents = np.full(len(edge_weights), -1)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
