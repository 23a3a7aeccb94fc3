"""A tree-structured conditional random field, with exact inference by sum-product message passing.

Each node is a WRAPPER around the article, part of the CONTENT, or BOILERPLATE. The potential between a node and its
parent has two factors, both log-linear in the node's features: the transition probability of its state given the
parent's, and unary evidence for its own state, which also propagates to its ancestors. The evidence is weighted by the
node's fraction of the page text, so a section's evidence does not grow with its number of nodes (e.g. comments).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from lanescope.llm import ragged

WRAPPER, CONTENT, BOILERPLATE = STATES = range(3)

# Indexed by (parent state, node state). Content cannot contain a wrapper, and boilerplate can only contain boilerplate.
_TRANSITION_MASK = -1e4 * np.array([[0, 0, 0], [1, 0, 0], [1, 1, 0]])[:, :, None]


class Forest:
    """A collection of trees with nodes indexed in document order. Roots have parent index -1."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self.parents = parents
        depth_order = np.argsort(depths, kind="stable")
        self.roots, *self.levels = (
            depth_order[level] for level in ragged.iter_runs(depths[depth_order])
        )
        self.tree_of = np.cumsum(parents < 0) - 1

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        sums = values.astype(np.float64)
        for level in reversed(self.levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def any_above(self, mask: np.ndarray) -> np.ndarray:
        """Return whether ``mask`` is set for each node or any of its ancestors."""
        mask = mask.copy()
        for level in self.levels:
            mask[level] |= mask[self.parents[level]]
        return mask

    def best(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask of the first highest-scoring node in each tree, provided its score is positive."""
        max_indices = np.flatnonzero(
            (scores > 0)
            & (scores == np.maximum.reduceat(scores, self.roots)[self.tree_of])
        )
        mask = np.zeros(len(scores), dtype=bool)
        mask[max_indices[ragged.mark_run_starts(self.tree_of[max_indices])]] = True
        return mask

    def states_around(self, content_leaves: np.ndarray) -> np.ndarray:
        """Assign node states so that the content is rooted at the lowest common ancestor of the given leaves."""
        leaf_counts = self.sum_below(content_leaves)
        states = np.where(leaf_counts > 0, CONTENT, BOILERPLATE)
        has_all_content = (
            (leaf_counts > 0)
            & (leaf_counts == leaf_counts[self.roots][self.tree_of])
            & (self.parents >= 0)
        )
        states[self.parents[has_all_content]] = WRAPPER
        return states


class FeaturizedForest(NamedTuple):
    """A forest with its (feature, node) matrix and each node's fraction of its page's text."""

    forest: Forest
    features: np.ndarray
    shares: np.ndarray


def compute_log_potentials(
    weights: np.ndarray, inputs: FeaturizedForest
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log potentials and log transition probabilities, both indexed by (parent state, node state, node)."""
    scores = (weights.reshape(-1, weights.shape[-1]) @ inputs.features).reshape(
        *weights.shape[:2], -1
    )
    log_transitions = scores[:-1] + _TRANSITION_MASK
    log_transitions -= _logsumexp_over_states(log_transitions)[:, None]
    return log_transitions + scores[-1] * inputs.shares, log_transitions


def compute_pairwise_marginals(
    forest: Forest, log_potentials: np.ndarray
) -> np.ndarray:
    """Return the joint probability of (parent state, node state) per node. Roots have a virtual WRAPPER parent."""
    child_messages = np.zeros(log_potentials.shape[1:])
    conditionals = np.empty(log_potentials.shape)
    for level in [*reversed(forest.levels), forest.roots]:
        beliefs = log_potentials[:, :, level] + child_messages[:, level]
        message = _logsumexp_over_states(beliefs)
        conditionals[:, :, level] = np.exp(beliefs - message[:, None])
        if level is not forest.roots:
            for state in STATES:
                np.add.at(child_messages[state], forest.parents[level], message[state])

    joint = np.zeros(log_potentials.shape)
    joint[WRAPPER][:, forest.roots] = conditionals[WRAPPER][:, forest.roots]
    for level in forest.levels:
        joint[:, :, level] = (
            joint[:, :, forest.parents[level]].sum(axis=0)[:, None]
            * conditionals[:, :, level]
        )
    return joint


def predict_content_probabilities(
    weights: np.ndarray, inputs: FeaturizedForest
) -> np.ndarray:
    """Return the marginal probability that each node is content."""
    return compute_pairwise_marginals(
        inputs.forest, compute_log_potentials(weights, inputs)[0]
    )[:, CONTENT].sum(axis=0)


def compute_log_likelihood_gradient(
    weights: np.ndarray, inputs: FeaturizedForest, states: np.ndarray
) -> np.ndarray:
    """Return the gradient of the log-likelihood of ``states`` with respect to the weights."""
    log_potentials, log_transitions = compute_log_potentials(weights, inputs)
    residuals = -compute_pairwise_marginals(inputs.forest, log_potentials)
    residuals[
        np.append(states, WRAPPER)[inputs.forest.parents],
        states,
        np.arange(len(states)),
    ] += 1
    transition_grad = residuals - residuals.sum(axis=1, keepdims=True) * np.exp(
        log_transitions
    )
    evidence_grad = residuals.sum(axis=0, keepdims=True) * inputs.shares
    return (
        np.concatenate((transition_grad, evidence_grad)).astype(weights.dtype)
        @ inputs.features.T
    )


def fit(
    batches: Sequence[tuple[FeaturizedForest, np.ndarray]],
    steps: int = 300,
    learning_rate: float = 0.1,
    l2_penalty: float = 1e-3,
) -> np.ndarray:
    """Fit weights that maximize the L2-regularized log-likelihood of the labels, cycling through the batches with Adam."""
    weights = np.zeros(
        (len(STATES) + 1, len(STATES), len(batches[0][0].features)), dtype=np.float32
    )
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, steps + 1):
        inputs, states = batches[step % len(batches)]
        gradient = (
            compute_log_likelihood_gradient(weights, inputs, states)
            / len(inputs.forest.roots)
            - l2_penalty * weights
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.02 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.98**step)) + 1e-4)
        )
        weights += learning_rate * min(1, 2 - 2 * step / steps) * direction
    return weights


def _logsumexp_over_states(log_values: np.ndarray) -> np.ndarray:
    max_values = log_values.max(axis=1)
    return max_values + np.log(np.exp(log_values - max_values[:, None]).sum(axis=1))
