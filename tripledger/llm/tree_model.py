"""A tree-structured conditional random field (CRF) that labels each node as content or non-content.

A pairwise potential links each node to its parent, with one logistic function of the node's features per parent
state. Text nodes add unary evidence, weighted by their share of the page. Sum-product belief propagation computes
every node's exact marginal in one upward and one downward pass.
"""

from typing import NamedTuple

import numpy as np

# Log odds that effectively force a node to match its parent, one row per parent state.
_SATURATED_LOGITS = np.array([[-30.0], [30.0]])


class Trees:
    """A forest stored as parent indices, with non-root nodes grouped by depth."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self.parents = parents
        self.roots, *self.levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        sums = values.astype(np.float64)
        for level in reversed(self.levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def sum_above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        sums = values.astype(np.float64)
        for level in self.levels:
            sums[level] += sums[self.parents[level]]
        return sums


class FeaturizedTrees(NamedTuple):
    """Trees and their features. Each row of ``features`` holds one weight index per node."""

    trees: Trees
    features: np.ndarray
    n_weights: int
    shares: np.ndarray
    """Weight of each node's unary evidence."""
    tied: np.ndarray
    """Mask of nodes constrained to their parent's state."""


class Beliefs(NamedTuple):
    """Per-node content probabilities. The first two fields have one row per parent state."""

    by_potential: np.ndarray
    given_parent: np.ndarray
    marginals: np.ndarray


def infer(weights: np.ndarray, data: FeaturizedTrees) -> Beliefs:
    """Run belief propagation. ``weights`` has one row per parent state and a third for unary evidence."""
    trees = data.trees
    scores = sum(weights.take(row, axis=1) for row in data.features)
    edge_logits = np.where(data.tied, _SATURATED_LOGITS, scores[:2])
    node_logits = scores[2] * data.shares
    for level in reversed(trees.levels):
        messages = np.logaddexp(
            0, edge_logits[:, level] + node_logits[level]
        ) - np.logaddexp(0, edge_logits[:, level])
        np.add.at(node_logits, trees.parents[level], messages[1] - messages[0])

    given_parent = _sigmoid(edge_logits + node_logits)
    marginals = np.ones(len(node_logits))
    for level in trees.levels:
        parent_marginals = marginals[trees.parents[level]]
        marginals[level] = (1 - parent_marginals) * given_parent[
            0, level
        ] + parent_marginals * given_parent[1, level]
    return Beliefs(_sigmoid(edge_logits), given_parent, marginals)


def gradient(
    weights: np.ndarray, data: FeaturizedTrees, labels: np.ndarray
) -> np.ndarray:
    """Compute the log-likelihood gradient as observed minus expected feature counts."""
    beliefs = infer(weights, data)
    parents = data.trees.parents
    observed = np.stack([1 - labels[parents], labels[parents]]) * (
        labels - beliefs.by_potential
    )
    parent_marginals = beliefs.marginals[parents]
    expected = np.stack([1 - parent_marginals, parent_marginals]) * (
        beliefs.given_parent - beliefs.by_potential
    )
    errors = np.vstack(
        [observed - expected, data.shares * (labels - beliefs.marginals)]
    )
    errors[:, data.trees.roots] = 0
    return np.stack(
        [
            sum(np.bincount(row, error, data.n_weights) for row in data.features)
            for error in errors
        ]
    )


def fit(
    data: FeaturizedTrees,
    is_content: np.ndarray,
    *,
    steps: int = 80,
    penalty: float = 0.3
) -> np.ndarray:
    """Fit MAP weights under a Gaussian prior (L2 penalty) using Rprop. Roots are always labelled as content."""
    labels = is_content.astype(np.float64)
    labels[data.trees.roots] = 1
    weights, prev_sign = np.zeros((2, 3, data.n_weights))
    step_sizes = np.full_like(weights, 0.05)
    for _ in range(steps):
        grad_sign = np.sign(gradient(weights, data, labels) - penalty * weights)
        flipped = grad_sign * prev_sign < 0
        step_sizes = np.minimum(
            step_sizes
            * np.where(flipped, 0.5, np.where(grad_sign * prev_sign > 0, 1.2, 1.0)),
            1.0,
        )
        prev_sign = np.where(flipped, 0, grad_sign)
        weights += step_sizes * prev_sign
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
