"""A tree-structured conditional random field (CRF), vectorized across trees and evaluated level by level."""

from dataclasses import dataclass

import numpy as np


class Forest:
    """A collection of trees, defined by each node's ``parent`` index (-1 for a root) and ``depth``."""

    def __init__(self, parent: np.ndarray, depth: np.ndarray):
        self.parent = parent
        self.roots, *self.levels = np.split(
            np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
        )

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node's subtree."""
        totals = values.astype(np.float64)
        for level in reversed(self.levels):
            np.add.at(totals, self.parent[level], totals[level])
        return totals

    def max_above(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum of ``values`` along the path from the root to each node."""
        path_max = values.copy()
        for level in self.levels:
            path_max[level] = np.maximum(path_max[level], path_max[self.parent[level]])
        return path_max


@dataclass(frozen=True)
class TreeField:
    """CRF log potentials: ``unary`` by (feature, state) and ``pairwise`` by (child type, parent state, child state)."""

    unary: np.ndarray
    pairwise: np.ndarray

    def marginals(
        self, forest: Forest, features: np.ndarray, node_types: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the state marginals of each node and each parent-child edge by sum-product belief propagation."""
        log_beliefs = features @ self.unary
        potentials = np.exp(self.pairwise)
        edge_probs = np.zeros((len(features), *potentials.shape[1:]))
        for level in reversed(forest.levels):
            joint = (
                potentials[node_types[level]] * _softmax(log_beliefs[level])[:, None, :]
            )
            message = joint.sum(axis=2)
            np.add.at(log_beliefs, forest.parent[level], np.log(message))
            edge_probs[level] = joint / message[:, :, None]

        node_probs = np.zeros_like(log_beliefs)
        node_probs[forest.roots] = _softmax(log_beliefs[forest.roots])
        for level in forest.levels:
            edge_probs[level] *= node_probs[forest.parent[level]][:, :, None]
            node_probs[level] = edge_probs[level].sum(axis=1)
        return node_probs, edge_probs

    def fitted(
        self,
        forest: Forest,
        features: np.ndarray,
        node_types: np.ndarray,
        states: np.ndarray,
        steps: int = 60,
    ) -> "TreeField":
        """Return a CRF fitted to ``states`` by Rprop, with a unit Gaussian prior centered on the current weights."""
        children = np.flatnonzero(forest.parent >= 0)
        observed_unary = features.T @ np.eye(self.unary.shape[1])[states]
        observed_pairwise = np.zeros_like(self.pairwise)
        np.add.at(
            observed_pairwise,
            (node_types[children], states[forest.parent[children]], states[children]),
            1,
        )
        observed = np.append(observed_unary, observed_pairwise)
        type_one_hot = np.eye(len(self.pairwise))[node_types].T

        model = self
        prior = np.append(self.unary, self.pairwise)
        weights = prior
        step_size = np.full(len(prior), 0.2)
        grad_sign = np.zeros(len(prior))
        for _ in range(steps):
            node_probs, edge_probs = model.marginals(forest, features, node_types)
            expected = np.append(
                features.T @ node_probs,
                type_one_hot @ edge_probs.reshape(len(edge_probs), -1),
            )
            prev_sign = grad_sign
            grad_sign = np.sign(np.round(observed - expected - (weights - prior), 6))
            step_size = np.minimum(
                step_size * np.where(prev_sign * grad_sign < 0, 0.5, 1.2), 1.0
            )
            weights = weights + step_size * grad_sign
            unary, pairwise = np.split(weights, [self.unary.size])
            model = TreeField(
                unary.reshape(self.unary.shape), pairwise.reshape(self.pairwise.shape)
            )
        return model


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)
