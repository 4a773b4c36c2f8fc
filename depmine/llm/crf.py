"""Conditional random fields on trees, with exact marginals by sum-product message passing.

Each node has a unary potential per state, linear in its features, and each edge has a pairwise potential per pair of
states. Messages pass up from the leaves and then down from the roots, batched by depth across all trees. On a linear
chain, where each node is the parent of the next, this is the forward-backward algorithm.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from depmine.llm.arrays import segment_positions
from depmine.llm.fitting import minimise, softmax


class Forest(NamedTuple):
    """A batch of trees. Each node has a feature row, a parent index (arbitrary for roots) and a zero-based depth."""

    features: np.ndarray
    parents: np.ndarray
    depths: np.ndarray

    def levels(self) -> list[np.ndarray]:
        """Return the node indices at each depth."""
        return np.split(
            np.argsort(self.depths, kind="stable"),
            np.cumsum(np.bincount(self.depths))[:-1],
        )


class Beliefs(NamedTuple):
    """Marginals by node and state, expected edge counts by parent and child state, and the log normaliser."""

    marginals: np.ndarray
    edges: np.ndarray
    log_normaliser: float


class TreeCRF(NamedTuple):
    """CRF log potentials: `weights` by feature and state, and `transitions` by parent and child state."""

    weights: np.ndarray
    transitions: np.ndarray

    def infer(self, forest: Forest) -> Beliefs:
        """Run belief propagation to compute exact marginals over all labellings of the forest."""
        edge_potentials, (roots, *levels) = np.exp(self.transitions), forest.levels()
        logits = np.asfortranarray(forest.features @ self.weights)
        upward_pass, log_normaliser = [], 0.0
        for nodes in reversed(levels):
            subtree_beliefs, log_scales = softmax(logits[nodes])
            parents = forest.parents[nodes]
            messages = subtree_beliefs @ edge_potentials.T
            for state_logits, log_messages in zip(logits.T, np.log(messages).T):
                np.add.at(state_logits, parents, log_messages)
            upward_pass.append((nodes, parents, subtree_beliefs, messages))
            log_normaliser += log_scales.sum()

        marginals = np.empty(logits.shape)
        edge_counts = np.zeros(edge_potentials.shape)
        marginals[roots], log_scales = softmax(logits[roots])
        for nodes, parents, subtree_beliefs, messages in reversed(upward_pass):
            outside_beliefs = marginals.take(parents, axis=0) / messages
            marginals[nodes] = subtree_beliefs * (outside_beliefs @ edge_potentials)
            edge_counts += edge_potentials * (outside_beliefs.T @ subtree_beliefs)
        return Beliefs(marginals, edge_counts, float(log_normaliser + log_scales.sum()))


def chains(features: np.ndarray, lengths: np.ndarray) -> Forest:
    """Build a forest of linear chains of the given lengths from consecutive feature rows."""
    return Forest(features, np.arange(len(features)) - 1, segment_positions(lengths))


def fit_crf(
    forest: Forest, states: np.ndarray, n_states: int, penalty: float, n_steps: int
) -> TreeCRF:
    """Fit a CRF to `states` by maximum likelihood, with L2 regularisation of `penalty` / 2 times the squared norm."""
    n_features = forest.features.shape[1]
    has_parent = forest.depths > 0
    one_hot = np.eye(n_states)[states]
    observed = np.vstack(
        [
            forest.features.T @ one_hot,
            one_hot[forest.parents[has_parent]].T @ one_hot[has_parent],
        ]
    ).ravel()

    def build_crf(params: np.ndarray) -> TreeCRF:
        return TreeCRF(*np.split(params.reshape(-1, n_states), [n_features]))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        beliefs = build_crf(params).infer(forest)
        expected = np.vstack(
            [forest.features.T @ beliefs.marginals, beliefs.edges]
        ).ravel()
        loss = (
            beliefs.log_normaliser - observed @ params + penalty * (params @ params) / 2
        )
        return loss, expected - observed + penalty * params

    return build_crf(minimise(objective, np.zeros(len(observed)), n_steps))
