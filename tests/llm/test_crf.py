"""Tests for CRF message passing against brute-force enumeration of all labellings, and for the optimiser."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from depmine.llm.crf import TreeCRF, Forest, chains, fit_crf
from depmine.llm.fitting import minimise

FEATURES = np.random.default_rng(0).standard_normal((7, 4))
FORESTS = {
    "trees": Forest(
        FEATURES, np.array([0, 0, 1, 1, 0, 5, 5]), np.array([0, 1, 2, 2, 1, 0, 1])
    ),
    "chains": chains(FEATURES, np.array([4, 0, 1, 2])),
}


@pytest.mark.parametrize("shape", FORESTS)
def test_inference_matches_brute_force(shape):
    forest = FORESTS[shape]
    rng = np.random.default_rng(1)
    crf = TreeCRF(rng.standard_normal((4, 3)), rng.standard_normal((3, 3)))
    has_parent = forest.depths > 0
    total = 0.0
    marginals = np.zeros((7, 3))
    edge_counts = np.zeros((3, 3))
    for states in product(range(3), repeat=7):
        one_hot = np.eye(3)[list(states)]
        pair_counts = one_hot[forest.parents[has_parent]].T @ one_hot[has_parent]
        weight = np.exp(
            (FEATURES @ crf.weights * one_hot).sum()
            + (pair_counts * crf.transitions).sum()
        )
        total = total + weight
        marginals = marginals + weight * one_hot
        edge_counts = edge_counts + weight * pair_counts
    for actual, expected in zip(
        crf.infer(forest), (marginals / total, edge_counts / total, np.log(total))
    ):
        assert actual == pytest.approx(expected)


def test_fitted_chain_propagates_labels_to_nodes_without_evidence():
    states = np.repeat(np.arange(40) % 2, 5)
    forest = chains(
        (2.0 * states[:, None] - 1) * (np.arange(200)[:, None] % 5 == 2), np.full(40, 5)
    )
    marginals = (
        fit_crf(forest, states, 2, penalty=0.1, n_steps=50).infer(forest).marginals
    )
    assert (marginals[np.arange(200), states] > 0.9).all()


def test_optimiser_minimises_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        return (1 - x) ** 2 + 100 * (y - x * x) ** 2, np.array(
            [2 * x - 2 - 400 * x * (y - x * x), 200 * (y - x * x)]
        )

    assert minimise(rosenbrock, np.array([0.0, 0.0]), 200) == pytest.approx(
        [1, 1], abs=1e-3
    )
