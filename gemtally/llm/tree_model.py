"""A tree-structured graphical model over binary labels, with exact inference by sum-product message passing.

The pairwise potential between a parent and its child is a logistic model of the child's label, one per parent label.
Each node's own features add a unary potential. An upward pass from the leaves and a downward pass from the roots give
all marginals. Both passes are vectorized over the whole forest, one depth level at a time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from gemtally.llm.linear import minimise, sigmoid


class Forest(NamedTuple):
    """Per-node ``parent`` index (-1 for roots), parent-edge features and node features. Parents precede children."""

    parent: np.ndarray
    edge_features: np.ndarray
    node_features: np.ndarray


class TreeModel(NamedTuple):
    """Model parameters: ``edge_weights``, with one column per parent label, and ``node_weights`` for node features."""

    edge_weights: np.ndarray
    node_weights: np.ndarray

    def potentials(self, forest: Forest) -> np.ndarray:
        """Return the log potentials, indexed by node, parent label and node label."""
        log_odds = forest.edge_features @ self.edge_weights
        unary = (forest.node_features @ self.node_weights)[:, None]
        return np.stack(
            [-np.logaddexp(0, log_odds), unary - np.logaddexp(0, -log_odds)], axis=2
        )

    def marginals(self, forest: Forest) -> np.ndarray:
        """Return the marginal probability that each node's label is 1."""
        pair_marginals, _ = sum_product(
            forest.parent, group_nodes_by_depth(forest.parent), self.potentials(forest)
        )
        return pair_marginals[:, :, 1].sum(axis=1)


def group_nodes_by_depth(parent: np.ndarray) -> list[np.ndarray]:
    """Return the node indices at each depth, starting with the roots."""
    depths: list[int] = []
    for parent_idx in parent.tolist():
        depths.append(depths[parent_idx] + 1 if parent_idx >= 0 else 0)
    return np.split(
        np.argsort(depths, kind="stable"),
        np.cumsum(np.bincount(np.array(depths, np.int64)))[:-1],
    )


def sum_product(
    parent: np.ndarray, levels: list[np.ndarray], potentials: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the pairwise (parent, node) marginals for each node, and the log partition function.

    All roots share a virtual parent whose label is fixed to 1.
    """
    child_messages = np.zeros((len(parent) + 1, 2))
    upward_messages = np.zeros((len(parent), 2))
    for level in reversed(levels):
        upward_messages[level] = np.logaddexp.reduce(
            potentials[level] + child_messages[level, None, :], axis=2
        )
        np.add.at(child_messages, parent[level], upward_messages[level])

    pair_marginals = np.exp(
        potentials + child_messages[:-1, None, :] - upward_messages[:, :, None]
    )
    beliefs = np.tile([0.0, 1.0], (len(parent) + 1, 1))
    for level in levels:
        pair_marginals[level] *= beliefs[parent[level], :, None]
        beliefs[level] = pair_marginals[level].sum(axis=1)
    return pair_marginals, child_messages[-1, 1]


def fit_tree_model(forest: Forest, labels: np.ndarray, penalty: float) -> TreeModel:
    """Fit the weights by maximum likelihood, with an L2 term of ``penalty`` times half their squared norm."""
    forest = Forest(
        forest.parent, *(features.astype(np.float64) for features in forest[1:])
    )
    levels = group_nodes_by_depth(forest.parent)
    edge_dim = forest.edge_features.shape[1]
    observed = np.zeros((len(labels), 2, 2))
    observed[np.arange(len(labels)), np.append(labels, 1)[forest.parent], labels] = 1

    def unpack_model(params: np.ndarray) -> TreeModel:
        return TreeModel(
            params[: 2 * edge_dim].reshape(edge_dim, 2), params[2 * edge_dim :]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = unpack_model(params)
        potentials = model.potentials(forest)
        pair_marginals, log_partition = sum_product(forest.parent, levels, potentials)
        residuals = pair_marginals - observed
        log_odds_grad = residuals[:, :, 1] - residuals.sum(axis=2) * sigmoid(
            forest.edge_features @ model.edge_weights
        )
        gradients = [
            (forest.edge_features.T @ log_odds_grad).ravel(),
            forest.node_features.T @ residuals[:, :, 1].sum(axis=1),
        ]
        loss = (
            log_partition
            - np.sum(observed * potentials)
            + penalty * np.sum(params**2) / 2
        )
        return loss, np.concatenate(gradients) + penalty * params

    return unpack_model(
        minimise(objective, np.zeros(2 * edge_dim + forest.node_features.shape[1]))
    )
