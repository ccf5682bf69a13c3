"""Gradient-boosted trees for a yes-or-no label, as plain arrays that tasks can evaluate."""

from dataclasses import dataclass

import numpy as np

_N_BINS = 32
_REGULARISATION = 2.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, each a row. Node ``i`` has the children ``2i`` and ``2i + 1``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, columns: np.ndarray) -> np.ndarray:
        """The log-odds of yes, for a matrix with a row per feature and a column per case."""
        n_cases = columns.shape[1]
        n_leaves = self.leaves.shape[1]
        values = columns.ravel()
        cases = np.arange(n_cases)
        total = np.zeros(n_cases)
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.ones(n_cases, np.int64)
            rows = features * n_cases
            for _ in range(n_leaves.bit_length() - 1):
                node = 2 * node + (values[rows[node] + cases] > thresholds[node])
            total += leaves[node - n_leaves]
        return total


def fit_trees(
    columns: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 5,
    rate: float = 0.3,
) -> BoostedTrees:
    """Newton boosting of the logistic loss on binned features; each tree sees half of them."""
    edges = np.quantile(columns, np.linspace(0, 1, _N_BINS), axis=1, method="lower").T
    bins = np.array(
        [np.searchsorted(cuts, column) for cuts, column in zip(edges, columns)]
    )
    shape = (n_trees, 1 << depth)
    cases = np.arange(len(labels))
    random = np.random.default_rng(0)
    model = BoostedTrees(
        np.zeros(shape, np.int64), np.zeros(shape, columns.dtype), np.zeros(shape)
    )
    log_odds = np.zeros(len(labels))
    for tree in range(n_trees):
        chance = 1 / (1 + np.exp(-log_odds))
        residual, weight = labels - chance, chance * (1 - chance)
        offered = random.permutation(len(columns))[: (len(columns) + 1) // 2]
        node = np.zeros(len(labels), np.int64)
        for n_nodes in 1 << np.arange(depth):
            cells = node * _N_BINS
            gains = [
                _gains(cells + bins[f], n_nodes, residual, weight) for f in offered
            ]
            choice, cut = np.divmod(np.hstack(gains).argmax(axis=1), _N_BINS)
            model.features[tree, n_nodes : 2 * n_nodes] = feature = offered[choice]
            model.thresholds[tree, n_nodes : 2 * n_nodes] = edges[feature, cut]
            node = 2 * node + (bins[feature[node], cases] > cut[node])
        pull, mass = (
            np.bincount(node, values, 1 << depth) for values in (residual, weight)
        )
        model.leaves[tree] = rate * pull / (mass + _REGULARISATION)
        log_odds += model.leaves[tree, node]
    return model


def _gains(
    cells: np.ndarray, n_nodes: int, residual: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """How well each node would do if one feature were cut after each of its bins."""
    pull, mass = (
        np.bincount(cells, values, n_nodes * _N_BINS)
        .reshape(n_nodes, -1)
        .cumsum(axis=1)
        for values in (residual, weight)
    )
    right_pull = pull[:, -1:] - pull
    right_mass = mass[:, -1:] - mass
    return pull**2 / (mass + _REGULARISATION) + right_pull**2 / (
        right_mass + _REGULARISATION
    )
