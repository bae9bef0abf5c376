"""SHAP values of tree ensembles (Lundberg et al., 2020), computed per Arrow batch.

Given a subset of known features, a tree's output is its expected leaf value: splits on known features follow the
row, and other splits weight both children by cover. This is a sum over leaves. A leaf's contribution to each
feature depends only on which features satisfy its path conditions, so it can be precomputed in a lookup table.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark import cloudpickle

from lodgerank.models.trees import RowBatch, Tree

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Paths with more features have too many combinations for a lookup table and are computed per row instead.
_MAX_TABULATED_FEATURES = 8
_MAX_CACHED_TABLES = 20_000

_GAUSS_RULES = {
    num_points: np.polynomial.legendre.leggauss(num_points)
    for num_points in range(1, 33)
}

# Maps each feature on the path to a node to (mask of the rows that satisfy its splits, cover fraction).
Path = dict[str, tuple[np.ndarray, float]]


class Explainer:
    """Computes per-feature SHAP values for the summed output of a sequence of trees."""

    def __init__(self, trees: Sequence[Tree], features: Sequence[str]) -> None:
        self._trees = trees
        self._places = {name: index for index, name in enumerate(features)}
        self._tables: dict[tuple[float, ...], np.ndarray] = {}

    def attribute(self, batch: RowBatch) -> np.ndarray:
        """Return the batch's SHAP values as a matrix of shape (features, rows)."""
        shap_values = np.zeros((len(self._places), batch.size))
        for tree in self._trees:
            for leaf_value, path in _iter_leaf_paths(batch, tree, {}):
                for feature, contribution in zip(path, self._terms(leaf_value, path)):
                    shap_values[self._places[feature]] += contribution
        return shap_values

    def _terms(self, leaf_value: float, path: Path) -> Sequence[np.ndarray]:
        """Return one leaf's contribution to each feature on its path."""
        masks, cover_fractions = zip(*path.values())
        if len(path) > _MAX_TABULATED_FEATURES:
            return leaf_value * _path_shapley_values(
                np.array(masks), np.array(cover_fractions)
            )
        lookup_table = self._tables.get((leaf_value, *cover_fractions))
        if lookup_table is None:
            all_patterns = (
                np.arange(2 ** len(path)) >> np.arange(len(path))[:, None] & 1
            )
            lookup_table = leaf_value * _path_shapley_values(
                all_patterns, np.array(cover_fractions)
            )
            if len(self._tables) < _MAX_CACHED_TABLES:
                self._tables[leaf_value, *cover_fractions] = lookup_table
        pattern_ids = sum(mask * (1 << bit) for bit, mask in enumerate(masks)).astype(
            np.intp
        )
        return [contributions[pattern_ids] for contributions in lookup_table]


def _iter_leaf_paths(
    batch: RowBatch, node: Tree, path: Path
) -> Iterator[tuple[float, Path]]:
    if not node.split:
        if path:
            yield node.value, path
        return
    mask, cover_fraction = path.get(node.split.feature, (1, 1.0))
    left_mask = batch.goes_left(node.split)
    for child, child_mask in ((node.left, left_mask), (node.right, 1 - left_mask)):
        path_entry = (mask & child_mask, cover_fraction * child.cover / node.cover)
        yield from _iter_leaf_paths(
            batch, child, path | {node.split.feature: path_entry}
        )


def _path_shapley_values(masks: np.ndarray, cover_fractions: np.ndarray) -> np.ndarray:
    """Compute Shapley values of the probability of reaching a leaf, per feature (row) and mask pattern (column).

    The probability has one factor per feature: 0 or 1 if the feature is known, otherwise its cover fraction. Each
    Shapley value is then the integral of a polynomial (Owen, 1972), for which Gauss-Legendre quadrature is exact.
    """
    points, weights = _GAUSS_RULES[(len(cover_fractions) + 1) // 2]
    deltas = masks - cover_fractions[:, None]
    factors = cover_fractions[:, None] + ((points + 1) / 2)[:, None, None] * deltas
    leave_one_out_products = factors.prod(axis=1, keepdims=True) / factors
    return deltas * ((weights / 2)[:, None, None] * leave_one_out_products).sum(axis=0)
