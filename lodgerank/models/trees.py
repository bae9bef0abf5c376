"""Decision tree data structures and vectorised scoring of Arrow batches."""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import lru_cache, partial

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Split:
    """A split on one feature: ``value in left_values`` if any are given, otherwise ``value <= threshold``."""

    feature: str
    threshold: float = 0.0
    left_values: tuple[int, ...] = ()
    missing_left: bool = False

    def goes_left(self, values: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the values that go to the left child. NaN is treated as missing."""
        left_mask = (
            np.isin(values, self.left_values)
            if self.left_values
            else values <= self.threshold
        )
        return left_mask | np.isnan(values) if self.missing_left else left_mask


@dataclass(frozen=True)
class Tree:
    """A leaf with a ``value``, or a ``split`` with two subtrees. ``cover`` is the node's training row count."""

    cover: int
    value: float = 0.0
    split: Split | None = None
    gain: float = 0.0
    left: Tree | None = None
    right: Tree | None = None

    def nodes(self) -> list[Tree]:
        """Return this node and its descendants in breadth-first order."""
        nodes = [self]
        for node in nodes:
            if node.split:
                nodes += [node.left, node.right]
        return nodes

    def shifted(self, offset: float) -> Tree:
        """Return a copy of the tree with ``offset`` added to every leaf value."""
        if not self.split:
            return replace(self, value=self.value + offset)
        return replace(
            self, left=self.left.shifted(offset), right=self.right.shifted(offset)
        )


class RowBatch:
    """Feature values for a batch of rows. Split results are cached because trees often share splits.

    The batch deliberately avoids reference cycles. A cycle would keep its arrays alive until the next full garbage
    collection, which rarely runs in a worker that allocates only a few large objects.
    """

    def __init__(self, size: int, values: Mapping[str, np.ndarray]) -> None:
        self.size = size
        distinct = lru_cache(None)(
            lambda feature: np.unique(values[feature], return_inverse=True)
        )
        self.goes_left = lru_cache(4096)(partial(_evaluate_split, values, distinct))

    def score(self, tree: Tree) -> np.ndarray:
        """Return the predicted leaf value for each row."""
        leaf_values: list[float] = []
        leaf_ids = np.broadcast_to(
            self._leaf_numbers(tree, leaf_values), self.size
        ).astype(np.intp)
        return np.array(leaf_values)[leaf_ids]

    def _leaf_numbers(self, node: Tree, leaf_values: list[float]) -> np.ndarray:
        """Append the subtree's leaf values to ``leaf_values`` and return each row's index into that list."""
        if not node.split:
            leaf_values.append(node.value)
            return np.int16(len(leaf_values) - 1)
        left = self._leaf_numbers(node.left, leaf_values)
        right = self._leaf_numbers(node.right, leaf_values)
        return right + self.goes_left(node.split) * (left - right)


def _evaluate_split(
    values: Mapping[str, np.ndarray], distinct: Callable[[str], tuple], split: Split
) -> np.ndarray:
    """Return 1 for rows that go to the left child and 0 otherwise."""
    if not split.left_values:
        return split.goes_left(values[split.feature]).astype(np.int16)
    categories, category_ids = distinct(split.feature)
    return split.goes_left(categories).astype(np.int16)[category_ids]
