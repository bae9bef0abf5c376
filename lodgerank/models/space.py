"""KD-tree partitioning of a feature space, and in-memory nearest-neighbour search within a task."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from copy import copy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEAF_SIZE = 256
_QUERY_BATCH_SIZE = 20_000
_ROUNDING_TOLERANCE = 1e-12


def to_feature_matrix(
    table: pa.Table | pa.RecordBatch, features: Sequence[str]
) -> np.ndarray:
    """Stack the feature columns into a matrix with one row per point."""
    return np.column_stack([table[name].to_numpy() for name in features])


def lists_by_row(row_ids: np.ndarray, values: pa.Array, num_rows: int) -> pa.ListArray:
    """Group ``values`` by row index into ``num_rows`` lists, preserving their order."""
    order = np.argsort(row_ids, kind="stable")
    offsets = np.searchsorted(row_ids[order], np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values.take(order))


@dataclass(frozen=True)
class KDTree:
    """A binary tree of axis-aligned splits.

    Node ``i`` is a leaf if ``lower[i]`` is 0. Otherwise values up to and including ``cut[i]`` go to the child
    ``lower[i]``, and larger values to ``lower[i] + 1``. Leaves are numbered from 0.
    """

    axis: np.ndarray
    cut: np.ndarray
    lower: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, leaf_size: int) -> KDTree:
        """Split near the median until leaves hold between ``leaf_size // 4`` and ``leaf_size`` points."""
        return cls.fit_with_members(points, leaf_size)[0]

    @classmethod
    def fit_with_members(
        cls, points: np.ndarray, leaf_size: int
    ) -> tuple[KDTree, list[np.ndarray]]:
        """Like ``fit``, but also return the indices of the points in each leaf."""
        queue = [(points.T.copy(), np.arange(len(points)))]
        nodes = []
        leaf_members = []
        for node_id, (coords, point_ids) in enumerate(queue):
            split = (
                _find_median_split(coords, max(leaf_size // 4, 1))
                if len(point_ids) > leaf_size
                else None
            )
            nodes.append((*split, len(queue)) if split else (0, 0.0, 0))
            if split:
                is_left = coords[split[0]] <= split[1]
                queue += [
                    (coords.take(side, axis=1), point_ids[side])
                    for side in map(np.flatnonzero, (is_left, ~is_left))
                ]
            else:
                leaf_members.append(point_ids)
            queue[node_id] = None
        return cls(*map(np.array, zip(*nodes))), leaf_members

    @property
    def count(self) -> int:
        """The number of leaves."""
        return (len(self.lower) + 1) // 2

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        thresholds = np.where(self.lower, self.cut, np.inf)
        next_nodes = np.where(self.lower, self.lower, np.arange(len(self.cut)))
        values = points.ravel()
        offsets = np.arange(len(points)) * points.shape[1]
        nodes = np.zeros(len(points), int)
        while self.lower[nodes].any():
            nodes = next_nodes[nodes] + (
                values[offsets + self.axis[nodes]] > thresholds[nodes]
            )
        return (np.cumsum(self.lower == 0) - 1)[nodes]

    def within_reach(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point, leaf) index pairs, pruning leaves behind a split plane beyond the point's radius."""
        point_ids = np.arange(len(points))
        nodes = np.zeros(len(points), dtype=int)
        matches = []
        values = points.ravel()
        num_dims = points.shape[1]
        radius = radius * (1 + _ROUNDING_TOLERANCE)
        while not matches or len(point_ids):
            left_child = self.lower[nodes]
            radii = radius[point_ids]
            deltas = values[point_ids * num_dims + self.axis[nodes]] - self.cut[nodes]
            is_split = left_child != 0
            at_leaf, left, right = map(
                np.flatnonzero,
                (~is_split, is_split & (deltas <= radii), is_split & (deltas > -radii)),
            )
            matches.append((point_ids[at_leaf], nodes[at_leaf]))
            point_ids = np.concatenate([point_ids[left], point_ids[right]])
            nodes = np.concatenate([left_child[left], left_child[right] + 1])
        point_ids, nodes = map(np.concatenate, zip(*matches))
        return point_ids, (np.cumsum(self.lower == 0) - 1)[nodes]


class PointIndex:
    """An in-memory KD-tree index that compares each query only with points in nearby leaves."""

    def __init__(self, points: np.ndarray, k: int) -> None:
        self._points, self._k = points, k
        self._boxes, self._members = KDTree.fit_with_members(
            points, max(_LEAF_SIZE, 4 * k)
        )

    def among(self, mask: np.ndarray) -> PointIndex:
        """Return an index of the points selected by ``mask``, preserving their indices.

        The tree is rebuilt only if a leaf would have fewer than k points.
        """
        subset = copy(self)
        subset._members = [point_ids[mask[point_ids]] for point_ids in self._members]
        if min(map(len, subset._members)) < self._k:
            selected_ids = np.flatnonzero(mask)
            rebuilt = PointIndex(self._points[mask], self._k)
            subset._boxes, subset._members = rebuilt._boxes, [
                selected_ids[point_ids] for point_ids in rebuilt._members
            ]
        return subset

    def safe_radius(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's k-th neighbour distance, or infinity with fewer than k points."""
        squared_radius = np.full(len(queries), np.inf)
        for query_ids, _, estimates, error_bound in self._compare(queries):
            squared_radius[query_ids] = self._kth_smallest(estimates) + error_bound
        return np.sqrt(squared_radius)

    def kth_distance(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's exact k-th neighbour distance, or infinity with fewer than k points."""
        if sum(map(len, self._members)) < self._k:
            return np.full(len(queries), np.inf)
        return self.nearest(queries, self.safe_radius(queries))[2][
            self._k - 1 :: self._k
        ]

    def nearest(
        self, queries: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query indices, point indices, distances) for each query's k nearest points within its radius.

        Ties are broken by the lowest point index.
        """
        pair_keys = [np.empty(0, dtype=int)]
        num_points = len(self._points)
        for query_ids, point_ids, estimates, error_bound in self._compare(
            queries, radius
        ):
            thresholds = radius[query_ids] ** 2 + error_bound
            matches = np.flatnonzero(estimates <= thresholds[:, None])
            if len(matches) > 2 * self._k * len(query_ids):
                thresholds = np.minimum(
                    thresholds, self._kth_smallest(estimates) + 2 * error_bound
                )
                matches = np.flatnonzero(estimates <= thresholds[:, None])
            match_rows = matches // len(point_ids)
            pair_keys.append(
                query_ids[match_rows] * num_points
                + point_ids[matches - match_rows * len(point_ids)]
            )
        query_ids, point_ids = np.divmod(np.sort(np.concatenate(pair_keys)), num_points)
        deltas = queries.take(query_ids, axis=0) - self._points.take(point_ids, axis=0)
        distances = np.sqrt(sum((deltas * deltas).T))
        # Complex numbers sort lexicographically, so one pass orders by (query, distance) and exploits the presorted IDs.
        order = np.argsort(query_ids + 1j * distances, kind="stable")
        counts = np.bincount(query_ids)
        ranks = np.arange(len(query_ids)) - np.repeat(counts.cumsum() - counts, counts)
        top_k = order[(ranks < self._k) & (distances[order] <= radius[query_ids])]
        return query_ids[top_k], point_ids[top_k], distances[top_k]

    def _compare(
        self, queries: np.ndarray, radius: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (in-range query indices, point indices, approximate squared distances, error bounds) per leaf.

        Without a radius, each query is compared only with the leaf that contains it.
        """
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[start : start + _QUERY_BATCH_SIZE]
            if radius is None:
                batch_rows = np.arange(len(batch))
                leaf_ids = self._boxes.home(batch)
            else:
                batch_rows, leaf_ids = self._boxes.within_reach(
                    batch, radius[start : start + len(batch)]
                )
            for leaf_id, query_ids in _group_by_key(leaf_ids, batch_rows + start):
                if len(point_ids := self._members[leaf_id]):
                    yield query_ids, point_ids, *_estimate_squared_distances(
                        queries.take(query_ids, axis=0),
                        self._points.take(point_ids, axis=0),
                    )

    def _kth_smallest(self, estimates: np.ndarray) -> np.ndarray | float:
        if estimates.shape[1] < self._k:
            return np.inf
        return np.partition(estimates, self._k - 1, axis=1)[:, self._k - 1]


def _estimate_squared_distances(
    queries: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return approximate pairwise squared distances and each query's rounding error bound.

    Uses a single matrix product, with two extra dimensions for the squared norms.
    """
    num_dims = points.shape[1]
    left = np.ones((num_dims + 2, len(queries)))
    right = np.ones((num_dims + 2, len(points)))
    for matrix, coords, norm_row in (
        (left, queries, num_dims),
        (right, points, num_dims + 1),
    ):
        centred = np.subtract(coords.T, points[0][:, None], out=matrix[:num_dims])
        np.add.reduce(centred * centred, out=matrix[norm_row])
    right[:num_dims] *= -2
    return left.T @ right, _ROUNDING_TOLERANCE * (
        left[num_dims] + right[num_dims + 1].max()
    )


def _find_median_split(
    coords: np.ndarray, min_leaf_size: int
) -> tuple[int, float] | None:
    """Return the (axis, threshold) of a near-median split, or None if there is no valid split.

    Uses the highest-variance axis where a split between distinct values leaves ``min_leaf_size`` points on each side.
    """
    for axis in np.argsort(-coords.var(axis=1)):
        values = np.sort(coords[axis])
        boundaries = np.flatnonzero(values[:-1] < values[1:]) + 1
        if len(boundaries):
            split_index = boundaries[np.abs(2 * boundaries - len(values)).argmin()]
            if min_leaf_size <= split_index <= len(values) - min_leaf_size:
                midpoint = (values[split_index - 1] + values[split_index]) / 2
                return int(axis), float(
                    midpoint
                    if midpoint < values[split_index]
                    else values[split_index - 1]
                )
    return None


def _group_by_key(
    keys: np.ndarray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    # Downcast the keys, as NumPy uses a radix sort for small integer types.
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    offsets = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return zip(keys[order[offsets]].tolist(), np.split(values[order], offsets[1:]))
