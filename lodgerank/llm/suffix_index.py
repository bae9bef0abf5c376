"""An incremental suffix index built from suffix arrays using the logarithmic method (Bentley and Saxe, 1980)."""

from __future__ import annotations

import numpy as np

_SCAN_STEP = 1 << 15


class SuffixIndex:
    """Detects whether each new suffix shares its first ``depth`` bytes with an earlier one.

    Each batch gets its own suffix array, which is merge-scanned against every level. Unmatched suffixes
    form a new single-batch level, and levels with equal batch counts are merged, as in a binary counter.
    After ``n`` batches there are at most ``log2(n) + 1`` levels, and each suffix has been merged at
    most ``log2(n)`` times.
    """

    def __init__(self, depth: int) -> None:
        self._depth = depth
        self._text = bytearray()
        self._levels: dict[int, np.ndarray] = {}

    @property
    def level_batches(self) -> list[int]:
        """The number of batches in each level, in descending order."""
        return sorted(self._levels, reverse=True)

    def add(self, text: bytes, starts: np.ndarray) -> np.ndarray:
        """Index the suffixes of ``text`` at ``starts``, in that order, and flag those that match an earlier one."""
        matched = np.ones(len(starts), bool)
        if not len(starts):
            return matched
        starts = starts + len(self._text)
        self._text += text
        prefixes = np.ndarray(
            len(self._text) - self._depth + 1,
            f"S{self._depth}",
            self._text,
            strides=(1,),
        )

        order = np.argsort(prefixes[starts], kind="stable")
        sorted_prefixes = prefixes[starts[order]]
        is_new = np.append(True, sorted_prefixes[1:] != sorted_prefixes[:-1])
        for level in self._levels.values():
            is_new &= ~_merge_scan(sorted_prefixes, prefixes, level)
        matched[order[is_new]] = False

        level, num_batches = starts[order[is_new]], 1
        while num_batches in self._levels:
            level = _merge(prefixes, self._levels.pop(num_batches), level)
            num_batches = 2 * num_batches
        self._levels[num_batches] = level
        return matched


def _merge_scan(
    queries: np.ndarray, prefixes: np.ndarray, level: np.ndarray
) -> np.ndarray:
    """Return a mask of the sorted ``queries`` that occur in ``level``, scanning the level in chunks."""
    found = np.zeros(len(queries), bool)
    query_start = 0
    for start in range(0, len(level), _SCAN_STEP):
        chunk = prefixes[level[start : start + _SCAN_STEP]]
        query_end = np.searchsorted(queries, chunk[-1:], "right")[0]
        found[query_start:query_end] = (
            chunk[np.searchsorted(chunk, queries[query_start:query_end])]
            == queries[query_start:query_end]
        )
        query_start = query_end
    return found


def _merge(prefixes: np.ndarray, older: np.ndarray, newer: np.ndarray) -> np.ndarray:
    """Merge two suffix arrays. The stable sort detects the two sorted runs and merges them in linear time."""
    combined = np.concatenate([older, newer])
    return combined[np.argsort(prefixes[combined], kind="stable")]
