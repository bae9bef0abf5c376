"""Multi-pattern matching over byte strings (Wu and Manber, 1994)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from lodgerank.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    concat_ranges,
    slice_by_weight,
)

# Patterns are grouped by length because the shortest pattern in a group limits the maximum shift.
_LENGTH_CLASSES = (8, 16, 32)
_MAX_WINDOW = 64
_LANE_BYTES = 512
_CANDIDATE_BATCH_SIZE = 1 << 18


class WuManber:
    """Finds every occurrence of every pattern, including overlapping matches. Patterns must be non-empty."""

    def __init__(self, patterns: Sequence[bytes]) -> None:
        self.lengths = np.array([len(pattern) for pattern in patterns], np.int64)
        self._text = b"".join(patterns)
        self._starts = np.cumsum(self.lengths) - self.lengths
        packed_bytes = sliding_uint64(np.frombuffer(self._text, np.uint8))
        length_classes = np.digitize(self.lengths, _LENGTH_CLASSES)
        groups = (
            np.flatnonzero(length_classes == class_id)
            for class_id in np.unique(length_classes)
        )
        self._tables = [
            _SearchTables(
                packed_bytes, self._starts, group, int(self.lengths[group].min())
            )
            for group in groups
        ]

    def search(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of each match, sorted by offset."""
        packed_bytes = sliding_uint64(np.frombuffer(text, np.uint8))
        matches = [np.zeros((2, 0), np.int64)]
        for tables in self._tables:
            for starts, pattern_ids in tables.candidates(packed_bytes):
                candidates = zip(
                    starts.tolist(),
                    self._starts[pattern_ids].tolist(),
                    self.lengths[pattern_ids].tolist(),
                )
                is_match = [
                    text.startswith(self._text[offset : offset + length], start)
                    for start, offset, length in candidates
                ]
                matches.append(np.stack([starts, pattern_ids]).compress(is_match, 1))
        starts, pattern_ids = np.hstack(matches)
        order = np.argsort(starts, kind="stable")
        return starts[order], pattern_ids[order]


class _SearchTables:
    """The shift, hash and prefix tables for one group of patterns, built from the first ``_window`` bytes of each.

    ``_shifts`` maps the last block of a text window to how far the window can advance without missing a match.
    When the shift is 0, the block's hash bucket lists the patterns whose window ends with that block.
    These candidates are filtered by prefix before the full comparison.
    """

    def __init__(
        self,
        packed_bytes: np.ndarray,
        starts: np.ndarray,
        pattern_ids: np.ndarray,
        min_length: int,
    ) -> None:
        self._window = min(min_length, _MAX_WINDOW)
        block_size = min(max(self._window // 2, 3), self._window, 8)
        self._mask = np.uint64((1 << 8 * block_size) - 1)
        self._last_block = self._window - block_size
        self._bits = min(
            max((len(pattern_ids) * self._window * 8).bit_length(), 12), 25
        )

        self._shifts = np.full(1 << self._bits, self._last_block + 1, np.uint8)
        for offset in range(self._last_block + 1):
            self._shifts[self._slots(packed_bytes[starts[pattern_ids] + offset])] = (
                self._last_block - offset
            )
        buckets = self._slots(packed_bytes[starts[pattern_ids] + self._last_block])
        order = np.argsort(buckets)
        self._buckets = buckets[order]
        self._patterns = pattern_ids[order]
        self._prefixes = packed_bytes[starts[self._patterns]] & self._mask

    def candidates(
        self, packed_bytes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of text offsets and pattern indices whose prefix and last-block hash both match."""
        starts = self._stops(packed_bytes)
        slots = self._slots(packed_bytes[starts + self._last_block])
        bucket_starts = np.searchsorted(self._buckets, slots)
        bucket_sizes = np.searchsorted(self._buckets, slots, "right") - bucket_starts
        for part in slice_by_weight(bucket_sizes, _CANDIDATE_BATCH_SIZE):
            positions = np.repeat(starts[part], bucket_sizes[part])
            entries = concat_ranges(bucket_starts[part], bucket_sizes[part])
            prefix_matches = (
                packed_bytes[positions] & self._mask == self._prefixes[entries]
            )
            yield positions[prefix_matches], self._patterns[entries[prefix_matches]]

    def _stops(self, packed_bytes: np.ndarray) -> np.ndarray:
        """Return the offsets of windows with a zero shift. The text is split into lanes to vectorize the scan."""
        num_windows = len(packed_bytes) - self._window + 1
        cursors = np.arange(0, num_windows, _LANE_BYTES)
        lane_ends = np.minimum(cursors + _LANE_BYTES, num_windows)
        candidate_starts = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(packed_bytes[cursors + self._last_block])]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidate_starts)

    def _slots(self, packed_bytes: np.ndarray) -> np.ndarray:
        return ((packed_bytes & self._mask) * GOLDEN_RATIO_64 >> 64 - self._bits).view(
            np.int64
        )
