"""Word shingling, MinHash signatures, and Bayesian candidate pruning (Satuluri and Parthasarathy, 2012)."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from lodgerank.llm.arrays import (
    GOLDEN_RATIO_64,
    run_starts,
    splitmix64,
    iter_text_blocks,
    hash_words,
)

# Signatures store 16 bits per MinHash value, so an LSH band of four or two values packs into one integer.
# Single-value bands would have too few buckets to avoid collisions between unrelated texts.
NUM_HASHES = 128
SIGNATURE_BYTES = 2 * NUM_HASHES
_BAND_COUNTS = (32, 64)

_HASHES_PER_ROUND = 32
_SHINGLE_BATCH_SIZE = 2048
_CELL_BATCH_SIZE = 1 << 20
_MULTIPLIERS = (
    splitmix64(np.arange(1, NUM_HASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
)[:, None]


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct word shingles as sorted 64-bit hashes.

    A text with fewer than ``shingle_size`` words is treated as a single shingle.
    """
    for block in iter_text_blocks(texts):
        word_hashes, offsets = hash_words(block)
        for start, end in pairwise(offsets.tolist()):
            effective_size = min(shingle_size, end - start)
            shingles = word_hashes[start : end - max(effective_size - 1, 0)]
            for shift in range(1, effective_size):
                shingles = (
                    shingles * GOLDEN_RATIO_64
                    + word_hashes[start + shift : end - effective_size + 1 + shift]
                )
            shingles = np.sort(shingles)
            yield shingles[run_starts(shingles)]


def signature(shingles: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature. Two sets match at each position with probability equal to their Jaccard index."""
    keys = (shingles >> 32).astype(np.uint32)
    min_hashes = np.full(NUM_HASHES, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
        np.minimum(
            min_hashes,
            (_MULTIPLIERS * keys[start : start + _SHINGLE_BATCH_SIZE]).min(1),
            out=min_hashes,
        )
    # Remix and take the high bits. A product's low bits depend only on the key's low bits, so unrelated short texts
    # could otherwise collide at every position.
    return (min_hashes.astype(np.uint64) * GOLDEN_RATIO_64 >> 48).astype(np.uint16)


def required_bands(threshold: float, miss_rate: float) -> int:
    """Return the smallest band count whose false negative rate at ``threshold`` is at most ``miss_rate``."""
    for num_bands in _BAND_COUNTS:
        if (
            miss_probability := (1 - threshold ** (NUM_HASHES // num_bands))
            ** num_bands
        ) <= miss_rate:
            return num_bands
    raise ValueError(
        f"a threshold of {threshold} needs a miss_rate above {miss_probability:.2g}"
    )


def posterior(matches: int, num_compared: int, threshold: float) -> float:
    """Return P(similarity >= ``threshold``) given the observed hash matches, under a uniform prior.

    This is the upper tail of a beta distribution with integer parameters, which reduces to a binomial sum.
    """
    trials = num_compared + 1
    return sum(
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(matches + 1)
    )


def required_matches(threshold: float, tolerance: float) -> tuple[int, ...]:
    """Return the minimum cumulative matches after each round for a posterior of at least ``tolerance``."""
    return tuple(
        next(
            (
                k
                for k in range(num_compared)
                if posterior(k, num_compared, threshold) >= tolerance
            ),
            num_compared,
        )
        for num_compared in range(_HASHES_PER_ROUND, NUM_HASHES + 1, _HASHES_PER_ROUND)
    )


def filter_first_shared_band(
    signatures: np.ndarray, num_bands: int, row_bands: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Deduplicate candidate pairs across bands by keeping each only in the first band where its rows collide.

    Each column of ``pairs`` holds two row indices.
    """
    kept_pairs = []
    for band, keys in enumerate(
        np.ascontiguousarray(signatures.view(f"u{SIGNATURE_BYTES // num_bands}").T)
    ):
        keys_match = keys[pairs[0]] == keys[pairs[1]]
        in_band = row_bands[pairs[0]] == band
        kept_pairs.append(pairs.compress(keys_match & in_band, 1))
        pairs = pairs.compress(~(keys_match | in_band), 1)
    return np.hstack(kept_pairs)


def prune_candidates(
    signatures: np.ndarray, pairs: np.ndarray, min_matches_by_round: Sequence[int]
) -> np.ndarray:
    """Compare signatures in rounds, dropping a pair as soon as it has too few matches."""
    matches = np.zeros(pairs.shape[1], np.int64)
    for hashes, min_matches in zip(
        np.hsplit(signatures, len(min_matches_by_round)), min_matches_by_round
    ):
        matches = matches + np.count_nonzero(hashes[pairs[0]] == hashes[pairs[1]], 1)
        pairs = pairs.compress(matches >= min_matches, 1)
        matches = matches[matches >= min_matches]
    return pairs


def intersection_sizes(sets: Sequence[np.ndarray], pairs: np.ndarray) -> np.ndarray:
    """Compute each pair's exact intersection size using bitsets over the shingles that occur in multiple sets."""
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    rows = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])[
        is_shared
    ]
    columns = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]]
    bits = np.zeros((len(sets), np.count_nonzero(doc_freqs > 1) // 64 + 1), np.uint64)
    np.add.at(
        bits.ravel(),
        rows * bits.shape[1] + (columns >> 6),
        np.uint64(1) << (columns & 63).astype(np.uint64),
    )
    batches = np.array_split(
        pairs, pairs.shape[1] * bits.shape[1] // _CELL_BATCH_SIZE + 1, 1
    )
    return np.concatenate(
        [
            np.bitwise_count(bits[left] & bits[right]).sum(1, np.int64)
            for left, right in batches
        ]
    )
