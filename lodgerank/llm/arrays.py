"""NumPy helpers for processing Arrow batches of text on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_BLOCK_ROWS = 4096
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


@dataclass(frozen=True)
class TextBlock:
    """A contiguous slice (``rows``) of a batch. Its ``i``-th text is ``data[offsets[i]:offsets[i + 1]]``."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = 1 << 18
) -> Iterator[TextBlock]:
    """Split a null-free binary array into blocks of whole texts. A text over ``block_bytes`` gets its own block."""
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    dtype = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    offsets = np.frombuffer(offset_buffer, dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    for rows in slice_by_weight(np.diff(offsets), block_bytes, _BLOCK_ROWS):
        bounds = offsets[rows.start : rows.stop + 1]
        yield TextBlock(rows, data[bounds[0] : bounds[-1]], bounds - bounds[0])


def slice_by_weight(
    weights: np.ndarray, max_weight: int, max_items: int | None = None
) -> Iterator[slice]:
    """Yield consecutive slices with total weight at most ``max_weight``. An oversized item gets its own slice."""
    cum_weights, start = np.cumsum(weights), 0
    while start < len(cum_weights):
        max_stop = int(
            np.searchsorted(
                cum_weights, cum_weights[start] - weights[start] + max_weight, "right"
            )
        )
        stop = max(start + 1, min(max_stop, start + (max_items or max_stop)))
        yield slice(start, stop)
        start = stop


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that no group spans batches. Each group must fit in memory."""
    pending = None
    for batch in batches:
        if not batch.num_rows:
            continue
        starts = run_starts(*(batch[key].to_numpy() for key in keys))
        first_group = batch.slice(0, starts[1]) if len(starts) > 1 else batch
        if pending is None:
            pending = first_group
        elif all(pending[key][0] == first_group[key][0] for key in keys):
            pending = pa.concat_batches([pending, first_group])
        else:
            yield pending
            pending = first_group
        if len(starts) > 1:
            yield pending
            if len(starts) > 2:
                yield batch.slice(starts[1], starts[-1] - starts[1])
            pending = pa.concat_batches([batch.slice(starts[-1])])
    if pending is not None:
        yield pending


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def run_lengths(starts: np.ndarray, total: int) -> np.ndarray:
    """Return the lengths of the runs that begin at ``starts`` in a sequence of ``total`` items."""
    return np.append(starts[1:], total)[: len(starts)] - starts


def count_distinct_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    values = np.sort(values)
    starts = run_starts(values)
    return values[starts], run_lengths(starts, len(values))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + length - 1``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    if not len(starts):
        return starts, ends
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word in a block, and each text's offset into the hash array.

    Words are split on ASCII whitespace, and ASCII letters are lowercased before hashing.
    """
    data = _LOWERCASE_TABLE.take(block.data)
    in_word = _IS_WORD_BYTE.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[block.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = concat_ranges(0, chunk_counts) << 3
    padding_bits = (
        np.maximum(chunk_offsets + 8 - np.repeat(lengths, chunk_counts), 0) << 3
    ).view(np.uint64)
    chunks = (
        sliding_uint64(data)[np.repeat(starts, chunk_counts) + chunk_offsets]
        << padding_bits
    )
    salt = ((chunk_offsets.view(np.uint64) << 3) + padding_bits + 1) * GOLDEN_RATIO_64
    prefix_sums = np.cumsum(splitmix64(chunks ^ salt))[np.cumsum(chunk_counts) - 1]
    return np.diff(prefix_sums, prepend=np.uint64(0)), np.searchsorted(
        starts, block.offsets
    )
