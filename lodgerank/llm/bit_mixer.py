"""Bit-level prediction of a byte stream using logistic context mixing (Mahoney, 2005).

Each predictor counts the zeros and ones seen after a context: a fixed number of preceding bytes plus the current
byte's bit prefix. A mixer takes a weighted sum of their log-odds, with the weight set gated by the counts of the two
highest-order contexts. An adaptive probability map (APM), indexed by bit prefix and mixed log-odds, refines the result.

A *line* stores a context's counts for one nibble. Its key encodes the full context, so there are no collisions.

An *n-gram* is a byte and its preceding bytes, packed into an integer with the latest byte most significant. Identical
n-grams get identical predictions, so a text block is processed as its distinct n-grams and their frequencies.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd

MAX_ORDER = 5
COUNTS_PER_LINE = 32

_PRIOR = np.float32(0.3)
_LEVELS = 8
_STEPS = 24
_LEARNING_RATE = 0.04
_REFINE_LEARNING_RATE = 0.02
_GRAMS_PER_UPDATE = 512
_NGRAM_BATCH_SIZE = 2048

# Lookup tables by byte value: its bits (most significant first) and the prefix before each bit, with a leading 1.
_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(7, -1, -1) & 1).astype(np.int8)
_BIT_PREFIXES = np.arange(256, 512)[:, None] >> np.arange(8, 0, -1)
# Each context has one 16-slot line per nibble, so four predictions need only one memory access.
_SLOT_OFFSETS = np.hstack(
    [_BIT_PREFIXES[:, :4], _BIT_PREFIXES[(np.arange(256) & 15) << 4, :4]]
)


@dataclass
class BitMixer:
    """A context-mixing model with per-slot bit ``counts``, mixer ``weights`` and APM ``corrections``.

    The first line is reserved for unseen contexts and stays empty. ``lines`` holds the keys of the remaining lines.
    """

    orders: tuple[int, ...]
    lines: pd.Index
    counts: np.ndarray
    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def blank(cls, orders: tuple[int, ...]) -> BitMixer:
        """Create an untrained model that predicts probability 0.5 for every bit."""
        weights = np.full((len(orders), _LEVELS**2), 1 / len(orders), np.float32)
        lines = pd.Index([], np.int64)
        counts = np.zeros((16, 2), np.uint32)
        return cls(orders, lines, counts, weights, np.zeros(256 * _STEPS, np.float32))

    def with_lines(self, keys: np.ndarray, nibble_counts: np.ndarray) -> BitMixer:
        """Return a copy with the same weights and new lines, built from each context's 16 next-nibble counts."""
        counts = np.zeros((len(keys) + 1, COUNTS_PER_LINE), np.float32)
        counts[1:, 16:] = nibble_counts
        for level_start in (8, 4, 2):
            children = counts[:, 2 * level_start : 4 * level_start]
            counts[:, level_start : 2 * level_start] = (
                children[:, ::2] + children[:, 1::2]
            )
        return replace(self, lines=pd.Index(keys), counts=counts.reshape(-1, 2))

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of each n-gram's last byte."""
        lengths = np.empty(len(ngrams))
        for start in range(0, len(ngrams), _NGRAM_BATCH_SIZE):
            batch = slice(start, start + _NGRAM_BATCH_SIZE)
            symbols, slots = self._slots(ngrams[batch])
            error_logits = self._predict(symbols, slots)[-1] * (
                1 - 2 * _BYTE_BITS.take(symbols, 0)
            )
            lengths[batch] = (
                np.maximum(error_logits, 0) + np.log1p(np.exp(-np.abs(error_logits)))
            ).sum(1, np.float64)
        return lengths / np.log(2)

    def learn(
        self,
        ngrams: np.ndarray,
        frequencies: np.ndarray,
        grad_sq_sums: tuple[np.ndarray, np.ndarray],
    ) -> None:
        """Run gradient descent on the next block's code length. Call this before ``count`` for the same block.

        This order trains the mixer on counts that do not yet include the block. ``grad_sq_sums`` holds the
        AdaGrad accumulators (running sums of squared gradients) for the weights and the corrections.
        """
        num_batches = -(-len(ngrams) // _GRAMS_PER_UPDATE)
        for offset in range(num_batches):
            symbols, slots = self._slots(ngrams[offset::num_batches])
            inputs, gates, mixed, apm_bins, refined = self._predict(symbols, slots)
            bits = _BYTE_BITS.take(symbols, 0)
            freqs = frequencies[offset::num_batches, None].astype(np.float32)
            error = (bits - _sigmoid(mixed)) * freqs
            grads = [
                np.bincount(gates.ravel(), (error * logits).ravel(), _LEVELS**2)
                for logits in inputs
            ]
            _adagrad_step(
                self.weights, np.array(grads), grad_sq_sums[0], _LEARNING_RATE
            )
            grads = np.bincount(
                apm_bins.ravel(),
                ((bits - _sigmoid(refined)) * freqs).ravel(),
                len(self.corrections),
            )
            _adagrad_step(
                self.corrections, grads, grad_sq_sums[1], _REFINE_LEARNING_RATE
            )

    def count(self, ngrams: np.ndarray, frequencies: np.ndarray) -> None:
        """Add the n-grams to the counts, allocating lines for unseen contexts."""
        keys = line_keys(self.orders, ngrams).ravel()
        if len(new_keys := pd.unique(keys[self.lines.get_indexer(keys) < 0])):
            self.lines = pd.Index(np.concatenate([self.lines, new_keys]))
            self.counts = np.pad(self.counts, ((0, 16 * len(new_keys)), (0, 0)))
        for start in range(0, len(ngrams), _NGRAM_BATCH_SIZE):
            symbols, slots = self._slots(ngrams[start : start + _NGRAM_BATCH_SIZE])
            increments = np.repeat(
                frequencies[start : start + _NGRAM_BATCH_SIZE].astype(
                    self.counts.dtype
                ),
                8,
            )
            for indices in 2 * slots + _BYTE_BITS.take(symbols, 0):
                np.add.at(self.counts.ravel(), indices.ravel(), increments)

    def drain(self) -> tuple[np.ndarray, np.ndarray]:
        """Reset the counts and return the distinct n-grams counted so far, with their frequencies."""
        keys = self.lines.to_numpy()
        max_order = self.orders[-1]
        max_order_lines = np.flatnonzero(
            (keys >> 8 * max_order + 5 == 1) & (keys & 31 > 0)
        )
        nibble_counts = self.counts.reshape(-1, COUNTS_PER_LINE)[
            max_order_lines + 1, 16:
        ]
        rows, low_nibbles = np.nonzero(nibble_counts)
        keys = keys[max_order_lines[rows]]
        symbols = (keys & 31) - 1 << 4 | low_nibbles
        self.lines, self.counts = pd.Index([], np.int64), self.counts[:16].copy()
        return (
            symbols << 8 * max_order | keys >> 5 & (1 << 8 * max_order) - 1,
            nibble_counts[rows, low_nibbles],
        )

    def _slots(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's last byte and the slot index for each (predictor, n-gram, bit)."""
        symbols = (ngrams >> 8 * self.orders[-1]).view(np.int64)
        keys = line_keys(self.orders, ngrams)
        line_indices = self.lines.get_indexer(keys.ravel()).reshape(keys.shape) + 1
        return symbols, np.repeat(line_indices << 4, 4, 2) + _SLOT_OFFSETS.take(
            symbols, 0
        )

    def _predict(
        self, symbols: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the predictor log-odds, gate index, mixed log-odds, APM bin and refined log-odds for each bit."""
        bit_counts = self.counts.take(slots, 0).astype(np.float32, copy=False)
        zeros = bit_counts[..., 0]
        ones = bit_counts[..., 1]
        inputs = np.log((ones + _PRIOR) / (zeros + _PRIOR))
        levels = np.minimum((np.frexp(zeros[-2:] + ones[-2:])[1] + 1) >> 1, _LEVELS - 1)
        gates = (levels[0] * _LEVELS + levels[-1]).astype(np.intp)
        mixed = (self.weights.take(gates, 1) * inputs).sum(0)
        apm_bins = _BIT_PREFIXES.take(symbols, 0) * _STEPS + np.clip(
            mixed + _STEPS // 2, 0, _STEPS - 1
        ).astype(np.intp)
        return inputs, gates, mixed, apm_bins, mixed + self.corrections.take(apm_bins)


def line_keys(orders: tuple[int, ...], ngrams: np.ndarray) -> np.ndarray:
    """Return the line key for each predictor, n-gram and nibble of the n-gram's last byte.

    A key packs a leading 1, the context bytes and a five-bit suffix. The suffix is 0 when predicting the high
    nibble, and the high nibble plus one when predicting the low nibble.
    """
    max_order = orders[-1]
    suffixes = np.stack([np.zeros_like(ngrams), (ngrams >> 8 * max_order + 4) + 1], 1)
    contexts = np.stack(
        [
            ngrams >> 8 * (max_order - order) & (1 << 8 * order) - 1 | 1 << 8 * order
            for order in orders
        ]
    )
    return (contexts[..., None] << 5 | suffixes).view(np.int64)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _adagrad_step(
    params: np.ndarray, grads: np.ndarray, grad_sq_sum: np.ndarray, learning_rate: float
) -> None:
    grad_sq_sum += grads * grads
    params += learning_rate * grads / np.sqrt(grad_sq_sum + 1)
