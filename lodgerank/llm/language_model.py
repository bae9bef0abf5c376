"""Score documents by how well they compress under a context-mixing model trained on a corpus."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgerank.limits import MAX_BROADCAST_CELLS
from lodgerank.llm.arrays import (
    sliding_uint64,
    run_lengths,
    run_starts,
    count_distinct_values,
    iter_text_blocks,
)
from lodgerank.llm.bit_mixer import COUNTS_PER_LINE, MAX_ORDER, BitMixer
from lodgerank.llm.columns import (
    add_fields,
    arrow_struct,
    limit_arrow_batch_size,
    to_utf8,
)
from lodgerank.llm.context_table import count_lines, add_ngram_costs, load_lines
from lodgerank.sources.scratch import materialize

RESULT_SCHEMA = "score double, bits double, bits_per_byte double"

# Sentinel bytes that never occur in UTF-8: one pads the context before a text, and the other marks its end.
_START, _END = b"\xfe", b"\xff"
_FIRST_BLOCK, _BLOCK = 1 << 8, 1 << 21
_ROW_BITS = 16
_GRAMS_COUNTED, _GRAMS_COMBINED = 1 << 17, 1 << 21
# Tasks flush their 32-bit counts before they can overflow.
_TASK_BYTES = 1 << 31


@dataclass(frozen=True)
class ContextMixingModel:
    """A byte-level language model. Texts are ASCII-lowercased, whitespace-normalized and given an end marker.

    ``mixer`` holds the counts if they are small enough to broadcast. Otherwise they are all stored in the
    materialized ``lines`` table.
    """

    mixer: BitMixer
    lines: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        orders: Sequence[int] = range(5),
        *,
        task_lines: int = 1 << 20,
    ) -> ContextMixingModel:
        """Train online in a single pass over the full texts, with one predictor per context length in ``orders``.

        Each task processes its texts in exponentially growing blocks. Counts are then summed across tasks, and
        weights are averaged in proportion to the bytes processed, so the weights depend slightly on partitioning.
        A task that exceeds ``task_lines`` lines flushes its counts early, then keeps its weights and continues as if
        starting a new partition. Every context in the corpus gets its own exact counts, regardless of cardinality.
        Null texts are treated as empty, and rows are not deduplicated.
        """
        orders = tuple(sorted(set(orders)))
        if not orders or orders[0] < 0 or orders[-1] > MAX_ORDER:
            raise ValueError(f"orders must be from 0 to {MAX_ORDER}")
        texts = limit_arrow_batch_size(docs).select(to_utf8())
        partial_sums = texts.mapInArrow(
            partial(_train_partition, orders, task_lines), "key long, value double"
        )
        sums = materialize(
            partial_sums.repartition("key")
            .groupBy("key")
            .agg(F.sum("value").alias("value"))
        )
        mixer = BitMixer.blank(orders)
        if len(
            totals := sums.filter("key < 0")
            .toArrow()
            .sort_by("key")["value"]
            .to_numpy()
        ):
            mixer.weights.ravel()[:], mixer.corrections[:] = np.split(
                totals[:-1] / totals[-1], [mixer.weights.size]
            )
        grams = sums.filter("key >= 0").selectExpr(
            "key AS gram", "bigint(value) AS count"
        )
        lines = materialize(count_lines(grams, orders))
        if lines.count() * (COUNTS_PER_LINE + 1) > MAX_BROADCAST_CELLS.of(docs):
            return cls(mixer, lines)
        return cls(load_lines(mixer, lines.toArrow()))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (log10 probability), ``bits`` (code length) and ``bits_per_byte`` for each full text.

        The end marker counts as one byte and is the only cost of a null or empty text. Scoring does not update the
        model, so identical texts get the same score. A model fitted on empty input gives 8 bits per byte. Rows are
        neither dropped nor merged.
        """
        if self.lines is not None:
            return self._score_by_table(docs)
        mixer_broadcast = docs.sparkSession.sparkContext.broadcast(vars(self.mixer))
        score = partial(_score, arrow_struct(RESULT_SCHEMA), self.mixer.orders[-1])
        return add_fields(
            docs,
            RESULT_SCHEMA,
            lambda texts: score(BitMixer(**mixer_broadcast.value).code_lengths, texts),
            to_utf8(),
        )

    def _score_by_table(self, docs: DataFrame) -> DataFrame:
        """Compute the cost of each distinct n-gram once, then sum the costs per text.

        Costs of the most frequent n-grams are broadcast to avoid hot join keys. The remaining costs are joined.
        """
        history = self.mixer.orders[-1]
        text = to_utf8("row.text").alias("text")
        result_type = arrow_struct(RESULT_SCHEMA)
        rows = limit_arrow_batch_size(docs).select(F.struct("*").alias("row"))
        rows = materialize(rows.withColumn("row_no", F.monotonically_increasing_id()))
        partial_counts = rows.select(text).mapInArrow(
            partial(_count_ngrams, history), "gram long, count long"
        )
        grams = materialize(
            partial_counts.repartition("gram")
            .groupBy("gram")
            .agg(F.sum("count").alias("count"))
        )
        costs = materialize(add_ngram_costs(self.mixer, self.lines, grams))

        is_rare = F.col("count") <= (
            threshold := _rare_count_threshold(grams, MAX_BROADCAST_CELLS.of(docs) // 2)
        )
        frequent_costs = (
            costs.filter(~is_rare).select("gram", "bits").toArrow().sort_by("gram")
        )
        frequent = docs.sparkSession.sparkContext.broadcast(
            (frequent_costs["gram"].to_numpy(), frequent_costs["bits"].to_numpy())
        )
        inputs = [text]
        if threshold:
            emit_rare = partial(_emit_rare_ngrams, history, frequent)
            rare_grams = rows.select("row_no", text).mapInArrow(
                emit_rare, "row_no long, gram long, times long"
            )
            rare_bits = (
                rare_grams.join(costs.filter(is_rare), "gram")
                .groupBy("row_no")
                .agg(F.expr("sum(times * bits) AS rare"))
            )
            rows = rows.join(rare_bits, "row_no", "left")
            inputs = [text, F.expr("coalesce(rare, 0D)")]
        scored = add_fields(
            rows,
            RESULT_SCHEMA,
            partial(
                _score, result_type, history, partial(_lookup_frequent_costs, frequent)
            ),
            *inputs,
        )
        row = F.col("row")
        for field in result_type:
            row = row.withField(field.name, F.col(field.name))
        return scored.select(row.alias("row")).select("row.*")


def _to_byte_stream(texts: pa.Array, history: int) -> tuple[np.ndarray, np.ndarray]:
    """Normalize, frame and concatenate texts, returning the byte stream and each framed text's length."""
    framed = [
        b"".join((_START * history, b" ".join(text.lower().split()), _END))
        for text in texts.to_pylist()
    ]
    return np.frombuffer(b"".join(framed), np.uint8), np.array(
        [len(text) for text in framed]
    )


def _extract_ngrams(
    stream: np.ndarray, sizes: np.ndarray, history: int, chunk: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams that start in ``chunk`` and do not cross a text boundary, and their count per text."""
    starts = np.cumsum(sizes) - sizes
    bounds = np.clip(
        np.stack([starts, starts + sizes - history, starts + sizes]),
        chunk.start,
        chunk.stop,
    )
    valid_counts, skipped_counts = np.diff(bounds, axis=0)
    is_valid = np.repeat(
        np.tile([True, False], len(sizes)),
        np.stack([valid_counts, skipped_counts], 1).ravel(),
    )
    windows = sliding_uint64(stream[chunk.start : chunk.stop + history])[
        : len(is_valid)
    ]
    return (windows & np.uint64((1 << 8 * history + 8) - 1))[is_valid], valid_counts


def _train_partition(
    orders: tuple[int, ...], task_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train on one partition and yield counts keyed by n-gram.

    Negative keys hold the weights and corrections multiplied by the number of bytes processed, followed by that number.
    """

    def to_batch(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([keys, values.astype(np.float64)], ["key", "value"])

    mixer = BitMixer.blank(orders)
    total_bytes = 0
    unflushed_bytes = 0
    squared_gradients = np.zeros(mixer.weights.shape), np.zeros(mixer.corrections.shape)
    for texts in (
        batch.column(0)[block.rows]
        for batch in batches
        for block in iter_text_blocks(batch.column(0), _BLOCK)
    ):
        (stream, sizes), offset = _to_byte_stream(texts, orders[-1]), 0
        while offset < len(stream):
            chunk = range(
                offset,
                offset + min(max(unflushed_bytes // 2, _FIRST_BLOCK), 2 * _BLOCK),
            )
            grams, counts = count_distinct_values(
                _extract_ngrams(stream, sizes, orders[-1], chunk)[0]
            )
            mixer.learn(grams, counts, squared_gradients)
            for start in range(0, len(grams), _GRAMS_COUNTED):
                gram_slice = slice(start, start + _GRAMS_COUNTED)
                mixer.count(grams[gram_slice], counts[gram_slice])
                unflushed_bytes += int(counts[gram_slice].sum())
                if len(mixer.lines) > task_lines or unflushed_bytes > _TASK_BYTES:
                    yield to_batch(*mixer.drain())
                    unflushed_bytes = 0
            offset = chunk.stop
            total_bytes = total_bytes + int(counts.sum())
    if unflushed_bytes:
        yield to_batch(*mixer.drain())
    if total_bytes:
        totals = (
            np.concatenate(
                [mixer.weights.ravel(), mixer.corrections, [1]], dtype=np.float64
            )
            * total_bytes
        )
        yield to_batch(np.arange(-len(totals), 0), totals)


def _count_ngrams(
    history: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def merge_counts(
        partial_counts: list[tuple[np.ndarray, np.ndarray]],
    ) -> pa.RecordBatch:
        grams, counts = map(np.concatenate, zip(*partial_counts))
        order = np.argsort(grams, kind="stable")
        starts = run_starts(grams := grams[order].view(np.int64))
        return pa.record_batch(
            [grams[starts], np.add.reduceat(counts[order], starts)], ["gram", "count"]
        )

    buffer, buffer_size = [], 0
    for texts in (
        batch.column(0)[block.rows]
        for batch in batches
        for block in iter_text_blocks(batch.column(0), _BLOCK)
    ):
        stream, sizes = _to_byte_stream(texts, history)
        for start in range(0, len(stream), 2 * _BLOCK):
            buffer.append(
                count_distinct_values(
                    _extract_ngrams(
                        stream, sizes, history, range(start, start + 2 * _BLOCK)
                    )[0]
                )
            )
            buffer_size += len(buffer[-1][0])
            if buffer_size >= _GRAMS_COMBINED:
                yield merge_counts(buffer)
                buffer, buffer_size = [], 0
    if buffer_size:
        yield merge_counts(buffer)


def _rare_count_threshold(grams: DataFrame, limit: int) -> int:
    """Return the smallest count exceeded by at most ``limit`` n-grams."""
    # The histogram is small enough to collect: there are fewer than sqrt(2 * total bytes) distinct counts.
    histogram = (
        grams.groupBy("count")
        .agg(F.count("*").alias("grams"))
        .toArrow()
        .sort_by("count")
    )
    tail_counts = np.cumsum(histogram["grams"].to_numpy()[::-1])[::-1]
    return int(histogram["count"].to_numpy()[tail_counts > limit].max(initial=0))


def _iter_ngrams_with_rows(
    stream: np.ndarray, sizes: np.ndarray, history: int
) -> Iterator[np.ndarray]:
    """Yield sorted n-grams for each chunk of the stream, with the source row index packed into the low bits."""
    for start in range(0, len(stream), 2 * _BLOCK):
        grams, grams_per_text = _extract_ngrams(
            stream, sizes, history, range(start, start + 2 * _BLOCK)
        )
        grams <<= _ROW_BITS
        grams |= np.repeat(np.arange(len(sizes), dtype=np.uint16), grams_per_text)
        grams.sort()
        yield grams


def _lookup_frequent_costs(
    frequent: Broadcast, grams: np.ndarray, otherwise: float = 0.0
) -> np.ndarray:
    (frequent_grams, bits), grams = frequent.value, grams.view(np.int64)
    if not len(frequent_grams):
        return np.full(len(grams), otherwise)
    indices = np.minimum(
        np.searchsorted(frequent_grams, grams), len(frequent_grams) - 1
    )
    return np.where(frequent_grams[indices] == grams, bits[indices], otherwise)


def _emit_rare_ngrams(
    history: int, frequent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row_numbers, texts in (batch.columns for batch in batches):
        for block in iter_text_blocks(texts, _BLOCK):
            for packed in _iter_ngrams_with_rows(
                *_to_byte_stream(texts[block.rows], history), history
            ):
                rare_packed, counts = count_distinct_values(
                    packed[
                        np.isnan(
                            _lookup_frequent_costs(
                                frequent, packed >> _ROW_BITS, np.nan
                            )
                        )
                    ]
                )
                rows = row_numbers[block.rows].take(rare_packed.astype(np.uint16))
                yield pa.record_batch(
                    [rows, (rare_packed >> _ROW_BITS).view(np.int64), counts],
                    ["row_no", "gram", "times"],
                )


def _score(
    result: pa.StructType,
    history: int,
    code_lengths: Callable[[np.ndarray], np.ndarray],
    texts: pa.Array,
    rare_bits: pa.Array | None = None,
) -> pa.Array:
    bits, lengths = np.zeros((2, len(texts)))
    if rare_bits is not None:
        bits += rare_bits.to_numpy()
    for block in iter_text_blocks(texts, _BLOCK):
        stream, sizes = _to_byte_stream(texts[block.rows], history)
        lengths[block.rows] = sizes - history
        for grams in _iter_ngrams_with_rows(stream, sizes, history):
            rows = grams.astype(np.uint16)
            grams >>= _ROW_BITS
            starts = run_starts(grams)
            costs = np.repeat(
                code_lengths(grams[starts]), run_lengths(starts, len(grams))
            )
            bits[block.rows] += np.bincount(rows, costs, len(sizes))
    return pa.StructArray.from_arrays(
        [-bits * math.log10(2), bits, bits / lengths], type=result
    )
