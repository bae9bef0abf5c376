"""A word unigram model with add-one (Laplace) smoothing, used as a baseline for language model scores."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgerank.llm.arrays import iter_text_blocks, hash_words
from lodgerank.llm.columns import (
    add_fields,
    arrow_struct,
    limit_arrow_batch_size,
    to_utf8,
)
from lodgerank.sources.scratch import materialize

_LOOKUP_SCHEMA = "n_words long, n_known long, log_counts double, rare array<long>"
_WORD_BUFFER_SIZE = 1 << 22


@dataclass(frozen=True)
class UnigramModel:
    """A unigram model backed by a materialized table of word ``counts``, keyed by 64-bit hash.

    Texts are split on ASCII whitespace, A to Z is lower-cased, and each text adds one end-of-text token.
    """

    counts: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int

    @classmethod
    def fit(cls, docs: DataFrame) -> UnigramModel:
        """Count the tokens of every text in full. Null texts are treated as empty, and duplicate rows each count."""
        partial_counts = (
            limit_arrow_batch_size(docs)
            .select(to_utf8())
            .mapInArrow(_count_words, "word long, count long")
        )
        counts = materialize(
            partial_counts.repartition("word")
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
        )
        (total_words, vocab_size), num_docs = (
            counts.agg(F.sum("count"), F.count("*")).first(),
            docs.count(),
        )
        return cls(
            counts, num_docs, (total_words or 0) + num_docs, vocab_size + bool(num_docs)
        )

    def score(self, docs: DataFrame, max_broadcast_words: int = 1 << 20) -> DataFrame:
        """Replace ``text`` with ``n_tokens``, ``n_known`` and ``base_score``, the sum of token log10 probabilities.

        Counts for at most ``max_broadcast_words`` of the most frequent words are broadcast, as they would be hot
        join keys. The remaining words use a shuffle join. Returns one row per input row.
        """
        frequent = docs.sparkSession.sparkContext.broadcast(
            self._most_frequent(max_broadcast_words)
        )
        lookup_counts = partial(
            _lookup_word_counts, arrow_struct(_LOOKUP_SCHEMA), frequent
        )
        nested_df = docs.select(
            F.struct("*")
            .withField("n_tokens", F.lit(0))
            .dropFields("text")
            .alias("row"),
            "text",
        )
        enriched_df = add_fields(
            nested_df, _LOOKUP_SCHEMA, lookup_counts, to_utf8()
        ).drop("text")
        indexed_df = materialize(
            enriched_df.withColumn("row_no", F.monotonically_increasing_id())
        )

        rare_counts = indexed_df.select("row_no", F.explode("rare").alias("word")).join(
            self.counts, "word"
        )
        rare_aggs = F.expr("count(*) AS rare_known"), F.expr(
            "sum(log10(count + 1)) AS rare_logs"
        )
        n_tokens = F.col("n_words") + 1
        n_known = F.expr("n_known + coalesce(rare_known, 0)") + int(self.texts > 0)
        log_count_sum = F.expr("log_counts + coalesce(rare_logs, 0)") + math.log10(
            self.texts + 1
        )
        base_score = log_count_sum - n_tokens * math.log10(
            self.tokens + self.distinct_tokens + 1
        )
        row = F.col("row").withField("n_tokens", n_tokens).withField("n_known", n_known)
        scored_df = indexed_df.drop("rare").join(
            rare_counts.groupBy("row_no").agg(*rare_aggs), "row_no", "left"
        )
        return scored_df.select(
            row.withField("base_score", base_score).alias("row")
        ).select("row.*")

    def _most_frequent(self, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the words and counts above the lowest count threshold that keeps at most ``limit`` words."""
        # Safe to collect: there are fewer than sqrt(2 * tokens) distinct counts.
        histogram = (
            self.counts.groupBy("count")
            .agg(F.count("*").alias("words"))
            .toArrow()
            .sort_by("count")
        )
        words_at_or_above = np.cumsum(histogram["words"].to_numpy()[::-1])[::-1]
        threshold = int(
            histogram["count"].to_numpy()[words_at_or_above > limit].max(initial=0)
        )
        frequent = self.counts.where(F.col("count") > threshold).toArrow()
        return frequent["word"].to_numpy(), frequent["count"].to_numpy()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(parts: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            pc.value_counts(pa.chunked_array(parts, pa.int64())).flatten(),
            ["word", "count"],
        )

    buffer, buffer_size = [], 0
    for block in (
        block for batch in batches for block in iter_text_blocks(batch.column(0))
    ):
        buffer.append(hash_words(block)[0].view(np.int64))
        buffer_size += len(buffer[-1])
        if buffer_size >= _WORD_BUFFER_SIZE:
            yield aggregate_counts(buffer)
            buffer, buffer_size = [], 0
    if buffer_size:
        yield aggregate_counts(buffer)


def _lookup_word_counts(
    result: pa.StructType, frequent: Broadcast, texts: pa.Array
) -> pa.Array:
    words, counts = frequent.value
    index = pd.Index(words)
    word_log_counts = np.append(np.log10(counts + 1), 0.0)
    parts = [pa.array([], result)]
    for block in iter_text_blocks(texts):
        hashes, offsets = hash_words(block)
        vocab_indices = index.get_indexer(hashes.view(np.int64))
        n_words = np.diff(offsets)
        rare_indices = np.flatnonzero(vocab_indices < 0)
        rare_offsets = np.searchsorted(rare_indices, offsets)
        log_counts = np.bincount(
            np.repeat(np.arange(len(n_words)), n_words),
            word_log_counts[vocab_indices],
            len(n_words),
        )
        rare_words = pa.ListArray.from_arrays(
            rare_offsets, hashes.view(np.int64)[rare_indices], result.field("rare").type
        )
        fields = [
            n_words,
            n_words - np.diff(rare_offsets),
            log_counts.astype(np.float64),
            rare_words,
        ]
        parts.append(pa.StructArray.from_arrays(fields, type=result))
    return pa.concat_arrays(parts)
