"""Context-mixing model counts, stored as a Spark table that grows with the number of distinct contexts in the corpus.

Each row has a context key (``line``) and ``followers``: how often each of the 16 nibble values followed that context.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgerank.llm.bit_mixer import BitMixer, line_keys

_NGRAMS_PER_CHUNK = 1 << 14


def count_lines(ngrams: DataFrame, orders: tuple[int, ...]) -> DataFrame:
    """Build the context table for all orders from a corpus's n-gram counts (``gram``, ``count``)."""

    def explode_nibbles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_ngrams = batch["gram"].to_numpy()
            counts = batch["count"].to_numpy()
            symbols = batch_ngrams >> 8 * orders[-1]
            columns = (
                line_keys(orders, batch_ngrams),
                np.stack([symbols >> 4, symbols & 15], 1),
                counts[:, None],
            )
            yield pa.record_batch(
                [col.ravel() for col in np.broadcast_arrays(*columns)],
                ["line", "half", "count"],
            )

    nibble_counts = F.array(
        *(F.expr(f"sum(if(half = {nibble}, count, 0))") for nibble in range(16))
    )
    exploded = ngrams.mapInArrow(explode_nibbles, "line long, half long, count long")
    return exploded.groupBy("line").agg(nibble_counts.alias("followers"))


def load_lines(mixer: BitMixer, context_rows: pa.Table) -> BitMixer:
    """Return a mixer with the same weights and the counts from the given context table rows."""
    nibble_counts = (
        context_rows["followers"].combine_chunks().flatten().to_numpy().reshape(-1, 16)
    )
    return mixer.with_lines(context_rows["line"].to_numpy(), nibble_counts)


def add_ngram_costs(
    mixer: BitMixer, context_table: DataFrame, ngrams: DataFrame
) -> DataFrame:
    """Add ``bits``, the code length of the last byte, to each distinct ``gram`` and its ``count``.

    N-grams are hash-partitioned into chunks by their longest context, which at most 256 of them share. Each chunk
    deduplicates its lookup keys before the join, so short contexts shared by most n-grams do not become hot keys.
    """

    def get_lookup_keys(chunk: pa.Table) -> pa.Table:
        keys = np.unique(line_keys(mixer.orders, chunk["gram"].to_numpy()))
        return pa.table(
            {"asker": np.full(len(keys), chunk["chunk"][0].as_py()), "line": keys}
        )

    def compute_costs(chunk: pa.Table, context_rows: pa.Table) -> pa.Table:
        bits = load_lines(mixer, context_rows).code_lengths(chunk["gram"].to_numpy())
        return pa.table({"gram": chunk["gram"], "count": chunk["count"], "bits": bits})

    context = F.col("gram").bitwiseAND((1 << 8 * mixer.orders[-1]) - 1)
    chunks = ngrams.withColumn(
        "chunk", F.pmod(F.xxhash64(context), ngrams.count() // _NGRAMS_PER_CHUNK + 1)
    ).groupBy("chunk")
    joined = chunks.applyInArrow(get_lookup_keys, "asker long, line long").join(
        context_table.hint("merge"), "line"
    )
    return chunks.cogroup(joined.groupBy("asker")).applyInArrow(
        compute_costs, "gram long, count long, bits double"
    )
