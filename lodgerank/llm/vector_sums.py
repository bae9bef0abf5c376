"""Sum fixed-size vectors computed per partition, such as hashed counts over a corpus.

Vectors are shuffled as sparse slices and summed by a two-level tree aggregation. With a million input
partitions, a task reads at most about a thousand partial sums per slice. Only the final sums are collected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgerank.llm.columns import limit_arrow_batch_size, to_utf8

_SLICE_SIZE = 1 << 14
_FAN_IN = 1024
_SLICE_KEYS = ("branch", "vector", "start")
_SLICE_SCHEMA = "branch long, vector long, start long, positions binary, values binary"


def sum_over_texts(
    docs: DataFrame,
    compute_vectors: Callable[[Iterator[pa.Array]], Sequence[np.ndarray]],
    totals: Sequence[np.ndarray],
) -> None:
    """Apply ``compute_vectors`` to each partition's UTF-8 text batches and add the results to ``totals`` in place."""

    def emit_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        branch = TaskContext.get().partitionId() // _FAN_IN
        for vector_id, vector in enumerate(
            compute_vectors(batch.column(0) for batch in batches)
        ):
            for start in range(0, len(vector), _SLICE_SIZE):
                if (vector_slice := vector[start : start + _SLICE_SIZE]).any():
                    yield _packed((branch, vector_id, start), vector_slice)

    branch_sums = _sum_slices_by_key(
        limit_arrow_batch_size(docs)
        .select(to_utf8())
        .mapInArrow(emit_partial_sums, _SLICE_SCHEMA)
    )
    final_sums = _sum_slices_by_key(
        branch_sums.withColumn("branch", F.lit(0).cast("long"))
    )
    for (_, vector_id, start), positions, values in _decode_slices(
        final_sums.toArrow().to_batches()
    ):
        totals[vector_id][start : start + _SLICE_SIZE][positions] += values


def _sum_slices_by_key(slices: DataFrame) -> DataFrame:
    return (
        slices.repartition(*_SLICE_KEYS)
        .sortWithinPartitions(*_SLICE_KEYS)
        .mapInArrow(_sum_partition_slices, _SLICE_SCHEMA)
    )


def _sum_partition_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for key, group in groupby(_decode_slices(batches), lambda row: row[0]):
        total = np.zeros(_SLICE_SIZE)
        for _, positions, values in group:
            total[positions] += values
        yield _packed(key, total)


def _packed(key: tuple, vector_slice: np.ndarray) -> pa.RecordBatch:
    positions = np.flatnonzero(vector_slice).astype(np.uint16)
    payload = {
        "positions": positions.tobytes(),
        "values": vector_slice[positions].astype(np.float64).tobytes(),
    }
    return pa.RecordBatch.from_pylist([dict(zip(_SLICE_KEYS, key)) | payload])


def _decode_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row in zip(*batch.columns):
            *key, positions, values = (scalar.as_py() for scalar in row)
            yield tuple(key), np.frombuffer(positions, np.uint16), np.frombuffer(
                values, np.float64
            )
