"""Exact substring deduplication with suffix arrays: remove every long string that occurs earlier in the corpus.

A *window* is ``length`` consecutive bytes of one text. Its *anchor* (minimizer) is the smallest hash of its
byte n-grams, so equal windows have equal anchors. A *passage* is a run of windows that share an anchor.
Anchors partition the corpus into shards of bounded size that can be indexed independently:

1. Shuffle and count only the anchors. A passage whose anchor occurs once cannot have a match.
2. Route the remaining passages to their anchor's shard. For very frequent anchors, route each window by its
   own hash to avoid skew. Each task deduplicates identical passages before the shuffle.
3. Add each shard's passages to a ``SuffixIndex`` in batches, in corpus order.

Hashes are used only for partitioning. Every match is verified by comparing the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgerank.llm.arrays import (
    GOLDEN_RATIO_64,
    TextBlock,
    sliding_uint64,
    merge_spans,
    concat_ranges,
    run_lengths,
    run_starts,
    splitmix64,
    slice_by_weight,
    iter_text_blocks,
)
from lodgerank.llm.columns import add_fields, arrow_struct, total_text_bytes, to_utf8
from lodgerank.llm.suffix_index import SuffixIndex

RESULT_SCHEMA = "kept binary, removed array<struct<start: long, end: long>>"

_POSITION_BITS = 18
_STEP = 1 << (_POSITION_BITS - 1)
_ANCHOR_BUFFER_SIZE = 1 << 20
_PASSAGE_CACHE_SIZE = 1 << 18
_BATCH_WINDOWS = 1 << 13

# Shards are hash-partitioned across tasks, so the load is balanced only if each task gets several.
_SHARDS_PER_TASK = 16

_ANCHOR_SCHEMA = "anchor long, doc_id long, chunk long, copies long"
_PASSAGE_SCHEMA = (
    "shard long, doc_id long, version long, start long, end long, passage binary"
)
_SPAN_SCHEMA = "doc_id long, version long, start long, end long"


@dataclass(frozen=True)
class _RoutingConfig:
    length: int
    shards: int


def deduplicate_substrings(
    docs: DataFrame,
    length: int = 100,
    shard_bytes: int = 1 << 19,
    max_anchor_copies: int = 4096,
) -> DataFrame:
    """Remove from each text every byte covered by a ``length``-byte substring that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one. Occurrences may
    overlap, never cross documents, and are matched against the original input. Adds ``kept``, the remaining UTF-8
    bytes (a removal can split a character), and ``removed``, the merged removed spans as half-open byte offsets.

    Each index covers at most about ``shard_bytes`` of the corpus. An anchor with more than ``max_anchor_copies``
    occurrences is spread over all shards. Neither setting changes the result.

    Null texts are treated as empty, and long texts are never truncated. A row with a null ``doc_id`` is left
    intact and excluded from matching. Duplicate rows count as one document, and each gets the same result.
    Different texts with the same id are ordered by their hash. Empty input returns an empty DataFrame.
    """
    if not 8 <= length <= _STEP:
        raise ValueError(f"length must be from 8 to {_STEP} bytes")
    min_shards = _SHARDS_PER_TASK * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    routing = _RoutingConfig(
        length, max(total_text_bytes(docs) // shard_bytes, min_shards)
    )
    doc_id = F.col("doc_id").cast("long")
    version = F.xxhash64("text")

    # Both joins are left joins on the same key, so they can reuse a single shuffle of the texts.
    spans = (
        docs.select("doc_id", "text")
        .join(_find_repeated_anchors(docs, length, max_anchor_copies), "doc_id", "left")
        .select(
            doc_id,
            version.alias("version"),
            to_utf8().alias("text"),
            "ordinary",
            "frequent",
        )
        .sortWithinPartitions("doc_id")
        .mapInArrow(partial(_route_passages, routing), _PASSAGE_SCHEMA)
        .repartition("shard")
        .sortWithinPartitions("shard", "doc_id", "version", "start")
        .mapInArrow(partial(_match_passages, length), _SPAN_SCHEMA)
    )
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("version", "start", "end")).alias("removed")
    )
    joined = docs.drop("removed").join(spans_by_doc, "doc_id", "left")
    return add_fields(
        joined,
        RESULT_SCHEMA,
        partial(_remove_spans, arrow_struct(RESULT_SCHEMA)),
        to_utf8(),
        version,
        F.col("removed"),
    )


def _find_repeated_anchors(docs: DataFrame, length: int, max_copies: int) -> DataFrame:
    """Return each document's anchors that repeat in the corpus, split into ``ordinary`` and ``frequent``.

    Counts are pre-aggregated onto an anchor's first row in each chunk. Only those rows share a window partition;
    the rest are salted by chunk to avoid skew. The total is then propagated to the other rows of each chunk.
    """
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), to_utf8().alias("text")
    )
    # Sort so that chunks are deterministic across task retries.
    anchors = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        partial(_emit_anchors, length), _ANCHOR_SCHEMA
    )
    anchor_counts = (
        anchors.withColumn("salt", F.when(F.col("copies") == 0, F.col("chunk")))
        .withColumn(
            "copies", F.sum("copies").over(Window.partitionBy("anchor", "salt"))
        )
        .filter("copies != 1")
        .withColumn(
            "frequent",
            F.max("copies").over(Window.partitionBy("anchor", "chunk")) > max_copies,
        )
    )
    return (
        anchor_counts.repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.when(~F.col("frequent"), F.col("anchor"))).alias(
                "ordinary"
            ),
            F.collect_set(F.when(F.col("frequent"), F.col("anchor"))).alias("frequent"),
        )
    )


def _iter_passages(block: TextBlock, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each passage's row, anchor, start offset and window count, one slice of the block at a time."""
    ngram_size = 8 << (max(length // 24, 1).bit_length() - 1)
    ngrams_per_window = length - ngram_size + 1
    for offset in range(0, len(block.data) - length + 1, _STEP):
        data = block.data[offset : offset + _STEP + length - 1]
        hashes = splitmix64(sliding_uint64(data)[:-7] + GOLDEN_RATIO_64)
        width = 8
        while width < ngram_size:
            hashes = (
                hashes[:-width] * (GOLDEN_RATIO_64 + np.uint64(width)) + hashes[width:]
            )
            width = 2 * width

        # Pack the position into the low bits, so ties resolve leftmost and a recurring anchor starts a new passage.
        minimizers, width = (
            hashes >> _POSITION_BITS << _POSITION_BITS
            | np.arange(len(hashes), dtype=np.uint64),
            1,
        )
        while width < ngrams_per_window:
            shift = min(width, ngrams_per_window - width)
            minimizers, width = (
                np.minimum(minimizers[:-shift], minimizers[shift:]),
                width + shift,
            )

        within_text = np.ones(len(minimizers), bool)
        for boundary in (block.offsets[1:-1] - offset).tolist():
            within_text[max(boundary - length + 1, 0) : boundary] = False
        starts = run_starts(minimizers, within_text)
        starts, window_counts = (
            values[within_text[starts]]
            for values in (starts, run_lengths(starts, len(minimizers)))
        )
        rows = np.searchsorted(block.offsets, starts + offset, "right") - 1
        yield rows, (minimizers[starts] >> _POSITION_BITS).view(
            np.int64
        ), starts + offset, window_counts


def _emit_anchors(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk_id = TaskContext.get().partitionId() << 24
    buffer = []
    buffer_size = 0
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        for block in iter_text_blocks(batch["text"], _STEP):
            for rows, anchors, _, _ in _iter_passages(block, length):
                buffer.append((anchors, doc_ids[block.rows][rows]))
                buffer_size += len(anchors)
                if buffer_size >= _ANCHOR_BUFFER_SIZE:
                    yield _aggregate_anchor_counts(buffer, chunk_id)
                    chunk_id = chunk_id + 1
                    buffer = []
                    buffer_size = 0
    if buffer_size:
        yield _aggregate_anchor_counts(buffer, chunk_id)


def _aggregate_anchor_counts(
    parts: list[tuple[np.ndarray, np.ndarray]], chunk_id: int
) -> pa.RecordBatch:
    """Return one row per anchor and document. ``copies`` is the chunk total on an anchor's first row, otherwise 0."""
    anchors, doc_ids = map(np.concatenate, zip(*parts))
    order = np.argsort(anchors, kind="stable")
    group_starts = run_starts(anchors[order])
    copies = np.zeros(len(anchors), np.int64)
    copies[order[group_starts]] = run_lengths(group_starts, len(anchors))
    columns = {
        "anchor": anchors,
        "doc_id": doc_ids,
        "chunk": np.full(len(anchors), chunk_id),
        "copies": copies,
    }
    return pa.record_batch(columns).take(
        np.sort(order[run_starts(anchors[order], doc_ids[order])])
    )


def _route_passages(
    routing: _RoutingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign passages with repeated anchors to shards. Known duplicates are shuffled without their bytes."""
    first_seen: dict[bytes, tuple] = {}
    for batch in batches:
        batch = batch.filter(batch["ordinary"].is_valid())
        for block in iter_text_blocks(batch["text"], _STEP):
            block_batch, data = batch[block.rows], block.data.tobytes()
            ordinary, frequent = (
                block_batch[name].flatten().to_numpy()
                for name in ("ordinary", "frequent")
            )
            for rows, shard_keys, starts, ends in _iter_repeated_passages(
                block, routing.length, ordinary, frequent
            ):
                columns = {
                    "shard": shard_keys % routing.shards,
                    "doc_id": block_batch["doc_id"].to_numpy()[rows],
                    "version": block_batch["version"].to_numpy()[rows],
                    "start": starts - block.offsets[rows],
                    "end": ends - block.offsets[rows],
                }
                if len(first_seen) > _PASSAGE_CACHE_SIZE:
                    first_seen.clear()
                passages = [
                    data[start:end]
                    for start, end in zip(starts.tolist(), ends.tolist())
                ]
                is_first, is_duplicate = _flag_first_and_duplicates(
                    passages, columns, first_seen
                )
                yield pa.record_batch(
                    columns | {"passage": pa.array(passages, pa.binary())}
                ).filter(is_first)
                yield _build_span_only_batch(
                    {name: values[is_duplicate] for name, values in columns.items()},
                    routing.shards,
                )


def _iter_repeated_passages(
    block: TextBlock, length: int, ordinary: np.ndarray, frequent: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row, shard key, start and end: per passage for ordinary anchors, and per window for frequent ones."""
    packed_bytes = sliding_uint64(block.data)
    for rows, anchors, starts, window_counts in _iter_passages(block, length):
        if (mask := np.isin(anchors, ordinary)).any():
            shard_keys = splitmix64(anchors[mask].view(np.uint64)).view(np.int64)
            yield rows[mask], shard_keys, starts[mask], (
                starts + window_counts + length - 1
            )[mask]
        if (mask := np.isin(anchors, frequent)).any():
            window_starts = concat_ranges(starts[mask], window_counts[mask])
            shard_keys = np.zeros(len(window_starts), np.uint64)
            for offset in (*range(0, length - 8, 8), length - 8):
                shard_keys = splitmix64(
                    shard_keys + packed_bytes[window_starts + offset]
                )
            yield np.repeat(rows[mask], window_counts[mask]), shard_keys.view(
                np.int64
            ), window_starts, window_starts + length


def _flag_first_and_duplicates(
    passages: list[bytes | None],
    columns: dict[str, np.ndarray],
    first_seen: dict[bytes, tuple],
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of first occurrences and later duplicates. A passage seen again at the same position is neither."""
    is_first, is_duplicate = np.zeros((2, len(passages)), bool)
    positions = zip(
        *(columns[name].tolist() for name in ("doc_id", "version", "start"))
    )
    for i, (passage, position) in enumerate(zip(passages, positions)):
        first_position = first_seen.get(passage)
        if passage is None or (
            first_position is not None and first_position < position
        ):
            is_duplicate[i] = True
        elif first_position != position:
            is_first[i] = True
            first_seen[passage] = position
    return is_first, is_duplicate


def _build_span_only_batch(
    columns: dict[str, np.ndarray], num_shards: int
) -> pa.RecordBatch:
    """Merge each document's sorted spans where they overlap. They need no index, so they are sharded by ``doc_id``."""
    starts, ends = columns["start"], columns["end"]
    first_indices = run_starts(
        columns["doc_id"], columns["version"], np.cumsum(starts > np.roll(ends, 1))
    )
    merged = {name: values[first_indices] for name, values in columns.items()}
    last_indices = first_indices + run_lengths(first_indices, len(starts)) - 1
    overrides = {
        "shard": merged["doc_id"] % num_shards,
        "end": ends[last_indices],
        "passage": pa.nulls(len(first_indices), pa.binary()),
    }
    return pa.record_batch(merged | overrides)


def _match_passages(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the spans to remove. Passages must be sorted by shard and then in corpus order."""
    current_shard = None
    index = SuffixIndex(length)
    first_seen = {}
    for batch in batches:
        yield batch.filter(batch["passage"].is_null()).select(
            ["doc_id", "version", "start", "end"]
        )
        batch = batch.filter(batch["passage"].is_valid())
        starts = run_starts(batch["shard"].to_numpy())
        for shard_batch in map(
            batch.slice, starts, run_lengths(starts, batch.num_rows)
        ):
            if (shard := shard_batch["shard"][0].as_py()) != current_shard:
                current_shard = shard
                index = SuffixIndex(length)
                first_seen = {}
            spans = shard_batch.select(["doc_id", "version", "start", "end"])
            passages = shard_batch["passage"].to_pylist()
            columns = {name: spans[name].to_numpy() for name in spans.column_names}
            is_first, is_duplicate = _flag_first_and_duplicates(
                passages, columns, first_seen
            )
            yield spans.filter(is_duplicate)
            if is_first.any():
                yield _index_and_match_spans(
                    index,
                    length,
                    list(compress(passages, is_first)),
                    spans.filter(is_first),
                )


def _index_and_match_spans(
    index: SuffixIndex, length: int, passages: list[bytes], spans: pa.RecordBatch
) -> pa.RecordBatch:
    """Index the passages in batches and return a span for each run of previously seen windows."""
    sizes = spans["end"].to_numpy() - spans["start"].to_numpy()
    window_counts = sizes - length + 1
    matched = np.concatenate(
        [
            index.add(
                b"".join(passages[part]),
                concat_ranges(
                    np.cumsum(sizes[part]) - sizes[part], window_counts[part]
                ),
            )
            for part in slice_by_weight(window_counts, _BATCH_WINDOWS)
        ]
    )
    passage_ids = np.repeat(np.arange(len(passages)), window_counts)
    runs = run_starts(passage_ids, matched)
    runs, counts = (
        values[matched[runs]] for values in (runs, run_lengths(runs, len(matched)))
    )
    starts = concat_ranges(spans["start"].to_numpy(), window_counts)[runs]
    matches = spans.select(["doc_id", "version"]).take(passage_ids[runs])
    return matches.append_column("start", pa.array(starts)).append_column(
        "end", pa.array(starts + counts + length - 1)
    )


def _remove_spans(
    result: pa.StructType, texts: pa.Array, versions: pa.Array, spans: pa.Array
) -> pa.Array:
    span_offsets = np.append(0, np.cumsum(spans.value_lengths().fill_null(0)))
    span_versions, span_starts, span_ends = (
        field.to_numpy() for field in spans.flatten().flatten()
    )

    def remove_row_spans(row: int) -> tuple[bytes, list]:
        text = texts[row].as_py()
        span_slice = slice(span_offsets[row], span_offsets[row + 1])
        if span_slice.start == span_slice.stop:
            return text, []
        same_version = span_versions[span_slice] == versions[row].as_py()
        starts, ends = (
            values.tolist()
            for values in merge_spans(
                span_starts[span_slice][same_version],
                span_ends[span_slice][same_version],
            )
        )
        return b"".join(
            text[left:right] for left, right in zip([0, *ends], [*starts, None])
        ), list(zip(starts, ends))

    return pa.array(map(remove_row_spans, range(len(texts))), result, size=len(texts))
