"""Detect benchmark contamination in training documents using Wu-Manber multi-pattern search."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgerank.llm.arrays import merge_spans, concat_ranges, iter_text_blocks
from lodgerank.llm.bloom import BloomFilter
from lodgerank.llm.columns import add_fields, arrow_struct, total_text_bytes, to_utf8
from lodgerank.llm.wu_manber import WuManber
from lodgerank.operators.groups import Grouping
from lodgerank.operators.lookup import LookupTable, join_lookups
from lodgerank.sources.scratch import materialize

RESULT_SCHEMA = "n_words long, n_hit long, hits array<struct<start: long, end: long>>, item_ids array<string>"
MAX_SHARD_BYTES = 1 << 22

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_SEARCH_BLOCK_BYTES = 1 << 21


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_shard_bytes: int = MAX_SHARD_BYTES,
) -> DataFrame:
    """Flag the spans of each document that match ``window`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and non-ASCII characters,
    with A-Z lowercased. A non-empty item shorter than ``window`` is a single window. Adds ``n_words``, ``n_hit``,
    ``hits`` (merged, half-open ranges of word indices) and ``item_ids`` (sorted strings).

    The search tables are sent to every task, so the benchmark size is checked first. A benchmark of up to
    ``max_shard_bytes`` needs one pass and no shuffle. A larger one is split into shards of that size, with one
    pass per shard, and only rows that may have a match are shuffled.

    Null texts have no words, and long texts are not truncated. Items sharing an id count as one item, and a null
    id becomes the empty string. Rows of ``docs`` are neither dropped nor merged. An empty benchmark matches nothing.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    items = benchmark.select(
        to_utf8("item_id").cast("string").alias("item_id"), to_utf8().alias("text")
    ).distinct()
    if (
        total_text_bytes(
            items.select(F.concat(to_utf8("item_id"), "text").alias("text"))
        )
        <= max_shard_bytes
    ):
        return _search_documents(docs, items, window)

    keyed = docs.select(F.sha2(to_utf8(), 256).alias("key"), "text")
    shard_results = (
        _search_documents(keyed, shard, window).filter("n_hit > 0")
        for shard in _shard_benchmark(items, max_shard_bytes)
    )
    matches = reduce(
        DataFrame.union,
        (materialize(df.select("key", "hits", "item_ids")) for df in shard_results),
    ).distinct()
    matches_by_key = matches.groupBy("key").agg(
        *(F.flatten(F.collect_list(name)).alias(name) for name in ("hits", "item_ids"))
    )
    rows = docs.select(F.struct("*").alias("row"), F.sha2(to_utf8(), 256).alias("key"))
    joined = _join_matches(rows, materialize(matches_by_key))
    row = (
        F.col("row")
        .withField("hits", F.col("hits"))
        .withField("item_ids", F.col("item_ids"))
    )
    rows = joined.select(row.alias("row")).select("row.*")
    return add_fields(
        rows,
        RESULT_SCHEMA,
        partial(_merge_shard_results, arrow_struct(RESULT_SCHEMA)),
        to_utf8(),
        F.col("hits"),
        F.col("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows in which ``find_contamination`` finds no match, unchanged."""
    flagged = find_contamination(
        docs.select(F.struct("*").alias("row"), "text"), benchmark, window
    )
    return flagged.filter("n_hit = 0").select("row.*")


def _join_matches(rows: DataFrame, matches: DataFrame) -> DataFrame:
    """Left-join matches to rows on ``key``. The lookup is salted for duplicate texts and excludes the text itself."""
    unmatched, candidates = BloomFilter.build(matches, "key").split(rows)
    numbered = materialize(
        candidates.withColumn("row_no", F.monotonically_increasing_id())
    )
    row_matches = join_lookups(
        numbered.select("key", "row_no"),
        LookupTable.from_stored(matches, ["key"]),
        how="inner",
    )
    return numbered.join(row_matches.drop("key"), "row_no", "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def _shard_benchmark(items: DataFrame, max_bytes: int) -> Iterator[DataFrame]:
    """Yield benchmark shards, each exceeding ``max_bytes`` by less than the size of one item."""
    sized = items.withColumn("size", F.octet_length("item_id") + F.octet_length("text"))
    with_offsets = Grouping().accumulate(sized, ["item_id", "text"], "size")
    sharded = materialize(
        with_offsets.selectExpr(
            "item_id", "text", f"size_before div {max_bytes} AS shard"
        )
    )
    for (shard,) in sharded.select("shard").distinct().collect():
        yield sharded.filter(F.col("shard") == shard).drop("shard")


def _search_documents(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    return add_fields(
        docs,
        RESULT_SCHEMA,
        _WindowMatcher(items.collect(), window, arrow_struct(RESULT_SCHEMA)).search,
        to_utf8(),
    )


def _join_and_pad_words(words: list[bytes]) -> bytes:
    """Join words with single spaces and pad both ends, so byte matches align with word boundaries."""
    return b" ".join([b"", *words, b""])


def _summarize_hits(
    n_words: int, starts: np.ndarray, ends: np.ndarray, item_ids: Iterable[str]
) -> tuple:
    starts, ends = merge_spans(starts, ends)
    return (
        n_words,
        int((ends - starts).sum()),
        list(zip(starts.tolist(), ends.tolist())),
        sorted(set(item_ids)),
    )


class _WindowMatcher:
    """Searches for the distinct word windows of benchmark items and maps each match to the items containing it."""

    def __init__(
        self, items: list[tuple[str, bytes]], window: int, result: pa.StructType
    ) -> None:
        self._result = result
        self._item_ids = [item_id for item_id, _ in items]
        pattern_to_id: dict[bytes, int] = {}
        patterns_by_item = []
        for _, text in items:
            words = bytes(text).translate(_NORMALIZATION_TABLE).split()
            padded, space_offsets = _join_and_pad_words(words), [
                0,
                *accumulate(len(word) + 1 for word in words),
            ]
            bounds = (
                zip(space_offsets, space_offsets[min(window, len(words)) :])
                if words
                else ()
            )
            item_patterns = {
                pattern_to_id.setdefault(padded[start : end + 1], len(pattern_to_id))
                for start, end in bounds
            }
            patterns_by_item.append(np.fromiter(item_patterns, np.int64))
        patterns = np.concatenate([np.zeros(0, np.int64), *patterns_by_item])
        self._owners = np.repeat(
            np.arange(len(items)), [len(ids) for ids in patterns_by_item]
        )[np.argsort(patterns)]
        self._owner_counts = np.bincount(patterns)
        self._first_owners = np.cumsum(self._owner_counts) - self._owner_counts
        self._searcher = WuManber(list(pattern_to_id))

    def search(self, texts: pa.Array) -> pa.Array:
        blocks = (
            texts[block.rows].to_pylist()
            for block in iter_text_blocks(texts, _SEARCH_BLOCK_BYTES)
        )
        return pa.array(
            [row for block in blocks for row in self._search_block(block)], self._result
        )

    def _search_block(self, texts: list[bytes]) -> Iterator[tuple]:
        padded = [
            _join_and_pad_words(text.translate(_NORMALIZATION_TABLE).split())
            for text in texts
        ]
        # Matches cannot span texts: adjacent texts are separated by two spaces, which no pattern contains.
        starts, patterns = self._searcher.search(b"".join(padded))
        offsets = [0, *accumulate(map(len, padded))]
        first_hit_indices = np.searchsorted(starts, offsets).tolist()
        for text, offset, hit_slice in zip(
            padded, offsets, map(slice, first_hit_indices, first_hit_indices[1:])
        ):
            if hit_slice.start == hit_slice.stop:
                yield text.count(b" ") - 1, 0, [], []
                continue
            space_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) == 32) + offset
            bounds = np.searchsorted(
                space_offsets,
                [
                    starts[hit_slice],
                    starts[hit_slice] + self._searcher.lengths[patterns[hit_slice]] - 1,
                ],
            )
            matched_patterns = np.unique(patterns[hit_slice])
            item_indices = np.unique(
                self._owners[
                    concat_ranges(
                        self._first_owners[matched_patterns],
                        self._owner_counts[matched_patterns],
                    )
                ]
            )
            yield _summarize_hits(
                len(space_offsets) - 1,
                *bounds,
                (self._item_ids[index] for index in item_indices),
            )


def _merge_shard_results(
    result: pa.StructType, texts: pa.Array, hits: pa.Array, item_ids: pa.Array
) -> pa.Array:
    """Merge the matches from all shards into one result per text."""

    def merge_row(text: pa.Scalar, spans: pa.Scalar, ids: pa.Scalar) -> tuple:
        bounds = np.array(
            [[span["start"], span["end"]] for span in spans.as_py() or []], np.int64
        ).reshape(-1, 2)
        return _summarize_hits(
            len(text.as_py().translate(_NORMALIZATION_TABLE).split()),
            *bounds.T,
            ids.as_py() or [],
        )

    return pa.array(map(merge_row, texts, hits, item_ids), result, size=len(texts))
