"""Similarity self-join of documents using Jaccard similarity over word shingles.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives are bucketed by MinHash signature band (LSH). Large buckets are split into blocks, and each pair
   of blocks forms a *tile*, so that no task has to load or compare a whole bucket.
3. Within a tile, signatures are compared incrementally, and a pair is pruned once its posterior probability of
   reaching the threshold falls below the tolerance. Each pair is counted only in its first matching band.
4. Texts are joined back only for the remaining candidate pairs, which are verified against their shingle sets.

Pairs are never materialized as rows: each tile emits per-member link counts and a spanning forest of the links.
Counting links in a group of near duplicates requires every tile of its buckets. Finding its connected component does
not: each block is first compared with itself, after which pairs within a bucket's largest component can be skipped.
Joins from buckets or per-set results back to their members are salted, since either key may be heavily skewed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgerank.llm import minhash
from lodgerank.llm.arrays import (
    concat_ranges,
    run_lengths,
    run_starts,
    slice_by_weight,
    rebatch_by_group,
)
from lodgerank.llm.bloom import BloomFilter
from lodgerank.llm.columns import add_fields, arrow_struct, to_utf8
from lodgerank.llm.components import connected_components
from lodgerank.operators.groups import top_n_per_group
from lodgerank.operators.lookup import salted_join
from lodgerank.sources.scratch import materialize

_SKETCH_SCHEMA = "digest binary, size long, signature binary"
_TILE_KEYS = ("bucket", "low_block", "high_block")
_SHINGLES_PER_ROW = 256
_PAIR_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose ``width``-word shingle sets have a similarity of at least ``threshold``.

    Pairs whose posterior probability of reaching the threshold falls below ``tolerance`` are pruned without
    verification. Bands are sized so that the false negative rate at the threshold is at most ``miss_rate``.
    Thresholds too low to meet that rate (below 0.48 by default) are rejected.
    """

    width: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-7
    miss_rate: float = 1e-7

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1 or not 0 <= self.tolerance < 1:
            raise ValueError(f"{self} is out of range")
        minhash.required_bands(self.threshold, self.miss_rate)

    @property
    def bands(self) -> int:
        """Number of LSH bands per signature, always a power of two."""
        return minhash.required_bands(self.threshold, self.miss_rate)


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
    block_rows: int = 1024,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id``, optional ``n_links``, and ``representative_id``.

    ``n_links``, included if ``count_links`` is set, is the number of other documents linked to this one.
    ``class_id`` is the smallest id in its connected component, and ``representative_id`` is the smallest id with an
    identical shingle set. Each block holds about ``block_rows`` documents, fewer if they are long; block size does
    not affect the result.

    Texts are split on ASCII whitespace, with A to Z lowercased, and are never truncated. A text shorter than the
    shingle width forms a single shingle. Null or blank texts have no links. Rows with a null ``doc_id`` are dropped.
    Rows sharing an id are deduplicated, keeping the text with the smallest hash. Other columns are ignored, and
    empty input produces an empty DataFrame.
    """
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("version"),
        to_utf8().alias("text"),
    )
    sketched = add_fields(
        texts,
        _SKETCH_SCHEMA,
        partial(_compute_sketches, arrow_struct(_SKETCH_SCHEMA), similarity.width),
        F.col("text"),
    )
    sketches = materialize(
        top_n_per_group(sketched.drop("text"), ["doc_id"], ["version"], 1, "place")
    )
    sets = materialize(
        sketches.filter("size > 0")
        .groupBy("digest")
        .agg(
            F.min(F.struct("doc_id", "version", "size", "signature")).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("digest", "first.*", "copies")
    )

    members = _bucket_members(sets, similarity.bands, block_rows)
    find_links = partial(_links, similarity, sets, texts)
    block = F.pmod("draw", "blocks")
    paired_blocks = (
        F.sequence(F.lit(0), F.col("blocks") - 1) if count_links else F.array(block)
    )
    links = find_links(_replicate_to_tiles(members, block, paired_blocks))
    roots = connected_components(links.drop("links")).toDF("doc_id", "root")
    if (
        not count_links
        and not (multi_block_members := members.filter("blocks > 1")).isEmpty()
    ):
        extra_links = find_links(_build_unresolved_tiles(multi_block_members, roots))
        roots = connected_components(roots.union(extra_links.drop("links"))).toDF(
            "doc_id", "root"
        )

    link_counts = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    classes = sets.join(link_counts, "doc_id", "left").join(roots, "doc_id", "left")
    classes = materialize(
        classes.select(
            "digest", F.col("doc_id").alias("first_id"), "root", "links", "copies"
        )
    )
    # Blank texts bypass the join: their shared digest would be a hot key, and they have no class to look up.
    non_blank, blank = (
        sketches.filter(condition).select("doc_id", "digest")
        for condition in ("size > 0", "size = 0")
    )
    joined = salted_join(
        non_blank, classes, classes.selectExpr("digest", "copies AS count")
    )
    return joined.unionByName(blank, allowMissingColumns=True).selectExpr(
        "doc_id",
        "coalesce(root, first_id, doc_id) AS class_id",
        *(
            ["coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links"]
            if count_links
            else []
        ),
        "coalesce(first_id, doc_id) AS representative_id",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop near duplicates, keeping the original rows of the smallest ``doc_id`` in each ``jaccard_join`` class.

    Rows with a null ``doc_id`` are kept, and rows sharing an id are kept or dropped together. A Bloom filter limits
    the shuffle to rows that might be dropped.
    """
    classes = jaccard_join(docs, similarity, count_links=False)
    duplicate_ids = materialize(classes.filter("doc_id != class_id").select("doc_id"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long"))
    non_duplicates, candidates = BloomFilter.build(duplicate_ids, "doc_id").split(rows)
    return non_duplicates.select("row.*").union(
        candidates.join(duplicate_ids, "doc_id", "left_anti").select("row.*")
    )


def _compute_sketches(result: pa.StructType, width: int, texts: pa.Array) -> pa.Array:
    rows = (
        (
            hashlib.sha256(shingles).digest()[:16],
            len(shingles),
            minhash.signature(shingles).tobytes(),
        )
        for shingles in minhash.shingle_sets(texts, width)
    )
    return pa.array(rows, result, size=len(texts))


def _bucket_members(sets: DataFrame, bands: int, block_rows: int) -> DataFrame:
    """Assign shingle sets to LSH buckets, dropping buckets with a single member.

    ``load`` is the set's fraction of a block's capacity, and ``blocks`` is the bucket's block count. The low bits of
    a bucket id encode its band. ``draw`` is a hash that assigns members to blocks, independently in each bucket.
    """
    band_bytes = minhash.SIGNATURE_BYTES // bands
    band_hashes = (
        F.xxhash64(F.substring("signature", band_bytes * band + 1, band_bytes))
        for band in range(bands)
    )
    buckets = F.array(
        *(
            band_hash.bitwiseAND(-bands) + band
            for band, band_hash in enumerate(band_hashes)
        )
    )
    weight = F.greatest("size", F.lit(_SHINGLES_PER_ROW))
    entries = sets.select(
        "doc_id", weight.alias("weight"), F.explode(buckets).alias("bucket")
    )

    capacity = block_rows * _SHINGLES_PER_ROW
    num_blocks = F.expr(f"least(count(*), ceil(sum(weight) / {capacity})) AS blocks")
    shared_buckets = materialize(
        entries.groupBy("bucket")
        .agg(F.count("*").alias("rows"), num_blocks)
        .filter("rows > 1")
    )
    columns = (
        "doc_id",
        "bucket",
        "blocks",
        f"weight / {capacity} AS load",
        "xxhash64(doc_id, bucket) AS draw",
    )
    members = salted_join(
        entries,
        shared_buckets.drop("rows"),
        shared_buckets.selectExpr("bucket", "rows AS count"),
        "inner",
    )
    return materialize(members.selectExpr(*columns))


def _replicate_to_tiles(
    members: DataFrame, block: Column, paired_blocks: Column
) -> DataFrame:
    """Replicate each member to every tile formed by its ``block`` and one of ``paired_blocks``."""
    exploded = members.select(
        "doc_id",
        "bucket",
        block.alias("block"),
        F.explode(paired_blocks).alias("other"),
    )
    tile_columns = {
        "low_block": F.least("block", "other"),
        "high_block": F.greatest("block", "other"),
    }
    return exploded.withColumns(tile_columns).drop("other")


def _build_unresolved_tiles(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Build tiles for each bucket's pairs, except those within its largest component, whose blocks are numbered last."""
    with_roots = materialize(
        members.join(roots, "doc_id", "left").withColumn(
            "root", F.coalesce("root", "doc_id")
        )
    )
    component_loads = with_roots.groupBy("bucket", "root").agg(
        F.sum("load").alias("load"), F.count("*").alias("count")
    )
    buckets = component_loads.groupBy("bucket").agg(
        F.max_by("root", "load").alias("largest"),
        F.ceil(F.max("load")).alias("settled"),
        F.ceil(F.sum("load") - F.max("load")).alias("open"),
        F.sum("count").alias("count"),
    )
    unresolved = materialize(buckets.filter("open > 0"))
    in_largest = F.expr("root = largest")
    joined = salted_join(
        with_roots,
        unresolved.drop("count"),
        unresolved.select("bucket", "count"),
        "inner",
    )
    block = F.when(in_largest, F.expr("open + pmod(draw, settled)")).otherwise(
        F.pmod("draw", "open")
    )
    last_block = (
        F.when(in_largest, F.col("open")).otherwise(F.expr("open + settled")) - 1
    )
    return _replicate_to_tiles(joined, block, F.sequence(F.lit(0), last_block))


def _links(
    similarity: SimilarityConfig, sets: DataFrame, texts: DataFrame, tiles: DataFrame
) -> DataFrame:
    """Prune and verify candidate pairs, returning ``links`` and ``root`` for each linked ``doc_id`` in each tile."""
    with_signatures = tiles.join(sets.drop("digest"), "doc_id")
    candidates = materialize(
        _partition_by_tile(with_signatures).mapInArrow(
            partial(_filter_candidate_rows, similarity), with_signatures.schema
        )
    )
    _, candidate_texts = BloomFilter.build(candidates, "doc_id").split(texts)
    with_texts = _partition_by_tile(
        candidates.join(candidate_texts, ["doc_id", "version"])
    )
    return materialize(
        with_texts.mapInArrow(
            partial(_verify_candidates, similarity),
            "doc_id long, links long, root long",
        )
    )


def _partition_by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "block", "doc_id"
    )


def _candidate_pairs(
    similarity: SimilarityConfig, min_matches: tuple[int, ...], tiles: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Yield bounded chunks of the row index pairs that pass pruning, given a batch of complete tiles."""
    bucket, low_block, high_block, block, size = (
        tiles[name].to_numpy() for name in (*_TILE_KEYS, "block", "size")
    )
    signatures = np.frombuffer(
        b"".join(tiles["signature"].to_pylist()), np.uint16
    ).reshape(-1, minhash.NUM_HASHES)
    rows = np.arange(tiles.num_rows)
    bands = (bucket % similarity.bands).astype(np.uint8)

    def get_run_ends(*keys: np.ndarray) -> np.ndarray:
        lengths = run_lengths(run_starts(*keys), tiles.num_rows)
        return np.repeat(np.cumsum(lengths), lengths)

    # In a single-block tile, pair each row with the rows after it. Otherwise, pair the first block with the second.
    first_partner = np.where(
        low_block == high_block,
        rows + 1,
        get_run_ends(bucket, low_block, high_block, block),
    )
    pair_counts = get_run_ends(bucket, low_block, high_block) - first_partner
    for chunk in slice_by_weight(pair_counts, _PAIR_BATCH_SIZE):
        pairs = np.stack(
            [
                np.repeat(rows[chunk], pair_counts[chunk]),
                concat_ranges(first_partner[chunk], pair_counts[chunk]),
            ]
        )
        pairs = minhash.filter_first_shared_band(
            signatures, similarity.bands, bands, pairs
        )
        sizes = size[pairs]
        yield minhash.prune_candidates(
            signatures,
            pairs.compress(sizes.min(0) / sizes.max(0) >= similarity.threshold, 1),
            min_matches,
        )


def _filter_candidate_rows(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    min_matches = minhash.required_matches(similarity.threshold, similarity.tolerance)
    for tiles in rebatch_by_group(batches, _TILE_KEYS):
        is_candidate = np.zeros(tiles.num_rows, bool)
        for pairs in _candidate_pairs(similarity, min_matches, tiles):
            is_candidate[pairs] = True
        yield tiles.filter(is_candidate)


def _verify_candidates(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    min_matches = minhash.required_matches(similarity.threshold, similarity.tolerance)
    for tiles in rebatch_by_group(_deduplicate_tile_rows(batches), _TILE_KEYS):
        starts = run_starts(*(tiles[name].to_numpy() for name in _TILE_KEYS))
        tile_slices = map(tiles.slice, starts, run_lengths(starts, tiles.num_rows))
        yield pa.concat_batches(
            [_tile_links(similarity, min_matches, tile) for tile in tile_slices]
        )


def _deduplicate_tile_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop duplicate rows within each tile caused by repeated input rows."""
    last_key = (0,) * len(_TILE_KEYS) + (None,)
    for batch in batches:
        keys = [batch[name].to_numpy() for name in (*_TILE_KEYS, "doc_id")]
        unique_indices = run_starts(*keys)[
            int(tuple(key[0] for key in keys) == last_key) :
        ]
        last_key = tuple(key[-1] for key in keys)
        yield (
            batch
            if len(unique_indices) == batch.num_rows
            else batch.take(unique_indices)
        )


def _tile_links(
    similarity: SimilarityConfig, min_matches: tuple[int, ...], tile: pa.RecordBatch
) -> pa.RecordBatch:
    """Return each linked row's link count, weighted by ``copies``, and its component's smallest id within the tile."""
    doc_ids, size, copies = (
        tile[name].to_numpy() for name in ("doc_id", "size", "copies")
    )
    pairs = np.hstack(list(_candidate_pairs(similarity, min_matches, tile)))
    overlap = minhash.intersection_sizes(
        list(minhash.shingle_sets(tile["text"], similarity.width)), pairs
    )
    pairs = pairs.compress(
        overlap / (size[pairs].sum(0) - overlap) >= similarity.threshold, 1
    )

    src, dst = pairs.ravel(), pairs[::-1].ravel()
    link_counts = np.bincount(src, copies[dst], len(doc_ids)).astype(np.int64)
    roots = doc_ids.copy()
    while (roots[pairs[0]] != roots[pairs[1]]).any():
        np.minimum.at(roots, src, roots[dst])
    return pa.record_batch(
        {"doc_id": doc_ids, "links": link_counts, "root": roots}
    ).filter(link_counts > 0)
