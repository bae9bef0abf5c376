"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lodgerank.llm import jaccard, minhash
from lodgerank.llm.components import connected_components
from lodgerank.llm.jaccard import SimilarityConfig, drop_near_duplicates, jaccard_join
from lodgerank.llm.jobs import near_duplicate_classes
from lodgerank.session import create_small_df
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_by_key,
    documents,
    replace_random_words,
    make_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import rows


def brute_force(
    texts: dict[int, str | None], width: int = 5, threshold: float = 0.8
) -> list[tuple[int, int, int]]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    classes, link_counts = {doc_id: {doc_id} for doc_id in texts}, dict.fromkeys(
        texts, 0
    )
    for left, right in combinations(texts, 2):
        overlap = len(shingles[left] & shingles[right])
        if (
            overlap
            and overlap / (len(shingles[left]) + len(shingles[right]) - overlap)
            >= threshold
        ):
            link_counts[left], link_counts[right] = (
                link_counts[left] + 1,
                link_counts[right] + 1,
            )
            merged = classes[left] | classes[right]
            classes |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, min(classes[doc_id]), link_counts[doc_id]) for doc_id in texts
    )


def run_jaccard_join(docs, *args, **kwargs) -> list[tuple]:
    return rows(
        jaccard_join(docs, *args, **kwargs).select("doc_id", "class_id", "n_links")
    )


def make_near_duplicate_texts() -> list[str | None]:
    """Build a large near-duplicate cluster spanning the threshold, an edit chain, exact duplicates and edge cases."""
    base = generate_text(1, 150)
    chain = [generate_text(2, 100)]
    shared_prefix = generate_text(3, 25)
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 1))
    texts = (
        [replace_random_words(base, seed, 1 + seed % 4) for seed in range(70)]
        + chain
        + [base, base.upper(), f" {base}\n"] * 3
    )
    texts += [
        f"{shared_prefix} {generate_text(seed, seed % 9)}" for seed in range(100, 130)
    ]
    texts += [
        None,
        "",
        " ",
        "two words",
        "Two  words",
        "words two",
        "a a a a a a a a",
        "a a a a a",
        "a a a a",
    ]
    random.Random(0).shuffle(texts)
    return texts


def test_posterior_matches_beta_distribution_tail():
    grid = np.linspace(0, 1, 200_001)
    density = grid**24 * (1 - grid) ** 8
    assert minhash.posterior(24, 32, 0.8) == pytest.approx(
        density[grid >= 0.8].sum() / density.sum(), rel=1e-3
    )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    rng = np.random.default_rng(0)
    min_matches = minhash.required_matches(0.8, SimilarityConfig().tolerance)
    for overlap, expected_pairs in ((160, 300), (60, 0)):
        pools = rng.integers(0, 1 << 64, (300, 200), np.uint64)
        n_exclusive = (200 - overlap) // 2
        signatures = np.array(
            [
                minhash.signature(shingles)
                for pool in pools
                for shingles in (pool[n_exclusive:], pool[:-n_exclusive])
            ]
        )
        assert (
            minhash.prune_candidates(
                signatures, np.arange(600).reshape(-1, 2).T, min_matches
            ).shape[1]
            == expected_pairs
        )


def test_unrelated_single_shingle_texts_share_no_lsh_bucket():
    titles = pa.array([f"title number {i}".encode() for i in range(5000)])
    signatures = np.array(
        [minhash.signature(shingles) for shingles in minhash.shingle_sets(titles, 5)]
    )
    assert {len(np.unique(band)) for band in signatures.view(np.uint64).T} == {
        len(titles)
    }


def test_similarity_threshold_is_exact(spark):
    words = [f"w{i}" for i in range(104)]
    texts = [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    assert run_jaccard_join(make_documents(spark, texts)) == [
        (0, 0, 1),
        (1, 0, 1),
        (2, 2, 0),
    ]


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_links_and_classes_are_independent_of_block_size(
    spark, small_batches, block_rows
):
    texts = make_near_duplicate_texts()
    assert run_jaccard_join(
        make_documents(spark, texts), block_rows=block_rows
    ) == brute_force(dict(enumerate(texts)))


def test_large_cluster_needs_few_tiles_without_link_counts(spark, monkeypatch):
    texts = make_near_duplicate_texts() + [
        replace_random_words(generate_text(9, 150), seed, 1) for seed in range(400)
    ]
    original_links = jaccard._links
    tile_row_counts = []

    def record_row_count(*args):
        tile_row_counts.append(args[-1].count())
        return original_links(*args)

    monkeypatch.setattr(jaccard, "_links", record_row_count)
    result_df = jaccard_join(
        make_documents(spark, texts), count_links=False, block_rows=16
    )
    assert rows(result_df.select("doc_id", "class_id")) == [
        row[:2] for row in brute_force(dict(enumerate(texts)))
    ]
    assert sum(tile_row_counts) < 2 * SimilarityConfig().bands * len(texts)


def test_custom_shingle_width_and_threshold(spark):
    texts = make_near_duplicate_texts()
    assert run_jaccard_join(
        make_documents(spark, texts), SimilarityConfig(2, 0.9)
    ) == brute_force(dict(enumerate(texts)), 2, 0.9)


def test_low_threshold_finds_all_links(spark):
    word_lists = [[f"p{pair}w{i}" for i in range(40)] for pair in range(100)]
    texts = [
        " ".join(part) for words in word_lists for part in (words[:30], words[10:])
    ]
    assert run_jaccard_join(make_documents(spark, texts), SimilarityConfig(1, 0.5)) == [
        (doc_id, doc_id - doc_id % 2, 1) for doc_id in range(200)
    ]


def test_rejects_threshold_when_bands_cannot_meet_miss_rate():
    with pytest.raises(ValueError, match="miss_rate"):
        SimilarityConfig(threshold=0.3)
    assert SimilarityConfig(threshold=0.3, miss_rate=0.01).bands == 64


def test_deduplication_keeps_one_document_per_class(spark):
    texts = make_near_duplicate_texts()
    class_ids = {class_id for _, class_id, _ in brute_force(dict(enumerate(texts)))}
    assert (
        set(collect_by_key(drop_near_duplicates(make_documents(spark, texts))))
        == class_ids
    )


def test_long_texts_are_compared_without_truncation(spark):
    prefix = generate_text(1, 50_000)
    suffix = generate_text(2, 30_000)
    texts = [
        f"{prefix} {suffix}",
        f"{prefix} {generate_text(3, 30_000)}",
        f"{replace_random_words(prefix, 0, 900)} {suffix}",
    ]
    assert run_jaccard_join(make_documents(spark, texts), block_rows=100) == [
        (0, 0, 1),
        (1, 1, 0),
        (2, 0, 1),
    ]


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark, small_batches):
    text = generate_text(1, 100)
    input_rows = [
        (None, text),
        *[(5, text)] * 9,
        *[(-7, replace_random_words(text, 0, 1))] * 9,
        (9, None),
    ]
    docs = with_conflicting_columns(documents(spark, input_rows), "class_id")
    assert run_jaccard_join(docs) == [(-7, -7, 1), (5, -7, 1), (9, 9, 0)]
    deduplicated_df = drop_near_duplicates(docs)
    assert_conflicting_columns_preserved(deduplicated_df)
    assert deduplicated_df.columns == docs.columns and {
        row.doc_id for row in deduplicated_df.collect()
    } == {None, -7, 9}


def test_handles_empty_input(spark):
    assert run_jaccard_join(documents(spark, [])) == []


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((150, leaf) for leaf in range(100, 120)),
        (200, 200),
    ]
    components = dict(
        connected_components(create_small_df(spark, edges, "a long, b long")).collect()
    )
    assert components == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 120), 150], 100
    )


def test_job_matches_brute_force_on_sample_data(spark, data_dir):
    expected = brute_force(
        {row["doc_id"]: row["text"] for row in read_sample_rows(data_dir)}
    )
    assert (
        rows(
            near_duplicate_classes(spark, data_dir).select(
                "doc_id", "class_id", "n_links"
            )
        )
        == expected
    )
