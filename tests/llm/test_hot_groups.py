"""Test that salting skewed document groups does not change results."""

from __future__ import annotations

from pyspark.sql import functions as F

from lodgerank.llm.components import connected_components
from lodgerank.llm.jaccard import jaccard_join
from lodgerank.llm.mixing import plan_mix
from lodgerank.session import create_small_df
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_documents,
    generate_text,
)
from tests.support import rows


def test_jaccard_join_handles_many_duplicates_near_duplicates_and_blank_texts(
    spark, small_limits, small_batches
):
    text = generate_text(0, 300)
    similar_texts = [text] * 30 + [
        replace_random_words(text, seed, 1) for seed in range(30)
    ]
    result_df = jaccard_join(
        make_documents(
            spark, [*similar_texts, *[None, " "] * 15, generate_text(1, 300)]
        )
    )
    expected_linked_rows = [
        (doc_id, 0, 59, 0 if doc_id < 30 else doc_id) for doc_id in range(60)
    ]
    assert rows(result_df) == expected_linked_rows + [
        (doc_id, doc_id, 0, doc_id) for doc_id in range(60, 91)
    ]


def test_jaccard_join_finds_cluster_across_bucket_blocks(
    spark, small_limits, small_batches
):
    # The last text shares buckets with the others but is linked to none, so those buckets need a second pass.
    text = generate_text(0, 300)
    docs_df = make_documents(
        spark,
        [
            *(replace_random_words(text, seed, 1) for seed in range(12)),
            f"{text} {generate_text(1, 90)}",
        ],
    )
    result_df = jaccard_join(docs_df, count_links=False, block_rows=1)
    assert rows(result_df.select("doc_id", "class_id")) == [
        *((doc_id, 0) for doc_id in range(12)),
        (12, 12),
    ]


def test_connected_components_handles_hubs_with_low_and_high_ids(
    spark, small_limits, small_batches
):
    edges = [
        *((1, node) for node in range(2, 40)),
        *((99, node) for node in range(39, 80)),
        (0, 1),
        (200, 201),
    ]
    components_df = connected_components(
        create_small_df(spark, edges, "one long, other long")
    )
    assert rows(components_df) == [
        *((node, 0) for node in (*range(1, 80), 99)),
        (201, 200),
    ]


def test_plan_mix_preserves_map_column_for_skewed_source(spark, small_limits):
    docs_df = documents(
        spark, [(doc_id, "w w", None, "ab"[doc_id // 30]) for doc_id in range(40)]
    )
    planned_rows = plan_mix(
        docs_df.withColumn("tags", F.create_map("source", "doc_id")), {"a": 3, "b": 1}
    ).collect()
    assert len(planned_rows) == 40
    assert all(
        row.copies == 1 and row.tags == {row.source: row.doc_id} for row in planned_rows
    )
