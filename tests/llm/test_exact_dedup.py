"""Test exact deduplication and the Bloom filter that avoids shuffling unique rows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from lodgerank.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    build_duplicate_filter,
    text_digest,
)
from lodgerank.llm.jobs import exact_duplicates
from lodgerank.llm.statements import EXACT_DUPLICATES_SQL
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_by_key,
    run_duckdb_query,
    documents,
    make_documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_table


def test_digest_normalises_only_ascii_whitespace(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aA \t\n\x0b\x0c\r\xa0\x1c", k=rng.randint(0, 9)))
        for _ in range(300)
    ]
    for text, digest in (
        make_documents(spark, texts).select("text", text_digest()).collect()
    ):
        assert (
            digest
            == hashlib.sha256(
                re.sub(r"[\x20\x09-\x0D]+", " ", text).encode()
            ).hexdigest()
        )


@pytest.mark.parametrize(
    ("max_bytes", "most_suspects"), [(1 << 20, 10_500), (1, 50_000)]
)
def test_bloom_filter_flags_all_duplicates_with_bounded_false_positives(
    spark, max_bytes, most_suspects
):
    digests_df = spark.range(50_000).select(
        "id", F.sha2((F.col("id") % 45_000).cast("string"), 256).alias("text_sha256")
    )
    bloom_filter = build_duplicate_filter(digests_df, max_bytes)
    assert bloom_filter.blocks * 4096 <= max(max_bytes, 4096)
    unique_df, candidates_df = bloom_filter.split(digests_df)
    assert unique_df.where("id % 45000 < 5000").isEmpty()
    assert (
        10_000 <= candidates_df.count() == 50_000 - unique_df.count() <= most_suspects
    )


def test_groups_duplicates_with_edge_case_texts_and_hot_key(spark, either_plan):
    long_text = generate_text(1, 100_000)
    texts = [
        "a b",
        "a\n\tb",
        "a b ",
        "A b",
        None,
        "",
        long_text + "x",
        long_text + "y",
        long_text + "x",
        *["hot"] * 50,
    ]
    rows_by_id = collect_by_key(find_exact_duplicates(make_documents(spark, texts)))
    assert [rows_by_id[doc_id].keep_id for doc_id in range(59)] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        6,
        *[9] * 50,
    ]
    assert [rows_by_id[doc_id].group_size for doc_id in range(10)] == [
        2,
        2,
        1,
        1,
        2,
        2,
        2,
        1,
        2,
        50,
    ]
    expected_ids = {0, 2, 3, 4, 6, 7, 9}
    assert {doc_id for doc_id, row in rows_by_id.items() if row.kept} == expected_ids
    assert (
        set(collect_by_key(drop_exact_duplicates(make_documents(spark, texts))))
        == expected_ids
    )


def test_deduplicates_identical_rows_and_rows_with_null_ids(spark):
    docs_df = documents(
        spark, [(None, "a"), (3, "a"), (3, "a"), (None, "b"), (None, "b"), (3, "c")]
    )
    docs_df = with_conflicting_columns(docs_df, "text_sha256", "kept")
    result_rows = find_exact_duplicates(docs_df).collect()
    assert sorted((row.group_size, row.keep_id) for row in result_rows if row.kept) == [
        (1, 3),
        (2, None),
        (3, 3),
    ]
    assert len(result_rows) == 6
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert_conflicting_columns_preserved(deduplicated_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.text, row.doc_id) for row in deduplicated_df.collect()) == [
        ("a", 3),
        ("b", None),
        ("c", 3),
    ]


def test_unique_rows_need_no_shuffle_or_python_udf(spark, data_dir):
    plan = get_physical_plan(
        drop_exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    assert len(re.findall(r"Exchange hashpartitioning\(text_sha256", plan)) == 1
    assert plan.count("sha2(") == 2 and not re.search("Python|Pandas|Arrow", plan)


def test_handles_empty_input(spark):
    assert (
        find_exact_duplicates(documents(spark, [])).collect()
        == drop_exact_duplicates(documents(spark, [])).collect()
        == []
    )


def test_job_matches_reference_sql(spark, corpus_dir):
    assert_same_table(
        exact_duplicates(spark, corpus_dir),
        run_duckdb_query(EXACT_DUPLICATES_SQL, corpus_dir),
    )
