"""Tests for source mixing, covering hand-computed targets and sampling accuracy."""

from __future__ import annotations

import random
import re

import pytest

from lodgerank.llm.jobs import source_mix
from lodgerank.llm.mixing import mix_sources, plan_mix
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_by_key,
    documents,
    get_physical_plan,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import to_sorted_pandas, rows


def make_source_documents(spark, word_counts: dict[str | None, int]):
    """Create enough ten-word documents to reach each source's word count."""
    sources = [
        source
        for source, word_count in word_counts.items()
        for _ in range(word_count // 10)
    ]
    return documents(
        spark,
        [(doc_id, "w " * 10, None, source) for doc_id, source in enumerate(sources)],
    )


def targets(plan_df) -> dict:
    return dict(plan_df.select("source", "target").distinct().collect())


def test_redistributes_excess_until_all_sources_are_within_cap(spark, either_plan):
    # Of 1500 words, Z's share of 937.5 is capped at 200. Then a's share of 866.7 is capped at 600, leaving 700.
    plan_df = plan_mix(
        make_source_documents(spark, {"Z": 100, "a": 300, None: 600}),
        (5, 2, 1),
        budget=1.5,
    )
    assert targets(plan_df) == {"Z": 200, "a": 600, None: pytest.approx(700)}
    assert dict(plan_df.groupBy("source").sum("copies").collect()) == {
        "Z": 20,
        "a": 60,
        None: 70,
    }


def test_named_weights_with_budget_exceeding_all_caps(spark):
    docs = make_source_documents(spark, {"a": 100, "b": 50, "": 30, None: 20})
    assert targets(plan_mix(docs, {"a": 1, None: 3}, budget=9, max_epochs=2.5)) == {
        "a": 250,
        None: 50,
        "b": 0,
        "": 0,
    }


def test_sources_are_ordered_by_code_point(spark):
    docs = make_source_documents(
        spark, dict.fromkeys(["\U0001f600", "￥", "src10", "src2"], 1000)
    )
    plan_df = plan_mix(docs, (1, 2, 3, 4), budget=0.25)
    assert targets(plan_df) == {"src10": 100, "src2": 200, "￥": 300, "\U0001f600": 400}


def test_sample_is_within_half_a_document_of_target_and_deterministic_per_seed(
    spark, either_plan
):
    rng = random.Random(0)
    input_rows = [
        (doc_id, "w " * rng.randint(1, 40), None, rng.choice("aaabcd"))
        for doc_id in range(600)
    ]
    plan_pdf = to_sorted_pandas(
        plan_mix(documents(spark, input_rows), (1, 2), budget=0.8), "doc_id"
    )
    for _, source_pdf in plan_pdf.groupby("source"):
        assert (
            abs(
                (source_pdf["size"] * source_pdf.copies).sum()
                - source_pdf.target.iloc[0]
            )
            <= 20
        )
        assert source_pdf.copies.max() - source_pdf.copies.min() == 1
    assert to_sorted_pandas(
        plan_mix(documents(spark, input_rows[::-1], 7), (1, 2), budget=0.8), "doc_id"
    ).equals(plan_pdf)
    assert not to_sorted_pandas(
        plan_mix(documents(spark, input_rows), (1, 2), budget=0.8, seed=1), "doc_id"
    ).equals(plan_pdf)


def test_handles_edge_cases_and_conflicting_columns(spark):
    input_rows = [
        (1, None, None, "a"),
        (2, " \t\n", None, "b"),
        (None, "x\x0by\xa0z", None, "b"),
        *[(3, "w " * 200_000)] * 2,
    ]
    mixed_df = mix_sources(
        with_conflicting_columns(
            documents(spark, input_rows), "size", "copies", "repetition"
        ),
        (1,),
        budget=2,
    )
    assert_conflicting_columns_preserved(mixed_df)
    sampled_rows = sorted(
        (row.doc_id or 0, row["size"], row.repetition) for row in mixed_df.collect()
    )
    assert sampled_rows == [
        (0, 2, 1),
        (0, 2, 2),
        *[(3, 200_000, 1)] * 2,
        *[(3, 200_000, 2)] * 2,
    ]


def test_handles_empty_input_and_empty_text(spark):
    assert mix_sources(documents(spark, []), (1,)).collect() == []
    assert rows(
        plan_mix(documents(spark, [(1, "")]), (1,)).select("size", "target", "copies")
    ) == [(0, 0.0, 0)]


def test_job_mixes_sample_data_without_python_udfs(spark, corpus_dir):
    result_df = source_mix(spark, corpus_dir)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))
    results = collect_by_key(result_df)
    assert all(
        results[row["doc_id"]]["size"] == len(row["text"].encode().split())
        for row in read_sample_rows(corpus_dir)
    )
    plan_pdf = to_sorted_pandas(result_df, "doc_id")
    source_stats = plan_pdf.groupby("source").agg(
        target=("target", "max"), taken=("taken", "sum"), most=("size", "max")
    )
    assert source_stats.target.sum() == pytest.approx(1.5 * plan_pdf["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats.most / 2
    ).all()
    assert (plan_pdf.taken <= 2 * plan_pdf["size"]).all()
