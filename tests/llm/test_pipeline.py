"""Tests for the corpus pipeline, using synthetic documents that target each stage."""

from __future__ import annotations

from pathlib import Path

import pytest

import corpus_pipeline
from lodgerank.session import create_small_df
from lodgerank.sources.outputs import Outputs
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows

BENCHMARK_ITEM = generate_text(999, 30)
CLEAN_DOCS = [
    (n, generate_text(n, 150, ("aa", "bb")[n % 2]), ("aa", "bb")[n % 2], f"s{n % 3}")
    for n in range(60)
]
CLEAN_DOCS += [
    (60, generate_text(60, 150), None, None),
    (61, f"{generate_text(61, 50)} {' '.join(BENCHMARK_ITEM.split()[:9])}", "aa", "s0"),
]
BAD_DOCS_BY_STAGE = {
    "language_id": [
        (100, None, "aa", "s0"),
        (101, "", None, None),
        (102, "404 - 500", "bb", "s1"),
        (None, None),
    ],
    "exact_dedup": [
        (103, CLEAN_DOCS[0][1], "aa", "s2"),
        (104, CLEAN_DOCS[1][1].replace(" ", "\n "), "bb", None),
        CLEAN_DOCS[2],
    ],
    "near_dedup": [
        (105, replace_random_words(CLEAN_DOCS[3][1], 0, 2), "bb", "s0"),
        (106, CLEAN_DOCS[4][1].upper(), "aa", "s0"),
    ],
    "decontamination": [
        (
            107,
            f"{generate_text(107, 80)} {BENCHMARK_ITEM.title()} {generate_text(108, 9)}",
            "aa",
            "s1",
        )
    ],
}


def write_corpus(spark, data_dir: Path, input_rows: list[tuple]) -> str:
    with_conflicting_columns(
        documents(spark, input_rows), "score", "n_hit"
    ).write.parquet(str(data_dir / "documents.parquet"))
    create_small_df(
        spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_stages_drop_only_expected_rows_and_are_skipped_on_rerun(
    spark, tmp_path, monkeypatch
):
    remaining_rows = CLEAN_DOCS + [
        row for bad_docs in BAD_DOCS_BY_STAGE.values() for row in bad_docs
    ]
    data_dir = write_corpus(spark, tmp_path / "in", remaining_rows)
    out_dir = str(tmp_path / "out")
    mixed_df = corpus_pipeline.run(spark, data_dir, out_dir)

    columns = spark.read.parquet(f"{data_dir}/documents.parquet").columns
    for stage_name, bad_docs in BAD_DOCS_BY_STAGE.items():
        for bad_doc in bad_docs:
            remaining_rows.remove(bad_doc)
        stage_df = Outputs.of(spark, "corpus", out_dir)[stage_name].read()
        assert stage_df.columns == columns
        assert rows(stage_df.select("doc_id", "text")) == sorted(
            row[:2] for row in remaining_rows
        ), stage_name

    assert_conflicting_columns_preserved(mixed_df)
    for source in mixed_df.groupBy("source", "target").sum("size").collect():
        assert source["sum(size)"] == pytest.approx(source.target, abs=75)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(stage_name, pytest.fail) for stage_name, _ in corpus_pipeline.STAGES],
    )
    assert corpus_pipeline.run(spark, data_dir, out_dir).count() == mixed_df.count()


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
