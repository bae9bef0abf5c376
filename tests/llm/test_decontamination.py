"""Test multi-pattern search and benchmark decontamination against brute-force implementations."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lodgerank.llm.decontamination import drop_contaminated, find_contamination
from lodgerank.llm.jobs import benchmark_contamination
from lodgerank.llm.statements import BENCHMARK_CONTAMINATION_SQL
from lodgerank.llm.wu_manber import WuManber
from lodgerank.session import create_small_df
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_by_key,
    run_duckdb_query,
    documents,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_table

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"abab", b"a" * 9]), min_size=1, max_size=25
).map(b"".join)


def make_items(spark, items):
    return create_small_df(spark, items, "item_id long, text string")


def tokenise(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(text: str | None, items: list[tuple]) -> tuple:
    words = tokenise(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in ((item_id, tokenise(text)) for item_id, text in items):
        ngram_size = min(10, len(item_words))
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
            if item_words
        }
        for start in (
            start
            for start in range(len(words))
            if tuple(words[start : start + ngram_size]) in ngrams
        ):
            hit_positions.update(range(start, start + ngram_size))
            matched_ids.add("" if item_id is None else str(item_id))
    return len(words), len(hit_positions), sorted(hit_positions), sorted(matched_ids)


@settings(deadline=None)
@given(
    st.lists(REPETITIVE_BYTES, max_size=6),
    st.lists(REPETITIVE_BYTES, max_size=20).map(b"".join),
)
def test_search_finds_every_occurrence(patterns, text):
    text += b"".join(patterns)
    matches = sorted(
        zip(*(array.tolist() for array in WuManber(patterns).search(text)))
    )
    assert matches == [
        (start, i)
        for start in range(len(text))
        for i, pattern in enumerate(patterns)
        if text.startswith(pattern, start)
    ]


@pytest.mark.parametrize("max_shard_bytes", [1 << 20, 700])
def test_hits_match_brute_force_with_and_without_sharding(spark, max_shard_bytes):
    rng = random.Random(0)
    items = [(item_id, generate_text(item_id, 30, "bb")) for item_id in range(5, 13)]
    items += [(1, "Short, ITEM"), (2, "é"), (3, None), (4, "?!"), (None, "no id here")]
    items += [(20, items[0][1]), (5, "again 5")]
    texts = [
        None,
        "",
        "short",
        "item",
        "a SHORT-item é",
        "shorter item É",
        "No\tid...here",
        "again 5 " + items[0][1],
    ]
    for seed in range(40):
        excerpt = rng.choice(items[:8])[1].split()[
            seed % 7 : seed % 7 + rng.randint(8, 14)
        ]
        texts.append(
            f"{generate_text(seed, seed % 5)} {rng.choice([' ', ', ', '_']).join(excerpt)} {generate_text(-seed, seed % 3)}"
        )
    texts += [texts[-1], f"{generate_text(1, 20_000)} {items[4][1]} {items[5][1]}"]

    rows_by_id = collect_by_key(
        find_contamination(
            make_documents(spark, texts),
            make_items(spark, items),
            max_shard_bytes=max_shard_bytes,
        )
    )
    for doc_id, text in enumerate(texts):
        row = rows_by_id[doc_id]
        hit_positions = [
            position for start, end in row.hits for position in range(start, end)
        ]
        assert (row.n_words, row.n_hit, hit_positions, row.item_ids) == brute_force(
            text, items
        )


def test_drop_contaminated_preserves_clean_rows(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, None), *[(1, "clean")] * 2, *[(2, "a leak")] * 2]),
        "n_hit",
    )
    clean_df = drop_contaminated(docs_df, make_items(spark, [(1, "leak")]))
    assert_conflicting_columns_preserved(clean_df)
    assert clean_df.columns == docs_df.columns and sorted(
        row.doc_id or 0 for row in clean_df.collect()
    ) == [0, 1, 1]


def test_handles_empty_tables(spark):
    assert (
        drop_contaminated(
            make_documents(spark, ["a", "b"]), make_items(spark, [])
        ).count()
        == 2
    )
    assert (
        find_contamination(
            documents(spark, []), make_items(spark, [(1, "a")])
        ).collect()
        == []
    )


def test_job_matches_reference_sql(spark, data_dir):
    expected = run_duckdb_query(BENCHMARK_CONTAMINATION_SQL, data_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(benchmark_contamination(spark, data_dir), expected)
