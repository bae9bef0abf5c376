"""Tests for substring deduplication against a brute-force reference implementation."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lodgerank.llm.jobs import repeated_substrings
from lodgerank.llm.repeats import deduplicate_substrings
from lodgerank.llm.suffix_index import SuffixIndex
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


def brute_force(
    texts: list[str | None], length: int
) -> list[tuple[bytes, list[tuple[int, int]]]]:
    seen, results = set(), []
    for text in ((text or "").encode() for text in texts):
        duplicate_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if text[start : start + length] in seen:
                duplicate_mask[start : start + length] = True
            seen.add(text[start : start + length])
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        results.append(
            (
                np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes(),
                list(zip(boundaries[::2], boundaries[1::2])),
            )
        )
    return results


def run_repeat_removal(
    spark, texts, **kwargs
) -> list[tuple[bytes, list[tuple[int, int]]]]:
    results = collect_by_key(
        deduplicate_substrings(make_documents(spark, texts), **kwargs)
    )
    return [
        (bytes(results[doc_id].kept), list(map(tuple, results[doc_id].removed)))
        for doc_id in range(len(texts))
    ]


@given(
    st.lists(
        st.lists(st.sampled_from(b"a\0\xff"), min_size=4, max_size=30).map(bytes),
        max_size=20,
    )
)
def test_index_flags_seen_suffixes_and_merges_levels_in_powers_of_two(batches):
    index, seen = SuffixIndex(4), set()
    for n_batches, text in enumerate(batches, 1):
        expected = []
        for start in range(len(text) - 3):
            expected.append(text[start : start + 4] in seen)
            seen.add(text[start : start + 4])
        assert index.add(text, np.arange(len(text) - 3)).tolist() == expected
        assert index.level_batches == [
            1 << bit for bit in range(5, -1, -1) if n_batches >> bit & 1
        ]


def test_match_boundary_conditions(spark):
    passage = generate_text(1, 60)
    texts = [
        passage[:100],
        passage[:99],
        f"<{passage[:100]}>",
        passage[100:160],
        passage[160:220],
        passage[100:220],
    ]
    results = run_repeat_removal(spark, [*texts, "z" * 100, "y" * 101, None, ""])
    assert [removed for _, removed in results] == [
        [],
        [],
        [(1, 101)],
        [],
        [],
        [],
        [],
        [(1, 101)],
        [],
        [],
    ]
    assert (results[2][0], results[7][0]) == (b"<>", b"y")


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 2000, "max_anchor_copies": 3}])
def test_handles_duplicates_shared_passages_and_periodic_texts(
    spark, small_batches, options
):
    base = generate_text(1, 120, "cc")
    shared_line = generate_text(2, 12)
    texts = [replace_random_words(base, seed, seed % 4) for seed in range(12)]
    texts += [
        f"{generate_text(seed, 20)} {shared_line} {generate_text(seed % 3, 9)} {generate_text(-seed, 20, 'bb')}"
        for seed in range(10, 40)
    ]
    texts += ["ab" * 200, "ba" * 90, shared_line * 9, "\0" * 150, None]
    random.Random(0).shuffle(texts)
    assert run_repeat_removal(spark, texts, **options) == brute_force(texts, 100)


@pytest.mark.parametrize("length", [8, 13, 50])
def test_custom_match_lengths_on_two_letter_alphabet(spark, length):
    rng = random.Random(length)
    fragments = ["".join(rng.choices("ab", k=length // 3)) for _ in range(4)]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(40)]
    results = run_repeat_removal(
        spark, texts, length=length, shard_bytes=500, max_anchor_copies=20
    )
    assert results == brute_force(texts, length)


def test_long_text_is_matched_without_truncation(spark):
    long_text = generate_text(3, 120_000)
    texts = [
        long_text + long_text[131_000:131_150],
        long_text[-300:],
        long_text[262_100:262_250] + "!" + "=" * 300_000,
    ]
    assert run_repeat_removal(spark, texts) == brute_force(texts, 100)


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    text = generate_text(4, 50)
    other_text = generate_text(5, 50)
    input_rows = [
        (None, text),
        (None, text),
        (1, text),
        (1, text),
        (2, text),
        (2, text),
        (3, other_text + "!"),
        (3, other_text + "?"),
    ]
    result_df = deduplicate_substrings(
        with_conflicting_columns(documents(spark, input_rows), "kept", "removed")
    )
    assert_conflicting_columns_preserved(result_df)
    retained_lengths = sorted(
        (row.doc_id or 0, len(row.kept)) for row in result_df.collect()
    )
    assert retained_lengths == [(0, len(text))] * 2 + [(1, len(text))] * 2 + [
        (2, 0)
    ] * 2 + [(3, 1), (3, len(other_text) + 1)]


def test_handles_empty_input(spark):
    assert deduplicate_substrings(documents(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, data_dir):
    sample_rows = sorted(read_sample_rows(data_dir), key=lambda row: row["doc_id"])
    results = collect_by_key(repeated_substrings(spark, data_dir))
    assert len(results) == len(sample_rows) and any(
        row.n_removed for row in results.values()
    )
    for row, (retained_bytes, spans) in zip(
        sample_rows, brute_force([row["text"] for row in sample_rows], 100)
    ):
        n_bytes = len((row["text"] or "").encode())
        assert results[row["doc_id"]][1:] == (
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
