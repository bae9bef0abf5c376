"""Tests for context-mixing model normalization, training and scoring, and for the exact unigram baseline."""

from __future__ import annotations

import math
import random
import string
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from lodgerank.limits import MAX_BROADCAST_CELLS
from lodgerank.llm.bit_mixer import BitMixer
from lodgerank.llm.jobs import language_model_scores
from lodgerank.llm.language_model import ContextMixingModel
from lodgerank.llm.unigram import UnigramModel
from lodgerank.session import session_settings
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_by_key,
    documents,
    make_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

TRAINING = [generate_text(seed, 200) for seed in range(120)]
# Synthetic random text with about 260,000 distinct four-byte contexts.
NOISE = [
    "".join(random.Random(seed).choices(string.ascii_lowercase + string.digits, k=9500))
    for seed in range(30)
]


@pytest.fixture(scope="module")
def model(spark) -> ContextMixingModel:
    return ContextMixingModel.fit(make_documents(spark, [*TRAINING, None]))


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b" end "]


def reference_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    counts = Counter(token for text in train_texts for token in tokens(text))
    total = counts.total() + len(counts) + 1
    scores = (
        sum(math.log10((counts[token] + 1) / total) for token in tokens(text))
        for text in texts
    )
    known_counts = (sum(token in counts for token in tokens(text)) for text in texts)
    return [
        (len(tokens(text)), n_known, pytest.approx(score))
        for text, n_known, score in zip(texts, known_counts, scores)
    ]


def extract_ngrams(text: bytes) -> np.ndarray:
    padded = b"\xfe" * 4 + text + b"\xff"
    return np.array(
        [int.from_bytes(padded[i : i + 5], "little") for i in range(len(text) + 1)],
        np.uint64,
    )


@pytest.mark.parametrize("history", [b"kalo", b"o mi", b"\0?\xf0z"])
def test_next_byte_probabilities_sum_to_one(model, history):
    ngrams = np.array(
        [int.from_bytes(history + bytes([byte]), "little") for byte in range(256)],
        np.uint64,
    )
    assert (2 ** -model.mixer.code_lengths(ngrams)).sum() == pytest.approx(1, abs=1e-5)


def test_each_predictor_counts_all_corpus_bits(model):
    assert model.mixer.counts.sum(dtype=np.float64) == 5 * 8 * (
        sum(map(len, TRAINING)) + len(TRAINING) + 1
    )


def test_score_sums_over_all_bytes_and_end_marker(spark, model):
    texts = [
        generate_text(500, 30),
        "  KA\tlo\n",
        "ka lo",
        None,
        "é",
        generate_text(501, 750_000),
    ]
    scores = collect_by_key(model.score(make_documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        normalized = b" ".join(tokens(text)[:-1])
        ngrams, counts = np.unique(extract_ngrams(normalized), return_counts=True)
        bits = model.mixer.code_lengths(ngrams) @ counts
        assert scores[doc_id][-3:] == pytest.approx(
            (-bits * math.log10(2), bits, bits / (len(normalized) + 1))
        )


def test_bits_per_byte_is_near_entropy_for_unseen_text_and_high_for_noise(spark, model):
    text = generate_text(999, 3000)
    # Each word has one of four lengths (2 bits) and averages 2.5 syllables (3 bits each) over 6 bytes.
    entropy = (2 + 2.5 * 3) / 6
    scores = collect_by_key(
        model.score(
            make_documents(spark, [text, text[::-1], generate_text(999, 300, "bb")])
        )
    )
    assert entropy - 0.02 < scores[0].bits_per_byte < entropy + 0.15
    assert min(scores[1].bits_per_byte, scores[2].bits_per_byte) > 2 * entropy


def test_learned_weights_outperform_uniform_weights_on_same_counts(model):
    uniform_mixer = replace(
        BitMixer.blank(model.mixer.orders),
        lines=model.mixer.lines,
        counts=model.mixer.counts,
    )
    ngrams = extract_ngrams(generate_text(999, 3000).encode())
    assert (
        model.mixer.code_lengths(ngrams).sum()
        < uniform_mixer.code_lengths(ngrams).sum()
    )


@pytest.mark.parametrize("options", [{}, {"task_lines": 20_000}])
def test_context_counts_are_collision_free_and_zero_when_unseen(spark, options):
    with session_settings(spark, {MAX_BROADCAST_CELLS.key: str(1 << 25)}):
        mixer = ContextMixingModel.fit(make_documents(spark, NOISE), **options).mixer
    corpus_ngrams = np.concatenate([extract_ngrams(text.encode()) for text in NOISE])
    query_ngrams = extract_ngrams(f"{NOISE[0][:30]} (never) seen!".encode())
    counts = mixer.counts[mixer._slots(query_ngrams)[1]]
    for order, i in np.ndindex(5, len(query_ngrams)):
        matches = corpus_ngrams[
            ((corpus_ngrams ^ query_ngrams[i]) & 0xFFFFFFFF) >> 8 * (4 - order) == 0
        ]
        for bit in range(8):
            bit_values = matches >> 39 - bit & 1
            assert counts[order, i, bit].tolist() == [
                len(bit_values) - bit_values.sum(),
                bit_values.sum(),
            ]
            matches = matches[bit_values == query_ngrams[i] >> 39 - bit & 1]


@pytest.mark.parametrize(
    ("orders", "cells"), [(range(5), 60_000), (range(5), 1000), ((0, 5), 0)]
)
def test_scores_are_independent_of_broadcast_limit(spark, orders, cells):
    train_df = make_documents(spark, [*TRAINING[:20], NOISE[0]])
    texts = [
        TRAINING[0],
        *NOISE[:2],
        generate_text(7, 50, "cc"),
        None,
        " ",
        TRAINING[0],
    ]
    docs = with_conflicting_columns(make_documents(spark, texts), "score")
    expected_df = ContextMixingModel.fit(train_df, orders).score(docs)
    with session_settings(spark, {MAX_BROADCAST_CELLS.key: str(cells)}):
        distributed_model = ContextMixingModel.fit(train_df, orders)
        scored_df = distributed_model.score(docs)
        assert distributed_model.score(documents(spark, [])).collect() == []
    assert (
        distributed_model.lines is not None and scored_df.columns == expected_df.columns
    )
    actual = collect_by_key(scored_df)
    expected = collect_by_key(expected_df)
    assert actual.keys() == expected.keys()
    for doc_id, row in expected.items():
        assert tuple(actual[doc_id]) == pytest.approx(tuple(row))


def test_handles_empty_training_data_and_conflicting_columns(spark):
    empty_df = documents(spark, [])
    model = ContextMixingModel.fit(empty_df)
    unigram_model = UnigramModel.fit(empty_df)
    docs = with_conflicting_columns(
        documents(spark, [(None, "a b"), *[(1, "a b")] * 2]), "score", "n_known"
    )
    scored_df = unigram_model.score(model.score(docs))
    assert_conflicting_columns_preserved(scored_df)
    actual = [
        (row.bits_per_byte, row.n_tokens, row.n_known, row.base_score)
        for row in scored_df.collect()
    ]
    assert actual == [(pytest.approx(8), 3, 0, 0)] * 3
    assert unigram_model.score(model.score(empty_df)).collect() == []


@pytest.mark.parametrize("frequent_words", [0, 20, 1 << 20])
def test_unigram_scores_are_exact_for_any_frequent_word_limit(spark, frequent_words):
    train_texts = [*TRAINING[:9], None, "KA É"]
    texts = [*TRAINING[5:12], None, " ", "ka Ka é unknown", "end"]
    scores = collect_by_key(
        UnigramModel.fit(make_documents(spark, train_texts)).score(
            make_documents(spark, texts), frequent_words
        )
    )
    assert [scores[doc_id][-3:] for doc_id in range(len(texts))] == reference_scores(
        train_texts, texts
    )


def test_job_scores_sample_data(spark, data_dir):
    sample_rows = read_sample_rows(data_dir)
    scores = collect_by_key(language_model_scores(spark, data_dir))
    train_texts = [
        row["text"] for row in sample_rows if zlib.crc32(b"%d" % row["doc_id"]) % 7 != 2
    ]
    results = [scores[row["doc_id"]] for row in sample_rows]
    expected = reference_scores(train_texts, [row["text"] for row in sample_rows])
    assert [(row.n_tokens, row.n_known, row.base_score) for row in results] == expected
    assert {row.train_tokens for row in results} == {
        sum(len(tokens(text)) for text in train_texts)
    }
    assert sum(row.held_out for row in results) == len(sample_rows) - len(train_texts)
    assert np.median([row.bits_per_byte for row in results if row.held_out]) < 2.6
