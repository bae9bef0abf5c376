"""Tests for language identification, evaluated on held-out texts."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from lodgerank.llm.ftrl import Ftrl, fit_temperature, softmax
from lodgerank.llm.jobs import document_languages
from lodgerank.llm.language import LanguageIdentifier, count_ngrams
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_by_key,
    documents,
    make_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

LANGUAGES = ("aa", "bb", "cc")
TRAINING = [
    (seed, generate_text(seed, 3 + seed % 30, LANGUAGES[seed % 3]), LANGUAGES[seed % 3])
    for seed in range(150)
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageIdentifier:
    invalid_rows = [(None, None, "dd"), (1, "123", "ee"), (2, "kalo", None)]
    return LanguageIdentifier.fit(documents(spark, TRAINING + invalid_rows))


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 400)
    vectors = [
        (np.array([label, 2 + rng.integers(200)]), np.array([1, 0.1], np.float32))
        for label in labels
    ]
    weights = Ftrl(l1=0.1).fit(vectors, labels, (202, 2))
    assert weights[:2].argmax(1).tolist() == [0, 1] and not weights[2:].any()
    assert Ftrl(l1=0).fit(vectors, labels, (202, 2))[2:].any()
    assert (
        abs(Ftrl(l1=0.1, l2=50).fit(vectors, labels, (202, 2))).max()
        < abs(weights).max()
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(size=(4000, 3))
    labels = [rng.choice(3, p=probabilities) for probabilities in softmax(logits)]
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_counts_all_ngrams_in_long_text():
    features, counts = count_ngrams("ab" * 300_000)
    assert counts.sum() == 3 * 600_002 - 3
    assert features.tolist() == count_ngrams("ABAB")[0].tolist()


def test_predicts_unseen_texts_and_edge_cases(spark, model):
    assert model.languages == LANGUAGES
    unseen = [generate_text(1000 + seed, 8, LANGUAGES[seed % 3]) for seed in range(30)]
    mixed_language_text = (
        generate_text(1, 2000, "aa") + " " + generate_text(2, 60_000, "bb")
    )
    predictions = collect_by_key(
        model.predict(
            make_documents(
                spark, [*unseen, mixed_language_text, None, "", "12 ²?! _", "語"]
            )
        )
    )
    assert [predictions[doc_id].lang_pred for doc_id in range(31)] == [
        *LANGUAGES * 10,
        "bb",
    ]
    assert all(0.5 < predictions[doc_id].score <= 1 for doc_id in range(31))
    assert {
        (predictions[doc_id].lang_pred, predictions[doc_id].score)
        for doc_id in range(31, 34)
    } == {("und", 0.0)}
    assert predictions[34].lang_pred in LANGUAGES and predictions[34].score < 0.5


def test_filter_preserves_identified_rows_and_input_columns(spark, model):
    docs = with_conflicting_columns(
        documents(
            spark,
            [*[(1, generate_text(7, 20))] * 2, (2, "404"), (3, "語"), (None, None)],
        ),
        "score",
    )
    filtered_df = model.keep_identified(docs)
    assert_conflicting_columns_preserved(filtered_df)
    assert (
        filtered_df.columns == docs.columns
        and [(row.doc_id, row.score) for row in filtered_df.collect()]
        == [(1, "mine")] * 2
    )


def test_small_sample_covers_all_languages_regardless_of_partitioning(spark):
    input_rows = [*TRAINING, *[(999, "qqq xxx qxq", "rare")] * 300]
    single_partition_model, multi_partition_model = (
        LanguageIdentifier.fit(
            documents(spark, input_rows, n_partitions), max_examples=20
        )
        for n_partitions in (1, 5)
    )
    assert single_partition_model.languages == (*LANGUAGES, "rare")
    np.testing.assert_array_equal(
        single_partition_model.weights, multi_partition_model.weights
    )


def test_model_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    docs = make_documents(spark, ["words", "42"])
    for train_df in (docs, documents(spark, [])):
        model = LanguageIdentifier.fit(train_df)
        assert {row.lang_pred for row in model.predict(docs).collect()} == {"und"}
        assert list(collect_by_key(model.keep_identified(docs))) == [0]


def test_job_is_accurate_and_calibrated_on_held_out_documents(spark, corpus_dir):
    predictions = collect_by_key(document_languages(spark, corpus_dir))
    sample_rows = read_sample_rows(corpus_dir)
    assert all(
        predictions[row["doc_id"]].held_out
        == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in sample_rows
    )
    held_out = [
        (predictions[row["doc_id"]], row["lang"])
        for row in sample_rows
        if predictions[row["doc_id"]].held_out
    ]
    accuracy = np.mean([row.lang_pred == lang for row, lang in held_out])
    assert accuracy > 0.97
    assert np.mean([row.score for row, _ in held_out]) == pytest.approx(
        accuracy, abs=0.03
    )
