"""Tests that models produce identical results after a save/load round trip."""

from __future__ import annotations

import pytest

from lodgerank.llm import stored_models
from lodgerank.llm.language import LanguageIdentifier
from lodgerank.llm.language_model import ContextMixingModel
from lodgerank.sources.scratch import scratch_scope
from tests.llm.corpora import collect_by_key, documents, make_documents, generate_text

TRAINING = [
    (seed, generate_text(seed, 40, lang), lang)
    for seed, lang in enumerate(("aa", "cc") * 15)
]
UNSEEN = [generate_text(100, 30), generate_text(101, 4, "cc"), "", None]


def test_language_identifier_round_trips_and_overwrites_previous_save(spark, tmp_path):
    docs = make_documents(spark, UNSEEN)
    for train_rows in ([], TRAINING):
        fitted = LanguageIdentifier.fit(documents(spark, train_rows))
        stored_models.save_language_identifier(spark, fitted, str(tmp_path))
        loaded = stored_models.load_language_identifier(spark, str(tmp_path))
        assert loaded.languages == fitted.languages
        assert collect_by_key(loaded.predict(docs)) == collect_by_key(
            fitted.predict(docs)
        )
    assert loaded.languages == ("aa", "cc")


def test_context_mixing_model_round_trips(spark, tmp_path):
    docs = make_documents(spark, UNSEEN)
    fitted = ContextMixingModel.fit(documents(spark, TRAINING))
    stored_models.save_context_mixing_model(spark, fitted, str(tmp_path))
    loaded = stored_models.load_context_mixing_model(spark, str(tmp_path))
    assert (loaded.mixer.counts == fitted.mixer.counts).all()
    assert collect_by_key(loaded.score(docs)) == collect_by_key(fitted.score(docs))


@pytest.mark.usefixtures("small_limits")
def test_saves_counts_exceeding_broadcast_limit(spark, tmp_path):
    docs = make_documents(spark, UNSEEN)
    with scratch_scope():
        fitted = ContextMixingModel.fit(documents(spark, TRAINING))
        stored_models.save_context_mixing_model(spark, fitted, str(tmp_path))
        expected_lines = collect_by_key(fitted.lines, "line")
        expected_bits = {row.doc_id: row.bits for row in fitted.score(docs).collect()}
    loaded = stored_models.load_context_mixing_model(spark, str(tmp_path))
    assert collect_by_key(loaded.lines, "line") == expected_lines
    assert {
        row.doc_id: row.bits for row in loaded.score(docs).collect()
    } == pytest.approx(expected_bits, rel=1e-12)


def test_missing_model_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="language_identifier"):
        stored_models.load_language_identifier(spark, str(tmp_path))
