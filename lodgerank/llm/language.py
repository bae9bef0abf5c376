"""Language identification by logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgerank.llm.arrays import count_distinct_values
from lodgerank.llm.columns import add_text_fields
from lodgerank.llm.ftrl import Ftrl, SparseVector, fit_temperature, softmax
from lodgerank.llm.vector_sums import sum_over_texts

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_SLICE_SIZE = 1 << 18
_CALIBRATE_EVERY = 5
_EXCERPT_WORDS = range(2, 13)

# Numbers and codes carry no language signal, but their n-grams are rare and would dominate the TF-IDF weights.
_NUMBER = re.compile("[0-9][0-9a-z]*")


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier. Model size depends only on the number of languages, at one megabyte each."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    @classmethod
    def fit(
        cls, docs: DataFrame, max_examples: int = 6000, learner: Ftrl = Ftrl()
    ) -> LanguageIdentifier:
        """Train on ``text`` and ``lang``, ignoring rows with no label or no letters.

        Document frequencies are computed over all usable rows. The weights are fitted on at most
        ``max_examples`` distinct texts, sampled by hash and balanced across languages. Each text is used both in
        full and as a short excerpt, so that the model also handles short texts. One fifth of the sample is held out
        for temperature calibration. If there are no usable rows, the model has no languages.
        """
        labelled = (
            docs.select("text", F.col("lang").cast("string"))
            .dropna()
            .filter(F.col("text").rlike(r"\p{L}"))
        )
        lang_counts = dict(
            labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(lang_counts) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
        if not lang_counts:
            return cls((), np.zeros(0), np.zeros((0, 0)), 1.0)

        frequencies = np.zeros(_NUM_FEATURES)
        sum_over_texts(labelled, _document_frequencies, [frequencies])
        idf = (np.log((1 + sum(lang_counts.values())) / (1 + frequencies)) + 1).astype(
            np.float32
        )

        sample = _sample_examples(labelled, lang_counts, max_examples)
        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        held_out = np.zeros(len(labels), bool)
        for label in range(len(languages)):
            held_out[
                np.flatnonzero(labels == label)[
                    _CALIBRATE_EVERY - 1 :: _CALIBRATE_EVERY
                ]
            ] = True
        examples = (
            example
            for chunk in sample["examples"].chunks
            for example in chunk.flatten()
        )
        vectors = [
            _tf_idf(*(field.values.to_numpy() for field in example.values()), idf)
            for example in examples
        ]
        labels, held_out = np.repeat(labels, 2), np.repeat(held_out, 2)
        train_vectors, calibration_vectors = (
            [vectors[row] for row in np.flatnonzero(mask)]
            for mask in (~held_out, held_out)
        )
        weights = learner.fit(
            train_vectors, labels[~held_out], (_NUM_FEATURES, len(languages))
        )
        logits = np.array(
            [values @ weights[features] for features, values in calibration_vectors],
            np.float64,
        )
        return cls(
            tuple(languages), idf, weights, fit_temperature(logits, labels[held_out])
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its calibrated probability ``score``, based only on each row's full text.

        Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no
        languages. Ties are broken by language sort order. Rows are neither dropped nor merged.
        """
        return add_text_fields(docs, "lang_pred string, score double", self._identify)

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the original rows whose language is identified with a score of at least ``min_score``.

        A model with no languages cannot score texts, so it only drops those with no letters.
        """
        if not self.languages:
            return docs.filter(F.col("text").rlike(r"\p{L}"))
        predictions = self.predict(docs.select(F.struct("*").alias("row"), "text"))
        return predictions.filter(
            (F.col("score") > 0) & (F.col("score") >= min_score)
        ).select("row.*")

    def _identify(self, text: str) -> tuple[str, float]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        features, values = _tf_idf(*count_ngrams(text), self.idf)
        probabilities = softmax(
            (values @ self.weights.take(features, 0)).astype(np.float64)
            / self.temperature
        )
        return self.languages[probabilities.argmax()], float(probabilities.max())


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed character 1- to 3-grams and their counts, after lowercasing and removing numbers."""
    code_points = np.frombuffer(
        f" {_NUMBER.sub('', text.lower())} ".encode("utf-32-le"), np.uint32
    )
    if len(code_points) <= _SLICE_SIZE:
        return count_distinct_values(_hashed_ngrams(code_points))
    starts = range(0, len(code_points), _SLICE_SIZE)
    totals = sum(
        np.bincount(_hashed_ngrams(code_points[start:]), minlength=_NUM_FEATURES)
        for start in starts
    )
    return np.flatnonzero(totals), totals[totals > 0]


def _hashed_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Return the feature index of every n-gram that starts within the first ``_SLICE_SIZE`` code points."""
    state = np.ones(min(len(code_points), _SLICE_SIZE), np.uint32)
    features = []
    for offset in range(_MAX_NGRAM_LENGTH):
        shifted = code_points[offset : offset + _SLICE_SIZE]
        state = (state[: len(shifted)] + shifted) * np.uint32(0x9E3779B1)
        features.append(state >> (32 - _FEATURE_BITS))
        state ^= state >> 15
    return np.concatenate(features)


def _tf_idf(
    features: np.ndarray, occurrences: np.ndarray, idf: np.ndarray
) -> SparseVector:
    values = (1 + np.log(occurrences, dtype=np.float32)) * idf.take(features)
    return features, values / np.sqrt(values @ values)


def _document_frequencies(batches: Iterator[pa.Array]) -> list[np.ndarray]:
    frequencies = np.zeros(_NUM_FEATURES, np.int64)
    for texts in batches:
        for text in texts:
            frequencies[count_ngrams(text.as_py().decode(errors="replace"))[0]] += 1
    return [frequencies]


def _sample_examples(
    labelled: DataFrame, lang_counts: dict[str, int], max_examples: int
) -> pa.Table:
    """Collect labels and ``_extract_examples`` output for a bounded sample, in deterministic pseudorandom order."""
    quota = max(max_examples / len(lang_counts), 1)
    fractions = F.create_map(
        *(
            F.lit(item)
            for lang, count in lang_counts.items()
            for item in (lang, quota / count)
        )
    )
    hashed = labelled.withColumn("draw", F.xxhash64("text", "lang"))
    # Duplicates share a hash, so a language with few distinct texts could be missed. Always include its minimum hash.
    min_hashes = [row[1] for row in hashed.groupBy("lang").min("draw").collect()]
    is_sampled = F.pmod("draw", F.lit(1 << 40)) / (1 << 40) < fractions[F.col("lang")]
    sampled = hashed.filter(is_sampled | F.col("draw").isin(min_hashes)).distinct()
    fields = "examples array<struct<features: array<int>, occurrences: array<int>>>"
    vectors = add_text_fields(sampled, fields, _extract_examples).drop("text")
    return (
        vectors.orderBy(~F.col("draw").isin(min_hashes), "draw")
        .limit(max(max_examples, len(lang_counts)))
        .toArrow()
    )


def _extract_examples(text: str) -> tuple[list]:
    """Return n-gram counts for the full text and for a random excerpt seeded by the text."""
    words, rng = text.split(), random.Random(text)
    start = rng.randrange(len(words))
    excerpt = " ".join(words[start : start + rng.choice(_EXCERPT_WORDS)])
    return (
        [
            tuple(array.astype(np.int32) for array in count_ngrams(example))
            for example in (text, excerpt)
        ],
    )
