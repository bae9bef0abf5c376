"""Jobs that run each operator on a full table in a data directory, using production settings.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``benchmark`` (``item_id``, ``text``)
and ``pages`` (``page_id``, ``url``, ``html``). Most jobs return one narrow row per document, with counts and
digests instead of text, so that runs can be audited and compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgerank.llm.columns import to_utf8
from lodgerank.llm.decontamination import find_contamination
from lodgerank.llm.exact_dedup import find_exact_duplicates
from lodgerank.llm.html_text import extract_text
from lodgerank.llm.jaccard import jaccard_join
from lodgerank.llm.language import LanguageIdentifier
from lodgerank.llm.language_model import ContextMixingModel
from lodgerank.llm.licenses import scan_licenses
from lodgerank.llm.mixing import plan_mix
from lodgerank.llm.pii import find_pii
from lodgerank.llm.repeats import deduplicate_substrings
from lodgerank.llm.unigram import UnigramModel
from lodgerank.sources.tables import table_path

# Training mix: weights cycle over the sources in name order, with a budget of 150% of the words and at most two epochs.
MIX_CONFIG = {"weights": (5, 2, 1), "budget": 1.5, "max_epochs": 2.0}

# PII kinds that are reported regardless of context.
BASE_PII_KINDS = ("email", "ip", "card", "phone")


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a text table from Parquet."""
    return spark.read.parquet(table_path(data_dir, table))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes and report each document's removed bytes and spans and remaining text hash."""
    return deduplicate_substrings(_read_documents(spark, data_dir), length=100).select(
        "doc_id",
        F.octet_length(to_utf8()).cast("long").alias("n_bytes"),
        F.expr(
            "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
        ),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and its contribution to the training mix, in words."""
    planned = plan_mix(_read_documents(spark, data_dir), **MIX_CONFIG)
    return planned.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability, holding out a quarter from training."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _is_held_out(4))
    model = LanguageIdentifier.fit(docs.filter("NOT held_out"))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count at a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_join(_read_documents(spark, data_dir))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license, its template coverage, and all matches as license:start:end."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "license",
        "coverage",
        F.size("matches").cast("long").alias("n_matches"),
        _format_spans(F.col("matches"), "license").alias("spans"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical id and size of each document's exact-duplicate group, ignoring whitespace differences."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's title and formatted visible text."""
    return extract_text(read_corpus(spark, data_dir, "pages")).select(
        "page_id", "url", "title", "text"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the context-mixing model and a unigram baseline.

    One seventh of the documents are held out from training.
    """
    docs = _read_documents(spark, data_dir).select(
        "doc_id", "text", _is_held_out(7).alias("held_out")
    )
    train_docs = docs.filter("NOT held_out")
    model = ContextMixingModel.fit(train_docs)
    baseline = UnigramModel.fit(train_docs)
    scored = baseline.score(model.score(docs)).withColumn(
        "train_tokens", F.lit(baseline.tokens).cast("long")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in ten-word benchmark matches, with the count and a hash of the matched item ids."""
    flagged = find_contamination(
        _read_documents(spark, data_dir),
        read_corpus(spark, data_dir, "benchmark"),
        window=10,
    )
    return flagged.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end, with counts and a hash of those in ``BASE_PII_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    return find_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        F.sha2(_format_spans(filter_spans(*BASE_PII_KINDS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("pii"), "kind").alias("spans"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "documents")


def _is_held_out(num_folds: int) -> Column:
    """Return whether a document hashes to the third of ``num_folds`` folds. Null ids are never held out."""
    return F.crc32(to_utf8("doc_id")) % num_folds == 2


def _format_spans(spans: Column, label: str) -> Column:
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span[label], span["start"], span["end"]),
        ),
        ",",
    )
