"""Build a training mix from raw documents: language filtering, deduplication, decontamination and source mixing.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
only filter rows, leaving the schema and values unchanged. See each operator's docstring for how it handles nulls,
duplicate rows and empty tables.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lodgerank.llm.decontamination import drop_contaminated
from lodgerank.llm.exact_dedup import drop_exact_duplicates
from lodgerank.llm.jaccard import drop_near_duplicates
from lodgerank.llm.jobs import MIX_CONFIG, read_corpus
from lodgerank.llm.language import LanguageIdentifier
from lodgerank.llm.mixing import mix_sources
from lodgerank.sources.outputs import Outputs
from lodgerank.sources.scratch import scratch_folder, scratch_scope
from lodgerank.sources.tables import table_path


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on labelled documents, then drop documents with no letters or confidence below 0.5."""
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (Jaccard threshold 0.8 on five-word shingles) and keep the smallest id per cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or the whole of a shorter item."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to the target source weights, adding ``repetition`` and the source's ``target``."""
    return mix_sources(docs, **MIX_CONFIG)


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output as Parquet.

    If ``out_dir`` is set, outputs are kept there and an interrupted run resumes after its last completed stage.
    """
    outputs = Outputs.of(spark, "corpus", out_dir or scratch_folder(spark).path)
    outputs.claim_inputs(
        table_path(sf_dir, table) for table in ("documents", "benchmark")
    )
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            docs = outputs[name].read_or_build(partial(stage, spark, docs, sf_dir))
    return docs
