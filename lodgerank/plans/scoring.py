"""Batch scoring and ranking of the unlabelled log with the saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgerank.functions.labels import CLASS_PROBABILITIES
from lodgerank.models.ensemble import Ensemble
from lodgerank.operators.groups import Grouping
from lodgerank.operators.ranking import (
    deduplicate_impressions,
    rank_hotels,
    get_search_grouping,
    top_hotels,
)
from lodgerank.schema import HOTEL_ID, IMPRESSION_KEY, SEARCH_ID
from lodgerank.sources import tables
from lodgerank.sources.csv_files import write_ranking
from lodgerank.sources.outputs import Outputs


def load_saved_ranker(spark: SparkSession, data_dir: str) -> Ensemble:
    """Load the saved ranker from ``data_dir``."""
    return Ensemble.load(tables.read_table(spark, data_dir, tables.RANKER))


def load_saved_classifier(spark: SparkSession, data_dir: str) -> Ensemble:
    """Load the saved three-class classifier from ``data_dir``."""
    return Ensemble.load(tables.read_table(spark, data_dir, tables.CLASSIFIER))


def rank_log(
    ranker: Ensemble, log: DataFrame, search_grouping: Grouping, *extra_cols: str
) -> DataFrame:
    """Score, deduplicate and rank impressions, returning their keys, ``score``, ``extra_cols`` and ``rank_no``.

    Rows are scored during the scan, before deduplication, to avoid shuffling the feature columns.
    """
    scored = ranker.score(log).select(*IMPRESSION_KEY, "score", *extra_cols)
    return rank_hotels(
        deduplicate_impressions(scored, search_grouping), search_grouping
    )


def export_saved_ranking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the unlabelled log with the saved ranker and export each search's hotels in rank order.

    Writes ``scores`` and the CSV export ``ranking``.
    """
    outputs = Outputs.of(spark, "export_saved_ranking", out_dir)
    log = tables.read_unlabelled_log(spark, data_dir)
    ranked = outputs["scores"].write(
        rank_log(load_saved_ranker(spark, data_dir), log, get_search_grouping(log))
    )
    write_ranking(ranked, outputs["ranking"])
    return ranked


def expected_gain_top_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top five hotels per unlabelled search, ranked by expected gain from the saved classifier."""
    classified = load_saved_classifier(spark, data_dir).classify(
        tables.read_unlabelled_log(spark, data_dir)
    )
    return top_hotels(deduplicate_impressions(classified)).select(
        SEARCH_ID, "rank_no", HOTEL_ID, *CLASS_PROBABILITIES, "score"
    )
