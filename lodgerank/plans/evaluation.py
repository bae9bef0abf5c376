"""Ranking evaluation for the displayed order, baseline scores and saved models."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgerank.functions.dcg import Ndcg
from lodgerank.functions.labels import CLASS_GAINS, expected_gain, relevance
from lodgerank.functions.missing import number
from lodgerank.models.boosting import RANKER
from lodgerank.models.curves import stopping_curve
from lodgerank.models.objectives import LambdaRank
from lodgerank.operators import metrics
from lodgerank.operators.groups import Grouping
from lodgerank.operators.ranking import (
    DISPLAYED_ORDER,
    deduplicate_impressions,
    rank_hotels,
    get_search_grouping,
)
from lodgerank.plans.scoring import rank_log, load_saved_classifier, load_saved_ranker
from lodgerank.schema import (
    BOOKING,
    CLICK,
    DESTINATION_ID,
    HOTEL_ID,
    IMPRESSION_KEY,
    DISPLAY_MODE,
    OUTCOME_FLAGS,
    POSITION,
    SEARCH_ID,
)
from lodgerank.sources import tables
from lodgerank.sources.outputs import Outputs
from lodgerank.sources.scratch import materialize

THRESHOLD_PERCENTS = (2, 5, 10, 20, 50)

# Gains for the (ignored, clicked, booked) classes under each scoring rule.
SCORING_RULES = {
    "expected_gain": CLASS_GAINS,
    "click_only": (0, 1, 0),
    "booking_only": (0, 0, 1),
}

# NDCG values within this tolerance count as a tie.
_TIE_TOLERANCE = 1e-9


def displayed_order_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean NDCG@5 of the displayed order for ranked and randomly ordered searches.

    The difference is the lift of the site's current ranking, which is the baseline for new models.
    """
    log = tables.read_labelled_log(spark, data_dir).select(
        *IMPRESSION_KEY, DISPLAY_MODE, POSITION, CLICK, BOOKING
    )
    search_grouping = get_search_grouping(log)
    ranked = rank_hotels(
        deduplicate_impressions(log, search_grouping), search_grouping, DISPLAYED_ORDER
    )
    per_search = ranked.groupBy(SEARCH_ID).agg(
        F.max(DISPLAY_MODE).alias(DISPLAY_MODE), *_linear_and_exponential_ndcg()
    )
    return _mean_ndcg_by_group(per_search, DISPLAY_MODE)


def relevance_list_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's displayed and ideal relevance lists, and its NDCG@5 with linear and exponential gain."""
    log = tables.read_labelled_log(spark, data_dir)
    search_grouping = get_search_grouping(log)
    displayed = search_grouping.sparse_lists(
        deduplicate_impressions(log, search_grouping),
        DISPLAYED_ORDER,
        relevance(),
        "shown",
    )
    relevance_lists = displayed.withColumn("ideal", F.sort_array("shown", asc=False))
    ndcg_variants = {
        "ndcg_linear": Ndcg(epsilon=0),
        "ndcg_exponential": Ndcg(exponential=True, epsilon=0),
    }
    return relevance_lists.withColumns(
        {
            name: ndcg.of_lists(F.col("ideal"), F.col("shown"))
            for name, ndcg in ndcg_variants.items()
        }
    )


def tie_aware_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate ranking by review score with tie-aware NDCG@5, which gives tied hotels equal credit."""
    impressions = deduplicate_impressions(tables.read_labelled_log(spark, data_dir))
    return metrics.tie_aware_search_ndcg(impressions, number("prop_review_score"))


def destination_ranking_ndcg(
    spark: SparkSession, data_dir: str, cut_off: int = 5
) -> DataFrame:
    """Compute NDCG per destination, ranking hotels by their mean displayed position.

    Relevance and position are averaged per hotel and destination. Returns NDCG with linear gain, NDCG with
    exponential gain, and tie-aware NDCG, where hotels with the same mean position share their discounts.
    """
    impressions = deduplicate_impressions(tables.read_labelled_log(spark, data_dir))
    mean_exprs = F.avg(relevance()).alias("liking"), F.avg(POSITION).alias("standing")
    hotels = materialize(impressions.groupBy(DESTINATION_ID, HOTEL_ID).agg(*mean_exprs))
    compute_ndcg = partial(
        metrics.group_ndcg,
        hotels,
        [DESTINATION_ID],
        -F.col("standing"),
        F.col("liking"),
    )
    linear, exponential = (
        Ndcg(cut_off, is_exponential, epsilon=0) for is_exponential in (False, True)
    )
    return (
        hotels.groupBy(DESTINATION_ID)
        .agg(F.count("*").alias("hotels"))
        .join(
            compute_ndcg(linear, HOTEL_ID).withColumnRenamed("ndcg", "ndcg_linear"),
            DESTINATION_ID,
        )
        .join(
            compute_ndcg(exponential, HOTEL_ID).selectExpr(
                DESTINATION_ID, "ndcg AS ndcg_exponential"
            ),
            DESTINATION_ID,
        )
        .join(
            compute_ndcg(linear).selectExpr(
                DESTINATION_ID, "coalesce(ndcg, 0D) AS ndcg_tie_aware"
            ),
            DESTINATION_ID,
        )
    )


def saved_ranker_ndcg(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the saved ranker's NDCG@5 for each search in the labelled log.

    Writes ``search_ndcg`` and reports ``mean_ndcg``.
    """
    outputs = Outputs.of(spark, "saved_ranker_ndcg", out_dir)
    ranked, _ = _rank_with_saved_model(spark, data_dir)
    per_search = outputs["search_ndcg"].write(metrics.search_ndcg(ranked))
    outputs.report("mean_ndcg", metrics.mean_ndcg(per_search))
    return per_search


def ranker_lift_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-search NDCG of the saved ranker and the displayed order, aggregated by site and display mode."""
    ranked, search_grouping = _rank_with_saved_model(
        spark, data_dir, "site_id", DISPLAY_MODE, POSITION
    )
    per_search = (
        rank_hotels(ranked, search_grouping, DISPLAYED_ORDER, "displayed_no")
        .groupBy(SEARCH_ID)
        .agg(
            F.min("site_id").alias("site_id"),
            F.max(DISPLAY_MODE).alias(DISPLAY_MODE),
            metrics.ndcg_agg("rank_no").alias("ranker"),
            metrics.ndcg_agg("displayed_no").alias("displayed"),
        )
    )
    return per_search.groupBy("site_id", DISPLAY_MODE).agg(
        F.count("*").alias("searches"),
        F.avg("ranker").alias("ranker_ndcg"),
        F.avg("displayed").alias("displayed_ndcg"),
        F.expr(f"count_if(ranker - displayed > {_TIE_TOLERANCE}) AS wins"),
        F.expr(f"count_if(displayed - ranker > {_TIE_TOLERANCE}) AS losses"),
    )


def ranker_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved ranker's exact average precision for bookings and clicks over the whole log."""
    scored = deduplicate_impressions(
        load_saved_ranker(spark, data_dir).score(
            tables.read_labelled_log(spark, data_dir)
        )
    )
    return metrics.average_precision(scored, OUTCOME_FLAGS, "score")


def booking_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved classifier's precision and recall at several booking probability thresholds."""
    classified = deduplicate_impressions(
        load_saved_classifier(spark, data_dir).classify(
            tables.read_labelled_log(spark, data_dir)
        )
    )
    thresholds = [percent / 100 for percent in THRESHOLD_PERCENTS]
    threshold_metrics = metrics.precision_recall(
        classified, BOOKING, "p_booked", thresholds
    )
    return threshold_metrics.selectExpr(
        "int(round(100 * threshold)) AS threshold_percent", "* EXCEPT (threshold)"
    )


def saved_classifier_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean NDCG@5 for each scoring rule applied to the saved classifier's probabilities."""
    log = tables.read_labelled_log(spark, data_dir)
    search_grouping = get_search_grouping(log)
    classified = deduplicate_impressions(
        load_saved_classifier(spark, data_dir).classify(log), search_grouping
    )
    scored = classified.withColumns(
        {name: expected_gain(gains) for name, gains in SCORING_RULES.items()}
    ).unpivot(
        [*IMPRESSION_KEY, CLICK, BOOKING], list(SCORING_RULES), "scoring_rule", "score"
    )
    ranked = rank_hotels(scored, search_grouping.within("scoring_rule"))
    return _mean_ndcg_by_group(
        ranked.groupBy(SEARCH_ID, "scoring_rule").agg(*_linear_and_exponential_ndcg()),
        "scoring_rule",
    )


def early_stopping_curve(
    spark: SparkSession, data_dir: str, patience: int = RANKER.patience
) -> DataFrame:
    """Evaluate the saved ranker on the labelled log after each tree to find the early stopping round."""
    return stopping_curve(
        load_saved_ranker(spark, data_dir),
        tables.read_labelled_log(spark, data_dir),
        patience,
    )


def lambdarank_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each impression's LambdaRank gradient and Hessian at the saved ranker's scores."""
    return LambdaRank().pair_gradients(*_rank_with_saved_model(spark, data_dir))


def _linear_and_exponential_ndcg() -> tuple[Column, Column]:
    exponential = metrics.ndcg_agg("rank_no", Ndcg(exponential=True, epsilon=0))
    return metrics.ndcg_agg("rank_no").alias("linear"), exponential.alias("exponential")


def _mean_ndcg_by_group(per_search: DataFrame, group_col: str) -> DataFrame:
    return per_search.groupBy(group_col).agg(
        F.count("*").alias("searches"),
        F.avg("linear").alias("mean_ndcg"),
        F.count("exponential").alias("relevant_searches"),
        F.avg("exponential").alias("mean_ndcg_exponential"),
    )


def _rank_with_saved_model(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> tuple[DataFrame, Grouping]:
    log = tables.read_labelled_log(spark, data_dir)
    search_grouping = get_search_grouping(log)
    return (
        rank_log(
            load_saved_ranker(spark, data_dir),
            log,
            search_grouping,
            CLICK,
            BOOKING,
            *extra_cols,
        ),
        search_grouping,
    )
