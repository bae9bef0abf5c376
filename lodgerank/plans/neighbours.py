"""Relevance prediction using k-nearest neighbours (k-NN) over labelled impressions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgerank.models.knn import (
    KnnModel,
    KnnParams,
    select_best_params,
    cross_validation_scores,
)
from lodgerank.models.neighbours import NEIGHBOUR_KEY, explode_neighbours
from lodgerank.operators.metrics import average_precision, precision_recall
from lodgerank.operators.ranking import top_hotels
from lodgerank.schema import BOOKING, HOTEL_ID, IMPRESSION_KEY, SEARCH_ID
from lodgerank.session import run_concurrently, create_small_df
from lodgerank.sources import tables
from lodgerank.sources.outputs import Outputs
from lodgerank.sources.scratch import materialize

NUM_NEIGHBOURS = 5

# Minimum predicted relevance for classifying an impression as a booking.
BOOKING_THRESHOLDS = (0.5, 1.0, 2.0)


def knn_predictions(
    spark: SparkSession, data_dir: str, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Predict each requested impression's relevance with uniform and distance-weighted k-NN."""
    model = KnnModel.fit(tables.read_labelled_log(spark, data_dir))
    return (
        model.neighbours(tables.read_table(spark, data_dir, tables.REQUESTS), k)
        .groupBy(*IMPRESSION_KEY)
        .agg(
            KnnParams(k, "uniform").prediction().alias("uniform_prediction"),
            KnnParams(k, "distance").prediction().alias("weighted_prediction"),
            F.min("distance").alias("nearest_distance"),
            F.max("distance").alias("farthest_distance"),
        )
    )


def unlabelled_neighbours(
    spark: SparkSession, data_dir: str, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Return each unlabelled impression's nearest labelled neighbours, with their mean relevance as the prediction."""
    model = KnnModel.fit(tables.read_labelled_log(spark, data_dir))
    neighbour_lists = model.neighbour_lists(
        tables.read_unlabelled_log(spark, data_dir), k
    )
    predictions = explode_neighbours(
        neighbour_lists.withColumn(
            "prediction", KnnParams(k, "uniform").listed_prediction()
        )
    )
    return predictions.select(
        *IMPRESSION_KEY, "neighbour_no", *NEIGHBOUR_KEY, "distance", "prediction"
    )


def knn_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the number of neighbours and their weighting with five-fold cross-validation, grouped by search."""
    model = KnnModel.fit(tables.read_labelled_log(spark, data_dir))
    return _score_table(spark, cross_validation_scores(model.held_out_predictions()))


def knn_tuned_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune the k-NN model by cross-validation and recommend five hotels for each requested search.

    Reports ``cross_validation``, plus held-out ``precision_recall`` and ``average_precision`` for the best parameters.
    """
    outputs = Outputs.of(spark, "knn_tuned_recommendations", out_dir)
    model = KnnModel.fit(tables.read_labelled_log(spark, data_dir))
    held_out = materialize(model.held_out_predictions())
    scores = cross_validation_scores(held_out)
    best_params = select_best_params(scores)
    reports = {
        "cross_validation": _score_table(spark, scores),
        "precision_recall": precision_recall(
            held_out, BOOKING, best_params.column, BOOKING_THRESHOLDS
        ),
        "average_precision": average_precision(
            held_out, {"booking": BOOKING}, best_params.column
        ),
    }
    run_concurrently(
        spark, *(partial(outputs.report, name, df) for name, df in reports.items())
    )
    neighbours = model.neighbours(
        tables.read_table(spark, data_dir, tables.REQUESTS), best_params.k
    )
    predictions = neighbours.groupBy(*IMPRESSION_KEY).agg(
        best_params.prediction().alias("prediction")
    )
    # Round so that floating-point error in the weighted mean does not break ties.
    return top_hotels(predictions, F.round("prediction", 9)).selectExpr(
        SEARCH_ID,
        "rank_no",
        HOTEL_ID,
        "prediction",
        f"{best_params.k} AS k",
        f"'{best_params.weighting}' AS weighting",
    )


def _score_table(
    spark: SparkSession, scores: dict[KnnParams, float | None]
) -> DataFrame:
    rows = (
        (*params, score, params == select_best_params(scores))
        for params, score in scores.items()
    )
    return create_small_df(
        spark, rows, "k int, weighting string, mean_r2 double, is_best boolean"
    )
