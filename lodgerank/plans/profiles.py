"""Column profiling for the impression logs, overall and per destination or hotel."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgerank.functions.missing import replace_sentinels_with_null
from lodgerank.operators import profiling
from lodgerank.operators.histograms import equal_width_histogram
from lodgerank.operators.stacking import log_name, union_all
from lodgerank.operators.summaries import group_summary
from lodgerank.schema import (
    COUNTRY_ID,
    DESTINATION_ID,
    HOTEL_ID,
    IS_TEST,
    STARS,
    ZERO_MEANS_UNKNOWN,
)
from lodgerank.sources import tables

MONEY_COLUMNS = ("price_usd", "gross_bookings_usd", "visitor_hist_adr_usd")
HISTOGRAM_BINS = {
    "prop_location_score1": 100,
    "prop_location_score2": 100,
    "srch_length_of_stay": 10,
}

_SUMMARY_STATS = ("mean", "median", "std")


def profile_impression_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact profile of each column in the labelled log: type, missing rate, distinct count and quartiles."""
    return profiling.profile_table(tables.read_labelled_log(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns of both logs in a single pass, with approximate distinct counts and quartiles."""
    return _profile_each_log(spark, data_dir, profiling.sketch_table)


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns with missing values in each log, before and after treating sentinel zeros as missing."""
    report = _profile_each_log(
        spark, data_dir, lambda log: profiling.missing_counts(log, ZERO_MEANS_UNKNOWN)
    )
    return report.filter("missing_after > 0").select(
        "log_name",
        "column_name",
        "row_count",
        "missing_before",
        "missing_after",
        "percent_missing",
    )


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics (quartiles, whiskers and outlier counts) for the three monetary columns."""
    return profiling.box_statistics(
        tables.read_labelled_log(spark, data_dir), MONEY_COLUMNS
    )


def equal_width_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of the location scores and the stay length over their observed range."""
    return equal_width_histogram(
        tables.read_labelled_log(spark, data_dir), HISTOGRAM_BINS
    )


def approx_destination_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each destination's median star rating, review score and location scores over both logs."""
    rating_cols = [STARS, "prop_review_score"]
    logs = replace_sentinels_with_null(
        tables.read_stacked_logs(spark, data_dir), rating_cols
    )
    columns = [*rating_cols, "prop_location_score1", "prop_location_score2"]
    return profiling.sketch_columns(
        logs, [DESTINATION_ID], columns, {"median_estimate": 0.5}, rank_error=0.001
    )


def destination_stats_by_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare star rating, review score and location score per destination and country between the two logs."""
    rating_cols = {
        "stars": STARS,
        "review": "prop_review_score",
        "location": "prop_location_score1",
    }
    aggregations = {
        f"{name}_{statistic}": (column, statistic)
        for name, column in rating_cols.items()
        for statistic in _SUMMARY_STATS
    }
    summary = group_summary(
        tables.read_stacked_logs(spark, data_dir),
        [IS_TEST, DESTINATION_ID, COUNTRY_ID],
        aggregations,
    )
    return summary.select(
        log_name(),
        DESTINATION_ID,
        COUNTRY_ID,
        F.col("row_count").alias("impressions"),
        *aggregations,
    )


def hotel_price_stats_by_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw price statistics for hotels that appear in both logs."""
    aggregations = {
        f"price_{statistic}": ("price_usd", statistic) for statistic in _SUMMARY_STATS
    }
    aggregations = {"price_count": ("price_usd", "value_count"), **aggregations}
    hotel_window = Window.partitionBy(HOTEL_ID)
    return (
        group_summary(
            tables.read_stacked_logs(spark, data_dir),
            [IS_TEST, HOTEL_ID, COUNTRY_ID],
            aggregations,
        )
        .withColumn(
            "in_both",
            F.min(IS_TEST).over(hotel_window) < F.max(IS_TEST).over(hotel_window),
        )
        .filter("in_both")
        .select(log_name(), HOTEL_ID, COUNTRY_ID, *aggregations)
        .fillna({"price_count": 0})
    )


def _profile_each_log(
    spark: SparkSession, data_dir: str, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    logs = {
        "train": tables.read_labelled_log(spark, data_dir),
        "test": tables.read_unlabelled_log(spark, data_dir),
    }
    return union_all(
        profile_fn(log).selectExpr(f"'{name}' AS log_name", "*")
        for name, log in logs.items()
    )
