"""Click and booking behaviour by segment, search, hotel score and season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgerank.functions.columns import round_to_bucket
from lodgerank.functions.competitors import competitor_offers
from lodgerank.functions.dates import midstay_date, search_date
from lodgerank.functions.missing import add_missing_indicators, number
from lodgerank.operators.rates import (
    outcome_counts,
    rates_by_segment,
    share_of_group,
    outcome_count_sums,
    with_rates,
)
from lodgerank.operators.stacking import log_name
from lodgerank.schema import BOOKING, CLICK, HOTEL_ID, IS_TEST, DISPLAY_MODE, SEARCH_ID
from lodgerank.sources import tables

SEGMENTS = (
    DISPLAY_MODE,
    "visitor_location_country_id",
    "site_id",
    "promotion_flag",
    "comp_known_cnt",
    "comp_better_cnt",
)


def segment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click and booking rates by display mode, visitor country, site, promotion and competitor counts."""
    log_df = tables.read_labelled_log(spark, data_dir).withColumns(competitor_offers())
    return rates_by_segment(
        log_df,
        {name: F.col(name).cast("long") for name in SEGMENTS},
        "segment",
        "segment_value",
    )


def booking_rate_by_hotel_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute booking rates by review and location score bucket, and by the scores' missing-value indicators."""
    review_col = "prop_review_score"
    location_col = "prop_location_score2"
    segments = {
        "review_score": round_to_bucket(number(review_col) * 100),
        "location_score2": round_to_bucket(number(location_col) * 100),
        "review_missing": F.col(f"{review_col}_missing").cast("long"),
        "location_score2_missing": F.col(f"{location_col}_missing").cast("long"),
        "review_near_zero": F.col(f"{review_col}_near_zero").cast("long"),
    }
    log_df = add_missing_indicators(
        tables.read_labelled_log(spark, data_dir), [review_col, location_col]
    )
    return rates_by_segment(log_df, segments, "segment", "bucket").drop(
        "clicks", "click_rate"
    )


def histograms_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions, clicks and bookings in fixed-width bins of scores, distance and booking window."""
    scaled_cols = {
        "prop_location_score1": number("prop_location_score1") * 10,
        "prop_location_score2": number("prop_location_score2") * 10,
        "prop_review_score": number("prop_review_score") + 0.5,
        "srch_booking_window": number("srch_booking_window"),
        "orig_destination_distance": number("orig_destination_distance") / 100,
    }
    bins = {name: F.floor(value) for name, value in scaled_cols.items()}
    counts_df = rates_by_segment(
        tables.read_labelled_log(spark, data_dir), bins, "column_name", "bin_no"
    )
    return counts_df.selectExpr(
        "column_name",
        "bin_no",
        "impressions",
        "clicks AS clicked",
        "bookings AS booked",
    )


def search_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches per display mode by outcome: booked, clicked only, or no action.

    A search with mixed modes is counted under both, and its outcome is derived from all of its rows.
    """
    searches_df = (
        tables.read_labelled_log(spark, data_dir)
        .groupBy(SEARCH_ID)
        .agg(
            F.array_distinct(F.array(F.min(DISPLAY_MODE), F.max(DISPLAY_MODE))).alias(
                "modes"
            ),
            (F.max(BOOKING) == 1).alias("has_booking"),
            (F.max(CLICK) == 1).alias("has_click"),
        )
    )
    outcomes = {
        "booked": "has_booking",
        "clicked_only": "has_click AND NOT has_booking",
        "no_action": "NOT has_click AND NOT has_booking",
    }
    funnel_df = (
        searches_df.withColumn(DISPLAY_MODE, F.explode("modes"))
        .groupBy(DISPLAY_MODE)
        .agg(
            F.count("*").alias("searches"),
            *(F.expr(f"count_if({sql}) AS {name}") for name, sql in outcomes.items()),
        )
    )
    # Temporarily collect both modes into one row to divide by their total without rescanning the log.
    collected_df = funnel_df.selectExpr(
        "collect_list(struct(*)) AS modes", "sum(searches) AS total"
    )
    share_exprs = (f"{name} / searches AS {name}_share" for name in outcomes)
    return collected_df.selectExpr("inline(modes)", "total").selectExpr(
        DISPLAY_MODE,
        "searches",
        "searches / total AS mode_share",
        *outcomes,
        *share_exprs,
    )


def clicks_per_booked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of click counts for searches with a booking."""
    booked_df = outcome_counts(
        tables.read_labelled_log(spark, data_dir), SEARCH_ID
    ).filter("bookings > 0")
    return booked_df.groupBy("clicks").agg(F.count("*").alias("searches"))


def list_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of distinct hotel counts per search, overall and by display mode."""
    search_hotels_df = (
        tables.read_labelled_log(spark, data_dir)
        .groupBy(SEARCH_ID, HOTEL_ID)
        .agg(
            F.expr(f"bool_or({DISPLAY_MODE} = 0) AS ranked"),
            F.expr(f"bool_or({DISPLAY_MODE} = 1) AS random"),
        )
    )
    return (
        search_hotels_df.groupBy(SEARCH_ID)
        .agg(
            F.count("*").alias("all"),
            F.count_if("ranked").alias("ranked"),
            F.count_if("random").alias("random"),
        )
        .unpivot([], ["all", "ranked", "random"], "display_mode", "list_size")
        .filter("list_size > 0")
        .groupBy("display_mode", "list_size")
        .agg(F.count("*").alias("searches"))
        .withColumn("search_share", share_of_group("searches", "display_mode"))
    )


def rates_by_list_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click and booking rates per impression, grouped by the number of rows in the search."""
    searches_df = outcome_counts(tables.read_labelled_log(spark, data_dir), SEARCH_ID)
    list_size = F.col("impressions").alias("list_size")
    counts_df = searches_df.groupBy(list_size).agg(
        F.count("*").alias("searches"), *outcome_count_sums()
    )
    return with_rates(counts_df).drop("clicks", "bookings")


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each log's impressions by day of year, for both the search date and the mid-stay date."""
    return (
        tables.read_stacked_logs(spark, data_dir)
        .select(
            IS_TEST,
            F.dayofyear(search_date()).alias("search"),
            F.dayofyear(midstay_date()).alias("midstay"),
        )
        .unpivot(IS_TEST, ["search", "midstay"], "date_kind", "day_of_year")
        .groupBy(log_name(), "date_kind", "day_of_year")
        .agg(F.count("*").alias("impressions"))
    )
