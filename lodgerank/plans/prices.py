"""Price analysis: competitor offers and the semantics of the site's price columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgerank.functions.columns import round_to_bucket
from lodgerank.functions.competitors import competitor_offers
from lodgerank.functions.missing import is_missing, number
from lodgerank.functions.prices import inverse_log_candidates
from lodgerank.operators.histograms import fixed_range_histogram
from lodgerank.operators.lookup import restrict_to_keys
from lodgerank.operators.rates import outcome_counts, rate_matrix, rates_by
from lodgerank.schema import (
    BOOKING,
    COMPETITOR_SLOTS,
    HOTEL_ID,
    IMPRESSION_KEY,
    IS_TEST,
    DISPLAY_MODE,
)
from lodgerank.sources import tables
from lodgerank.sources.outputs import Outputs

MIN_CELL_ROWS = 2000

_HISTORICAL_PRICE = "prop_log_historical_price"


def competitor_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive competitor counts and the best discount from the eight competitor slots for each row of both logs."""
    offer_cols = competitor_offers()
    return (
        tables.read_stacked_logs(spark, data_dir)
        .withColumns(offer_cols)
        .selectExpr(
            IS_TEST,
            *IMPRESSION_KEY,
            *offer_cols,
            "coalesce(comp_best_discount, 0D) AS discount_or_zero",
        )
    )


def competitor_rate_matrix(
    spark: SparkSession, data_dir: str, min_rows: int = MIN_CELL_ROWS
) -> DataFrame:
    """Cross-tabulate booking and click rates by known and cheaper competitor counts, for cells meeting ``min_rows``."""
    pivot_values = range(len(COMPETITOR_SLOTS) + 1)
    return rate_matrix(
        _read_with_competitor_offers(spark, data_dir),
        "comp_known_cnt",
        "comp_better_cnt",
        pivot_values,
        "better_",
        min_rows,
    )


def booking_rate_by_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the booking rate by display mode and best competitor discount, in 5% buckets."""
    bucket = round_to_bucket(F.col("comp_best_discount") / 50 * 10).alias("bucket")
    rates = rates_by(
        _read_with_competitor_offers(spark, data_dir), DISPLAY_MODE, bucket
    )
    return rates.filter("bucket IS NOT NULL").drop("clicks", "click_rate")


def competitor_discount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of the best competitor discount for booked and unbooked impressions with a known competitor."""
    has_competitor = F.col("comp_known_cnt") > 0
    is_booked = F.col(BOOKING) == 1
    return fixed_range_histogram(
        _read_with_competitor_offers(spark, data_dir),
        F.col("comp_best_discount"),
        range(-100, 100, 5),
        booked=has_competitor & is_booked,
        not_booked=has_competitor & ~is_booked,
    )


def price_per_night_by_stay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the mean price per night by visitor country and length of stay.

    A price per night that is constant across stay lengths indicates that the country sees prices per stay.
    Only hotels shown to a country for both one-night and two-night stays are included. Writes
    ``price_per_night`` and ``price_per_night_wide``, which is pivoted on the observed stay lengths.
    """
    country_col = "visitor_location_country_id"
    nights_col = "srch_length_of_stay"
    short_stay_count = F.count_if(F.col(nights_col) <= 2).over(
        Window.partitionBy(country_col, HOTEL_ID)
    )
    prices = (
        tables.read_stacked_logs(spark, data_dir)
        .filter(~is_missing("price_usd") & (F.col(nights_col) >= 1))
        .groupBy(country_col, HOTEL_ID, nights_col)
        .agg((F.avg("price_usd") / F.col(nights_col)).alias("nightly_price"))
        .withColumn("short_stays", short_stay_count)
        .filter("short_stays = 2")
        .groupBy(country_col, nights_col)
        .agg(
            F.count("*").alias("hotels"),
            F.avg("nightly_price").alias("price_per_night"),
        )
    )
    outputs = Outputs.of(spark, "price_per_night_by_stay", out_dir)
    saved_prices = outputs["price_per_night"].write(prices)
    stay_lengths = [
        row[0] for row in saved_prices.select(nights_col).distinct().collect()
    ]
    pivoted = (
        saved_prices.groupBy(country_col)
        .pivot(nights_col, sorted(stay_lengths))
        .agg(F.first("price_per_night"))
    )
    outputs["price_per_night_wide"].write(
        pivoted.toDF(country_col, *(f"nights_{name}" for name in pivoted.columns[1:]))
    )
    return saved_prices


def zero_history_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings by historical and displayed price for each hotel with any zero (unknown) historical price."""
    log = tables.read_labelled_log(spark, data_dir)
    with_prices = log.filter(~is_missing(_HISTORICAL_PRICE) & ~is_missing("price_usd"))
    counts = outcome_counts(with_prices, HOTEL_ID, _HISTORICAL_PRICE, "price_usd").drop(
        "clicks"
    )
    return restrict_to_keys(
        counts, log.filter(F.col(_HISTORICAL_PRICE) == 0), [HOTEL_ID]
    )


def historical_price_base_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three inverse transforms of the log historical price with the displayed price, to identify the log base."""
    return (
        tables.read_labelled_log(spark, data_dir)
        .filter((F.col(_HISTORICAL_PRICE) > 0) & number(_HISTORICAL_PRICE).isNotNull())
        .select(*IMPRESSION_KEY, _HISTORICAL_PRICE, "price_usd")
        .withColumns(inverse_log_candidates(_HISTORICAL_PRICE))
    )


def _read_with_competitor_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_labelled_log(spark, data_dir).withColumns(competitor_offers())
