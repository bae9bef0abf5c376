"""Booking load of a hotel or destination per day of year and per searched stay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgerank.operators.lookup import LookupTable, join_lookups
from lodgerank.operators.ranking import deduplicate_impressions
from lodgerank.schema import BOOKING, DESTINATION_ID, IMPRESSION_KEY, IS_TEST, SEARCH_ID
from lodgerank.sources.scratch import materialize

_STAY_COLUMNS = ("arrival", "nights")


def extract_stays(logs_df: DataFrame) -> DataFrame:
    """Materialize the deduplicated impressions of stacked logs with their ``arrival`` date and number of ``nights``."""
    stay_exprs = (
        "date_add(date(date_time), srch_booking_window) AS arrival",
        "srch_length_of_stay AS nights",
    )
    return materialize(
        deduplicate_impressions(
            logs_df.selectExpr(
                IS_TEST, *IMPRESSION_KEY, DESTINATION_ID, BOOKING, *stay_exprs
            )
        )
    )


def compute_daily_load(stays_df: DataFrame, *keys: str) -> DataFrame:
    """Count booked nights as ``load`` per key and ``day_of_year``, across all years. Unbooked days are omitted."""
    bookings_df = (
        stays_df.filter(F.col(BOOKING) == 1).groupBy(*keys, *_STAY_COLUMNS).count()
    )
    return (
        _explode_nights(bookings_df)
        .groupBy(*keys, "day_of_year")
        .agg(F.sum("count").alias("load"))
    )


def with_congestion(
    df: DataFrame,
    stays_df: DataFrame,
    daily_load_df: DataFrame,
    key: str,
    output_col: str,
) -> DataFrame:
    """Add the daily load of each row's ``key``, summed over the nights of its stay.

    ``df`` must hold rows of ``stays_df``, and ``daily_load_df`` must be materialized.
    Labelled rows exclude the bookings from their own search to prevent target leakage.
    """
    labelled_df = stays_df.filter(~F.col(IS_TEST))
    search_load_df = materialize(
        compute_daily_load(labelled_df, IS_TEST, SEARCH_ID, key)
    )
    lookups = _load_per_stay(stays_df, daily_load_df, "_all"), _load_per_stay(
        labelled_df, search_load_df, "_own"
    )
    congestion = F.expr("coalesce(_all, 0) - coalesce(_own, 0)")
    return (
        join_lookups(df, *lookups, counted=stays_df)
        .withColumn(output_col, congestion)
        .drop("_all", "_own")
    )


def _load_per_stay(
    stays_df: DataFrame, daily_load_df: DataFrame, output_col: str
) -> LookupTable:
    """Sum the load per stay. Impressions share stays, so only the distinct stays of keys with a load are exploded."""
    *keys, day_col, load_col = daily_load_df.columns
    matched_df = join_lookups(
        stays_df,
        LookupTable.build(daily_load_df.select(*keys).distinct(), keys),
        how="left_semi",
    )
    nights_df = _explode_nights(
        materialize(matched_df.select(*keys, *_STAY_COLUMNS).distinct())
    )
    joined_df = join_lookups(
        nights_df, LookupTable.from_stored(daily_load_df, [*keys, day_col]), how="inner"
    )
    return LookupTable.build(
        joined_df.groupBy(*keys, *_STAY_COLUMNS).agg(F.sum(load_col).alias(output_col)),
        [*keys, *_STAY_COLUMNS],
    )


def _explode_nights(stays_df: DataFrame) -> DataFrame:
    nights_df = stays_df.filter("nights > 0").withColumn(
        "night", F.expr("explode(sequence(0, nights - 1))")
    )
    return nights_df.withColumn(
        "day_of_year", F.expr("dayofyear(date_add(arrival, night))")
    )
