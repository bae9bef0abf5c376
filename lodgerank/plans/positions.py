"""Position bias: how a hotel's displayed position affects clicks and bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgerank.operators.ranking import get_search_grouping
from lodgerank.operators.rates import (
    unpivot_outcomes,
    outcome_counts,
    rates_by,
    share_of_group,
    outcome_count_sums,
    with_rates,
)
from lodgerank.schema import HOTEL_ID, DISPLAY_MODE, POSITION, SEARCH_ID
from lodgerank.sources import tables

PROMINENT_POSITIONS = 5


def position_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click and booking rates by position for ranked and randomly ordered searches.

    The ``*_norm`` columns normalise each display mode's rates to sum to 1, making the curves' shapes comparable.
    """
    rates = rates_by(tables.read_labelled_log(spark, data_dir), DISPLAY_MODE, POSITION)
    return rates.withColumns(
        {
            f"{outcome}_norm": share_of_group(f"{outcome}_rate", DISPLAY_MODE)
            for outcome in ("click", "booking")
        }
    )


def position_given_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of bookings and clicks over positions, within each display mode and overall."""
    counts = unpivot_outcomes(
        outcome_counts(
            tables.read_labelled_log(spark, data_dir), DISPLAY_MODE, POSITION
        )
    ).filter("hits > 0")
    return counts.select(
        "outcome",
        DISPLAY_MODE,
        POSITION,
        F.col("hits").alias("impressions"),
        share_of_group("hits", "outcome", DISPLAY_MODE).alias("share_in_mode"),
        share_of_group("hits", "outcome").alias("share_overall"),
    )


def hotel_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hotel's impression count, share of top-five positions and mean result list size."""
    log = tables.read_labelled_log(spark, data_dir)
    search_grouping = get_search_grouping(log)
    impression_counts = (
        search_grouping.gather(log)
        .groupBy(SEARCH_ID, HOTEL_ID)
        .agg(
            F.count("*").alias("copies"),
            F.count_if(F.col(POSITION) <= PROMINENT_POSITIONS).alias("prominent"),
        )
    )
    return (
        search_grouping.attach(impression_counts, list_size=F.sum("copies"))
        .groupBy(HOTEL_ID)
        .agg(
            F.expr("sum(copies) AS impressions"),
            F.expr("ln(sum(copies)) AS log_impressions"),
            F.expr("sum(prominent) / sum(copies) AS top5_share"),
            F.expr("sum(copies * double(list_size)) / sum(copies) AS mean_list_size"),
        )
    )


def rates_by_list_size_and_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click and booking rates by display mode, list size (rows per search and mode) and position."""
    log = tables.read_labelled_log(spark, data_dir)
    grouping = get_search_grouping(log).within(DISPLAY_MODE)
    position_counts = grouping.attach(
        outcome_counts(grouping.gather(log), *grouping.keys, POSITION),
        list_size=F.sum("impressions"),
    )
    return with_rates(
        position_counts.groupBy(DISPLAY_MODE, "list_size", POSITION).agg(
            *outcome_count_sums()
        )
    ).drop("clicks", "bookings")
