"""Click and booking rates by segment."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgerank.functions.columns import name_at
from lodgerank.schema import BOOKING, CLICK

COUNTS = ("impressions", "clicks", "bookings")


def outcome_counts(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Count ``impressions``, ``clicks`` and ``bookings`` per key, or over the whole log if no keys are given."""
    return rows.groupBy(*keys).agg(
        F.expr("count(*) AS impressions"),
        F.expr(f"sum({CLICK}) AS clicks"),
        F.expr(f"sum({BOOKING}) AS bookings"),
    )


def outcome_count_sums() -> list[Column]:
    """Return aggregate expressions that roll up ``outcome_counts`` to a coarser grain."""
    return [F.expr(f"sum({name}) AS {name}") for name in COUNTS]


def with_rates(counts_df: DataFrame) -> DataFrame:
    """Add ``click_rate`` and ``booking_rate`` per impression to outcome counts."""
    return counts_df.selectExpr(
        "*",
        "try_divide(clicks, impressions) AS click_rate",
        "try_divide(bookings, impressions) AS booking_rate",
    )


def rates_by(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute outcome counts and rates per key."""
    return with_rates(outcome_counts(rows, *keys))


def rates_by_segment(
    rows: DataFrame, segments: Mapping[str, Column], name_col: str, value_col: str
) -> DataFrame:
    """Compute rates for several segment columns in one pass. A null excludes the row from that segmentation only."""
    exploded_df = rows.select(
        CLICK,
        BOOKING,
        F.posexplode(F.array(*segments.values())).alias(name_col, value_col),
    )
    rates_df = rates_by(
        exploded_df.filter(F.col(value_col).isNotNull()), name_col, value_col
    )
    return rates_df.withColumn(name_col, name_at(list(segments), name_col))


def unpivot_outcomes(counts_df: DataFrame) -> DataFrame:
    """Unpivot each row of counts into one row per ``outcome`` (booking or click), with its count in ``hits``."""
    return counts_df.selectExpr(
        "*", "stack(2, 'booking', bookings, 'click', clicks) AS (outcome, hits)"
    )


def share_of_group(column: str, *keys: str) -> Column:
    """Return ``column`` as a fraction of its group total. Intended for aggregated reports, not raw logs."""
    return F.try_divide(column, F.sum(column).over(Window.partitionBy(*keys)))


def rate_matrix(
    rows: DataFrame,
    group_col: str,
    pivot_col: str,
    pivot_values: Iterable[int],
    prefix: str,
    min_rows: int,
) -> DataFrame:
    """Compute each outcome's rate by ``group_col``, pivoted on ``pivot_col``.

    A cell is null unless it has more than ``min_rows`` impressions.
    """
    rate_aggs = (
        F.expr(
            f"max(if({pivot_col} = {value} AND impressions > {min_rows}, hits / impressions, NULL)) AS {prefix}{value}"
        )
        for value in pivot_values
    )
    return (
        unpivot_outcomes(outcome_counts(rows, group_col, pivot_col))
        .groupBy("outcome", group_col)
        .agg(F.sum("impressions").alias("impressions"), *rate_aggs)
    )
