"""Binomial significance tests for the click and booking rates of hotel-destination pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgerank.functions.binomial import binomial_pvalue
from lodgerank.operators.rates import outcome_counts, outcome_count_sums, with_rates
from lodgerank.schema import PAIR_KEY
from lodgerank.sources.scratch import materialize

SIGNIFICANCE_LEVEL = 0.01
MIN_IMPRESSIONS = 10


def pair_pvalues(log_df: DataFrame) -> DataFrame:
    """Compute each pair's outcome counts and exact two-sided p-values against the overall rates, in one scan."""
    pair_counts_df = materialize(outcome_counts(log_df, *PAIR_KEY))
    baseline = with_rates(pair_counts_df.agg(*outcome_count_sums())).first()
    return pair_counts_df.withColumns(
        {
            "click_pvalue": binomial_pvalue(
                "clicks", "impressions", baseline.click_rate or 0.0
            ),
            "booking_pvalue": binomial_pvalue(
                "bookings", "impressions", baseline.booking_rate or 0.0
            ),
        }
    )


def significant_pairs(
    df: DataFrame,
    alpha: float = SIGNIFICANCE_LEVEL,
    min_impressions: int = MIN_IMPRESSIONS,
) -> DataFrame:
    """Filter to pairs with more than ``min_impressions`` impressions and either p-value below ``alpha``.

    No multiple-testing correction is applied.
    """
    return df.filter(F.col("impressions") > min_impressions).filter(
        F.least("click_pvalue", "booking_pvalue") < alpha
    )
