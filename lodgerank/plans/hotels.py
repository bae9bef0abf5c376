"""Click and booking counts and significance tests for hotel-destination pairs."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgerank.operators.groups import Grouping
from lodgerank.operators.rates import outcome_counts, share_of_group, outcome_count_sums
from lodgerank.operators.significance import (
    SIGNIFICANCE_LEVEL,
    pair_pvalues,
    significant_pairs,
)
from lodgerank.operators.summaries import describe_values
from lodgerank.schema import DESTINATION_ID, HOTEL_ID, OUTCOME_FLAGS, PAIR_KEY
from lodgerank.session import create_small_df
from lodgerank.sources import tables

_UNPIVOT_PVALUES_SQL = (
    "stack(2, 'booking', booking_pvalue, 'click', click_pvalue) AS (outcome, value)"
)


def pair_outcomes_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all hotel-destination pairs by booking count."""
    pairs = outcome_counts(tables.read_labelled_log(spark, data_dir), *PAIR_KEY)
    flagged = pairs.selectExpr(
        "*", "clicks > 0 AS ever_clicked", "bookings > 0 AS ever_booked"
    )
    return Grouping().number(flagged, [F.desc("bookings"), *PAIR_KEY], "rank_no")


def pair_binomial_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run exact binomial tests of each hotel-destination pair's clicks and bookings against the global rates."""
    return pair_pvalues(tables.read_labelled_log(spark, data_dir))


def significant_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the significant hotel-destination pairs by hotel, with their share of all impressions."""
    test_results = pair_pvalues(tables.read_labelled_log(spark, data_dir))
    return (
        significant_pairs(test_results)
        .groupBy(HOTEL_ID)
        .agg(
            F.sort_array(F.collect_list(DESTINATION_ID)).alias("destinations"),
            *outcome_count_sums(),
        )
        .withColumn(
            "log_share",
            F.try_divide(
                "impressions", test_results.agg(F.sum("impressions")).scalar()
            ),
        )
    )


def pvalue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the pairs' p-values by outcome. Many small p-values indicate that the pair key is predictive."""
    test_results = pair_pvalues(tables.read_labelled_log(spark, data_dir))
    pvalues = test_results.selectExpr(_UNPIVOT_PVALUES_SQL)
    outcome_grouping = Grouping.measure(test_results, []).within("outcome")
    significant_count = F.expr(
        f"sum(if(value < {SIGNIFICANCE_LEVEL}D, count, 0)) AS below_one_percent"
    )
    summary = describe_values(
        pvalues, outcome_grouping, {"q05": 0.05, "q50": 0.5}, significant_count
    )
    return summary.selectExpr(
        "outcome", "value_count AS pairs", "below_one_percent", "q05", "q50"
    )


def pvalue_histograms(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """Build equal-width histograms of the pairs' booking and click p-values over [0, 1], including empty bins."""
    pvalues = pair_pvalues(tables.read_labelled_log(spark, data_dir)).selectExpr(
        _UNPIVOT_PVALUES_SQL
    )
    # The epsilon prevents floating-point error from moving a value on a bin's lower edge into the previous bin.
    bin_no = F.expr(f"int(least(floor({bins} * value + 1e-9), {bins - 1})) AS bin_no")
    counts = pvalues.groupBy("outcome", bin_no).count()
    all_bins = create_small_df(
        spark, product(OUTCOME_FLAGS, range(bins)), "outcome string, bin_no int"
    )
    histogram = all_bins.join(
        F.broadcast(counts), ["outcome", "bin_no"], "left"
    ).selectExpr(
        "outcome",
        "bin_no",
        f"bin_no / {bins} AS bin_start",
        "coalesce(count, 0) AS pairs",
    )
    return histogram.withColumn("pair_share", share_of_group("pairs", "outcome"))
