"""Ranking and classification metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgerank.functions.dcg import NDCG_AT_5, Ndcg
from lodgerank.functions.labels import relevance
from lodgerank.operators.groups import Grouping, top_n_per_group
from lodgerank.operators.ranking import search_keys

# Positive relevance grades in descending order: click and booking, booking only, click only.
RELEVANCE_GRADES = (5, 4, 1)


def grade_counts() -> dict[int, Column]:
    """Return an aggregate expression per grade that counts a search's impressions with at least that relevance."""
    return {grade: F.count_if(relevance() >= grade) for grade in RELEVANCE_GRADES}


def ideal_dcg(
    cumulative_counts: Mapping[float, Column], metric: Ndcg = NDCG_AT_5
) -> Column:
    """Compute the ideal DCG from the number of impressions at or above each grade, without sorting."""
    total, prev_gain = F.lit(0.0), F.lit(0)
    for grade in sorted(cumulative_counts):
        gain = metric.gain(F.lit(grade))
        total = total + (gain - prev_gain) * metric.discount_through(
            cumulative_counts[grade]
        )
        prev_gain = gain
    return total


def ndcg_agg(rank_col: str, metric: Ndcg = NDCG_AT_5) -> Column:
    """Return an aggregate expression for the NDCG of one search's distinct impressions, ordered by ``rank_col``."""
    return metric.ratio(
        metric.dcg(relevance(), F.col(rank_col)), ideal_dcg(grade_counts(), metric)
    )


def search_ndcg(
    ranked_df: DataFrame, *group_cols: str, metric: Ndcg = NDCG_AT_5
) -> DataFrame:
    """Compute ``impressions``, ``dcg``, ``ideal_dcg`` and ``ndcg`` per search for the ranking in ``rank_no``."""
    dcg_df = ranked_df.groupBy(*search_keys(ranked_df), *group_cols).agg(
        F.count("*").alias("impressions"),
        metric.dcg(relevance(), F.col("rank_no")).alias("dcg"),
        ideal_dcg(grade_counts(), metric).alias("ideal_dcg"),
    )
    return dcg_df.withColumn("ndcg", metric.ratio(F.col("dcg"), F.col("ideal_dcg")))


def mean_ndcg(per_search_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the number of searches and their unweighted mean ``ndcg``."""
    return per_search_df.groupBy(*group_cols).agg(
        F.count("*").alias("searches"), F.avg("ndcg").alias("mean_ndcg")
    )


def group_ndcg(
    items: DataFrame,
    group: Sequence[str],
    score: Column,
    grade: Column,
    metric: Ndcg = NDCG_AT_5,
    ties_by: str | None = None,
) -> DataFrame:
    """Compute ``dcg``, ``ideal_dcg`` and ``ndcg`` per group for any relevance ``grade``, ranking by descending score.

    Null scores rank last. Ties are broken by ascending ``ties_by``. Without it, tied items average their position
    discounts (McSherry and Najork, 2008). Only a group's top k positions are shuffled together, so skew is safe.
    """
    scored_df = items.withColumns({"_score": score, "_gain": metric.gain(grade)})
    tie_breaker = F.col(ties_by) if ties_by else F.lit(0)
    tie_groups_df = (
        scored_df.select(
            *group,
            "_gain",
            tie_breaker.alias("_item"),
            F.posexplode(F.array("_score", "_gain")),
        )
        .groupBy(
            *group,
            F.expr("pos AS _ideal"),
            F.expr("col AS _score"),
            F.expr("if(pos = 0, _item, NULL) AS _item"),
        )
        .agg(F.count("*").alias("_size"), F.avg("_gain").alias("_gain"))
    )
    # Each tie group occupies at least one position, so only the top k tie groups can reach the first k positions.
    top_ties_df = top_n_per_group(
        tie_groups_df,
        [*group, "_ideal"],
        [F.desc_nulls_last("_score"), "_item"],
        metric.k,
        "_tie_no",
    )
    last_position = F.sum("_size").over(
        Window.partitionBy(*group, "_ideal").orderBy("_tie_no")
    )
    discounts = metric.discount_through(F.col("_last")) - metric.discount_through(
        F.col("_last") - F.col("_size")
    )
    dcg_df = (
        top_ties_df.withColumn("_last", last_position)
        .withColumn("_gain", F.col("_gain") * discounts)
        .groupBy(*group)
        .agg(
            F.expr("sum(_gain * (1 - _ideal)) AS dcg"),
            F.expr("sum(_gain * _ideal) AS ideal_dcg"),
        )
    )
    return dcg_df.withColumn("ndcg", metric.ratio(F.col("dcg"), F.col("ideal_dcg")))


def tie_aware_search_ndcg(
    impressions_df: DataFrame, score: Column, k: int = 5
) -> DataFrame:
    """Compute ``group_ndcg`` per search, averaging discounts over ties. A search with no relevant items scores 0."""
    per_search_df = group_ndcg(
        impressions_df,
        search_keys(impressions_df),
        score,
        relevance(),
        Ndcg(k, log_base=2, epsilon=0),
    )
    return per_search_df.fillna(0.0, ["ndcg"])


def precision_recall(
    df: DataFrame, label: str, score: str, thresholds: Sequence[float]
) -> DataFrame:
    """Compute the confusion matrix, precision and recall of ``score >= threshold`` for all thresholds in one pass."""
    confusion_exprs = (
        f"""struct(
            {threshold}D AS threshold,
            count_if({score} >= {threshold}D AND {label} = 1) AS true_positives,
            count_if({score} >= {threshold}D AND {label} <> 1) AS false_positives,
            count_if({score} < {threshold}D AND {label} = 1) AS false_negatives,
            count_if({score} < {threshold}D AND {label} <> 1) AS true_negatives)"""
        for threshold in thresholds
    )
    return (
        df.selectExpr(f"array({', '.join(confusion_exprs)}) AS tallies")
        .select(F.inline("tallies"))
        .selectExpr(
            "*",
            "try_divide(true_positives, true_positives + false_positives) AS precision_score",
            "try_divide(true_positives, true_positives + false_negatives) AS recall_score",
        )
    )


def average_precision(
    df: DataFrame, labels: Mapping[str, str], score: str
) -> DataFrame:
    """Compute exact average precision for each ``outcome`` label, using every distinct ``score`` as a threshold."""
    counts_df = df.groupBy(score).agg(
        F.count("*").alias("rows"),
        *(F.sum(label).alias(label) for label in labels.values()),
    )
    cumulative_df = Grouping().accumulate(
        counts_df, [F.desc(score)], "rows", *labels.values()
    )
    metric_exprs = (f"""struct(
            '{outcome}' AS outcome,
            coalesce(sum({label}), 0) AS positives,
            count(*) AS thresholds,
            try_divide(sum({label} * (({label}_before + {label}) / (rows_before + rows))), sum({label}))
                AS average_precision)""" for outcome, label in labels.items())
    return cumulative_df.selectExpr(
        f"array({', '.join(metric_exprs)}) AS results"
    ).select(F.inline("results"))
