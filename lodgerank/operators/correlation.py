"""Exact Pearson and Spearman correlations, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgerank.operators.groups import Grouping
from lodgerank.operators.lookup import LookupTable, join_lookups
from lodgerank.sources.scratch import materialize


def correlations(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Compute ``row_count`` and the ``pearson`` and ``spearman`` correlations of two non-null columns per group.

    Ties get their mean rank. A correlation is null if either column is constant in the group.
    """
    pairs_df = materialize(df.select(*keys, x, y))
    grouping = Grouping.measure(pairs_df, keys)
    ranked_df = join_lookups(
        pairs_df, *(_mean_ranks(pairs_df, grouping, column) for column in (x, y))
    )
    return ranked_df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        _pearson(x, y).alias("pearson"),
        _pearson(f"{x}_rank", f"{y}_rank").alias("spearman"),
    )


def _mean_ranks(df: DataFrame, grouping: Grouping, column: str) -> LookupTable:
    """Compute mean ranks from cumulative value counts, which avoids sorting the input rows."""
    keys = [*grouping.keys, column]
    cumulative_df = grouping.accumulate(df.groupBy(*keys).count(), [column], "count")
    return LookupTable.build(
        cumulative_df.selectExpr(
            *keys, f"count_before + (count + 1) / 2 AS {column}_rank"
        ),
        keys,
    )


def _pearson(x: str, y: str) -> Column:
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        has_variance, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
