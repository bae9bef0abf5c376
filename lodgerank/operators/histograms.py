"""Histograms over a fixed or observed range, including empty bins.

Collected and broadcast data has one row per column or per bin, regardless of the input size.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgerank.functions.columns import with_column_evaluated_once
from lodgerank.operators.summaries import with_column_names, unpivot_valid_values
from lodgerank.session import create_small_df


def equal_width_histogram(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Compute count, probability and density for equal-width ``bins`` between each column's min and max.

    The maximum falls in the last bin, and a constant column gets a range of width 1 centred on its value.
    """
    columns = list(bins)
    values_df = unpivot_valid_values(df, [], columns)
    column_stats = (
        values_df.groupBy("column_no")
        .agg(F.min("value"), F.max("value"), F.count("*"))
        .collect()
    )
    ranges_df = create_small_df(
        df.sparkSession,
        [
            (i, *_widen_degenerate_range(low, high), bins[columns[i]], total)
            for i, low, high, total in column_stats
        ],
        "column_no int, low double, high double, bins int, total bigint",
    )
    bin_no = F.expr(
        "int(least(floor((value - low) / (high - low) * bins), bins - 1)) AS bin_no"
    )
    counts_df = (
        values_df.join(F.broadcast(ranges_df), "column_no")
        .groupBy("column_no", bin_no)
        .count()
    )
    histogram_df = (
        ranges_df.selectExpr("*", "explode(sequence(0, bins - 1)) AS bin_no")
        .join(F.broadcast(counts_df), ["column_no", "bin_no"], "left")
        .fillna(0, ["count"])
    )
    return with_column_names(histogram_df, columns).selectExpr(
        "column_name",
        "bin_no",
        "low + bin_no * (high - low) / bins AS bin_start",
        "count AS impressions",
        "count / total AS probability",
        "count / total / ((high - low) / bins) AS density",
    )


def fixed_range_histogram(
    df: DataFrame, value: Column, edges: range, **conditions: Column
) -> DataFrame:
    """Count the rows that meet each condition per ``bin_start`` in ``edges``. The upper bound is inclusive."""
    bin_no = f"least(floor((value - {edges.start}) / {edges.step}), {len(edges) - 1})"
    counts_df = (
        with_column_evaluated_once(df, "value", value)
        .filter(F.col("value").between(edges.start, edges.stop))
        .groupBy(F.expr(f"int({edges.start} + {bin_no} * {edges.step}) AS bin_start"))
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    bins_df = create_small_df(
        df.sparkSession, [(start,) for start in edges], "bin_start int"
    )
    return bins_df.join(F.broadcast(counts_df), "bin_start", "left").fillna(0)


def _widen_degenerate_range(low: float, high: float) -> tuple[float, float]:
    return (low - 0.5, high + 0.5) if low == high else (low, high)
