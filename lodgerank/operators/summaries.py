"""Exact summary statistics, including quantiles, for groups of any size.

Spark's ``percentile`` holds all of a group's values in one task's memory. This module instead pre-aggregates to
value counts before the shuffle and derives quantiles from the cumulative counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgerank.functions.columns import to_double_array, name_at
from lodgerank.operators.groups import Grouping

MEDIAN = {"median": 0.5}
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

_BRACKET_ACCURACY = 2_000


def unpivot_valid_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot ``columns`` into rows of keys, ``column_no`` and ``value``, dropping nulls and NaNs."""
    values_df = df.select(
        *keys, F.posexplode(to_double_array(columns)).alias("column_no", "value")
    )
    return values_df.filter("value IS NOT NULL AND NOT isnan(value)")


def with_column_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the ``column_no`` index from ``unpivot_valid_values`` with ``column_name``."""
    named_df = df.withColumn("column_no", name_at(columns, "column_no"))
    return named_df.withColumnRenamed("column_no", "column_name")


def describe_values(
    df: DataFrame, grouping: Grouping, quantiles: Mapping[str, float], *aggs: Column
) -> DataFrame:
    """Compute summary statistics per group for the ``value`` column, which must be non-null.

    Returns ``value_count``, ``distinct_values``, ``mean``, the sample standard deviation ``std``, ``min``, ``max``
    and the named, linearly interpolated quantiles. Additional ``aggs`` are evaluated over one row per distinct
    ``value``, with its ``count``.
    """
    counts_df = (
        df.groupBy(*grouping.keys, "value")
        .count()
        .selectExpr("*", "count * value AS mass")
    )
    sum_squares_sql = "sum(count * pow(value - mass_total / count_total, 2))"
    stats = {
        "value_count": "sum(count)",
        "distinct_values": "count(*)",
        "mean": "if(count(*) = 1, min(value), sum(mass) / sum(count))",
        "std": f"sqrt(try_divide(if(count(*) = 1, 0D, {sum_squares_sql}), sum(count) - 1))",
        "min": "min(value)",
        "max": "max(value)",
    } | {name: _quantile_sql(prob) for name, prob in quantiles.items()}
    cumsum_df = grouping.accumulate(counts_df, ["value"], "count", "mass")
    return cumsum_df.groupBy(*grouping.keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in stats.items()), *aggs
    )


def describe_columns(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    quantiles: Mapping[str, float] = MEDIAN,
) -> DataFrame:
    """Apply ``describe_values`` to each group and ``column_name`` with at least one value, in one pass over ``df``."""
    grouping = Grouping.measure(df, keys).within("column_no")
    return with_column_names(
        describe_values(unpivot_valid_values(df, keys, columns), grouping, quantiles),
        columns,
    )


def group_summary(
    df: DataFrame, keys: Sequence[str], agg_specs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return each group's ``row_count`` and the aggregates specified as ``name: (column, statistic)``."""
    columns = ["_row", *dict.fromkeys(column for column, _ in agg_specs.values())]
    stats_df = describe_columns(df.withColumn("_row", F.lit(1)), keys, columns)
    return stats_df.groupBy(*keys).agg(
        *(
            F.expr(f"max(if(column_name = '{column}', {statistic}, NULL)) AS {name}")
            for name, (column, statistic) in {
                "row_count": ("_row", "value_count"),
                **agg_specs,
            }.items()
        )
    )


def continuous_quantiles(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles per ``column_name`` for high-cardinality columns.

    Expects a materialized table with no missing values in ``columns``. A sketch first gives lower and upper bounds
    for each quantile. Values outside all of these intervals are then clamped to a bound, which preserves their
    order and therefore the quantiles, but leaves few distinct values to shuffle.
    """
    margin = 2 / _BRACKET_ACCURACY + 2 / max(df.count(), 1)
    probs = [
        min(max(prob + sign * margin, 0.0), 1.0)
        for prob in sorted(quantiles.values())
        for sign in (-1, 1)
    ]
    values_df = unpivot_valid_values(df, [], columns)
    # One row per column, so this is safe to broadcast.
    bounds_df = values_df.groupBy("column_no").agg(
        F.percentile_approx("value", probs, _BRACKET_ACCURACY).alias("edges")
    )
    clamp_exprs = (
        f"if(value >= edges[{i}], least(value, edges[{i + 1}]), NULL)"
        for i in range(0, len(probs), 2)
    )
    clamped_df = values_df.join(F.broadcast(bounds_df), "column_no").selectExpr(
        "column_no", f"greatest(edges[0], {', '.join(clamp_exprs)}) AS value"
    )
    grouping = Grouping.measure(df, []).within("column_no")
    return with_column_names(
        describe_values(clamped_df, grouping, quantiles), columns
    ).select("column_name", *quantiles)


def _quantile_sql(prob: float) -> str:
    rank_sql = f"{prob}D * (count_total - 1)"
    lower, upper = (
        f"max(if(count_before <= {round_fn}({rank_sql}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * max({rank_sql} - floor({rank_sql}))"
