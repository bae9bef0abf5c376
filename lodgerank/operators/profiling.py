"""Table-wide column profiling: exact profiles, and approximate ones that shuffle only sketches and counts."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lodgerank.operators.groups import Grouping
from lodgerank.operators.summaries import (
    QUARTILES,
    describe_columns,
    describe_values,
    with_column_names,
    unpivot_valid_values,
)
from lodgerank.session import create_small_df

WHISKER_IQR_MULTIPLIER = 1.5
_FENCE_TOLERANCE = 1e-9

# These types cast to double without losing precision; 64-bit ids do not.
_EXACT_AS_DOUBLE = ("tinyint", "smallint", "int", "float", "double")

_VALUE_COUNT_TYPES = ("tinyint", "smallint", "int")

# 2^15 HyperLogLog registers give a standard error of 0.6% in 32 kB.
_SKETCH_PRECISION = 15


def numeric_columns(table: DataFrame) -> list[str]:
    """Return the names of the table's numeric columns."""
    return [
        field.name for field in table.schema if isinstance(field.dataType, NumericType)
    ]


def profile_table(table: DataFrame) -> DataFrame:
    """Return each column's type, missing fraction, exact distinct count, moments and exact quartiles."""
    row_count = table.count()
    profile_df = create_small_df(
        table.sparkSession, table.dtypes, "column_name string, data_type string"
    ).join(
        describe_columns(table, [], numeric_columns(table), QUARTILES),
        "column_name",
        "left",
    )
    non_null_cols, distinct_cols = ["value_count"], ["distinct_values"]
    if other_cols := [
        name for name, dtype in table.dtypes if dtype not in _EXACT_AS_DOUBLE
    ]:
        profile_df = profile_df.join(
            distinct_counts(table, other_cols), "column_name", "left"
        )
        non_null_cols, distinct_cols = ["present", *non_null_cols], [
            "different",
            *distinct_cols,
        ]
    non_null_sql, distinct_sql = (
        f"coalesce({', '.join(names)}, 0)" for names in (non_null_cols, distinct_cols)
    )
    return profile_df.selectExpr(
        "column_name",
        "data_type",
        f"{row_count}L AS row_count",
        f"{non_null_sql} AS non_null",
        f"try_divide({row_count}L - {non_null_sql}, {row_count}L) AS missing_share",
        f"{distinct_sql} AS distinct_values",
        "mean AS mean_value",
        "std AS std_value",
        "min AS min_value",
        *QUARTILES,
        "max AS max_value",
    )


def distinct_counts(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count (``present``) and distinct count (``different``)."""
    value_counts_df = table.groupingSets([[name] for name in columns], *columns).count()
    column_name = F.coalesce(
        *(F.expr(f"if(`{name}` IS NULL, NULL, '{name}')") for name in columns)
    )
    return (
        value_counts_df.select(column_name.alias("column_name"), "count")
        .filter("column_name IS NOT NULL")
        .groupBy("column_name")
        .agg(F.sum("count").alias("present"), F.count("*").alias("different"))
    )


def missing_counts(
    table: DataFrame, zero_as_missing: Collection[str] = ()
) -> DataFrame:
    """Count the missing values in each column.

    ``missing_before`` counts nulls and NaNs. ``missing_after`` and ``percent_missing`` also include zeros in the
    ``zero_as_missing`` columns.
    """
    count_exprs = ["count(*) AS row_count"]
    stack_rows = []
    for i, (name, dtype) in enumerate(table.dtypes):
        value_sql = (
            f"nanvl(`{name}`, NULL)" if dtype in ("double", "float") else f"`{name}`"
        )
        normalized_sql = (
            f"nullif({value_sql}, 0)" if name in zero_as_missing else value_sql
        )
        count_exprs += [
            f"count({value_sql}) AS present_{i}",
            f"count({normalized_sql}) AS known_{i}",
        ]
        stack_rows.append(f"'{name}', row_count - present_{i}, row_count - known_{i}")
    stack_sql = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (column_name, missing_before, missing_after)"
    percent = F.expr("int(rint(try_divide(100 * missing_after, row_count)))")
    return (
        table.selectExpr(*count_exprs)
        .selectExpr("row_count", stack_sql)
        .withColumn("percent_missing", percent)
    )


def box_statistics(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute box plot statistics for each column: quartiles, whiskers and outlier counts."""
    fence_offset_sql = f"{WHISKER_IQR_MULTIPLIER}D * (q75 - q25)"
    # One row per column, so this is safe to broadcast.
    fences_df = describe_columns(table, [], columns, QUARTILES).selectExpr(
        f"int(array_position(array({', '.join(map(repr, columns))}), column_name) - 1) AS column_no",
        *QUARTILES,
        f"q25 - {fence_offset_sql} - {_FENCE_TOLERANCE} AS low_fence",
        f"q75 + {fence_offset_sql} + {_FENCE_TOLERANCE} AS high_fence",
    )
    inlier = F.expr("if(value BETWEEN low_fence AND high_fence, value, NULL)")
    stats_df = (
        unpivot_valid_values(table, [], columns)
        .join(F.broadcast(fences_df), "column_no")
        .groupBy("column_no")
        .agg(
            F.count("*").alias("value_count"),
            *(F.min(name).alias(name) for name in QUARTILES),
            F.min(inlier).alias("low_whisker"),
            F.max(inlier).alias("high_whisker"),
            F.expr("count_if(value < low_fence) AS low_outliers"),
            F.expr("count_if(value > high_fence) AS high_outliers"),
        )
    )
    return _fill_missing_column_stats(
        with_column_names(stats_df, columns),
        columns,
        ["value_count", "low_outliers", "high_outliers"],
    )


def sketch_columns(
    table: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Return ``value_count`` and approximate quantiles per group and ``column_name``.

    The relative rank error is at most ``rank_error``. Each task shuffles one fixed-size sketch per group.
    """
    return _aggregate_sketches(
        unpivot_valid_values(table, keys, columns), keys, columns, quantiles, rank_error
    )


def sketch_table(table: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Return each numeric column's exact count, min and max, and approximate distinct count and quartiles.

    A quantile sketch sorts every input value. Integer columns of up to 32 bits are mostly flags and small counts,
    so they are cheaper to profile from value counts, which also makes their statistics exact.
    """
    columns = numeric_columns(table)
    dtypes = dict(table.dtypes)
    exact_cols = [name for name in columns if dtypes[name] in _VALUE_COUNT_TYPES]
    stats_df = _stats_from_value_counts(table, exact_cols)
    if sketch_cols := [name for name in columns if name not in exact_cols]:
        stats_df = stats_df.unionByName(
            _stats_from_sketches(table, sketch_cols, rank_error)
        )
    return _fill_missing_column_stats(
        stats_df, columns, ["non_null", "distinct_estimate"]
    )


def _stats_from_value_counts(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    quartile_aggs = (
        F.expr(
            f"min(if(count_before + count >= {prob}D * count_total, value, NULL)) AS {name}"
        )
        for name, prob in QUARTILES.items()
    )
    stats_df = describe_values(
        unpivot_valid_values(table, [], columns),
        Grouping(("column_no",)),
        {},
        *quartile_aggs,
    )
    count_exprs = ("value_count AS non_null", "distinct_values AS distinct_estimate")
    named_df = with_column_names(stats_df, columns)
    return named_df.selectExpr(
        "column_name", *count_exprs, "min AS min_value", *QUARTILES, "max AS max_value"
    )


def _stats_from_sketches(
    table: DataFrame, columns: Sequence[str], rank_error: float
) -> DataFrame:
    # Hash each value in its original type, since distinct large ids can collide when cast to double.
    stack_rows = (
        f"{i}, double(`{name}`), xxhash64(`{name}`)" for i, name in enumerate(columns)
    )
    values_df = table.selectExpr(
        f"stack({len(columns)}, {', '.join(stack_rows)}) AS (column_no, value, hashed)"
    )
    distinct = F.hll_sketch_estimate(F.hll_sketch_agg("hashed", _SKETCH_PRECISION))
    aggs = (
        distinct.alias("distinct_estimate"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    valid_df = values_df.filter("value IS NOT NULL AND NOT isnan(value)")
    return _aggregate_sketches(
        valid_df, [], columns, QUARTILES, rank_error, *aggs
    ).selectExpr(
        "column_name",
        "value_count AS non_null",
        "distinct_estimate",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def _aggregate_sketches(
    values_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    rank_error: float,
    *extra_aggs: Column,
) -> DataFrame:
    estimates = F.percentile_approx(
        "value", list(quantiles.values()), round(1 / rank_error)
    ).alias("estimates")
    stats_df = values_df.groupBy(*keys, "column_no").agg(
        F.count("*").alias("value_count"), estimates, *extra_aggs
    )
    quantile_cols = {name: F.col("estimates")[i] for i, name in enumerate(quantiles)}
    return (
        with_column_names(stats_df, columns)
        .withColumns(quantile_cols)
        .drop("estimates")
    )


def _fill_missing_column_stats(
    stats_df: DataFrame, columns: Sequence[str], count_cols: list[str]
) -> DataFrame:
    """Add a zero-count row for each column with no values. ``stats_df`` must have at most one row per column."""
    names_df = create_small_df(
        stats_df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(F.broadcast(stats_df), "column_name", "left").fillna(
        0, count_cols
    )
