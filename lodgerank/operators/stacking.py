"""Helpers to union the labelled and unlabelled logs, and to offset and restore their search ids."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgerank.schema import IS_TEST, SEARCH_ID


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def cross_join_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    return union_df.selectExpr(*(f"max({name}) AS {name}" for name in union_df.columns))


def stack_logs(labelled_df: DataFrame, unlabelled_df: DataFrame) -> DataFrame:
    """Union both logs with a leading ``is_test`` column. Outcome columns are null for unlabelled rows."""
    train_df = labelled_df.select(F.lit(False).alias(IS_TEST), "*")
    test_df = unlabelled_df.select(F.lit(True).alias(IS_TEST), "*")
    return train_df.unionByName(test_df, allowMissingColumns=True)


def log_name() -> Column:
    """Return the ``log_name`` column used in reports: ``train`` or ``test``."""
    return F.expr(f"if({IS_TEST}, 'test', 'train') AS log_name")


def shift_search_ids(stacked_df: DataFrame) -> DataFrame:
    """Offset unlabelled search ids by the maximum labelled id, for tools that need a single id column."""
    return _offset_unlabelled_ids(stacked_df, 1)


def restore_search_ids(shifted_df: DataFrame) -> DataFrame:
    """Reverse ``shift_search_ids``, deriving the offset from the shifted DataFrame."""
    return _offset_unlabelled_ids(shifted_df, -1)


def _offset_unlabelled_ids(stacked_df: DataFrame, sign: int) -> DataFrame:
    offset = stacked_df.filter(~F.col(IS_TEST)).agg(F.max(SEARCH_ID)).first()[0] or 0
    return stacked_df.withColumn(
        SEARCH_ID, F.expr(f"{SEARCH_ID} + if({IS_TEST}, {sign * offset}L, 0L)")
    )
