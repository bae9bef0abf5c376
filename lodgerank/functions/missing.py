"""Missing-value handling. Spark aggregates skip null but propagate NaN, so NaN is converted to null early."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEAR_ZERO_THRESHOLD = 0.1


def to_double_sql(name: str) -> str:
    """Return SQL that casts a numeric or boolean column to double and replaces NaN with null."""
    return f"nanvl(cast(`{name}` AS double), NULL)"


def number(name: str) -> Column:
    """Cast a numeric or boolean column to double, replacing NaN with null."""
    return F.expr(to_double_sql(name))


def is_missing(name: str) -> Column:
    """Check whether a numeric column is null or NaN."""
    return number(name).isNull()


def normalize_missing(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.selectExpr(
        *(
            (
                f"nanvl(`{name}`, cast(NULL AS {dtype})) AS `{name}`"
                if dtype in ("double", "float")
                else f"`{name}`"
            )
            for name, dtype in df.dtypes
        )
    )


def replace_sentinels_with_null(
    df: DataFrame, columns: Iterable[str], sentinel: float = 0
) -> DataFrame:
    """Replace a missing-value sentinel with null in the given columns."""
    return df.withColumns(
        {name: F.expr(f"nullif(`{name}`, {sentinel})") for name in columns}
    )


def add_missing_indicators(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add ``<column>_missing`` and ``<column>_near_zero`` flags. The latter is true below 0.1 and false if missing."""
    flags = {}
    for name in columns:
        flags[f"{name}_missing"] = is_missing(name)
        flags[f"{name}_near_zero"] = F.coalesce(
            number(name) < NEAR_ZERO_THRESHOLD, F.lit(False)
        )
    return df.withColumns(flags)
