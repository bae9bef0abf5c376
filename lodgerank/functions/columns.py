"""Helpers for selecting, downcasting and reshaping columns."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PACKED_COLUMN = "_packed"


def columns_except(
    df: DataFrame, names: Collection[str] = (), prefixes: Sequence[str] = ()
) -> list[str]:
    """Return column names in schema order, excluding the given names and prefixes."""
    return [
        name
        for name in df.columns
        if name not in names and not name.startswith(tuple(prefixes))
    ]


def downcast_floats(df: DataFrame) -> DataFrame:
    """Cast every double column to a 32-bit float to reduce file size."""
    return df.selectExpr(
        *(
            f"float(`{name}`) AS `{name}`" if dtype == "double" else f"`{name}`"
            for name, dtype in df.dtypes
        )
    )


def pack_columns(df: DataFrame, keep: Collection[str]) -> DataFrame:
    """Pack all columns except ``keep`` into a struct, so sorts, windows and joins copy them as one block."""
    fields_sql = ", ".join(f"`{name}`" for name in columns_except(df, keep))
    return df.selectExpr(
        *(name for name in df.columns if name in keep),
        f"struct({fields_sql}) AS {PACKED_COLUMN}",
    )


def unpack_columns(df: DataFrame) -> DataFrame:
    """Flatten the struct created by ``pack_columns``."""
    return df.selectExpr(
        *(
            f"{PACKED_COLUMN}.*" if name == PACKED_COLUMN else f"`{name}`"
            for name in df.columns
        )
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a generator, so downstream filters reuse it instead of recomputing it."""
    return df.select("*", F.inline_outer(F.array(F.struct(value.alias(name)))))


def to_double_array(names: Sequence[str]) -> Column:
    """Combine numeric or boolean columns into an array of doubles."""
    return F.expr(
        f"cast(array({', '.join(f'double(`{name}`)' for name in names)}) AS array<double>)"
    )


def name_at(names: Sequence[str], index_col: str) -> Column:
    """Look up an entry of ``names`` by the zero-based index in ``index_col``."""
    return F.expr(f"string(array({', '.join(map(repr, names))})[`{index_col}`])")


def round_to_bucket(value: Column) -> Column:
    """Round to the nearest integer bucket id, using half-even rounding."""
    return F.rint(value).cast("long")
