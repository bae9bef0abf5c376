"""Lookup joins that handle tables of any size and skewed join keys."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DatetimeType,
    MapType,
    NumericType,
    StructType,
    VariantType,
)

from lodgerank.limits import MAX_BROADCAST_CELLS, MAX_GROUP_ROWS
from lodgerank.schema import IMPRESSION_KEY, IS_TEST
from lodgerank.sources.scratch import materialize

# Salted keys are broadcast, so cap their number. Any key beyond the cap has under a millionth of the rows.
_MAX_SALTED_KEYS = 1_000_000

_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DatetimeType)


@dataclass(frozen=True)
class LookupTable:
    """A materialized table, its join keys, and whether its measured size is small enough to broadcast."""

    rows: DataFrame
    keys: tuple[str, ...]
    small: bool

    @classmethod
    def build(cls, df: DataFrame, keys: Sequence[str]) -> LookupTable:
        """Materialize ``df`` and check whether it can be broadcast."""
        return cls.from_stored(materialize(df), keys)

    @classmethod
    def from_stored(cls, df: DataFrame, keys: Sequence[str]) -> LookupTable:
        """Measure an already materialized table. The row count bounds its size only if all columns are fixed-width."""
        is_fixed_width = all(
            isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in df.schema
        )
        return cls(
            df,
            tuple(keys),
            is_fixed_width
            and df.count() * len(df.columns) <= MAX_BROADCAST_CELLS.of(df),
        )


def join_lookups(
    df: DataFrame,
    *lookups: LookupTable,
    how: str = "left",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join each lookup table to ``df``, using a broadcast join if it is small and a salted shuffle join otherwise.

    Detecting hot keys scans ``df`` again. Pass ``counted`` to scan a cheaper DataFrame with the same keys instead.
    """
    joined_df = df
    for lookup in lookups:
        if lookup.small:
            joined_df = joined_df.join(F.broadcast(lookup.rows), list(lookup.keys), how)
        else:
            joined_df = salted_join(
                joined_df,
                lookup.rows,
                (counted or df).groupBy(*lookup.keys).count(),
                how,
            )
    return joined_df


def join_lookups_packed(
    df: DataFrame,
    *lookups: LookupTable,
    columns: Collection[str],
    counted: DataFrame | None = None,
) -> DataFrame:
    """Run ``join_lookups`` on wide rows, returning the keys and any of ``columns`` present on either side.

    A join copies rows field by field, so each side's columns are packed into one struct. Spark unpacks a struct
    again if any of its fields is unused, so ``columns`` should list only the required columns.
    """
    keys = {
        IS_TEST,
        *IMPRESSION_KEY,
        *(key for lookup in lookups for key in lookup.keys),
    }
    struct_cols = [f"_side_{i}" for i in range(1 + len(lookups))]

    def pack(side_df: DataFrame, struct_col: str) -> DataFrame:
        fields = ", ".join(
            f"`{name}`"
            for name in side_df.columns
            if name in columns and name not in keys
        )
        return side_df.selectExpr(
            *(name for name in side_df.columns if name in keys),
            f"struct({fields}) AS {struct_col}",
        )

    packed_lookups = (
        replace(lookup, rows=pack(lookup.rows, name))
        for lookup, name in zip(lookups, struct_cols[1:])
    )
    joined_df = join_lookups(pack(df, struct_cols[0]), *packed_lookups, counted=counted)
    return joined_df.selectExpr(
        *(f"{name}.*" if name in struct_cols else name for name in joined_df.columns)
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, counts_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Shuffle-join a materialized lookup table to ``df``, salting each hot key to spread it over several tasks.

    ``counts_df`` holds the key columns followed by each key's row ``count``. A table aggregated from ``df``
    often has that count already, which saves a scan.
    """
    salted_df, replicated_df = _add_salt(df, lookup_df, counts_df)
    return salted_df.join(replicated_df, [*counts_df.columns[:-1], "_salt"], how).drop(
        "_salt"
    )


def many_to_many_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join two materialized DataFrames with duplicate keys on both sides, salting keys by output row count."""
    counts_df = (
        left_df.groupBy(*keys)
        .count()
        .join(right_df.groupBy(*keys).agg(F.count("*").alias("_others")), list(keys))
    )
    pair_counts_df = counts_df.selectExpr(
        *keys, f"count * least(_others, {MAX_GROUP_ROWS.of(left_df)}) AS count"
    )
    salted_df, replicated_df = _add_salt(left_df, right_df, pair_counts_df)
    # Small inputs can fan out to many rows, so pin the partition count rather than coalesce or broadcast by size.
    num_partitions = int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        salted_df.repartition(num_partitions, *keys, "_salt")
        .join(replicated_df, [*keys, "_salt"])
        .drop("_salt")
    )


def nested(finest: LookupTable, *coarser: LookupTable) -> list[LookupTable]:
    """Consolidate lookup tables so that joining them adds the same columns with at most one shuffle of the input.

    Coarser tables that cannot be broadcast are pre-joined to the finest one, which must contain every input key.
    """
    if large_lookups := [lookup for lookup in coarser if not lookup.small]:
        finest = LookupTable.build(
            join_lookups(finest.rows, *large_lookups), finest.keys
        )
    return [*(lookup for lookup in coarser if lookup.small), finest]


def restrict_to_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key occurs in ``keys_df``, using a left semi join."""
    return join_lookups(
        df, LookupTable.build(keys_df.select(*keys).distinct(), keys), how="left_semi"
    )


def _find_hot_keys(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose ``count`` is too large for one task, with their number of salt buckets in ``_shares``."""
    hot_keys_df = counts_df.select(
        *keys, F.ceil(F.col("count") / MAX_GROUP_ROWS.of(counts_df)).alias("_shares")
    ).filter("_shares > 1")
    return F.broadcast(
        materialize(
            hot_keys_df.orderBy(F.desc("_shares"), *keys).limit(_MAX_SALTED_KEYS)
        )
    )


def _add_salt(
    df: DataFrame, lookup_df: DataFrame, counts_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides: hash a hot key's rows into buckets and replicate its lookup rows to each bucket."""
    keys = counts_df.columns[:-1]
    hot_keys_df = _find_hot_keys(counts_df, keys)
    num_buckets = F.coalesce("_shares", F.lit(1))
    hashable_cols = [field.name for field in df.schema if _is_hashable(field.dataType)]
    salt_cols = [
        name for name in IMPRESSION_KEY if name in hashable_cols and name not in keys
    ] or hashable_cols
    salted_df = df.join(hot_keys_df, keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_cols), num_buckets)
    )
    replicated_df = lookup_df.join(hot_keys_df, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.drop("_shares"), replicated_df.drop("_shares")


def _is_hashable(data_type: DataType) -> bool:
    """Return whether Spark can hash this type. Maps and variants are unsupported at any nesting depth."""
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_hashable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)
