"""Skew-aware group operations that stay parallel when one group holds a large share of the rows.

A window sends each group to a single task. That is the fastest plan for normal-sized groups and the
slowest for skewed ones, so ``Grouping`` uses windows only for groups whose row count is within the limit.
For skewed groups, aggregates are computed separately and joined back, and sorts are range-partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import cache, partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lodgerank.limits import MAX_GROUP_ROWS, MAX_TASK_ROWS, Limit
from lodgerank.operators.lookup import LookupTable, join_lookups
from lodgerank.operators.stacking import union_all
from lodgerank.sources.scratch import materialize

Order = Sequence[Column | str]


@dataclass(frozen=True)
class Grouping:
    """Non-null grouping keys, and whether every group is known to fit in one task. No keys means one global group.

    ``partitions`` sets the partition count of ``gather`` for large or cached DataFrames. If unset, AQE chooses it.
    ``giants`` returns the keys of the groups that exceed the size limit, computed lazily on the first call.
    """

    keys: tuple[str, ...] = ()
    bounded: bool = False
    partitions: int | None = None
    giants: Callable[[], LookupTable] | None = field(default=None, compare=False)

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: Sequence[str], limit: Limit = MAX_GROUP_ROWS
    ) -> Grouping:
        """Count rows per group to detect skew. The result also holds for any DataFrame with fewer rows per key."""
        sizes_df = rows.groupBy(*keys).count()
        max_size, total_rows = sizes_df.selectExpr(
            "coalesce(max(count), 0)", "coalesce(sum(count), 0)"
        ).first()
        grouping = cls(
            tuple(keys),
            max_size <= limit.of(rows),
            estimate_num_partitions(rows, total_rows),
        )
        if grouping.bounded or not keys:
            return grouping
        skewed_keys_df = sizes_df.filter(f"count > {limit.of(rows)}").drop("count")
        return replace(
            grouping, giants=cache(partial(LookupTable.build, skewed_keys_df, keys))
        )

    def parts(self, rows: DataFrame) -> list[tuple[DataFrame, Grouping]]:
        """Split ``rows`` into normal-sized groups and skewed groups, if any, and pair each subset with its grouping."""
        if not self.giants:
            return [(rows, self)]
        columns = [f"`{name}`" for name in rows.columns]
        grouping = replace(self, giants=None)
        return [
            (
                join_lookups(rows, self.giants(), how=how).selectExpr(*columns),
                replace(grouping, bounded=bounded),
            )
            for how, bounded in (("left_anti", True), ("left_semi", False))
        ]

    def apart(
        self, rows: DataFrame, transform: Callable[[DataFrame, Grouping], DataFrame]
    ) -> DataFrame:
        """Apply a per-group ``transform`` to each subset from ``parts`` and union the results.

        The operations below do this on their own. Wrapping several in one call lets them share a shuffle.
        """
        return union_all(transform(*part) for part in self.parts(rows))

    def within(self, *keys: str) -> Grouping:
        """Return a finer-grained grouping with the additional keys."""
        return replace(self, keys=(*self.keys, *keys))

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by the keys if every group fits in one task, so that later steps reuse this shuffle."""
        if not (self.bounded and self.keys):
            return rows
        return (
            rows.repartition(self.partitions, *self.keys)
            if self.partitions
            else rows.repartition(*self.keys)
        )

    def distinct(self, rows: DataFrame, item_col: str) -> DataFrame:
        """Deduplicate by group and ``item_col``, assuming that duplicate rows are identical."""
        return self.gather(rows).dropDuplicates([*self.keys, item_col])

    def prepare(self, rows: DataFrame) -> DataFrame:
        """Materialize expensive rows of unbounded groups, whose plans scan them repeatedly. Windows scan only once."""
        return self.apart(
            rows, lambda df, grouping: df if grouping.bounded else materialize(df)
        )

    def attach(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add the named group aggregates to every row."""
        if self.giants:
            return self.apart(
                rows, lambda df, grouping: grouping.attach(df, **aggregates)
            )
        if self.bounded:
            window = Window.partitionBy(*self.keys)
            return rows.withColumns(
                {name: agg.over(window) for name, agg in aggregates.items()}
            )
        aggregated_df = rows.groupBy(*self.keys).agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )
        return join_lookups(rows, LookupTable.build(aggregated_df, self.keys))

    def count_distinct(
        self, rows: DataFrame, column: str, output_col: str
    ) -> DataFrame:
        """Add the group's distinct count of ``column`` to every row."""
        counts_df = rows.groupBy(*self.keys).agg(
            F.count_distinct(column).alias(output_col)
        )
        return join_lookups(rows, LookupTable.build(counts_df, self.keys))

    def accumulate(self, rows: DataFrame, order_by: Order, *columns: str) -> DataFrame:
        """Add ``<column>_before``, the sum over the group's preceding rows, and ``<column>_total``.

        ``order_by`` must not produce ties within a group.
        """
        if self.giants:
            return self.apart(
                rows, lambda df, grouping: grouping.accumulate(df, order_by, *columns)
            )
        if self.bounded:
            return _window_prefix_sums(
                rows, Window.partitionBy(*self.keys).orderBy(*order_by), columns
            )
        if self.keys:
            return _distributed_prefix_sums(rows, self.keys, order_by, columns)
        return _distributed_prefix_sums(
            rows.withColumn("_group", F.lit(0)), ["_group"], order_by, columns
        ).drop("_group")

    def number(self, rows: DataFrame, order_by: Order, output_col: str) -> DataFrame:
        """Add a 1-based bigint row number within each group. ``order_by`` must not produce ties."""
        if self.giants:
            return self.apart(
                rows, lambda df, grouping: grouping.number(df, order_by, output_col)
            )
        if self.bounded:
            return rows.withColumn(
                output_col, _row_number(self.keys, order_by).cast("long")
            )
        cumulative_df = self.accumulate(
            rows.withColumn("_row", F.lit(1)), order_by, "_row"
        )
        return cumulative_df.withColumn(output_col, F.col("_row_before") + 1).drop(
            "_row", "_row_before", "_row_total"
        )

    def sparse_lists(
        self, rows: DataFrame, order_by: Sequence[str], value: Column, output_col: str
    ) -> DataFrame:
        """Collect each group's mostly zero integer values into one array, in the given order.

        Rows are numbered first and only non-zero values are collected, so no task sorts an entire skewed group.
        """
        numbered_df = self.number(
            rows.select(*self.keys, *order_by, value.alias("_value")),
            order_by,
            "_place",
        )
        nonzero_entries = F.expr(
            "sort_array(collect_list(if(_value != 0, struct(int(_place) AS at, _value), NULL))) AS _others"
        )
        collected_df = numbered_df.groupBy(*self.keys).agg(
            nonzero_entries, F.expr("int(count(*)) AS _size")
        )
        zeros_before = (
            "array_repeat(0, one.at - 1 - coalesce(get(_others, i - 1).at, 0))"
        )
        padded_values = f"flatten(transform(_others, (one, i) -> array_append({zeros_before}, one._value)))"
        trailing_zeros = (
            "array_repeat(0, _size - coalesce(try_element_at(_others, -1).at, 0))"
        )
        return collected_df.selectExpr(
            *self.keys, f"concat({padded_values}, {trailing_zeros}) AS {output_col}"
        )

    def rank(self, rows: DataFrame, column: str, output_col: str) -> DataFrame:
        """Rank a column in ascending order within each group. Ties get the minimum rank and nulls get a null rank."""
        if self.giants:
            return self.apart(
                rows, lambda df, grouping: grouping.rank(df, column, output_col)
            )
        if self.bounded:
            window = Window.partitionBy(*self.keys).orderBy(F.asc_nulls_last(column))
            return rows.withColumn(
                output_col, F.when(F.col(column).isNotNull(), F.rank().over(window))
            )
        counts_df = (
            rows.filter(F.col(column).isNotNull()).groupBy(*self.keys, column).count()
        )
        ranks_df = self.accumulate(counts_df, [column], "count").select(
            *self.keys, column, F.expr("int(count_before + 1)").alias(output_col)
        )
        return join_lookups(rows, LookupTable.build(ranks_df, [*self.keys, column]))


def estimate_num_partitions(rows: DataFrame, row_count: int) -> int | None:
    """Return the number of partitions for ``row_count`` rows, or None if one per core is enough.

    AQE sizes partitions by compressed bytes, so it can leave a single task with millions of rows to sort.
    """
    spark = rows.sparkSession
    num_cores = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    tasks_per_core = math.ceil(row_count / (MAX_TASK_ROWS.of(rows) * num_cores))
    return tasks_per_core * num_cores if tasks_per_core > 1 else None


def repartition_by_range(
    rows: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Range-partition ``rows`` by ``keys``, using the partition count from ``estimate_num_partitions``."""
    return (
        rows.repartitionByRange(num_partitions, *keys)
        if num_partitions
        else rows.repartitionByRange(*keys)
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Order, n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark applies the window group limit in every task before the shuffle, so skewed groups need no special handling.
    """
    return rows.withColumn(output_col, _row_number(keys, order_by)).filter(
        F.col(output_col) <= n
    )


def global_top_n(
    rows: DataFrame, sort_keys: Sequence[Column], n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows in ascending order, numbered from 1.

    Intended for small ``n``. Each task emits only its local top ``n``.
    """
    sort_struct = F.struct(
        *(key.alias(f"key_{i}") for i, key in enumerate(sort_keys))
    ).alias("place")
    top_df = (
        rows.select(sort_struct, F.struct(*rows.columns).alias("row"))
        .orderBy("place")
        .limit(n)
    )
    numbered_df = top_df.selectExpr(
        "posexplode(sort_array(collect_list(struct(place, row))))"
    )
    return numbered_df.selectExpr("col.row.*", f"pos + 1 AS {output_col}")


def _row_number(keys: Sequence[str], order_by: Order) -> Column:
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))


def _window_prefix_sums(
    rows: DataFrame, window: WindowSpec, columns: Sequence[str]
) -> DataFrame:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_sums = {
        f"{name}_before": F.coalesce(F.sum(name).over(preceding_window), F.lit(0))
        for name in columns
    }
    return rows.withColumns(
        prefix_sums
        | {f"{name}_total": F.sum(name).over(full_window) for name in columns}
    )


def _distributed_prefix_sums(
    rows: DataFrame, keys: Sequence[str], order_by: Order, columns: Sequence[str]
) -> DataFrame:
    """Compute prefix sums within evenly sized range partitions, then add the sums from the group's other partitions."""
    # Range boundaries are resampled on every evaluation, so materialize to keep the partition ids stable.
    partitioned_df = materialize(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    subtotals_df = partitioned_df.groupBy(*keys, "_slice").agg(
        F.lit(1).alias("_part"), *(F.sum(c).alias(c) for c in columns)
    )
    # Only groups that span a partition boundary need offsets: at most two rows per shuffle partition.
    offsets_df = (
        _window_prefix_sums(
            subtotals_df,
            Window.partitionBy(*keys).orderBy("_slice"),
            ["_part", *columns],
        )
        .filter("_part_total > 1")
        .select(
            *keys,
            "_slice",
            *(F.col(f"{name}_before").alias(f"{name}_offset") for name in columns),
            *(F.col(f"{name}_total").alias(f"{name}_overall") for name in columns),
        )
    )
    local_sums_df = _window_prefix_sums(
        partitioned_df, Window.partitionBy(*keys, "_slice").orderBy(*order_by), columns
    )
    adjusted_df = local_sums_df.join(
        F.broadcast(offsets_df), [*keys, "_slice"], "left"
    ).withColumns(
        {
            f"{name}_before": F.expr(f"{name}_before + coalesce({name}_offset, 0)")
            for name in columns
        }
        | {
            f"{name}_total": F.expr(f"coalesce({name}_overall, {name}_total)")
            for name in columns
        }
    )
    return adjusted_df.drop(
        "_slice",
        *(f"{name}_{suffix}" for name in columns for suffix in ("offset", "overall")),
    )
