"""Upsert delivered impressions into stored ones, keeping the row with the highest ``line_id``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgerank.functions.columns import columns_except, pack_columns, unpack_columns
from lodgerank.functions.missing import normalize_missing
from lodgerank.operators.groups import repartition_by_range, estimate_num_partitions
from lodgerank.operators.ranking import deduplicate_full_rows
from lodgerank.schema import IMPRESSION_KEY
from lodgerank.sources.scratch import materialize


def get_latest_rows(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the highest ``version_col`` for each key."""
    latest = F.expr(
        f"max_by(struct({', '.join(columns_except(df, keys))}), {version_col}) AS latest"
    )
    return df.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def as_merge_target(log_df: DataFrame) -> DataFrame:
    """Build the initial merge target from a log with no deliveries applied, range-partitioned by impression key."""
    target_df = normalize_missing(
        deduplicate_full_rows(
            repartition_by_range(
                log_df, IMPRESSION_KEY, estimate_num_partitions(log_df, log_df.count())
            )
        )
    )
    return target_df.selectExpr(
        "*", "bigint(NULL) AS line_id", "'kept' AS merge_action"
    )


def upsert_deliveries(target_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Upsert whole rows into a merge target, and mark each as ``kept``, ``updated`` or ``inserted``.

    A target row keeps its source ``line_id`` and is replaced only by a higher one, so the upsert is
    idempotent and order-independent. A single shuffle co-locates matching rows and range-partitions them by key.
    """
    updates_df = materialize(get_latest_rows(deliveries_df, IMPRESSION_KEY, "line_id"))
    combined_df = target_df.unionByName(
        updates_df, allowMissingColumns=True
    ).selectExpr(*target_df.columns)
    packed_df = pack_columns(combined_df, (*IMPRESSION_KEY, "line_id", "merge_action"))
    partitioned_df = repartition_by_range(
        packed_df,
        IMPRESSION_KEY,
        estimate_num_partitions(combined_df, combined_df.count()),
    )
    # Each key has at most two rows, and only the target row has a merge_action at this point.
    over_clause = f"OVER (PARTITION BY {', '.join(IMPRESSION_KEY)} ORDER BY line_id DESC, merge_action DESC)"
    action_expr = f"if(lead(merge_action) {over_clause} IN ('kept', 'updated'), 'updated', 'inserted')"
    ranked_df = partitioned_df.withColumns(
        {
            "merge_action": F.expr(f"coalesce(merge_action, {action_expr})"),
            "place": F.expr(f"row_number() {over_clause}"),
        }
    )
    return unpack_columns(ranked_df.filter("place = 1")).selectExpr(*target_df.columns)
