"""Dataset preparation for modelling: splits, query groups and samples."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgerank.functions.labels import target_class
from lodgerank.functions.missing import normalize_missing
from lodgerank.operators import splits
from lodgerank.operators.groups import Grouping, repartition_by_range
from lodgerank.operators.ranking import deduplicate_full_rows, get_search_grouping
from lodgerank.schema import BOOKING, CLICK, HOTEL_ID, IMPRESSION_KEY, SEARCH_ID
from lodgerank.session import run_concurrently, for_wide_rows
from lodgerank.sources import tables
from lodgerank.sources.outputs import Outputs

SAMPLE_SIZE = 1000
SAMPLE_SEED = 0


@for_wide_rows
def search_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deterministically assign whole searches to exact-size splits under each of the three split rules.

    Writes ``impressions``, partitioned by the three-way split.
    """
    log_df = tables.read_labelled_log(spark, data_dir)
    rules = {
        "three_way": splits.THREE_WAY,
        "two_way": splits.TWO_WAY,
        "pointwise": splits.POINTWISE,
    }
    split_cols = dict(
        zip(
            rules,
            run_concurrently(
                spark, *(partial(rule.fit, log_df) for rule in rules.values())
            ),
        )
    )
    split_df = deduplicate_full_rows(log_df).withColumn(
        "three_way", split_cols["three_way"]
    )
    written_df = Outputs.of(spark, "search_split", out_dir)["impressions"].write(
        split_df, "three_way"
    )
    return (
        written_df.groupBy(SEARCH_ID)
        .agg(F.count("*").alias("impressions"))
        .withColumns(split_cols)
    )


@for_wide_rows
def query_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the labelled log with each search's rows contiguous, and return query groups for learning to rank.

    Writes ``impressions``, sorted by search and hotel, with no search split across files.
    """
    log_df = tables.read_labelled_log(spark, data_dir)
    grouping = get_search_grouping(log_df)
    # Range partitioning by search id co-locates duplicates, so deduplication needs no extra shuffle.
    sorted_df = deduplicate_full_rows(
        repartition_by_range(log_df, [SEARCH_ID], grouping.partitions)
    ).sortWithinPartitions(*IMPRESSION_KEY)
    output = Outputs.of(spark, "query_groups", out_dir)["impressions"]
    output.publish(sorted_df.write.format("parquet").option("maxRecordsPerFile", 0))

    written_df = grouping.gather(output.read().select(*IMPRESSION_KEY, CLICK, BOOKING))
    targets_df = grouping.sparse_lists(
        written_df, [HOTEL_ID], target_class(), "targets"
    )
    groups_df = targets_df.selectExpr(
        "*", "1 AS groups", "bigint(size(targets)) AS group_size"
    )
    offsets_df = Grouping().accumulate(groups_df, [SEARCH_ID], "groups", "group_size")
    return offsets_df.selectExpr(
        SEARCH_ID,
        "groups_before AS group_no",
        "group_size",
        "group_size_before AS first_row",
        "targets",
    )


def sample_impressions(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Draw a deterministic sample of unlabelled impressions. A smaller sample is a prefix of a larger one."""
    return normalize_missing(
        splits.sample_rows(tables.read_unlabelled_log(spark, data_dir), size, seed)
    )
