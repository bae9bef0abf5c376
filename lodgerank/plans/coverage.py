"""Cross-log checks: id coverage, cold-start rates, hotel and search consistency, and label leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgerank.operators import comparison
from lodgerank.operators.lookup import LookupTable, join_lookups
from lodgerank.operators.splits import THREE_WAY, TRAIN, VALIDATION
from lodgerank.operators.stacking import union_all
from lodgerank.operators.validation import HOTEL_ATTRIBUTES
from lodgerank.schema import (
    BOOKING,
    CLICK,
    COUNTRY_ID,
    DESTINATION_ID,
    HOTEL_ID,
    IMPRESSION_KEY,
    IS_TEST,
    PAIR_KEY,
    POSITION,
    SEARCH_ID,
)
from lodgerank.sources import tables
from lodgerank.sources.outputs import Outputs
from lodgerank.sources.scratch import materialize

ID_COLUMNS = (
    SEARCH_ID,
    HOTEL_ID,
    "site_id",
    "visitor_location_country_id",
    COUNTRY_ID,
    DESTINATION_ID,
)

SEARCH_CONTEXT = (
    *comparison.SEARCH_FINGERPRINT,
    "visitor_location_country_id",
    "srch_length_of_stay",
    "srch_booking_window",
    "srch_adults_count",
    "srch_children_count",
    "srch_room_count",
    "srch_saturday_night_bool",
)

# Archive search id minus the matching unlabelled search id, as computed by archive_id_offsets.
ARCHIVE_ID_OFFSET = 332_787


def id_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each id column's distinct values per log, in both logs, and in only one log."""
    log_dfs = tables.read_labelled_log(spark, data_dir), tables.read_unlabelled_log(
        spark, data_dir
    )
    return comparison.key_coverage(
        *log_dfs, {name: [name] for name in ID_COLUMNS}
    ).selectExpr(
        "kind AS column_name",
        "in_first AS in_train",
        "in_second AS in_test",
        "in_both",
        "in_first - in_both AS only_train",
        "in_second - in_both AS only_test",
    )


def cold_start_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of unseen hotels and destinations in the validation split and the unlabelled log.

    If the validation split has far fewer, its metrics overestimate model performance.
    """
    labelled_df = tables.read_labelled_log(spark, data_dir).select(SEARCH_ID, *PAIR_KEY)
    split = THREE_WAY.fit(labelled_df)
    comparisons = {
        "test": (labelled_df, tables.read_unlabelled_log(spark, data_dir)),
        "validation": (
            labelled_df.filter(split == TRAIN),
            labelled_df.filter(split == VALIDATION),
        ),
    }
    entity_keys = {
        "hotel": [HOTEL_ID],
        "destination": [DESTINATION_ID],
        "pair": PAIR_KEY,
    }
    return union_all(
        comparison.count_unseen_ids(train_df, eval_df, entity_keys).selectExpr(
            f"'{name}' AS comparison", "*"
        )
        for name, (train_df, eval_df) in comparisons.items()
    )


def pairs_in_one_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hotel-destination pairs found in only one log, flagging whether the hotel appears in both.

    These pairs have no position history in the model features.
    """
    pairs_df = materialize(
        comparison.flag_membership(tables.read_stacked_logs(spark, data_dir), PAIR_KEY)
    )
    hotels_df = pairs_df.groupBy(HOTEL_ID).agg(
        F.expr("bool_or(in_first) AND bool_or(in_second) AS hotel_in_both")
    )
    return join_lookups(
        pairs_df.filter("in_first <> in_second"),
        LookupTable.build(hotels_df, [HOTEL_ID]),
    ).selectExpr(
        *PAIR_KEY, "if(in_first, 'train', 'test') AS log_name", "hotel_in_both"
    )


def hotel_attribute_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the hotels found in both logs have the same star ratings and countries in each."""
    return comparison.compare_attribute_values(
        tables.read_stacked_logs(spark, data_dir), HOTEL_ID, HOTEL_ATTRIBUTES
    )


def search_context_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a search id found in both logs refers to the same search by comparing context and hotels."""
    logs_df = tables.read_stacked_logs(spark, data_dir)
    context_df = comparison.compare_shared_keys(
        logs_df, SEARCH_ID, SEARCH_CONTEXT
    ).selectExpr(SEARCH_ID, "agree AS same_context")
    destination_df = comparison.compare_shared_keys(
        logs_df, SEARCH_ID, [DESTINATION_ID]
    ).selectExpr(SEARCH_ID, "agree AS same_destination")
    hotels_df = comparison.compare_shared_keys(
        logs_df, SEARCH_ID, [HOTEL_ID]
    ).selectExpr(
        SEARCH_ID,
        "in_first AS train_hotels",
        "in_second AS test_hotels",
        "in_both AS shared_hotels",
    )
    return context_df.join(destination_df, SEARCH_ID).join(hotels_df, SEARCH_ID)


def destination_hotel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count train and test rows for each destination, country and hotel."""
    return (
        tables.read_stacked_logs(spark, data_dir)
        .groupBy(DESTINATION_ID, COUNTRY_ID, HOTEL_ID)
        .agg(
            F.count_if(~F.col(IS_TEST)).alias("train_rows"),
            F.count_if(IS_TEST).alias("test_rows"),
        )
    )


def searches_per_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each destination's distinct searches, distinct hotels and impressions over both logs."""
    return (
        tables.read_stacked_logs(spark, data_dir)
        .groupBy(DESTINATION_ID)
        .agg(
            F.count_distinct(IS_TEST, SEARCH_ID).alias("searches"),
            F.count_distinct(HOTEL_ID).alias("hotels"),
            F.count("*").alias("impressions"),
        )
    )


def archive_id_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the search id offset between the unlabelled log and the archive by matching searches on content."""
    archive_df = tables.read_table(spark, data_dir, tables.ARCHIVE)
    offsets_df = materialize(
        comparison.search_id_offsets(
            tables.read_unlabelled_log(spark, data_dir), archive_df
        )
    )
    best_offset = (
        offsets_df.orderBy(F.desc("matches"), "id_offset")
        .limit(1)
        .select("id_offset")
        .scalar()
    )
    return offsets_df.withColumn("is_best", F.col("id_offset") == best_offset)


def archive_overlap_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    id_offset: int = ARCHIVE_ID_OFFSET,
) -> DataFrame:
    """Find unlabelled impressions whose labels are leaked by the archive.

    Writes the matching archive rows to ``archive_overlap``. This output is for auditing only; no other job reads it.
    """
    archive_df = tables.read_table(spark, data_dir, tables.ARCHIVE)
    overlap_df = comparison.overlapping_impressions(
        tables.read_unlabelled_log(spark, data_dir), archive_df, id_offset
    )
    written_df = Outputs.of(spark, "archive_overlap_audit", out_dir)[
        "archive_overlap"
    ].write(overlap_df)
    return written_df.select(
        *IMPRESSION_KEY, "archive_srch_id", "same_context", POSITION, CLICK, BOOKING
    )
