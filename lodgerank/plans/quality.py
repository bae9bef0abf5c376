"""Data quality checks for both logs, with drill-downs into the affected searches and hotels."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgerank.functions.missing import is_missing
from lodgerank.operators.ranking import deduplicate_impressions, get_search_grouping
from lodgerank.operators.rates import share_of_group
from lodgerank.operators.stacking import union_all
from lodgerank.operators.validation import (
    LABELLED,
    SANITY_RULES,
    ValidationRule,
    find_ambiguous_keys,
    validate_logs,
    find_duplicates_within_search,
)
from lodgerank.schema import (
    BOOKING,
    CLICK,
    COUNTRY_ID,
    DESTINATION_ID,
    HOTEL_ID,
    IMPRESSION_KEY,
    POSITION,
    SEARCH_ID,
)
from lodgerank.session import create_small_df
from lodgerank.sources import tables
from lodgerank.sources.outputs import Outputs

logger = logging.getLogger(__name__)


def validate_impression_logs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all validation rules on both logs and return one row per rule with its checked and violation counts.

    Schema mismatches and missing click or booking labels are logged as warnings and written to ``findings``.
    They do not fail the job: columns are cast to their declared types before validation. Each log is read once.
    """
    logs = {
        name: tables.read_and_cast_table(spark, data_dir, name)
        for name in (tables.LABELLED, tables.UNLABELLED)
    }
    findings = [
        (name, f"departs from its schema: {difference}")
        for name in logs
        for difference in tables.stored_schema_differences(spark, data_dir, name)
    ]
    label_cols = (CLICK, BOOKING)
    report = validate_logs(
        *logs.values(),
        (
            *SANITY_RULES,
            *(ValidationRule.never_missing(LABELLED, column) for column in label_cols),
        ),
    )
    rule_results = sorted(report.collect())
    failed_label_checks = (
        result
        for result in rule_results
        if result.rule_name in label_cols and not result.passed
    )
    findings += [
        (tables.LABELLED, f"lacks {check.rule_name} in {check.violations} rows")
        for check in failed_label_checks
    ]
    for finding in findings:
        logger.warning("%s %s", *finding)
    outputs = Outputs.of(spark, "validate_impression_logs", out_dir)
    outputs["findings"].write(
        create_small_df(spark, findings, "table_name string, finding string").coalesce(
            1
        )
    )
    return create_small_df(
        spark,
        (result for result in rule_results if result.rule_name not in label_cols),
        report.schema,
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate hotels and positions within each search."""
    logs = {
        "train": tables.read_labelled_log(spark, data_dir),
        "test": tables.read_unlabelled_log(spark, data_dir),
    }
    return union_all(
        find_duplicates_within_search(logs[name], column).selectExpr(
            f"'{name}' AS log_name", f"'{column}' AS key_column", "*"
        )
        for name, column in (
            ("train", HOTEL_ID),
            ("test", HOTEL_ID),
            ("train", POSITION),
        )
    )


def multi_country_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions and bookings by country for searches whose hotels span multiple countries."""
    multi_country = find_ambiguous_keys(
        tables.read_labelled_log(spark, data_dir), SEARCH_ID, COUNTRY_ID, "countries"
    )
    return multi_country.select(
        SEARCH_ID, COUNTRY_ID, "countries", "impressions", "bookings"
    )


def multi_country_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute booking counts and shares by country for destinations whose bookings span multiple countries."""
    booked = tables.read_labelled_log(spark, data_dir).filter(F.col(BOOKING) == 1)
    booking_share = share_of_group("bookings", DESTINATION_ID).alias("booking_share")
    multi_country = find_ambiguous_keys(booked, DESTINATION_ID, COUNTRY_ID, "countries")
    return multi_country.select(
        DESTINATION_ID, COUNTRY_ID, "countries", "bookings", booking_share
    )


def position_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all impressions from searches whose positions are inconsistent with their list size.

    ``beyond_size`` flags searches with a position greater than the list size. ``fifth_of_five`` flags
    five-result searches that use position 5, which the site normally reserves.
    """
    log = tables.read_labelled_log(spark, data_dir).select(
        *IMPRESSION_KEY, POSITION, CLICK, BOOKING
    )
    search_grouping = get_search_grouping(log)
    with_search_stats = search_grouping.attach(
        deduplicate_impressions(log, search_grouping),
        list_size=F.count("*"),
        last_position=F.max(POSITION),
        has_fifth=F.max(F.col(POSITION) == 5),
    )
    flag_exprs = (
        "last_position > list_size AS beyond_size",
        "list_size = 5 AND has_fifth AS fifth_of_five",
    )
    return with_search_stats.selectExpr(*log.columns, "list_size", *flag_exprs).filter(
        "beyond_size OR fifth_of_five"
    )


def review_score_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotels that appear both with and without a review score."""
    is_score_missing = is_missing("prop_review_score")
    return (
        tables.read_labelled_log(spark, data_dir)
        .groupBy(HOTEL_ID)
        .agg(
            F.count_if(is_score_missing).alias("rows_without"),
            F.count_if(~is_score_missing).alias("rows_with"),
        )
        .filter("rows_without > 0 AND rows_with > 0")
    )
