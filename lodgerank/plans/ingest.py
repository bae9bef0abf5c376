"""Log ingestion and export: CSV deliveries, upserts and compact storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgerank.functions.columns import downcast_floats
from lodgerank.functions.missing import normalize_missing
from lodgerank.operators.merge import upsert_deliveries, as_merge_target
from lodgerank.operators.stacking import restore_search_ids, shift_search_ids
from lodgerank.schema import IMPRESSION_KEY, IS_TEST
from lodgerank.session import run_concurrently, for_wide_rows
from lodgerank.sources import tables
from lodgerank.sources.csv_files import read_csv, write_csv
from lodgerank.sources.deliveries import (
    parse_valid_rows,
    validate_lines,
    get_rejected_lines,
)
from lodgerank.sources.keyed_table import KeyedTable
from lodgerank.sources.outputs import Outputs


@for_wide_rows
def ingest_impression_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the delivered CSV lines into typed rows and quarantine invalid lines.

    Writes ``impressions``, partitioned by ``is_test``, and ``quarantine``. Duplicate lines are retained.
    """
    outputs = Outputs.of(spark, "ingest_impression_csv", out_dir)
    validated_lines = _read_validated_lines(spark, data_dir)
    impressions, _ = run_concurrently(
        spark,
        lambda: outputs["impressions"].write(
            parse_valid_rows(validated_lines), IS_TEST
        ),
        lambda: outputs["quarantine"].write(get_rejected_lines(validated_lines)),
    )
    return impressions


def ingest_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the rejected CSV lines with their source location and rejection reason.

    Writes ``quarantine``.
    """
    outputs = Outputs.of(spark, "ingest_quarantine", out_dir)
    return outputs["quarantine"].write(
        get_rejected_lines(_read_validated_lines(spark, data_dir))
    )


@for_wide_rows
def merge_delivered_impressions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected labelled impressions into the stored log, keeping the latest record per key.

    The ``KeyedTable`` in ``impressions`` is initialised from the labelled log. A merge reads and rewrites only
    the files containing the delivered searches. An interrupted merge leaves the existing rows unchanged.
    """
    outputs = Outputs.of(spark, "merge_delivered_impressions", out_dir)
    target = KeyedTable(
        outputs.folder / "impressions", IMPRESSION_KEY, combined_in_ranges=True
    )
    if target.last_step < 0:
        target.merge(
            tables.read_labelled_log(spark, data_dir),
            0,
            lambda log, _: as_merge_target(log),
        )
    delivered = (
        parse_valid_rows(_read_validated_lines(spark, data_dir))
        .filter(f"NOT {IS_TEST}")
        .drop(IS_TEST)
    )
    target.merge(
        delivered,
        target.last_step + 1,
        lambda updates, existing: upsert_deliveries(existing, updates),
    )
    return target.read()


@for_wide_rows
def compact_float_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write both logs as one gzipped CSV table with 32-bit floats, then read it back.

    Writes ``logs``, in which unlabelled search ids are offset to follow the labelled ones.
    """
    outputs = Outputs.of(spark, "compact_float_round_trip", out_dir)
    compact = downcast_floats(
        normalize_missing(shift_search_ids(tables.read_stacked_logs(spark, data_dir)))
    )
    return restore_search_ids(
        read_csv(spark, write_csv(compact, outputs["logs"]), compact.schema)
    )


def _read_validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_lines(tables.read_table(spark, data_dir, tables.DELIVERED_LINES))
