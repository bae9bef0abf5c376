"""Jobs that stream a stored table through a streaming monitor in micro-batches.

When rerun with the same ``out_dir``, a job resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lodgerank.plans.scoring import load_saved_ranker
from lodgerank.schema import (
    BOOKING,
    CLICK,
    DELIVERED_LINES_SCHEMA,
    DESTINATION_ID,
    IMPRESSION_KEY,
    DISPLAY_MODE,
    POSITION,
)
from lodgerank.sources import tables
from lodgerank.sources.folders import Folder
from lodgerank.sources.outputs import Outputs
from lodgerank.streaming import monitors
from lodgerank.streaming.runner import Monitor, stream_table


def stream_ingest_impressions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest raw CSV lines into a typed impression table."""
    outputs = Outputs.of(spark, "stream_ingest_impressions", out_dir)
    return _run_monitor(
        data_dir,
        tables.DELIVERED_LINES,
        DELIVERED_LINES_SCHEMA.names,
        monitors.ingest_deliveries,
        outputs,
    )


def stream_daily_position_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain click and booking rates per day, display mode and position, without dropping late data."""
    outputs = Outputs.of(spark, "stream_daily_position_rates", out_dir)
    columns = ("date_time", DISPLAY_MODE, POSITION, CLICK, BOOKING)
    return _run_monitor(
        data_dir, tables.LABELLED, columns, monitors.daily_position_rates, outputs
    )


def stream_position_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each hotel-destination pair's position history without rereading the log."""
    outputs = Outputs.of(spark, "stream_position_history", out_dir)
    columns = (*IMPRESSION_KEY, DESTINATION_ID, DISPLAY_MODE, POSITION)
    return _run_monitor(
        data_dir, tables.LABELLED, columns, monitors.pair_position_history, outputs
    )


def stream_search_ndcg(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group incoming impressions by search and maintain each search's outcome and displayed-order NDCG@5."""
    outputs = Outputs.of(spark, "stream_search_ndcg", out_dir)
    columns = (*IMPRESSION_KEY, POSITION, CLICK, BOOKING)
    return _run_monitor(
        data_dir, tables.LABELLED, columns, monitors.search_quality, outputs
    )


def stream_top_hotels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score incoming unlabelled impressions with the saved ranker and maintain the top five hotels per search."""
    outputs = Outputs.of(spark, "stream_top_hotels", out_dir)
    ranker = load_saved_ranker(spark, data_dir)
    monitor = partial(monitors.recommendations, ranker=ranker)
    return _run_monitor(
        data_dir,
        tables.UNLABELLED,
        (*IMPRESSION_KEY, *ranker.features),
        monitor,
        outputs,
    )


def _run_monitor(
    data_dir: str,
    table: str,
    columns: Collection[str],
    monitor: Monitor,
    outputs: Outputs,
) -> DataFrame:
    schema = StructType(
        [field for field in tables.SCHEMAS[table] if field.name in columns]
    )
    return stream_table(
        Folder(outputs.folder.spark, tables.table_path(data_dir, table)),
        schema,
        monitor,
        outputs,
    )
