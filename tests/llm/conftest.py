"""Fixtures for the text operators."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lodgerank.session import session_settings


@pytest.fixture(scope="session")
def corpus_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Use small Arrow batches and disable automatic broadcast joins so that groups span batches and partitions."""
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield
