"""Fixtures that exercise large-scale code paths on small tables."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from lodgerank.session import session_settings


@pytest.fixture(scope="session")
def clicks(spark: SparkSession) -> DataFrame:
    """Return 60 searches of 10 hotels each, with clicks on rows where ``appeal`` is high."""
    columns = (
        "id div 10 AS srch_id",
        "id AS prop_id",
        "id % 300 AS site",
        "pmod(hash(id), 50) AS appeal",
    )
    labels = (
        "int(appeal > 39) AS click_bool",
        "0 AS booking_bool",
        "'train' AS split_name",
    )
    return spark.range(600).selectExpr(*columns).selectExpr("*", *labels)


@pytest.fixture
def small_tasks(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, {"spark.lodgerank.maxTaskRows": "50"}):
        yield
