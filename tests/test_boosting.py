"""Tests for the boosting loop on a small dataset with a known signal."""

from __future__ import annotations

import re
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from lodgerank.plans.evaluation import early_stopping_curve

PREDICTORS = ["site", "appeal", "noise"]


@pytest.fixture(scope="module")
def table(spark):
    """Build impressions that are booked if ``appeal`` is missing, and clicked if booked or ``site`` is 2 or 2**40."""
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {"srch_id": np.arange(1200) // 12, "prop_id": np.arange(1200) % 12}
    )
    is_common_site = rng.random(1200) < 0.9
    pdf["site"] = np.where(
        is_common_site,
        rng.choice([1, 2, 3, 4, 5, 2**40], 1200),
        rng.integers(10, 99, 1200),
    )
    pdf["appeal"] = np.where(rng.random(1200) < 0.15, np.nan, rng.random(1200))
    pdf["noise"] = rng.random(1200)
    pdf["booking_bool"] = pdf.appeal.isna().astype("int32")
    pdf["click_bool"] = (pdf.appeal.isna() | pdf.site.isin([2, 2**40])).astype("int32")
    pdf["split_name"] = np.select(
        [pdf.srch_id < 70, pdf.srch_id < 90], ["train", "validation"], "test"
    )
    return spark.createDataFrame(pa.Table.from_pandas(pdf))


def test_early_stopping_curve_ends_when_patience_is_reached(spark, data_dir):
    rounds_waited = [
        row.rounds_waited
        for row in early_stopping_curve(spark, data_dir, patience=2).collect()
    ]
    assert rounds_waited[-1] == 2 and max(rounds_waited[:-1]) < 2
