"""Approximate profiles stay within their documented error bounds."""

from __future__ import annotations

import pandas as pd
import pytest

from lodgerank.operators.profiling import sketch_table
from lodgerank.plans.profiles import approx_column_profile, approx_destination_medians
from lodgerank.sources import tables


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.01")


def read_logs(data_dir: str) -> dict[str, pd.DataFrame]:
    table_names = {"train": tables.LABELLED, "test": tables.UNLABELLED}
    return {
        log_name: pd.read_parquet(tables.table_path(data_dir, table))
        for log_name, table in table_names.items()
    }


def test_column_profile(spark, folder):
    logs = read_logs(folder)
    profile = approx_column_profile(spark, folder).collect()
    assert len(profile) == 53 + 49
    for row in profile:
        values = logs[row.log_name][row.column_name].dropna()
        assert row.non_null == len(values)
        assert row.distinct_estimate == pytest.approx(values.nunique(), rel=0.05, abs=2)
        if values.empty:
            assert row[4:] == (None,) * 5
            continue
        assert (
            values.min()
            == row.min_value
            <= row.q25
            <= row.q50
            <= row.q75
            <= row.max_value
            == values.max()
        )
        for quantile, estimate in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_destination_medians(spark, folder):
    rating_cols = ["prop_starrating", "prop_review_score"]
    score_cols = ["prop_location_score1", "prop_location_score2"]
    melted = (
        pd.concat(read_logs(folder).values())
        .melt("srch_destination_id", rating_cols + score_cols)
        .dropna()
    )
    groups = (
        melted[(melted.value != 0) | melted.variable.isin(score_cols)]
        .groupby(["srch_destination_id", "variable"])
        .value
    )
    estimates = approx_destination_medians(spark, folder).collect()
    assert len(estimates) == groups.ngroups
    for destination, column, count, median in estimates:
        values = groups.get_group((destination, column))
        assert count == len(values)
        assert max((values < median).mean(), (values > median).mean()) <= 0.51


def test_distinct_estimate_handles_ids_beyond_double_precision(spark):
    ids_df = spark.range(2**60, 2**60 + 1000)
    assert sketch_table(ids_df).first().distinct_estimate == pytest.approx(
        1000, rel=0.05
    )
