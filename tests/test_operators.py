"""Tests for the generic operators under both the default and skew-handling plans."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lodgerank.operators.groups import Grouping, global_top_n
from lodgerank.operators.histograms import equal_width_histogram
from lodgerank.operators.lookup import LookupTable, join_lookups
from lodgerank.operators.metrics import tie_aware_search_ndcg
from lodgerank.operators.profiling import profile_table
from lodgerank.operators.summaries import (
    QUARTILES,
    continuous_quantiles,
    describe_columns,
)
from lodgerank.session import create_small_df
from tests.support import to_sorted_pandas, rows


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    """Build a skewed dataset with about half of its rows in group 0."""
    rng = np.random.default_rng(1)
    size = 600
    values = np.where(rng.random(size) < 0.1, np.nan, rng.integers(0, 60, size) / 4)
    return pd.DataFrame(
        {
            "id": range(size),
            "g": rng.integers(1, 90, size) * (rng.random(size) < 0.5),
            "x": values,
        }
    )


@pytest.fixture
def frame(spark, skewed):
    return spark.createDataFrame(pa.Table.from_pandas(skewed))


def test_grouping_detects_oversized_group(frame, request):
    assert Grouping.measure(frame, ["g"]).bounded
    request.getfixturevalue("small_limits")
    assert not Grouping.measure(frame, ["g"]).bounded


@pytest.mark.usefixtures("either_plan")
def test_grouping_matches_pandas(frame, skewed):
    grouping = Grouping.measure(frame, ["g"])
    result = grouping.attach(frame, top=F.max("x"))
    result = grouping.number(
        grouping.accumulate(result, ["id"], "id"), [F.desc("id")], "from_end"
    )
    result = to_sorted_pandas(grouping.rank(result, "x", "x_rank"), "id")

    by_group = skewed.groupby("g")
    np.testing.assert_array_equal(result.top, by_group.x.transform("max"))
    np.testing.assert_array_equal(result.id_before, by_group.id.cumsum() - skewed.id)
    np.testing.assert_array_equal(result.id_total, by_group.id.transform("sum"))
    np.testing.assert_array_equal(
        result.from_end, by_group.cumcount(ascending=False) + 1
    )
    np.testing.assert_array_equal(result.x_rank, by_group.x.rank(method="min"))


@pytest.mark.usefixtures("small_limits")
def test_lookup_join_distributes_hot_key_across_partitions(frame):
    lookup = LookupTable.build(frame.groupBy("g").count(), ["g"])
    assert not lookup.small
    frame.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = to_sorted_pandas(
            join_lookups(frame, lookup).withColumn("task", F.spark_partition_id()), "id"
        )
    finally:
        frame.sparkSession.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(joined) == 600
    assert joined[joined.g == 0].task.value_counts(normalize=True).max() < 0.6


def test_lookup_with_array_columns_is_never_broadcast(frame):
    assert LookupTable.build(frame, ["id"]).small
    assert not LookupTable.build(
        frame.groupBy("g").agg(F.collect_list("x").alias("xs")), ["g"]
    ).small


def test_global_top_n(frame):
    assert rows(
        global_top_n(frame, [-F.col("id")], 2, "place").select("place", "id")
    ) == [(1, 599), (2, 598)]


@pytest.mark.usefixtures("either_plan")
def test_summary_statistics_are_exact(frame, skewed):
    actual = to_sorted_pandas(describe_columns(frame, ["g"], ["x"], QUARTILES), "g")
    expected = skewed.dropna().groupby("g").x.describe()
    np.testing.assert_allclose(
        actual[["value_count", "mean", "std", "min", *QUARTILES, "max"]],
        expected,
        atol=1e-12,
    )


@pytest.mark.parametrize("size", [1, 2, 7, 30_000])
def test_continuous_quantiles_are_exact(spark, size):
    rng = np.random.default_rng(size)
    pdf = pd.DataFrame(
        {
            "smooth": rng.standard_cauchy(size),
            "tied": rng.integers(0, 3, size).astype(float),
        }
    )
    quantiles = {"low": 0.0, "q05": 0.05, "q50": 0.5, "high": 1.0}
    df = spark.createDataFrame(pa.Table.from_pandas(pdf))
    actual = to_sorted_pandas(
        continuous_quantiles(df, list(pdf), quantiles), "column_name"
    )
    np.testing.assert_allclose(
        actual[list(quantiles)], pdf.quantile(list(quantiles.values())).T, rtol=1e-12
    )


def test_distinct_count_handles_ids_beyond_double_precision(spark):
    ids_df = create_small_df(spark, [(2**60,), (2**60 + 1,), (None,)], "id bigint")
    assert tuple(
        profile_table(ids_df).select("non_null", "distinct_values").first()
    ) == (2, 2)


def test_histogram_handles_constant_and_all_null_columns(spark):
    df = create_small_df(spark, [(3.0, None)] * 4, "same double, never double")
    actual = rows(equal_width_histogram(df, {"same": 2, "never": 2}))
    assert actual == [("same", 0, 2.5, 0, 0.0, 0.0), ("same", 1, 3.0, 4, 1.0, 2.0)]


def test_ndcg_averages_discounts_over_tied_scores(spark):
    cases = [
        ([5, 1, 1, 1, 1], [1, 1, 1, 1, 5], 0.704749),
        ([5, 1, 0, 0, 0], [5, 1, 0, 0, 0], 1),
        ([5, 1, 0, 0, 0], [0, 5, 1, 0, 0], 0.567559),
        ([5, 1, 0, 0, 0], [1, 0, 0, 0, 5], 0.638229),
        ([5, 1, 1, 1, 0], [5, 1, 1, 1, 1], 0.984720),
        ([5, 1, 1, 0, 0], [1, 1, 0, 0, 0], 0.869683),
        ([5, 0, 0, 0, 0], [0, 5, 0, 0, 0], 0.487115),
        ([5, 0, 0, 0, 0, 0], [0, 5, 0, 0, 0, 0], 0.389692),
        ([0, 0], [1, 2], 0),
    ]
    impressions = [
        (search_id, int(label > 0), int(label == 5), score)
        for search_id, (labels, scores, _) in enumerate(cases)
        for label, score in zip(labels, scores)
    ]
    df = create_small_df(
        spark, impressions, "srch_id int, click_bool int, booking_bool int, score int"
    )
    actual = to_sorted_pandas(tie_aware_search_ndcg(df, F.col("score")), "srch_id")
    assert list(actual.ndcg) == pytest.approx(
        [expected for *_, expected in cases], abs=1e-6
    )


@pytest.mark.usefixtures("either_plan")
def test_distinct_counts_are_attached_to_every_row(frame, skewed):
    actual = to_sorted_pandas(
        Grouping(("g",)).count_distinct(frame, "x", "values"), "id"
    )
    assert list(actual["values"]) == list(skewed.groupby("g").x.transform("nunique"))
