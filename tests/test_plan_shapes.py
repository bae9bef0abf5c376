"""Regression tests for the physical plan properties that jobs rely on to scale."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from lodgerank.operators.validation import validate_logs
from lodgerank.plans import evaluation, neighbours, positions, scoring
from lodgerank.sources import tables


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffle_column_counts(plan: str) -> list[int]:
    """Return the number of input columns for each shuffle in the plan."""
    return [int(count) for count in re.findall(r"\) Exchange\nInput \[(\d+)\]", plan)]


def test_report_prunes_unused_columns(spark, data_dir, plan_of):
    plan = plan_of(positions.position_bias(spark, data_dir))
    assert (
        "ReadSchema: struct<position:int,random_bool:int,click_bool:int,booking_bool:int>"
        in plan
    )


def test_validation_scans_each_log_once(spark, data_dir, plan_of):
    plan = plan_of(
        validate_logs(
            tables.read_labelled_log(spark, data_dir),
            tables.read_unlabelled_log(spark, data_dir),
        )
    )
    assert plan.count(") Scan parquet") == 2
    assert len(get_shuffle_column_counts(plan)) == 3
    assert "price_usd" not in plan


def test_gradients_use_one_column_pruned_shuffle_and_no_join(spark, data_dir, plan_of):
    plan = plan_of(evaluation.lambdarank_gradients(spark, data_dir))
    assert get_shuffle_column_counts(plan) == [5]
    assert plan.count(") ArrowEvalPython") == 1
    assert "Join" not in plan


def test_top_hotels_applies_partial_limit_before_shuffle(spark, data_dir, plan_of):
    assert "5, Partial" in plan_of(scoring.expected_gain_top_hotels(spark, data_dir))


@pytest.mark.usefixtures("either_plan")
def test_knn_predictions_avoid_cross_join(spark, awkward_dir, plan_of):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin",
        plan_of(neighbours.knn_predictions(spark, awkward_dir)),
    )
