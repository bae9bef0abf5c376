"""End-to-end training job tests: rankings are complete and beat a random baseline on held-out searches."""

from __future__ import annotations

import inspect
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from lodgerank.catalogue import discover_jobs
from lodgerank.plans import ranking_run
from lodgerank.plans.sql import load_statement
from lodgerank.schema import log_schema
from lodgerank.sources import tables
from lodgerank.sources.outputs import Outputs
from tests.awkward_data import csv_line
from tests.support import (
    read_csv_lines,
    expected_table,
    to_sorted_pandas,
    read_pandas,
    rows,
)

KEY_COLUMNS = ["srch_id", "prop_id"]
ROUNDS = 5
CSV_FILES = {
    tables.LABELLED: ranking_run.LABELLED_CSV,
    tables.UNLABELLED: ranking_run.UNLABELLED_CSV,
}
NDCG_DISCOUNTS = 1 / np.log(np.arange(2, 7))


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    """Return the path of the smallest sample dataset with a hundred validation searches."""
    return str(data_root / "sf0.01")


def dcg(relevance) -> float:
    return float(np.dot(relevance[:5], NDCG_DISCOUNTS[: len(relevance)]))


def evaluate_ranking(ranking: pd.DataFrame, data_dir: str) -> pd.DataFrame:
    """Return each search's NDCG@5 and its lift over the expected NDCG@5 of a random ranking."""
    log = read_pandas(data_dir, tables.LABELLED).merge(
        ranking[[*KEY_COLUMNS, "rank_no"]], how="left"
    )
    log = log[log.srch_id.isin(ranking.srch_id)].sort_values("rank_no")
    relevance = (4 * log.booking_bool + log.click_bool).groupby(log.srch_id).agg(list)
    ideal_dcg = relevance.map(lambda values: dcg(sorted(values, reverse=True)) + 1e-6)
    random_dcg = relevance.map(lambda values: dcg([np.mean(values)] * len(values)))
    return pd.DataFrame(
        {
            "ndcg": relevance.map(dcg) / ideal_dcg,
            "lift": (relevance.map(dcg) - random_dcg) / ideal_dcg,
        }
    )


def assert_ranked_by_score(ranking: pd.DataFrame, log_column: str) -> None:
    sorted_ranking = ranking.sort_values(["score", "prop_id"], ascending=[False, True])
    assert np.isfinite(ranking.score).all()
    assert (
        sorted_ranking.groupby([log_column, "srch_id"]).cumcount() + 1
        == sorted_ranking.rank_no
    ).all()


def assert_split_by(ranking: pd.DataFrame, data_dir: str, split_column: str) -> None:
    expected = (
        expected_table(load_statement("search_split"), data_dir)
        .to_pandas()
        .set_index("srch_id")[split_column]
    )
    labelled = ranking[ranking.split_name != "unlabelled"]
    assert (labelled.split_name == labelled.srch_id.map(expected)).all()


def assert_exported(ranking: pd.DataFrame, outputs: Outputs) -> None:
    unlabelled = ranking[ranking.split_name == "unlabelled"].sort_values(
        ["srch_id", "rank_no"]
    )
    assert (
        read_csv_lines(outputs["ranking"].current_path())
        == unlabelled[KEY_COLUMNS].to_csv(index=False).splitlines()
    )


def write_csv_logs(spark, data_dir: str, target_dir: Path) -> None:
    for table, filename in CSV_FILES.items():
        is_labelled = table == tables.LABELLED
        lines = (
            csv_line(row, is_labelled)
            for row in tables.read_table(spark, data_dir, table).toArrow().to_pylist()
        )
        (target_dir / filename).write_text(
            "\n".join([",".join(log_schema(is_labelled).names), *lines])
        )


def test_csv_pipeline_beats_random_baseline(spark, folder, tmp_path):
    write_csv_logs(spark, folder, tmp_path)
    ranking = to_sorted_pandas(
        ranking_run.rank_csv_logs(spark, tmp_path, max_rounds=ROUNDS), *KEY_COLUMNS
    )
    assert (
        evaluate_ranking(
            ranking[ranking.split_name == "validation"], folder
        ).lift.mean()
        > 0.05
    )


def test_csv_pipeline_reruns_only_incomplete_stages(
    spark, awkward_dir, tmp_path, monkeypatch
):
    write_csv_logs(spark, awkward_dir, tmp_path)
    out_dir = tmp_path / "run"

    def run_pipeline():
        return ranking_run.rank_csv_logs(spark, tmp_path, out_dir, max_rounds=1)

    def fail_stage(*_):
        raise ConnectionError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ranking_run, "model_features", fail_stage)
        run_pipeline()
    # Simulate the uncommitted version directory left by a run killed mid-write.
    (out_dir / "model_features" / "version-00000001").mkdir(parents=True)
    result_df = run_pipeline()

    assert rows(run_pipeline()) == rows(result_df)
    version_counts = {
        stage.name: len(list(stage.glob("version-*"))) for stage in out_dir.iterdir()
    }
    assert [
        version_counts[stage]
        for stage in ("logs", "search_features", "model_features", "ranking")
    ] == [1, 1, 2, 1]
    ranking = to_sorted_pandas(result_df, "split_name", *KEY_COLUMNS)
    assert len(ranking) == sum(
        len(read_pandas(awkward_dir, table)) for table in CSV_FILES
    )
    assert_split_by(ranking, awkward_dir, "two_way")
    assert_exported(ranking, Outputs.of(spark, "test", out_dir))

    (tmp_path / ranking_run.UNLABELLED_CSV).write_text(
        ",".join(log_schema(False).names)
    )
    with pytest.raises(ValueError, match="inputs"):
        run_pipeline()
