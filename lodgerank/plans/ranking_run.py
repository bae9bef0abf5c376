"""Resumable end-to-end pipeline from the two CSV logs to the exported ranking."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgerank.operators.features import model_features, search_features
from lodgerank.operators.splits import TWO_WAY
from lodgerank.operators.stacking import stack_logs
from lodgerank.operators.validation import validate_logs, count_required_nulls
from lodgerank.plans import training
from lodgerank.schema import (
    BOOKING,
    CLICK,
    DESTINATION_ID,
    IMPRESSION_KEY,
    IS_TEST,
    OUTCOME_COLUMNS,
    STARS,
)
from lodgerank.session import (
    run_concurrently,
    for_wide_rows,
    session_settings,
    filter_unset_settings,
)
from lodgerank.sources.csv_files import read_impressions, write_ranking
from lodgerank.sources.outputs import Outputs

logger = logging.getLogger(__name__)

LABELLED_CSV = "train_impressions.csv"
UNLABELLED_CSV = "test_impressions.csv"

# Every stage's output is retained for restarts, so use a codec with a higher compression ratio than the default.
_STORAGE = {"spark.sql.parquet.compression.codec": "zstd"}


@for_wide_rows
def rank_csv_logs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rounds: int = training.RANKER_ROUNDS,
) -> DataFrame:
    """Validate the two CSV logs, run both feature stages, train a ranker and export the ranking.

    ``data_dir`` contains ``train_impressions.csv`` and ``test_impressions.csv``, each a file or a directory. The
    stages write ``logs``, ``validation``, ``search_features``, ``model_features``, ``model``, ``scores``,
    ``mean_ndcg`` and ``ranking``. Rerunning with the same ``out_dir`` skips completed stages.
    """
    with session_settings(spark, filter_unset_settings(spark, _STORAGE)):
        return _run_stages(
            spark, data_dir, Outputs.of(spark, "rank_csv_logs", out_dir), max_rounds
        )


def _run_stages(
    spark: SparkSession, data_dir: str, outputs: Outputs, max_rounds: int
) -> DataFrame:
    labelled_path = f"{data_dir}/{LABELLED_CSV}"
    unlabelled_path = f"{data_dir}/{UNLABELLED_CSV}"
    outputs.claim_inputs([labelled_path, unlabelled_path], max_rounds=max_rounds)

    logs = outputs["logs"].read_or_build(
        lambda: stack_logs(
            read_impressions(spark, labelled_path, True),
            read_impressions(spark, unlabelled_path, False),
        )
    )
    for failed_rule in (
        outputs["validation"]
        .read_or_build(partial(_validate, logs))
        .filter("NOT passed")
        .collect()
    ):
        logger.warning(
            "%(log_name)s: %(violations)d of %(checked)d units break %(rule_name)s",
            failed_rule.asDict(),
        )
    search_features_df = outputs["search_features"].read_or_build(
        partial(search_features, logs)
    )
    model_features_df = outputs["model_features"].read_or_build(
        partial(model_features, search_features_df)
    )
    ranked = outputs["scores"].read_or_build(
        partial(_train_and_rank, model_features_df, outputs, max_rounds)
    )

    final_stages = {
        "mean_ndcg": partial(training.report_quality, ranked, outputs),
        "ranking": partial(write_ranking, ranked.filter(IS_TEST), outputs["ranking"]),
    }
    run_concurrently(
        spark,
        *(
            stage
            for name, stage in final_stages.items()
            if not outputs[name].current_path()
        ),
    )
    return ranked.select("split_name", *IMPRESSION_KEY, "rank_no")


def _validate(logs: DataFrame) -> DataFrame:
    """Return the validation report. Raise ``ValueError`` if keys or labels required by later stages are missing."""
    labelled = logs.filter(~F.col(IS_TEST))
    unlabelled = logs.filter(IS_TEST).drop(*OUTCOME_COLUMNS)
    null_counts = count_required_nulls(logs, [*IMPRESSION_KEY, DESTINATION_ID, STARS])
    null_counts |= count_required_nulls(labelled, [CLICK, BOOKING])
    if null_counts:
        raise ValueError(f"required values are missing, by column: {null_counts}")
    return validate_logs(labelled.drop(IS_TEST), unlabelled.drop(IS_TEST))


def _train_and_rank(
    stage_two: DataFrame, outputs: Outputs, max_rounds: int
) -> DataFrame:
    dataset = training.with_split(stage_two, TWO_WAY)
    model = training.save_model(
        training.fit_ranker(dataset, outputs, max_rounds).model, outputs
    )
    return training.rank_scored(model.score(dataset))
