"""Learning curves: evaluate a trained ranker after each boosting round."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgerank.functions.dcg import NDCG_AT_5
from lodgerank.functions.labels import relevance
from lodgerank.models.ensemble import Ensemble
from lodgerank.operators.groups import repartition_by_range
from lodgerank.operators.ranking import (
    order_by_score,
    deduplicate_impressions,
    get_search_grouping,
)
from lodgerank.schema import HOTEL_ID, IMPRESSION_KEY, SEARCH_ID
from lodgerank.session import create_small_df

_ROUNDS_PER_PASS = 200
_MIN_IMPROVEMENT = 1e-9


def stopping_curve(ranker: Ensemble, log_df: DataFrame, patience: int) -> DataFrame:
    """Return each round's mean NDCG@5 and the best round so far, stopping after ``patience`` rounds without improvement."""
    curve, best_round, best_ndcg = [], None, None
    for round_no, ndcg in enumerate(ndcg_by_round(ranker, log_df), start=1):
        if best_round is None or (
            ndcg is not None and ndcg - best_ndcg > _MIN_IMPROVEMENT
        ):
            best_round, best_ndcg = round_no, ndcg
        curve.append((round_no, ndcg, best_round, round_no - best_round))
        if round_no - best_round >= patience:
            break
    return create_small_df(
        log_df.sparkSession,
        curve,
        "round_no int, mean_ndcg double, best_round int, rounds_waited int",
    )


def ndcg_by_round(
    ranker: Ensemble, log_df: DataFrame, rounds_per_pass: int = _ROUNDS_PER_PASS
) -> Iterator[float | None]:
    """Yield the log's mean NDCG@5 after each round. Each pass over the data covers many rounds and runs lazily."""
    ranker.check_features(log_df)
    grouping = get_search_grouping(log_df)
    search_count = log_df.select(SEARCH_ID).distinct().count()
    impressions = deduplicate_impressions(log_df, grouping)
    # Range partitioning on the impression key spreads an oversized search over many tasks but keeps it contiguous.
    partitioned_df = (
        impressions
        if grouping.bounded
        else repartition_by_range(impressions, IMPRESSION_KEY, grouping.partitions)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*IMPRESSION_KEY).withColumn(
        "relevance", relevance()
    )
    for round_offset in range(0, len(ranker.rounds), rounds_per_pass):
        truncated_ranker = Ensemble(ranker.rounds[: round_offset + rounds_per_pass])
        scores_df = sorted_df.select(
            *IMPRESSION_KEY,
            "relevance",
            truncated_ranker.staged_scores(round_offset).alias("scores"),
        )
        ndcg_sums = dict(
            _sum_ndcg_by_step(_select_top_k_candidates(scores_df)).collect()
        )
        for step in range(1, len(truncated_ranker.rounds) - round_offset + 1):
            yield ndcg_sums.get(step, 0.0) / search_count if search_count else None


def _select_top_k_candidates(scores_df: DataFrame) -> DataFrame:
    """Select the rows that can contribute to a search's DCG at each ``step``, where step 0 is the ideal ranking.

    Sorting in Spark would need a copy of the log per round, so each Arrow batch is ranked locally. Searches in
    the interior of a batch are complete, so only their NDCG sum is emitted, in ``settled`` on one row per step.
    The first and last searches may continue in other batches, so their top-k rows are emitted instead.
    """
    k, epsilon = NDCG_AT_5.k, NDCG_AT_5.epsilon
    discounts = np.log(NDCG_AT_5.log_base) / np.log(np.arange(k) + 2)

    def rank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            search_ids = batch[SEARCH_ID].to_numpy()
            labels = batch["relevance"].to_numpy()
            search_starts = np.searchsorted(search_ids, search_ids)
            ranks = np.arange(len(batch)) - search_starts
            is_boundary = (search_ids == search_ids[0]) | (search_ids == search_ids[-1])
            boundary_top_k = np.flatnonzero((ranks < k) & is_boundary)
            interior_top_k = np.flatnonzero((ranks < k) & ~is_boundary)
            scores = batch["scores"].flatten().to_numpy().reshape(len(batch), -1).T
            step_results = []
            for step, score in enumerate([labels.astype(float), *scores]):
                order = np.lexsort((-score, search_ids))
                dcg = np.bincount(
                    search_starts[interior_top_k],
                    labels[order[interior_top_k]] * discounts[ranks[interior_top_k]],
                )
                if not step:
                    ideal_dcg = dcg + epsilon
                interior_ndcg = np.zeros(len(boundary_top_k))
                interior_ndcg[0] = (dcg / ideal_dcg).sum()
                step_results.append(
                    (
                        order[boundary_top_k],
                        np.full(len(boundary_top_k), step),
                        score[order[boundary_top_k]],
                        interior_ndcg,
                    )
                )
            rows, *extra_columns = map(np.concatenate, zip(*step_results))
            yield pa.record_batch(
                [*batch.drop_columns(["scores"]).take(rows).columns, *extra_columns],
                names=column_names,
            )

    column_types = {
        SEARCH_ID: "long",
        HOTEL_ID: "long",
        "relevance": "int",
        "step": "long",
        "score": "double",
        "settled": "double",
    }
    column_names = list(column_types)
    return scores_df.mapInArrow(
        rank_batches,
        ", ".join(f"{name} {dtype}" for name, dtype in column_types.items()),
    )


def _sum_ndcg_by_step(candidates_df: DataFrame) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(SEARCH_ID, "step").orderBy(*order_by_score())
    )
    ideal_dcg = F.max(F.when(F.col("step") == 0, F.col("dcg"))).over(
        Window.partitionBy(SEARCH_ID)
    )
    return (
        candidates_df.withColumn("rank_no", rank)
        .groupBy(SEARCH_ID, "step")
        .agg(
            NDCG_AT_5.dcg(F.col("relevance"), F.col("rank_no")).alias("dcg"),
            F.sum("settled").alias("settled"),
        )
        .withColumn("ndcg", NDCG_AT_5.ratio(F.col("dcg"), ideal_dcg) + F.col("settled"))
        .groupBy("step")
        .agg(F.sum("ndcg"))
    )
