"""Tests that staged ranker evaluation shuffles only a few rows per batch, regardless of its search count."""

from __future__ import annotations

import pytest

from lodgerank.models import curves


def test_only_searches_at_batch_boundaries_are_shuffled(clicks):
    staged_df = clicks.coalesce(1).selectExpr(
        "srch_id", "prop_id", "1 AS relevance", "array(double(appeal)) AS scores"
    )
    candidates_df = curves._select_top_k_candidates(staged_df)
    assert {row.srch_id for row in candidates_df.collect()} == {0, 59}
    assert dict(curves._sum_ndcg_by_step(candidates_df).collect()) == pytest.approx(
        {0: 60, 1: 60}
    )
