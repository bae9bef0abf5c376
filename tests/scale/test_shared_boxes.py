"""Cross-validation folds within a cell reuse the cell's KD-tree."""

from __future__ import annotations

import numpy as np
import pytest

from lodgerank.models.space import KDTree, PointIndex

POINTS = np.random.default_rng(0).integers(0, 30, (3000, 3)) / 4


@pytest.mark.parametrize(
    ("held_out", "new_cuts"), [(np.arange(3000) % 5 == 0, 0), (POINTS[:, 0] < 4, 1)]
)
def test_kd_tree_is_refit_only_when_fold_empties_leaf(monkeypatch, held_out, new_cuts):
    index = PointIndex(POINTS, 7)
    original_fit = KDTree.fit_with_members
    fit_calls = []
    monkeypatch.setattr(
        KDTree,
        "fit_with_members",
        lambda *args: fit_calls.append(args) or original_fit(*args),
    )
    train_index = index.among(~held_out)
    queries = POINTS[held_out][:200]
    _, indices, _ = train_index.nearest(queries, train_index.safe_radius(queries))
    distances = np.where(
        held_out, np.inf, np.linalg.norm(queries[:, None] - POINTS, axis=2)
    )
    np.testing.assert_array_equal(
        indices.reshape(-1, 7), np.argsort(distances, kind="stable")[:, :7]
    )
    assert len(fit_calls) == new_cuts
