"""Tests that the cell join matches queries to candidates on a single key and finds exact nearest neighbours."""

from __future__ import annotations

import re

import numpy as np

from lodgerank import limits
from lodgerank.models.neighbours import neighbour_lists
from lodgerank.models.space import PointIndex
from lodgerank.session import session_settings


def test_both_sides_sort_on_single_key_without_extra_shuffle(spark, clicks, capsys):
    points = clicks.selectExpr(
        "srch_id",
        "prop_id",
        "1 AS label",
        "int(srch_id % 5) AS fold",
        "double(site) AS x",
    )
    with session_settings(spark, {limits.MAX_CELL_POINTS.key: "100"}):
        neighbour_lists(points, points, ["x"], 3).explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"Sort \[piece#\d+ ASC NULLS FIRST\]", plan)) == 2
    assert "hashpartitioning(piece" not in plan


def test_nearest_neighbours_match_brute_force_with_many_ties():
    points, queries = np.split(
        np.random.default_rng(0).integers(0, 12, (3300, 3)) / 4, [3000]
    )
    index = PointIndex(points, 5)
    _, neighbour_indices, _ = index.nearest(queries, index.safe_radius(queries))
    distances = np.linalg.norm(queries[:, None] - points, axis=2)
    np.testing.assert_array_equal(
        neighbour_indices.reshape(-1, 5), np.argsort(distances, kind="stable")[:, :5]
    )
