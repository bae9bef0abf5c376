"""Tests that most neighbours are found in a single pass and that predictions need no groupBy."""

from __future__ import annotations

from lodgerank import limits
from lodgerank.models.knn import PARAM_GRID
from lodgerank.models.neighbours import _CellJoin, neighbour_lists, explode_neighbours
from lodgerank.session import session_settings
from lodgerank.sources.scratch import materialize
from tests.support import assert_same_table


def test_only_queries_near_cell_boundaries_need_second_pass(spark, clicks, monkeypatch):
    original_search = _CellJoin._search
    query_counts = []

    def record_query_count(cell_join, queries, carried):
        query_counts.append(queries.select("prop_id").distinct().count())
        return original_search(cell_join, queries, carried)

    monkeypatch.setattr(_CellJoin, "_search", record_query_count)
    coordinate_exprs = ("double(appeal) AS x", "double(site % 50) AS y")
    points = clicks.selectExpr(
        "srch_id",
        "prop_id",
        "int(prop_id % 3) AS label",
        "int(srch_id % 7) AS fold",
        *coordinate_exprs,
    )
    with session_settings(spark, {limits.MAX_CELL_POINTS.key: "300"}):
        neighbours_df = materialize(neighbour_lists(points, points, ["x", "y"], 6))
    assert (
        neighbours_df.filter("size(neighbours) = 6").count() == 600
        and 0 < query_counts[0] < 300
    )
    expected_df = (
        explode_neighbours(neighbours_df)
        .groupBy("prop_id")
        .agg(*(params.prediction().alias(params.column) for params in PARAM_GRID))
    )
    actual_df = neighbours_df.select(
        "prop_id",
        *(params.listed_prediction().alias(params.column) for params in PARAM_GRID),
    )
    assert_same_table(actual_df, expected_df)
