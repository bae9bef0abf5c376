"""Tests comparing the nearest-neighbour jobs with a brute-force search."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from lodgerank.models.knn import PARAM_GRID, KnnModel, KnnParams
from lodgerank.models.neighbours import NEIGHBOUR_KEY, _CellJoin, nearest_neighbours
from lodgerank.models.scaling import Scaler
from lodgerank.models.space import PointIndex
from lodgerank.plans import neighbours
from lodgerank.sources import tables
from lodgerank.sources.outputs import Outputs
from tests.support import to_sorted_pandas, read_pandas

KEY_COLUMNS = ["srch_id", "prop_id"]


def brute_force_knn(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = np.sqrt(((queries[:, None] - points[None]) ** 2).sum(axis=2))
    indices = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(distances, indices, axis=1)


def predict(
    queries: np.ndarray, points: np.ndarray, labels: np.ndarray, params: KnnParams
) -> np.ndarray:
    indices, distances = brute_force_knn(queries, points, params.k)
    weights = np.ones_like(distances)
    if params.weighting == "distance":
        weights = np.where(
            distances[:, :1] == 0, distances == 0, 1 / np.maximum(distances, 1e-300)
        )
    return np.average(labels[indices], axis=1, weights=weights)


class FeatureSpace:
    """Holds a dataset's labelled impressions and uses their statistics to standardize the features of any log."""

    def __init__(self, data_dir: str) -> None:
        self.log = read_pandas(data_dir, tables.LABELLED)
        self.points = self.place(self.log)
        self.labels = (4 * self.log.booking_bool + self.log.click_bool).to_numpy()

    def place(self, log: pd.DataFrame) -> np.ndarray:
        columns = [
            "prop_starrating",
            "prop_review_score",
            "prop_location_score1",
            "prop_location_score2",
        ]
        features, train_features = (
            x[columns].assign(price=np.log(x.price_usd.where(x.price_usd > 0)))
            for x in (log, self.log)
        )
        return (
            ((features - train_features.mean()) / train_features.std(ddof=0))
            .fillna(0)
            .to_numpy()
        )


@pytest.fixture(scope="module")
def space(data_dir) -> FeatureSpace:
    return FeatureSpace(data_dir)


@pytest.mark.parametrize("size", [0, 3, 3000])
@pytest.mark.parametrize("shape", ["cloud", "lattice", "far apart"])
def test_point_index_matches_brute_force(size, shape):
    rng = np.random.default_rng(size)
    sample_points = {
        "cloud": lambda count: rng.normal(size=(count, 4)),
        "lattice": lambda count: rng.integers(0, 5, (count, 4)) / 2,
        "far apart": lambda count: rng.normal(size=(count, 4)) * 1e-6
        + rng.integers(0, 2, (count, 1)) * 1e4,
    }[shape]
    points = sample_points(size)
    queries = sample_points(400)
    point_index = PointIndex(points, 5)
    _, indices, distances = point_index.nearest(
        queries, point_index.safe_radius(queries)
    )
    expected_indices, expected_distances = brute_force_knn(queries, points, 5)
    np.testing.assert_array_equal(indices, expected_indices.ravel())
    np.testing.assert_array_equal(distances, expected_distances.ravel())


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("size", [2, 900])
def test_knn_join_is_exact_with_many_duplicate_points(spark, size):
    rng = np.random.default_rng(size)
    points, queries = (
        rng.integers(0, 9, (count, 3)) / 4 * (rng.random((count, 1)) > 1 / 3)
        for count in (size, 300)
    )

    def make_points_df(coordinates: np.ndarray):
        pdf = pd.DataFrame(coordinates, columns=list("xyz")).assign(
            srch_id=1, prop_id=range(len(coordinates))
        )
        return spark.createDataFrame(pa.Table.from_pandas(pdf))

    candidates_df = make_points_df(points).selectExpr("*", "0 AS label", "0 AS fold")
    actual = to_sorted_pandas(
        nearest_neighbours(make_points_df(queries), candidates_df, list("xyz"), 4),
        "prop_id",
        "neighbour_no",
    )
    np.testing.assert_array_equal(
        actual.neighbour_prop_id, brute_force_knn(queries, points, 4)[0].ravel()
    )


@pytest.mark.usefixtures("small_limits")
def test_query_replication_is_bounded_when_region_has_single_fold(spark, monkeypatch):
    rng = np.random.default_rng(0)
    points = rng.random((2400, 2))
    folds = np.where(points[:, 0] < 0.35, 0, rng.integers(0, 5, len(points)))
    pdf = pd.DataFrame(points, columns=["x", "y"]).assign(
        srch_id=1, prop_id=range(len(points)), label=0, fold=folds
    )
    df = spark.createDataFrame(pa.Table.from_pandas(pdf))
    original_search = _CellJoin._search
    search_calls = []

    def record_replication(join, queries_df, passthrough):
        search_calls.append(
            (
                queries_df.groupBy("prop_id").count().toPandas()["count"],
                join.cells.count,
            )
        )
        return original_search(join, queries_df, passthrough)

    monkeypatch.setattr(_CellJoin, "_search", record_replication)
    actual = to_sorted_pandas(
        nearest_neighbours(df, df, ["x", "y"], 3), "prop_id", "neighbour_no"
    )
    ((replica_counts, num_cells),) = search_calls
    assert (
        num_cells >= 40
        and replica_counts.max() < num_cells / 2
        and replica_counts.mean() < 4
    )
    for fold in range(5):
        indices, _ = brute_force_knn(points[folds == fold], points[folds != fold], 3)
        expected = np.flatnonzero(folds != fold)[indices.ravel()]
        np.testing.assert_array_equal(
            actual.neighbour_prop_id[actual.fold == fold], expected
        )


@pytest.mark.usefixtures("small_limits")
def test_unlabelled_neighbours_match_brute_force(spark, data_dir, space):
    actual = to_sorted_pandas(
        neighbours.unlabelled_neighbours(spark, data_dir), *KEY_COLUMNS, "neighbour_no"
    )
    indices, distances = brute_force_knn(
        space.place(read_pandas(data_dir, tables.UNLABELLED)), space.points, 5
    )
    np.testing.assert_allclose(actual.distance, distances.ravel(), atol=1e-9)
    np.testing.assert_array_equal(
        actual[list(NEIGHBOUR_KEY)], space.log[KEY_COLUMNS].iloc[indices.ravel()]
    )
    np.testing.assert_allclose(
        actual.prediction, space.labels[indices].mean(axis=1).repeat(5)
    )


@pytest.mark.usefixtures("small_limits")
def test_grid_search(spark, data_dir, space):
    def r_squared(params: KnnParams, held_out: np.ndarray) -> float:
        predicted = predict(
            space.points[held_out],
            space.points[~held_out],
            space.labels[~held_out],
            params,
        )
        return 1 - np.mean((space.labels[held_out] - predicted) ** 2) / np.var(
            space.labels[held_out]
        )

    fold_masks = [space.log.srch_id.to_numpy() % 5 == fold for fold in range(5)]
    expected = {
        params: np.mean([r_squared(params, mask) for mask in fold_masks])
        for params in PARAM_GRID
    }
    actual = neighbours.knn_grid_search(spark, data_dir).collect()
    assert {KnnParams(*row[:2]): row.mean_r2 for row in actual} == pytest.approx(
        expected
    )
    assert [row[:2] for row in actual if row.is_best] == [
        max(expected, key=expected.get)
    ]


def test_tuned_recommendations(spark, data_dir, space, tmp_path):
    actual = to_sorted_pandas(
        neighbours.knn_tuned_recommendations(spark, data_dir, tmp_path),
        "srch_id",
        "rank_no",
    )
    outputs = Outputs.of(spark, "test", tmp_path)
    best_params = KnnParams(
        *outputs["cross_validation"].read().where("is_best").first()[:2]
    )
    requests = read_pandas(data_dir, tables.REQUESTS)
    requests["loss"] = -predict(
        space.place(requests), space.points, space.labels, best_params
    ).round(9)
    expected = (
        requests.sort_values(["srch_id", "loss", "prop_id"]).groupby("srch_id").head(5)
    )

    assert set(zip(actual.k, actual.weighting)) == {best_params}
    np.testing.assert_array_equal(actual[KEY_COLUMNS], expected[KEY_COLUMNS])
    np.testing.assert_allclose(actual.prediction, -expected.loss, atol=1e-9)
    assert outputs["precision_recall"].read().count() == len(
        neighbours.BOOKING_THRESHOLDS
    )
    assert (
        outputs["average_precision"].read().first().positives
        == space.log.booking_bool.sum()
    )


def test_scaler_round_trips_through_dataframe(spark, awkward_dir):
    scaler = KnnModel.fit(tables.read_labelled_log(spark, awkward_dir)).scaler
    assert Scaler.load(scaler.to_frame(spark)) == scaler
