"""Tests comparing feature attributions with brute-force Shapley values over all feature subsets."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from lodgerank.models.ensemble import Ensemble
from lodgerank.models.shapley import Explainer
from lodgerank.models.trees import RowBatch, Split, Tree
from lodgerank.plans.datasets import sample_impressions
from lodgerank.plans.scoring import export_saved_ranking, load_saved_ranker
from lodgerank.sources import tables
from tests.awkward_data import random_model

KEYS = ["srch_id", "prop_id"]


def expected_tree_value(node: Tree, row: dict, known_features: set[str]) -> float:
    if not node.split:
        return node.value
    split = node.split
    if split.feature not in known_features:
        return (
            sum(
                child.cover * expected_tree_value(child, row, known_features)
                for child in (node.left, node.right)
            )
            / node.cover
        )
    value = row[split.feature]
    if pd.isna(value):
        go_left = split.missing_left
    else:
        go_left = (
            value in split.left_values
            if split.left_values
            else value <= split.threshold
        )
    return expected_tree_value(
        node.left if go_left else node.right, row, known_features
    )


def brute_force_shapley(model: Ensemble, row: dict) -> list[float]:
    shapley_values = dict.fromkeys(model.features, 0.0)
    for (tree,) in model.rounds:
        features = Ensemble(((tree,),)).features
        subsets = [
            frozenset(subset)
            for size in range(len(features) + 1)
            for subset in combinations(features, size)
        ]
        subset_values = {
            subset: expected_tree_value(tree, row, subset) for subset in subsets
        }
        for subset in subsets:
            for feature in subset:
                inverse_weight = len(features) * math.comb(
                    len(features) - 1, len(subset) - 1
                )
                shapley_values[feature] += (
                    subset_values[subset] - subset_values[subset - {feature}]
                ) / inverse_weight
    return list(shapley_values.values())


def test_attributions_match_brute_force_when_path_is_too_long_to_precompute():
    tree = Tree(3, 1.0)
    for depth in range(10):
        tree = Tree(
            tree.cover + depth + 1,
            split=Split(f"f{depth}", 0.5),
            left=tree,
            right=Tree(depth + 1, -depth / 8),
        )
    model = Ensemble(((tree,),))
    row = {name: float(name == "f1") for name in model.features}
    batch = RowBatch(1, {name: np.array([value]) for name, value in row.items()})
    actual = Explainer([tree], model.features).attribute(batch)[:, 0]
    np.testing.assert_allclose(actual, brute_force_shapley(model, row), atol=1e-12)


@pytest.mark.parametrize("classes", [1, 3])
def test_model_round_trips_through_node_table(spark, classes):
    model = random_model(random.Random(classes), rounds=3, classes=classes)
    assert Ensemble.load(model.to_frame(spark)) == model


def test_model_without_splits_returns_constant_score(spark):
    model = Ensemble(((Tree(5, 0.25),),))
    assert [row.score for row in model.score(spark.range(2)).collect()] == [0.25, 0.25]
    assert model.explain(spark.range(2), ["id"]).isEmpty()


def test_scoring_error_lists_missing_features(spark, data_dir):
    with pytest.raises(ValueError, match="price_usd"):
        load_saved_ranker(spark, data_dir).score(
            tables.read_unlabelled_log(spark, data_dir).drop("price_usd")
        )
