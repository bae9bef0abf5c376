"""Boosted tree ensembles, stored as a node table and evaluated with vectorised UDFs.

A thousand trees as nested CASE expressions would break code generation, so trees are evaluated on Arrow batches.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import zip_longest
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from lodgerank.functions.columns import to_double_array, name_at
from lodgerank.functions.labels import class_probabilities, expected_gain
from lodgerank.models.shapley import Explainer
from lodgerank.models.trees import RowBatch, Split, Tree
from lodgerank.schema import TREE_NODES_SCHEMA
from lodgerank.session import create_small_df

# The model is serialised with every task, so loading rejects anything larger (about 32,000 trees of 31 leaves).
MAX_NODES = 2_000_000


@dataclass(frozen=True)
class Ensemble:
    """Trees in boosting order. Each round has one tree per class; a ranker has a single class."""

    rounds: tuple[tuple[Tree, ...], ...]

    @classmethod
    def load(cls, nodes_df: DataFrame) -> Ensemble:
        """Load the model from a DataFrame matching ``schema.TREE_NODES_SCHEMA``."""
        records = nodes_df.limit(MAX_NODES + 1).toArrow().to_pylist()
        if not 0 < len(records) <= MAX_NODES:
            raise ValueError(f"a model must have between 1 and {MAX_NODES} nodes")
        return cls.from_records(records)

    @classmethod
    def from_records(cls, records: Iterable[Mapping[str, Any]]) -> Ensemble:
        """Build the model from the rows of its node table."""
        nodes_by_tree = defaultdict(dict)
        trees_by_class = defaultdict(list)
        for record in records:
            nodes_by_tree[record.get("class_no") or 0, record["tree_no"]][
                record["node_no"]
            ] = record
        for (class_no, _), nodes in sorted(nodes_by_tree.items()):
            trees_by_class[class_no].append(_build_tree(nodes, 0))
        class_trees = (
            trees_by_class[class_no] for class_no in range(max(trees_by_class) + 1)
        )
        # Pad classes that have fewer trees with zero-valued leaves.
        return cls(tuple(zip_longest(*class_trees, fillvalue=Tree(cover=1))))

    def records(self) -> list[dict[str, Any]]:
        """Return the rows of the model's node table."""
        records: list[dict[str, Any]] = []
        class_tree_pairs = (
            (class_no, tree)
            for trees in self.rounds
            for class_no, tree in enumerate(trees)
        )
        for tree_no, (class_no, tree) in enumerate(class_tree_pairs, start=1):
            for record in _tree_to_records(tree):
                records.append(
                    {
                        "node_id": len(records) + 1,
                        "tree_no": tree_no,
                        "class_no": class_no,
                        **record,
                    }
                )
        return records

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the node table as a single-partition DataFrame for saving."""
        rows = (
            [record[name] for name in TREE_NODES_SCHEMA.names]
            for record in self.records()
        )
        return create_small_df(spark, rows, TREE_NODES_SCHEMA).coalesce(1)

    @cached_property
    def features(self) -> list[str]:
        """The sorted names of the feature columns used in splits."""
        nodes = (
            node for trees in self.rounds for tree in trees for node in tree.nodes()
        )
        return sorted({node.split.feature for node in nodes if node.split})

    @cached_property
    def base_value(self) -> float:
        """The SHAP base value: a ranker's mean score over its training rows."""
        return sum(
            node.value * node.cover / tree.cover
            for (tree,) in self.rounds
            for node in tree.nodes()
        )

    def check_features(self, df: DataFrame) -> None:
        """Fail fast, listing any required feature columns that are missing from ``df`` or not numeric or boolean."""
        numeric_cols = {
            field.name
            for field in df.schema
            if isinstance(field.dataType, NumericType | BooleanType)
        }
        if missing_cols := [name for name in self.features if name not in numeric_cols]:
            raise ValueError(
                f"the model needs numeric columns that the rows lack: {missing_cols}"
            )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ranker's prediction as the ``score`` column."""
        self.check_features(df)
        return df.withColumn("score", self.margins()[0])

    def classify(self, df: DataFrame) -> DataFrame:
        """Add a three-class model's probabilities, and their expected gain as ``score``."""
        self.check_features(df)
        probs_df = df.withColumn("margins", self.margins()).withColumns(
            class_probabilities(F.col("margins"))
        )
        return probs_df.drop("margins").withColumn("score", expected_gain())

    def explain(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return a ranker's ``feature_value`` and ``shap_value`` in long format, per input row and ``feature``."""
        self.check_features(df)
        return (
            df.select(
                *keys,
                to_double_array(self.features).alias("values"),
                F.posexplode_outer(self.attributions()),
            )
            .filter("pos IS NOT NULL")
            .select(
                *keys,
                name_at(self.features, "pos").alias("feature"),
                F.expr("nanvl(values[pos], NULL) AS feature_value"),
                F.col("col").alias("shap_value"),
                F.lit(self.base_value).alias("base_value"),
            )
        )

    def explain_wide(
        self, df: DataFrame, keys: Sequence[str], predictors: Sequence[str]
    ) -> DataFrame:
        """Return a ranker's SHAP values in wide format, one column per predictor. Unused predictors get 0."""
        self.check_features(df)
        exprs = {name: f"terms[{index}]" for index, name in enumerate(self.features)}
        return df.select(*keys, self.attributions().alias("terms")).selectExpr(
            *keys,
            f"{self.base_value}D AS base_value",
            *(f"{exprs.get(name, '0D')} AS {name}" for name in predictors),
        )

    def margins(self) -> Column:
        """Return an array column with the raw margin (sum of leaf values) of each class."""
        trees_by_class = list(zip(*self.rounds))

        def compute_margins(batch: RowBatch) -> np.ndarray:
            return np.array([sum(map(batch.score, trees)) for trees in trees_by_class])

        return self._on_columns(compute_margins)

    def staged_scores(self, skip: int = 0) -> Column:
        """Return an array column with a ranker's cumulative score after each round, omitting the first ``skip``."""
        trees = [tree for (tree,) in self.rounds]

        def compute_staged_scores(batch: RowBatch) -> np.ndarray:
            return sum(map(batch.score, trees[:skip])) + np.cumsum(
                list(map(batch.score, trees[skip:])), axis=0
            )

        return self._on_columns(compute_staged_scores)

    def attributions(self) -> Column:
        """Return an array column with the SHAP value of each of a ranker's ``features``."""
        return self._on_columns(
            Explainer([tree for (tree,) in self.rounds], self.features).attribute
        )

    def _on_columns(self, batch_fn: Callable[[RowBatch], np.ndarray]) -> Column:
        return _apply_batch_udf(batch_fn, to_double_array(self.features), self.features)


def split_importance(nodes_df: DataFrame, *by: str) -> DataFrame:
    """Aggregate ``split_count`` and ``total_gain`` per feature from a node table."""
    splits_df = nodes_df.filter(~F.col("is_leaf"))
    return splits_df.groupBy(*by, "feature").agg(
        F.count("*").alias("split_count"), F.sum("gain").alias("total_gain")
    )


def _apply_batch_udf(
    batch_fn: Callable[[RowBatch], np.ndarray], values: Column, features: Sequence[str]
) -> Column:
    """Apply ``batch_fn`` as an array-valued Arrow UDF. It must return a matrix of shape (outputs, rows)."""

    @F.arrow_udf("array<double>")
    def apply_trees(rows: pa.Array) -> pa.Array:
        feature_values = (
            rows.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(rows), len(features))
            .T.copy()
        )
        result = batch_fn(RowBatch(len(rows), dict(zip(features, feature_values))))
        return pa.ListArray.from_arrays(
            np.arange(len(rows) + 1, dtype=np.int32) * len(result), result.T.ravel()
        )

    return apply_trees(values)


def _build_tree(nodes: Mapping[int, Mapping[str, Any]], node_no: int) -> Tree:
    node = nodes[node_no]
    if node["is_leaf"]:
        return Tree(node["cover"], node["leaf_value"])
    split = Split(
        node["feature"],
        node["threshold"],
        tuple(node["left_values"]),
        node["missing_left"],
    )
    left = _build_tree(nodes, node["left_no"])
    right = _build_tree(nodes, node["right_no"])
    return Tree(node["cover"], split=split, gain=node["gain"], left=left, right=right)


def _tree_to_records(tree: Tree) -> list[dict[str, Any]]:
    records, next_child = [], 1
    for node_no, node in enumerate(tree.nodes()):
        split = node.split or Split("")
        records.append(
            {
                "node_no": node_no,
                "is_leaf": not node.split,
                "feature": split.feature,
                "threshold": split.threshold,
                "left_values": list(split.left_values),
                "missing_left": split.missing_left,
                "left_no": next_child if node.split else -1,
                "right_no": next_child + 1 if node.split else -1,
                "gain": node.gain,
                "cover": node.cover,
                "leaf_value": node.value,
            }
        )
        next_child += 2 if node.split else 0
    return records
