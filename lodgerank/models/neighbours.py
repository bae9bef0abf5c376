"""An exact k-nearest-neighbour join that avoids a cross join.

The feature space is partitioned into cells with similar candidate counts. Each query first finds the k nearest
candidates in its home cell, then searches every other cell within the k-th distance (rarely more than one, and
often none). The cost therefore scales roughly linearly with both tables. If a cell has too few eligible
candidates for a query, the search radius comes from a sample of all candidates; cells with none are skipped.
Small query sets are instead broadcast to every task, which avoids shuffling the candidates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StructField,
    StructType,
)

from lodgerank.limits import (
    MAX_BROADCAST_QUERIES,
    MAX_CELL_POINTS,
    MAX_IDENTICAL_POINTS,
)
from lodgerank.models.space import KDTree, PointIndex, to_feature_matrix, lists_by_row
from lodgerank.operators.groups import Grouping, top_n_per_group
from lodgerank.schema import IMPRESSION_KEY
from lodgerank.session import create_small_df
from lodgerank.sources.scratch import materialize

NEIGHBOUR_KEY = tuple(f"neighbour_{name}" for name in IMPRESSION_KEY)

_NEIGHBOUR_COLUMNS = [*NEIGHBOUR_KEY, "neighbour_label"]
_NEIGHBOUR_SORT_KEYS = [(name, "ascending") for name in NEIGHBOUR_KEY]
_NO_FOLD = -1

# Cell boundaries come from a sample, as in Spark's range partitioning. Sampling affects balance, not results.
_SAMPLE_PER_CELL = 64
_MAX_SAMPLE = 4_000_000
_MIN_CELL_POINTS = 4_000
_MAX_LANDMARKS = 200_000


def nearest_neighbours(
    queries_df: DataFrame, points_df: DataFrame, features: Sequence[str], k: int
) -> DataFrame:
    """Return each query's k nearest points by Euclidean ``distance``, ranked by ``neighbour_no``.

    Ties are broken by key. Both inputs must hold distinct impressions with finite ``features`` and should be
    materialised. Points also need a ``label`` and a ``fold``. Non-feature query columns are passed through; if
    they include ``fold``, only points from other folds are eligible.
    """
    return explode_neighbours(neighbour_lists(queries_df, points_df, features, k))


def explode_neighbours(df: DataFrame) -> DataFrame:
    """Explode the ``neighbours`` array into one row per neighbour, ranked by ``neighbour_no``."""
    passthrough_cols = df.drop("neighbours").columns
    return df.select(*passthrough_cols, F.posexplode("neighbours")).selectExpr(
        *passthrough_cols, "col.*", "pos + 1 AS neighbour_no"
    )


def neighbour_lists(
    queries_df: DataFrame, points_df: DataFrame, features: Sequence[str], k: int
) -> DataFrame:
    """Like ``nearest_neighbours``, but return one row per query with a ``neighbours`` array sorted by distance."""
    rename_exprs = (
        f"{name} AS neighbour_{name}" for name in (*IMPRESSION_KEY, "label")
    )
    candidates_df = points_df.selectExpr(*rename_exprs, "fold", *features)
    if (
        "fold" not in queries_df.columns
        and queries_df.count() <= MAX_BROADCAST_QUERIES.of(queries_df)
    ):
        return _broadcast_knn_join(queries_df, candidates_df, list(features), k)
    return _CellJoin(candidates_df, list(features), k).run(queries_df)


def _broadcast_knn_join(
    queries_df: DataFrame, candidates_df: DataFrame, features: list[str], k: int
) -> DataFrame:
    queries = queries_df.toArrow()
    coords = to_feature_matrix(queries, features)
    passthrough = queries.drop_columns(features)
    schema = _extend_schema(
        queries_df.drop(*features),
        distance=DoubleType(),
        **_column_types(candidates_df, _NEIGHBOUR_COLUMNS),
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best_distances = np.full((len(coords), k), np.inf)
        for batch in (batch.sort_by(_NEIGHBOUR_SORT_KEYS) for batch in batches):
            index = PointIndex(to_feature_matrix(batch, features), k)
            query_ids, point_ids, distances = index.nearest(
                coords, np.minimum(best_distances[:, -1], index.safe_radius(coords))
            )
            batch_distances = np.full_like(best_distances, np.inf)
            batch_distances[
                query_ids,
                np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids),
            ] = distances
            best_distances = np.sort(np.hstack([best_distances, batch_distances]))[
                :, :k
            ]
            columns = [
                *passthrough.take(query_ids).columns,
                distances,
                *batch.select(_NEIGHBOUR_COLUMNS).take(point_ids).columns,
            ]
            yield from pa.table(columns, schema.names).to_batches()

    matches_df = candidates_df.mapInArrow(search_partition, schema)
    nearest_df = top_n_per_group(
        matches_df, IMPRESSION_KEY, ["distance", *NEIGHBOUR_KEY], k, "neighbour_no"
    )
    neighbours = F.sort_array(
        F.collect_list(F.struct("distance", *_NEIGHBOUR_COLUMNS))
    ).alias("neighbours")
    return nearest_df.groupBy(*passthrough.column_names).agg(neighbours)


class _CellJoin:
    """A spatially partitioned KNN join, used when the queries have folds or are too many to broadcast."""

    def __init__(self, candidates_df: DataFrame, features: list[str], k: int) -> None:
        self.features, self.k = features, k
        candidates_df = _limit_duplicate_points(candidates_df, features, k)
        self.cells = _fit_cell_tree(candidates_df, features)
        self.candidates = materialize(candidates_df.withColumn("cell", self._cell()))
        self.sizes: dict[int, np.ndarray] = {}
        for cell, fold, count in (
            self.candidates.groupBy("cell", "fold").count().collect()
        ):
            self.sizes.setdefault(fold, np.zeros(self.cells.count, np.int64))[
                cell
            ] = count

    def run(self, queries_df: DataFrame) -> DataFrame:
        passthrough_cols = [
            name for name in queries_df.columns if name not in self.features
        ]
        with_fold_df = (
            queries_df
            if "fold" in passthrough_cols
            else queries_df.withColumn("fold", F.lit(_NO_FOLD))
        )
        home_df = materialize(
            self._search_at_home(
                with_fold_df.withColumn("cell", self._cell()),
                "fold" in passthrough_cols,
            )
        )
        probes_df = home_df.select(
            *with_fold_df.columns, "radius", F.explode("other_cells").alias("cell")
        )
        complete_df, partial_df = (
            home_df.filter(f"size(other_cells) {op} 0").select(
                *passthrough_cols, "neighbours"
            )
            for op in "=>"
        )
        top_k = F.slice(
            F.sort_array(F.flatten(F.collect_list("neighbours"))), 1, self.k
        ).alias("neighbours")
        merged_df = (
            self._search(probes_df, passthrough_cols)
            .unionByName(partial_df)
            .groupBy(*passthrough_cols)
            .agg(top_k)
        )
        return complete_df.unionByName(merged_df).filter("size(neighbours) > 0")

    def _cell(self) -> Column:
        cells = self.cells

        @F.arrow_udf("long")
        def assign_cell(*columns: pa.Array) -> pa.Array:
            return pa.array(cells.home(np.column_stack(columns)))

        # The cell is never null. Marking it non-nullable stops joins from re-evaluating the UDF in a null filter.
        return F.coalesce(assign_cell(*self.features), F.lit(0))

    def _search_at_home(self, queries_df: DataFrame, has_folds: bool) -> DataFrame:
        """Search each query's home cell, adding ``neighbours``, a search ``radius`` and the ``other_cells`` in it."""
        cells = self.cells
        sizes = self.sizes
        features = self.features
        k = self.k
        totals = sum(sizes.values(), np.zeros(cells.count, np.int64))
        excluded_counts = sizes.values() if has_folds else [0]
        landmarks = (
            self._landmarks(totals.sum())
            if any((totals - counts < k).any() for counts in excluded_counts)
            else None
        )

        def search_home_cell(
            queries: pa.Table,
            coords: np.ndarray,
            candidates: pa.Table,
            index: PointIndex,
        ) -> pa.Table:
            fold = queries["fold"][0].as_py()
            radius = np.full(len(coords), np.inf)
            query_ids, point_ids, distances = index.nearest(
                coords, index.safe_radius(coords)
            )
            fields = [
                distances,
                *(
                    candidates[name].to_numpy()[point_ids]
                    for name in _NEIGHBOUR_COLUMNS
                ),
            ]
            neighbours = lists_by_row(
                query_ids,
                pa.StructArray.from_arrays(fields, ["distance", *_NEIGHBOUR_COLUMNS]),
                len(coords),
            )
            match_counts = np.bincount(query_ids, minlength=len(coords))
            radius[match_counts == k] = distances[
                match_counts.cumsum()[match_counts == k] - 1
            ]
            if landmarks is not None and (is_unbounded := np.isinf(radius)).any():
                out_of_fold = landmarks.filter(landmarks["fold"].to_numpy() != fold)
                radius[is_unbounded] = PointIndex(
                    to_feature_matrix(out_of_fold, features), k
                ).kth_distance(coords[is_unbounded])
            query_ids, cell_ids = cells.within_reach(coords, radius)
            is_eligible = ((totals - sizes.get(fold, 0))[cell_ids] > 0) & (
                cell_ids != cells.home(coords[:1])
            )
            new_cols = [
                neighbours,
                radius,
                lists_by_row(
                    query_ids[is_eligible], pa.array(cell_ids[is_eligible]), len(coords)
                ),
            ]
            return pa.table(
                [*queries.drop_columns(["piece"]).columns, *new_cols], schema.names
            )

        types = {
            "neighbours": self._list_type,
            "radius": DoubleType(),
            "other_cells": ArrayType(LongType()),
        }
        schema = _extend_schema(queries_df.drop("cell"), **types)
        return self._per_cell(queries_df, search_home_cell, schema)

    @property
    def _list_type(self) -> ArrayType:
        fields = _column_types(self.candidates, _NEIGHBOUR_COLUMNS)
        return ArrayType(
            _extend_schema(self.candidates.select(), distance=DoubleType(), **fields)
        )

    def _landmarks(self, num_candidates: int) -> pa.Table:
        """Sample the candidates, always including the first k of each fold.

        The distance to the k-th nearest sampled candidate is an upper bound on a query's search radius.
        """
        sample_size = min(self.cells.count * _SAMPLE_PER_CELL, _MAX_LANDMARKS)
        sample_df = self.candidates.filter(
            F.pmod(F.xxhash64(*NEIGHBOUR_KEY), F.lit(max(int(num_candidates), 1)))
            < sample_size
        )
        first_k_df = top_n_per_group(
            self.candidates, ["fold"], NEIGHBOUR_KEY, self.k, "place"
        ).drop("place")
        return (
            sample_df.union(first_k_df)
            .distinct()
            .select("fold", *self.features)
            .toArrow()
        )

    def _search(self, queries_df: DataFrame, passthrough_cols: list[str]) -> DataFrame:
        """Find the k nearest ``neighbours`` within the search radius for each (query, cell) pair."""

        def search_cell(
            queries: pa.Table,
            coords: np.ndarray,
            candidates: pa.Table,
            index: PointIndex,
        ) -> pa.Table:
            query_ids, point_ids, distances = index.nearest(
                coords, queries["radius"].to_numpy()
            )
            matched_ids, offsets = np.unique(query_ids, return_index=True)
            fields = [
                distances,
                *(
                    candidates[name].to_numpy()[point_ids]
                    for name in _NEIGHBOUR_COLUMNS
                ),
            ]
            neighbours = pa.StructArray.from_arrays(
                fields, ["distance", *_NEIGHBOUR_COLUMNS]
            )
            lists = pa.ListArray.from_arrays(
                np.append(offsets, len(query_ids)).astype(np.int32), neighbours
            )
            return (
                queries.select(passthrough_cols)
                .take(matched_ids)
                .append_column("neighbours", lists)
            )

        return self._per_cell(
            queries_df,
            search_cell,
            _extend_schema(
                queries_df.select(passthrough_cols), neighbours=self._list_type
            ),
        )

    def _per_cell(
        self,
        queries_df: DataFrame,
        search_fn: Callable[..., pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Cogroup queries and candidates by cell, and apply ``search_fn`` to each fold's queries.

        ``search_fn`` receives the queries, their coordinates, the cell's candidates and an index of the eligible
        points. To limit skew, a cell with many queries is split into shards, each with a copy of its candidates.
        """
        features, k = self.features, self.k

        def search_folds(queries: pa.Table, candidates: pa.Table) -> Iterator[pa.Table]:
            index = PointIndex(to_feature_matrix(candidates, features), k)
            candidate_folds = candidates["fold"].to_numpy()
            for fold in np.unique(queries["fold"]):
                fold_queries = queries.filter(queries["fold"].to_numpy() == fold)
                yield search_fn(
                    fold_queries,
                    to_feature_matrix(fold_queries, features),
                    candidates,
                    index.among(candidate_folds != fold),
                )

        def search_shard(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            return pa.concat_tables(
                search_folds(queries, candidates.sort_by(_NEIGHBOUR_SORT_KEYS))
            )

        # Collects at most one row per cell. Cells without queries are dropped before the candidates are shuffled.
        num_shards = F.ceil(F.count("*") / (2 * MAX_CELL_POINTS.of(queries_df))).alias(
            "shares"
        )
        counts = sorted(queries_df.groupBy("cell").agg(num_shards).collect())
        shard_rows = (
            (*row, offset)
            for row, offset in zip(
                counts, accumulate((row.shares for row in counts), initial=0)
            )
        )
        shards_df = F.broadcast(
            create_small_df(
                queries_df.sparkSession, shard_rows, "cell long, shares int, piece int"
            )
        )
        salt = F.pmod(F.xxhash64(*IMPRESSION_KEY), "shares").cast("int")
        salted_df = queries_df.join(shards_df, "cell").withColumn(
            "piece", F.col("piece") + salt
        )
        candidates_df = self.candidates.join(shards_df, "cell")
        replicated_df = candidates_df.withColumn(
            "piece", F.expr("explode(sequence(piece, piece + shares - 1))")
        )
        return (
            _partition_round_robin(salted_df)
            .cogroup(_partition_round_robin(replicated_df))
            .applyInArrow(search_shard, schema)
        )


def _partition_round_robin(df: DataFrame) -> GroupedData:
    """Assign shards to partitions round-robin, as there are too few for hash partitioning to spread evenly.

    A single integer key lets Spark group the rows with a radix sort instead of a comparison sort.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # toDF assigns new expression IDs, which avoids ambiguous columns when both sides come from the same table.
    return (
        df.toDF(*df.columns)
        .drop("cell", "shares")
        .repartitionById(num_partitions, "piece")
        .groupBy("piece")
    )


def _limit_duplicate_points(
    candidates_df: DataFrame, features: list[str], k: int
) -> DataFrame:
    """Keep only the first k duplicates of each point per fold, if any point has too many.

    No split can separate identical points. Ties are broken by key, so only the first k can ever be selected.
    """
    point_key = [*features, "fold"]
    if Grouping.measure(
        candidates_df.select(F.xxhash64(*point_key).alias("spot")),
        ["spot"],
        MAX_IDENTICAL_POINTS,
    ).bounded:
        return candidates_df
    return materialize(
        top_n_per_group(candidates_df, point_key, NEIGHBOUR_KEY, k, "copy_no").drop(
            "copy_no"
        )
    )


def _fit_cell_tree(candidates_df: DataFrame, features: list[str]) -> KDTree:
    num_candidates = max(candidates_df.count(), 1)
    min_cells = min(
        candidates_df.sparkSession.sparkContext.defaultParallelism,
        num_candidates // _MIN_CELL_POINTS,
    )
    num_cells = max(
        math.ceil(num_candidates / MAX_CELL_POINTS.of(candidates_df)), min_cells
    )
    sample_size = min(num_cells * _SAMPLE_PER_CELL, _MAX_SAMPLE)
    sample = (
        candidates_df.filter(
            F.pmod(F.xxhash64(*NEIGHBOUR_KEY), F.lit(num_candidates)) < sample_size
        )
        .select(features)
        .toArrow()
    )
    return KDTree.fit(
        to_feature_matrix(sample, features), max(math.ceil(len(sample) / num_cells), 8)
    )


def _column_types(df: DataFrame, names: Sequence[str]) -> dict[str, DataType]:
    return {name: df.schema[name].dataType for name in names}


def _extend_schema(df: DataFrame, **types: DataType) -> StructType:
    return StructType(
        [
            *df.schema,
            *(StructField(name, data_type) for name, data_type in types.items()),
        ]
    )
