"""K-nearest-neighbour regression of relevance on five hotel features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgerank.functions.labels import relevance
from lodgerank.functions.missing import number
from lodgerank.functions.prices import positive_or_null
from lodgerank.models.neighbours import neighbour_lists, explode_neighbours
from lodgerank.models.scaling import Scaler
from lodgerank.operators.ranking import deduplicate_impressions
from lodgerank.schema import BOOKING, IMPRESSION_KEY, SEARCH_ID, STARS
from lodgerank.sources.scratch import materialize

NUM_FOLDS = 5


class KnnParams(NamedTuple):
    """KNN hyperparameters: the number of neighbours and their weighting (``uniform`` or inverse ``distance``)."""

    k: int
    weighting: str

    @property
    def column(self) -> str:
        """The name of the prediction column for these parameters."""
        return f"{self.weighting}_{self.k}"

    def prediction(self) -> Column:
        """Return an aggregate expression that predicts a query's label from its neighbour rows.

        With distance weighting, only neighbours at distance 0 are used if there are any.
        """
        in_top_k = f"neighbour_no <= {self.k}"
        if self.weighting == "uniform":
            return F.expr(f"avg(if({in_top_k}, neighbour_label, NULL))")
        weight = f"if({in_top_k} AND distance > 0, 1 / distance, NULL)"
        exact_avg = f"avg(if({in_top_k} AND distance = 0, neighbour_label, NULL))"
        return F.expr(
            f"coalesce({exact_avg}, sum({weight} * neighbour_label) / sum({weight}))"
        )

    def listed_prediction(self) -> Column:
        """Compute ``prediction`` from a row's ``neighbours`` array, avoiding a groupBy."""

        def mean(weight_template: str) -> str:
            neighbours = [f"get(neighbours, {index})" for index in range(self.k)]
            pairs = [
                (
                    weight_template.format(distance=f"{n}.distance"),
                    f"{n}.neighbour_label",
                )
                for n in neighbours
            ]
            weighted_sum = " + ".join(
                f"coalesce({weight} * {label}, 0D)" for weight, label in pairs
            )
            return f"try_divide({weighted_sum}, {' + '.join(weight for weight, _ in pairs)})"

        if self.weighting == "uniform":
            return F.expr(mean("if({distance} >= 0, 1D, 0D)"))
        exact_avg = mean("if({distance} = 0, 1D, 0D)")
        weighted_avg = mean("if({distance} > 0, 1 / {distance}, 0D)")
        return F.expr(f"coalesce({exact_avg}, {weighted_avg})")


PARAM_GRID = tuple(
    KnnParams(k, weighting) for k in (3, 5, 7) for weighting in ("uniform", "distance")
)


def hotel_features() -> dict[str, Column]:
    """Return the unscaled feature expressions used to compare hotels."""
    return {
        "stars": number(STARS),
        "review": number("prop_review_score"),
        "location1": number("prop_location_score1"),
        "location2": number("prop_location_score2"),
        "log_price": F.log(positive_or_null("price_usd")),
    }


@dataclass(frozen=True)
class KnnModel:
    """A fitted KNN model that stores labelled impressions as points in a standardised feature space."""

    scaler: Scaler
    points: DataFrame
    features: tuple[str, ...]

    @classmethod
    def fit(cls, labelled: DataFrame) -> KnnModel:
        """Fit the scaler and store the training points."""
        feature_exprs = hotel_features()
        columns = {
            **feature_exprs,
            "label": relevance(),
            "fold": F.expr(f"int(pmod({SEARCH_ID}, {NUM_FOLDS}))"),
        }
        features_df = deduplicate_impressions(labelled).withColumns(columns)
        train_df = materialize(features_df.select(*IMPRESSION_KEY, BOOKING, *columns))
        raw_cols = {name: F.col(name) for name in feature_exprs}
        scaler = Scaler.fit(train_df, raw_cols)
        scaled_cols = _standardise_features(scaler, raw_cols)
        points_df = train_df.withColumns(scaled_cols).drop(*raw_cols)
        return cls(scaler, points_df, tuple(scaled_cols))

    def neighbours(self, log_df: DataFrame, k: int) -> DataFrame:
        """Return the k nearest training impressions for each distinct impression in ``log_df``."""
        return explode_neighbours(self.neighbour_lists(log_df, k))

    def neighbour_lists(self, log_df: DataFrame, k: int) -> DataFrame:
        """Return one row per distinct impression in ``log_df``, with an array of its k nearest ``neighbours``."""
        scaled_df = deduplicate_impressions(log_df).withColumns(
            _standardise_features(self.scaler, hotel_features())
        )
        queries_df = materialize(scaled_df.select(*IMPRESSION_KEY, *self.features))
        return neighbour_lists(queries_df, self.points, self.features, k)

    def held_out_predictions(
        self, param_grid: Sequence[KnnParams] = PARAM_GRID
    ) -> DataFrame:
        """Return out-of-fold predictions for every training impression, with one column per parameter set."""
        neighbours_df = neighbour_lists(
            self.points,
            self.points,
            self.features,
            max(params.k for params in param_grid),
        )
        predictions = (
            params.listed_prediction().alias(params.column) for params in param_grid
        )
        return neighbours_df.select(
            *IMPRESSION_KEY, BOOKING, "label", "fold", *predictions
        )


def cross_validation_scores(
    held_out_df: DataFrame, param_grid: Sequence[KnnParams] = PARAM_GRID
) -> dict[KnnParams, float | None]:
    """Return each parameter set's mean R-squared across folds, skipping folds with a constant label."""
    r_squared = (
        F.expr(
            f"if(min(label) < max(label), 1 - avg(pow(label - {name}, 2)) / var_pop(label), NULL) AS {name}"
        )
        for name in (params.column for params in param_grid)
    )
    means_df = (
        held_out_df.groupBy("fold")
        .agg(*r_squared)
        .agg(*(F.avg(params.column) for params in param_grid))
    )
    return dict(zip(param_grid, means_df.first()))


def select_best_params(scores: dict[KnnParams, float | None]) -> KnnParams:
    """Return the parameter set with the highest score, choosing the first in a tie."""
    return max(
        scores,
        key=lambda params: float("-inf") if scores[params] is None else scores[params],
    )


def _standardise_features(
    scaler: Scaler, features: dict[str, Column]
) -> dict[str, Column]:
    """Standardise the features, imputing missing values with the mean (0 after scaling)."""
    return {
        name: F.coalesce(value, F.lit(0.0))
        for name, value in scaler.transform(features).items()
    }
