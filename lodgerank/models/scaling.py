"""A standard scaler that, unlike MLlib's, ignores missing values and uses the population standard deviation."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgerank.session import create_small_df


@dataclass(frozen=True)
class Scaler:
    """The fitted mean and scale of each feature. Both are null if the feature had no values."""

    moments: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, rows: DataFrame, features: Mapping[str, Column]) -> Scaler:
        """Compute each feature's mean and scale in a single pass. Constant features get a scale of 1."""
        moment_exprs = (
            f"if(min({name}) = max({name}), array(min({name}), 1D), array(avg({name}), stddev_pop({name})))"
            for name in features
        )
        moments_df = rows.select(
            *(value.alias(name) for name, value in features.items())
        ).selectExpr(*moment_exprs)
        return cls(dict(zip(features, map(tuple, moments_df.first()))))

    @classmethod
    def load(cls, df: DataFrame) -> Scaler:
        """Load the scaler from a DataFrame produced by ``to_frame``."""
        return cls({row.feature: (row.mean, row.scale) for row in df.collect()})

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a single-partition DataFrame for saving, with one row per feature."""
        rows = ((name, *moments) for name, moments in self.moments.items())
        return create_small_df(
            spark, rows, "feature string, mean double, scale double"
        ).coalesce(1)

    def transform(self, features: Mapping[str, Column]) -> dict[str, Column]:
        """Return the standardised feature columns, keyed by ``<feature>_z``."""
        return {
            f"{name}_z": (value - F.lit(self.moments[name][0]))
            / F.lit(self.moments[name][1])
            for name, value in features.items()
        }
