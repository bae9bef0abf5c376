"""Discounted cumulative gain (Järvelin and Kekäläinen, 2002) for ranked rows and array columns."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Ndcg:
    """A configurable NDCG metric. The defaults match the primary evaluation metric.

    ``epsilon`` is added to the ideal DCG, so a search with no relevant results scores 0. With an epsilon
    of 0, such a search scores null instead and is excluded from averages.
    """

    k: int = 5
    exponential: bool = False
    log_base: float = math.e
    epsilon: float = 1e-6

    def gain(self, relevance: Column) -> Column:
        """Return ``2^relevance - 1`` if ``exponential`` is set, otherwise the relevance itself."""
        return F.pow(2.0, relevance) - 1 if self.exponential else relevance

    def discount(self, rank: Column) -> Column:
        """Return the discount factor for a one-based rank, or 0 beyond the cutoff ``k``."""
        return F.when(
            rank <= self.k, math.log(self.log_base) / F.log(rank + 1)
        ).otherwise(0.0)

    def discount_through(self, rank: Column) -> Column:
        """Return the cumulative discount for ranks 1 through ``rank``."""
        totals = [0.0]
        for position in range(1, self.k + 1):
            totals.append(totals[-1] + 1 / math.log(position + 1, self.log_base))
        return F.expr(f"array({', '.join(f'{total}D' for total in totals)})")[
            F.least(rank, F.lit(self.k)).cast("int")
        ]

    def dcg(self, relevance: Column, rank: Column) -> Column:
        """Return an aggregate expression for the DCG of a group of ranked rows."""
        return F.sum(self.gain(relevance) * self.discount(rank))

    def ratio(self, dcg: Column, ideal_dcg: Column) -> Column:
        """Compute NDCG from the actual and ideal DCG."""
        return F.try_divide(dcg, ideal_dcg + self.epsilon)

    def of_lists(self, ideal: Column, ranked: Column) -> Column:
        """Compute NDCG from two equal-length arrays of relevance values, without sorting either."""
        ndcg = self.ratio(self.list_dcg(ranked), self.list_dcg(ideal))
        return F.when(F.size(ideal) == F.size(ranked), ndcg).otherwise(
            F.raise_error("lists differ in length")
        )

    def list_dcg(self, values: Column) -> Column:
        """Compute the DCG of an array of relevance values."""
        terms = F.transform(
            F.slice(values, 1, self.k),
            lambda value, i: self.gain(value) * self.discount(i + 1),
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)


NDCG_AT_5 = Ndcg()
