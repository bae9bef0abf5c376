"""The exact two-sided binomial test as a vectorised column function."""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Relative tolerance for treating an outcome's probability as tied with that of the observed outcome.
_TIE_TOLERANCE = 1e-7

# exp(-746) underflows to 0 in double precision.
_LOG_UNDERFLOW_LIMIT = 746.0


def binomial_pvalue(successes: str, trials: str, rate: float) -> Column:
    """Return the two-sided p-value: the total probability at ``rate`` of outcomes no more likely than ``successes``."""

    @F.arrow_udf("double")
    def two_sided_test(k: pa.Array, n: pa.Array) -> pa.Array:
        return pa.array(two_sided_pvalues(k.to_numpy(), n.to_numpy(), rate))

    return two_sided_test(successes, trials) if 0 < rate < 1 else F.lit(1.0)


def two_sided_pvalues(
    successes: np.ndarray, trials: np.ndarray, rate: float
) -> np.ndarray:
    """Compute p-values for a batch, building the distribution once per distinct trial count."""
    pvalues = np.zeros(len(trials))
    for n in np.unique(trials):
        min_k, pmf = _truncated_relative_pmf(int(n), rate)
        rows = np.flatnonzero(
            (trials == n) & (successes >= min_k) & (successes < min_k + len(pmf))
        )
        sorted_pmf = np.sort(pmf)
        tail_sizes = np.searchsorted(
            sorted_pmf, pmf[successes[rows] - min_k] * (1 + _TIE_TOLERANCE), "right"
        )
        tail_mass = np.cumsum(sorted_pmf)
        pvalues[rows] = tail_mass[tail_sizes - 1] / tail_mass[-1]
    return pvalues


def _truncated_relative_pmf(n: int, rate: float) -> tuple[int, np.ndarray]:
    """Return the lowest retained count and the PMF relative to the mode, truncating tails that underflow.

    Bernstein's inequality bounds the retained range around the mean, so the cost is O(sqrt(n)) and
    even a pair with billions of rows needs no approximation.
    """
    radius = math.ceil(
        2 * _LOG_UNDERFLOW_LIMIT / 3
        + math.sqrt(2 * _LOG_UNDERFLOW_LIMIT * n * rate * (1 - rate))
    )
    mode = min(int((n + 1) * rate), n)
    min_k = max(mode - radius, 0)
    max_k = min(mode + radius, n)
    counts = np.arange(min_k + 1, max_k + 1, dtype=float)
    log_ratios = np.log((n - counts + 1) / counts * (rate / (1 - rate)))
    log_pmf_below = -np.cumsum(log_ratios[: mode - min_k][::-1])[::-1]
    log_pmf_above = np.cumsum(log_ratios[mode - min_k :])
    return min_k, np.exp(np.concatenate([log_pmf_below, [0.0], log_pmf_above]))
