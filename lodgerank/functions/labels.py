"""Training targets and evaluation relevance. Both are null on unlabelled rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgerank.schema import BOOKING, CLICK

CLASS_PROBABILITIES = ("p_ignored", "p_clicked", "p_booked")

# Per-class gains used to convert class probabilities into a ranking score.
CLASS_GAINS = (0, 1, 4)


def target_class() -> Column:
    """Return the class label: 0 for an ignored hotel, 1 for a click, 2 for a click and a booking."""
    return F.expr(f"{BOOKING} + {CLICK}")


def relevance() -> Column:
    """Return the relevance grade: 0 for an ignored hotel, 1 for a click, 5 for a click and a booking."""
    return F.expr(f"4 * {BOOKING} + {CLICK}")


def class_probabilities(margins: Column) -> dict[str, Column]:
    """Apply softmax to an array of per-class margins and return the probabilities keyed by column name."""
    weights = [
        F.exp(margins[i] - F.array_max(margins))
        for i in range(len(CLASS_PROBABILITIES))
    ]
    total = sum(weights[1:], weights[0])
    return {name: weight / total for name, weight in zip(CLASS_PROBABILITIES, weights)}


def expected_gain(gains: Sequence[float] = CLASS_GAINS) -> Column:
    """Compute a ranking score as the gain-weighted sum of the class probability columns."""
    return F.expr(
        " + ".join(
            f"{gain}D * {name}" for gain, name in zip(gains, CLASS_PROBABILITIES)
        )
    )
