"""Calendar features. Search timestamps are timezone-naive, so the session time zone has no effect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def search_date() -> Column:
    """Return the date of the search."""
    return F.col("date_time").cast("date")


def midstay_date() -> Column:
    """Return the midpoint of the requested stay, which captures seasonality better than the search date."""
    return F.date_add(
        search_date(),
        F.expr("int(srch_booking_window + floor(srch_length_of_stay / 2))"),
    )


def calendar_features(prefix: str, date: Column) -> dict[str, Column]:
    """Return a date's ISO week, month, day of year and weekday (Monday is 0), keyed by column name."""
    extractors = {
        "week": F.weekofyear,
        "month": F.month,
        "dayofyear": F.dayofyear,
        "dayofweek": F.weekday,
    }
    return {f"{prefix}_{name}": extract(date) for name, extract in extractors.items()}
