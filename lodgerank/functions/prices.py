"""Log-price features and comparisons between a hotel and the visitor's history."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgerank.functions.missing import number, to_double_sql
from lodgerank.schema import COUNTRY_ID, STARS


def positive_or_null(name: str) -> Column:
    """Return a monetary amount, or null if it is missing or not positive."""
    return F.expr(f"if({to_double_sql(name)} > 0, `{name}`, NULL)")


def log_price_features() -> dict[str, Column]:
    """Return the log price (replacing ``price_usd``) and its differences from the hotel and visitor price history."""
    log_price = F.log(positive_or_null("price_usd"))
    return {
        "price_usd": log_price,
        "price_hist_logdiff": log_price
        - F.nullif(number("prop_log_historical_price"), F.lit(0)),
        "visitor_hist_adr_usd_logdiff": log_price
        - F.log(positive_or_null("visitor_hist_adr_usd")),
    }


def visitor_match_features() -> dict[str, Column]:
    """Return the visitor's historical star rating minus the hotel's, and whether their countries match."""
    return {
        "hist_starrating_diff": number("visitor_hist_starrating") - F.col(STARS),
        "same_country": F.expr(
            f"coalesce({COUNTRY_ID} = visitor_location_country_id, false)"
        ),
    }


def inverse_log_candidates(name: str) -> dict[str, Column]:
    """Invert a log-transformed column for each candidate base: e, 2 and 10."""
    return {
        "base_e": F.exp(name),
        "base_2": F.pow(2.0, name),
        "base_10": F.pow(10.0, name),
    }
