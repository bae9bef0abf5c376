"""Reporting jobs that write multiple tables in one run."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgerank.functions.competitors import competitor_offers
from lodgerank.operators.rates import rates_by
from lodgerank.operators.significance import pair_pvalues, significant_pairs
from lodgerank.operators.stacking import cross_join_single_rows
from lodgerank.plans import behaviour, coverage, positions, profiles, quality
from lodgerank.schema import (
    BOOKING,
    CLICK,
    COUNTRY_ID,
    DESTINATION_ID,
    HOTEL_ID,
    IS_TEST,
    DISPLAY_MODE,
    SEARCH_ID,
)
from lodgerank.sources import tables
from lodgerank.sources.outputs import Outputs

_HEADLINE_METRICS = (
    "impressions",
    "searches",
    "hotels",
    "destinations",
    "click_rate",
    "booking_rate",
    "random_search_share",
    "booked_hotel_share",
    "zero_history_share",
    "known_competitor_share",
    "countries_per_booked_destination",
    "new_hotel_share",
)


def exploration_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the exploratory analysis of the logs and return the headline metrics as a single row.

    Writes ``search_funnel``, ``rates_by_mode``, ``position_bias``, ``rates_by_competitors``, ``missing_values``,
    ``id_coverage`` and ``significant_pairs``.
    """
    log = tables.read_labelled_log(spark, data_dir).withColumns(competitor_offers())
    Outputs.of(spark, "exploration_report", out_dir).write_all(
        {
            "search_funnel": partial(behaviour.search_funnel, spark, data_dir),
            "rates_by_mode": partial(rates_by, log, DISPLAY_MODE),
            "position_bias": partial(positions.position_bias, spark, data_dir),
            "rates_by_competitors": partial(
                rates_by, log, "comp_known_cnt", "comp_better_cnt"
            ),
            "missing_values": partial(profiles.missing_value_report, spark, data_dir),
            "id_coverage": partial(coverage.id_coverage, spark, data_dir),
            "significant_pairs": lambda: significant_pairs(pair_pvalues(log)),
        }
    )
    return _compute_headline_metrics(log, tables.read_stacked_logs(spark, data_dir))


def position_study_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report click and booking rates by display mode, list size and position.

    Writes and returns ``rates``. Also writes ``hotel_exposure``, ``position_anomalies`` and ``seasonality``.
    """
    jobs = {
        "rates": positions.rates_by_list_size_and_position,
        "hotel_exposure": positions.hotel_exposure,
        "position_anomalies": quality.position_anomalies,
        "seasonality": behaviour.seasonality,
    }
    outputs = Outputs.of(spark, "position_study_report", out_dir)
    outputs.write_all(
        {name: partial(job, spark, data_dir) for name, job in jobs.items()}
    )
    return outputs["rates"].read()


def _compute_headline_metrics(
    labelled_log: DataFrame, stacked_logs: DataFrame
) -> DataFrame:
    impression_metrics = labelled_log.selectExpr(
        "count(*) AS impressions",
        f"avg({CLICK}) AS click_rate",
        f"avg({BOOKING}) AS booking_rate",
        "avg(int(prop_log_historical_price <=> 0)) AS zero_history_share",
        "avg(int(comp_known_cnt > 0)) AS known_competitor_share",
    )
    searches = labelled_log.groupBy(SEARCH_ID).agg(
        F.expr(f"max(int({DISPLAY_MODE} = 1)) AS is_random")
    )
    hotels = stacked_logs.groupBy(HOTEL_ID).agg(
        F.expr(f"bool_or(NOT {IS_TEST}) AS labelled"),
        F.expr(f"bool_or({IS_TEST}) AS unlabelled"),
        F.expr(f"max({BOOKING}) AS booked"),
    )
    booked_country_count = F.expr(
        f"nullif(count(DISTINCT if({BOOKING} = 1, {COUNTRY_ID}, NULL)), 0) AS countries"
    )
    destinations = labelled_log.groupBy(DESTINATION_ID).agg(booked_country_count)
    return cross_join_single_rows(
        impression_metrics,
        searches.selectExpr(
            "count(*) AS searches", "avg(is_random) AS random_search_share"
        ),
        hotels.selectExpr(
            "count_if(labelled) AS hotels",
            "avg(booked) AS booked_hotel_share",
            "avg(int(NOT labelled)) FILTER (WHERE unlabelled) AS new_hotel_share",
        ),
        destinations.selectExpr(
            "count(*) AS destinations",
            "avg(countries) AS countries_per_booked_destination",
        ),
    ).selectExpr(*_HEADLINE_METRICS)
