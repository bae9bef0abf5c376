"""Test jobs and operators against hand-computed results. All input rows are synthetic."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lodgerank.functions.dcg import Ndcg
from lodgerank.operators.metrics import average_precision, group_ndcg, precision_recall
from lodgerank.operators.profiling import box_statistics
from lodgerank.plans import behaviour, positions, prices, stays
from lodgerank.session import create_small_df
from lodgerank.sources import tables
from lodgerank.sources.outputs import Outputs
from tests.awkward_data import NAN, write_table
from tests.support import rows


def logs(data_dir: Path, labelled: list[dict], unlabelled: list[dict] = ()) -> str:
    write_table(data_dir, tables.LABELLED, labelled)
    write_table(data_dir, tables.UNLABELLED, list(unlabelled))
    return str(data_dir)


def test_competitor_rate_requires_more_than_2000_rows(spark, tmp_path):
    def make_rows(size: int, clicks: int, bookings: int, *rates: int) -> list[dict]:
        offers = {f"comp{slot}_rate": rate for slot, rate in enumerate(rates, 1)} | {
            "comp1_inv": 0,
            "comp2_inv": 0,
        }
        return [
            offers | {"click_bool": int(i < clicks), "booking_bool": int(i < bookings)}
            for i in range(size)
        ]

    data_dir = logs(
        tmp_path,
        make_rows(2000, 90, 40, 0)
        + make_rows(2001, 69, 23, -1)
        + make_rows(2500, 50, 25, -1, -1),
    )
    actual = {
        row[:3]: row[3:6]
        for row in prices.competitor_rate_matrix(spark, data_dir).collect()
    }
    assert actual == {
        ("booking", 1, 4001): (None, 23 / 2001, None),
        ("click", 1, 4001): (None, 69 / 2001, None),
        ("booking", 2, 2500): (None, None, 0.01),
        ("click", 2, 2500): (None, None, 0.02),
    }


def test_precision_with_tied_scores(spark):
    scored_df = create_small_df(
        spark,
        [(0.9, 1), (0.5, 1), (0.5, 0), (0.5, 1), (0.2, 0), (0.1, 1)],
        "score double, hit int",
    )
    expected = (1 * 1 / 1 + 2 * 3 / 4 + 1 * 4 / 6) / 4
    assert rows(average_precision(scored_df, {"hit": "hit"}, "score")) == [
        ("hit", 4, 4, pytest.approx(expected))
    ]
    threshold_metrics = rows(precision_recall(scored_df, "hit", "score", [0.5, 0.95]))
    assert threshold_metrics == [
        (0.5, 3, 1, 1, 1, 0.75, 0.75),
        (0.95, 0, 0, 4, 2, None, 0),
    ]


def test_box_plot_whiskers_are_min_and_max_within_iqr_fences(spark):
    # The quartiles are 10 and 14, so the 1.5 * IQR fences are at 4 and 20.
    df = create_small_df(
        spark,
        [(value,) for value in (3.9, 6, 10, 11, 12, 13, 14, 20, 99, None, NAN)],
        "x double",
    )
    stats = box_statistics(df, ["x"]).first()
    assert (stats.value_count, stats.q25, stats.q50, stats.q75) == (9, 10, 12, 14)
    assert (
        stats.low_whisker,
        stats.high_whisker,
        stats.low_outliers,
        stats.high_outliers,
    ) == (6, 20, 1, 1)


def test_funnel_and_position_bias(spark, tmp_path):
    outcomes = {
        1: [(1, 1), (1, 0)],
        2: [(1, 0), (0, 0)],
        3: [(0, 0), (0, 0)],
        4: [(1, 1), (0, 0)],
    }
    impressions = [
        {
            "srch_id": search_id,
            "position": position,
            "random_bool": 0,
            "click_bool": click,
            "booking_bool": booking,
        }
        for search_id, flags in outcomes.items()
        for position, (click, booking) in enumerate(flags, 1)
    ]
    data_dir = logs(tmp_path, impressions)
    assert rows(behaviour.search_funnel(spark, data_dir)) == [
        (0, 4, 1, 2, 1, 1, 0.5, 0.25, 0.25)
    ]
    assert rows(positions.position_bias(spark, data_dir)) == [
        (0, 1, 4, 3, 2, 0.75, 0.5, 0.75, 1),
        (0, 2, 4, 1, 0, 0.25, 0, 0.25, 0),
    ]


@pytest.mark.parametrize("exponential", [False, True])
def test_ndcg_matches_python_reference_for_arbitrary_grades(spark, exponential):
    rankings = {
        "short": [2.5, 0, 7, 0.25],
        "padded": [2.5, 0, 7, 0.25, 0, 0, 0],
        "long": [1, 0, 0, 3, 0, 9, 2],
    }
    records = [
        (name, position, grade)
        for name, grades in rankings.items()
        for position, grade in enumerate(grades)
    ]
    df = create_small_df(spark, records, "list string, place int, grade double")
    metric = Ndcg(5, exponential, epsilon=0)
    actual = dict(
        group_ndcg(df, ["list"], -F.col("place"), F.col("grade"), metric)
        .select("list", "ndcg")
        .collect()
    )

    def dcg(grades: list[float]) -> float:
        gains = [2**grade - 1 if exponential else grade for grade in grades[:5]]
        return sum(
            gain / math.log(position + 1) for position, gain in enumerate(gains, 1)
        )

    assert actual == pytest.approx(
        {
            name: dcg(grades) / dcg(sorted(grades)[::-1])
            for name, grades in rankings.items()
        }
    )
    assert actual["short"] == pytest.approx(actual["padded"])


def test_congestion_aggregates_across_years_and_excludes_current_search(
    spark, tmp_path
):
    def make_stay(
        search_id: int,
        hotel_id: int,
        year: int,
        lead_days: int,
        nights: int,
        booked: int = 0,
    ) -> dict:
        date_fields = {
            "date_time": datetime(year, 12, 30, 23),
            "srch_booking_window": lead_days,
            "srch_length_of_stay": nights,
        }
        return {
            "srch_id": search_id,
            "prop_id": hotel_id,
            "srch_destination_id": 9,
            "booking_bool": booked,
        } | date_fields

    # By day of year, search 1 books hotel 7 on 366, 1 and 2; a year later, search 2 books hotel 8 on 2 and 3.
    labelled = [make_stay(1, 7, 2024, 1, 3, 1)] * 2 + [make_stay(1, 8, 2024, 1, 3)]
    labelled += [make_stay(2, 8, 2025, 3, 2, 1), make_stay(3, 7, 2024, 2, 0, 1)]
    result_df = stays.stay_congestion(
        spark, logs(tmp_path, labelled, [make_stay(1, 7, 2024, 2, 3)]), tmp_path / "out"
    )
    assert [row[1:] for row in rows(result_df)] == [
        (1, 7, 0, 1),
        (1, 8, 1, 1),
        (2, 8, 0, 1),
        (3, 7, 0, 0),
        (1, 7, 2, 4),
    ]
    schedule_df = Outputs.of(spark, "test", tmp_path / "out")[
        "destination_schedule"
    ].read()
    assert rows(schedule_df) == [(9, 1, 1), (9, 2, 2), (9, 3, 1), (9, 366, 1)]


def test_correlations_with_ties_missing_values_and_constants(spark, tmp_path):
    rating_pairs = [
        (1, 1.0),
        (2, 2.0),
        (2, 3.0),
        (5, 4.0),
        (0, 3.0),
        (3, NAN),
        (3, None),
    ]
    impressions = [
        {
            "srch_id": 1,
            "prop_id": hotel_id,
            "prop_starrating": stars,
            "visitor_hist_starrating": historical_stars,
        }
        | {
            "price_usd": 50.0 + hotel_id,
            "visitor_hist_adr_usd": 0.1,
            "booking_bool": int(hotel_id == 0),
        }
        for hotel_id, (stars, historical_stars) in enumerate(rating_pairs)
    ]
    assert rows(
        stays.visitor_history_correlations(spark, logs(tmp_path, impressions * 2))
    ) == [
        ("booked", "price", 1, None, None),
        ("booked", "stars", 1, None, None),
        ("shown", "price", 7, None, None),
        (
            "shown",
            "stars",
            4,
            pytest.approx(6 / math.sqrt(9 * 5)),
            pytest.approx(4.5 / math.sqrt(4.5 * 5)),
        ),
    ]
