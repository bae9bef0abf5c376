"""Tests for row-wise functions against hand-computed results."""

from __future__ import annotations

import math
from datetime import datetime
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lodgerank.functions.binomial import binomial_pvalue, two_sided_pvalues
from lodgerank.functions.columns import (
    columns_except,
    pack_columns,
    round_to_bucket,
    unpack_columns,
)
from lodgerank.functions.competitors import (
    SLOT_PREFIXES,
    competitor_offers,
    competitor_summary,
)
from lodgerank.functions.dates import calendar_features, midstay_date, search_date
from lodgerank.functions.dcg import Ndcg
from lodgerank.functions.keys import composite_key
from lodgerank.functions.labels import class_probabilities, expected_gain
from lodgerank.functions.missing import add_missing_indicators
from lodgerank.schema import LABELLED_LOG_SCHEMA
from lodgerank.session import create_small_df


def make_impression_df(spark, **values):
    return create_small_df(
        spark,
        [[values.get(name) for name in LABELLED_LOG_SCHEMA.names]],
        LABELLED_LOG_SCHEMA,
    )


@pytest.mark.parametrize(
    ("slot", "summary", "offers"),
    [
        ((-1, 0, 12.0), (1, 1, -1), (1, 1, -1, 12.0)),
        ((1, 0, 8.0), (1, -1, 1), (1, 0, 1, -8.0)),
        ((-1, 1, 12.0), (1, 0, -1), (1, 0, -1, 0.0)),
        ((-1, 0, 150.0), (1, 1, -1), (0, 0, -1, 0.0)),
        ((-1, 0, None), (1, 1, -1), (1, 1, -1, None)),
        ((-1, 0, math.nan), (1, 1, -1), (1, 1, -1, None)),
        ((-1, None, 12.0), (0, 0, -1), (0, 0, -1, 0.0)),
        ((None, 0, 12.0), (0, 0, 0), (0, 0, 0, None)),
        ((0, 0, 5.0), (1, 0, 0), (1, 0, 0, 0.0)),
    ],
)
def test_competitor_features_for_single_slot(spark, slot, summary, offers):
    df = make_impression_df(
        spark, **dict(zip(("comp3_rate", "comp3_inv", "comp3_rate_percent_diff"), slot))
    )
    assert tuple(df.select(*competitor_summary().values()).first()) == summary
    # Compare reprs to distinguish -0.0 from 0.0.
    assert repr(tuple(df.select(*competitor_offers().values()).first())) == repr(offers)


def test_calendar_uses_iso_weeks_and_starts_on_monday(spark):
    df = make_impression_df(
        spark,
        date_time=datetime(2012, 12, 31, 23, 30),
        srch_booking_window=4,
        srch_length_of_stay=5,
    )
    assert tuple(
        df.select(*calendar_features("search", search_date()).values()).first()
    ) == (1, 12, 366, 0)
    assert tuple(
        df.select(*calendar_features("midstay", midstay_date()).values()).first()
    ) == (1, 1, 6, 6)


@pytest.mark.parametrize(
    ("ideal", "ranked", "exponential", "linear"),
    [
        ([5, 1, 0, 0, 0], [0, 5, 0, 0, 0], 0.618345, 0.560236),
        ([5, 1, 0, 0, 0, 0], [0, 5, 0, 0, 0, 0], 0.618345, 0.560236),
        ([5, 1, 0, 0, 0], [0, 0, 0, 0, 0], 0, 0),
        ([5, 1, 0, 0, 0], [0, 0, 0, 0, 1], 0.012230, 0.068701),
        ([5, 1], [1, 5], 0.649959, 0.737826),
        ([5, 1, 1, 1, 1, 0, 0, 0, 0], [1, 1, 0, 1, 1, 0, 0, 0, 5], 0.074312, 0.352374),
    ],
)
def test_ndcg_of_lists(spark, ideal, ranked, exponential, linear):
    metrics = (Ndcg(exponential=True, epsilon=0), Ndcg(epsilon=0))
    actual = (
        spark.range(1)
        .select(*(metric.of_lists(F.lit(ideal), F.lit(ranked)) for metric in metrics))
        .first()
    )
    assert tuple(actual) == pytest.approx((exponential, linear), abs=1e-6)


def test_ndcg_rejects_lists_of_different_length(spark):
    with pytest.raises(Exception, match="differ in length"):
        spark.range(1).select(Ndcg().of_lists(F.lit([1, 0]), F.lit([1]))).first()


@settings(deadline=None, database=None)
@given(n=st.integers(1, 120), percent=st.integers(1, 99))
def test_binomial_pvalues_match_rational_arithmetic(n, percent):
    rate = Fraction(percent, 100)
    pmf = [math.comb(n, k) * rate**k * (1 - rate) ** (n - k) for k in range(n + 1)]
    pmf = np.array(pmf, dtype=float)
    expected = [pmf[pmf <= observed * (1 + 1e-7)].sum() for observed in pmf]
    np.testing.assert_allclose(
        two_sided_pvalues(np.arange(n + 1), np.full(n + 1, n), percent / 100),
        expected,
        1e-10,
    )


def test_binomial_pvalue_matches_normal_approximation_for_large_n():
    n, rate = 4 * 10**9, 0.04
    two_sigma = round(n * rate + 2 * math.sqrt(n * rate * (1 - rate)))
    pvalues = two_sided_pvalues(np.array([two_sigma, 0, n]), np.full(3, n), rate)
    assert list(pvalues) == pytest.approx([math.erfc(math.sqrt(2)), 0, 0], rel=1e-3)


@pytest.mark.parametrize(("rate", "expected"), [(0.1, 0.184061), (0.0, 1), (1.0, 1)])
def test_binomial_pvalue_column(spark, rate, expected):
    counts_df = create_small_df(spark, [(3, 15)], "k bigint, n bigint")
    assert counts_df.select(binomial_pvalue("k", "n", rate)).first()[
        0
    ] == pytest.approx(expected, abs=1e-6)


def test_composite_key_never_collides(spark):
    pairs_df = create_small_df(
        spark,
        [(7, 42), (2**40, 1), (6, 100_042), (7, -1), (2**62, 1)],
        "a bigint, b bigint",
    )
    keys = [
        row[0] for row in pairs_df.select(composite_key("a", "b", 100_000)).collect()
    ]
    assert keys == [700_042, 2**40 * 100_000 + 1, None, None, None]


def test_round_to_bucket_rounds_half_to_even(spark):
    assert tuple(
        spark.range(1)
        .select(*(round_to_bucket(F.lit(x)) for x in (0.5, 1.5, 2.5, -0.5)))
        .first()
    ) == (0, 2, 2, 0)


def test_missing_indicators(spark):
    flagged_df = add_missing_indicators(
        create_small_df(spark, [(None,), (math.nan,), (0.05,), (0.1,)], "x double"),
        ["x"],
    )
    assert [row[1:] for row in flagged_df.collect()] == [
        (True, False),
        (True, False),
        (False, True),
        (False, False),
    ]


def test_softmax_is_numerically_stable_for_large_margins(spark):
    probabilities_df = spark.range(1).withColumns(
        class_probabilities(F.lit([-900.0, 900.0, 900.0]))
    )
    assert tuple(
        probabilities_df.select(expected_gain(), expected_gain((0, 1, 0))).first()
    ) == (2.5, 0.5)


def test_pack_and_unpack_preserve_all_columns(spark):
    df = make_impression_df(spark, srch_id=1, price_usd=2.5)
    assert len(pack_columns(df, ["srch_id"]).columns) == 2
    assert (
        unpack_columns(pack_columns(df, ["srch_id"])).first().asDict()
        == df.first().asDict()
    )
    assert len(columns_except(df, ["srch_id"], SLOT_PREFIXES)) == 54 - 1 - 24
