"""Columns of small integers are profiled from exact value counts, without a sketch."""

from __future__ import annotations

from lodgerank.operators.profiling import sketch_table
from tests.support import rows


def test_small_integers_are_profiled_exactly(spark, capsys):
    profile_df = sketch_table(
        spark.range(1000).selectExpr("int(id % 100) AS nights", "int(NULL) AS rooms")
    )
    profile_df.explain()
    assert "percentile_approx" not in capsys.readouterr().out
    assert rows(profile_df) == [
        ("nights", 1000, 100, 0, 24, 49, 74, 99),
        ("rooms", 0, 0, *[None] * 5),
    ]
