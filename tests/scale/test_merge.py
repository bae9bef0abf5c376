"""Tests that upserting deliveries takes a single shuffle, which also sorts the rows for writing."""

from __future__ import annotations

from lodgerank.operators.merge import upsert_deliveries
from lodgerank.session import create_small_df
from tests.support import rows

SCHEMA = "srch_id long, prop_id long, position int, line_id long"


def test_upsert_uses_one_shuffle_and_no_join(spark, capsys):
    existing_rows = [
        (1, 1, 0, None, "kept"),
        (1, 2, 0, None, "kept"),
        (1, 3, 0, 7, "updated"),
        (1, 4, 0, 2, "inserted"),
    ]
    updates_df = create_small_df(
        spark, [(1, 2, 9, 5), (1, 3, 9, 7), (1, 4, 9, 8), (2, 1, 9, 6)], SCHEMA
    )
    merged_df = upsert_deliveries(
        create_small_df(spark, existing_rows, f"{SCHEMA}, merge_action string"),
        updates_df,
    )
    merged_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange") == plan.count("Exchange rangepartitioning") == 1
        and "Join" not in plan
    )
    changed_rows = [
        (1, 2, 9, 5, "updated"),
        (1, 4, 9, 8, "inserted"),
        (2, 1, 9, 6, "inserted"),
    ]
    assert rows(merged_df) == sorted(
        [existing_rows[0], existing_rows[2], *changed_rows]
    )
