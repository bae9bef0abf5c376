"""Small input tables covering edge cases. All data here, including the malformed lines, is synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lodgerank.models.ensemble import Ensemble
from lodgerank.models.trees import Split, Tree
from lodgerank.schema import COMPETITOR_SLOTS, log_schema
from lodgerank.sources import tables

NAN = float("nan")
BIG_ID = 2**40

# Covers an hour skipped by daylight saving time, a leap year's last day and an ISO week 1 in December.
_TIMES = (
    datetime(2025, 3, 9, 2, 30),
    datetime(2024, 12, 31, 23, 59, 59),
    datetime(2024, 11, 3, 1, 30),
)

_SPLITS = (
    Split("price_usd", 100.0),
    Split("price_usd", 60.0, missing_left=True),
    Split("prop_starrating", 3.0),
    Split("prop_location_score2", 0.25, missing_left=True),
    Split("site_id", left_values=(1, 3)),
    Split("comp1_rate", left_values=(-1,), missing_left=True),
)


def write_table(folder: Path, name: str, rows: list[dict]) -> None:
    """Write rows as the named input table. Missing columns are filled with null."""
    table = pa.Table.from_pylist(rows, to_arrow_schema(tables.SCHEMAS[name]))
    pq.write_table(table, tables.table_path(folder, name))


def write_edge_case_tables(folder: Path) -> None:
    """Write all seven tables with NaN, zeros, ties, duplicates, huge and negative ids, and one skewed search."""
    rng = random.Random(7)
    labelled = _make_log(rng, 40)
    unlabelled = _make_log(rng, 25)
    offset_rows = [
        row | {"srch_id": row["srch_id"] + rng.choice([332_787] * 5 + [11])}
        for row in unlabelled[::3]
    ]
    false_matches = [
        row | {"srch_id": row["srch_id"] + 332_787, "site_id": 99}
        for row in unlabelled[1:9:3]
    ]
    archive = list(
        {
            (row["srch_id"], row["prop_id"]): row for row in offset_rows + false_matches
        }.values()
    )

    write_table(folder, tables.LABELLED, labelled)
    write_table(folder, tables.UNLABELLED, unlabelled)
    write_table(folder, tables.ARCHIVE, archive + archive[:4])
    write_table(
        folder,
        tables.REQUESTS,
        _make_log(rng, 6)[:60] + [row | {"srch_id": 777} for row in labelled[:1]],
    )
    write_table(
        folder, tables.DELIVERED_LINES, _make_delivered_lines(rng, labelled, unlabelled)
    )
    write_table(folder, tables.RANKER, random_model(rng, rounds=5, classes=1).records())
    write_table(
        folder, tables.CLASSIFIER, random_model(rng, rounds=2, classes=3).records()
    )


def random_model(rng: random.Random, rounds: int, classes: int) -> Ensemble:
    """Build a random ensemble of unbalanced trees that can split on the same feature more than once per path."""

    def build_tree(depth: int) -> Tree:
        if depth == 0 or (depth < 4 and rng.random() < 0.25):
            return Tree(rng.randint(1, 50), rng.randint(-64, 64) / 64)
        left = build_tree(depth - 1)
        right = build_tree(depth - 1)
        return Tree(
            left.cover + right.cover,
            0.0,
            rng.choice(_SPLITS),
            rng.randint(1, 99) / 4,
            left,
            right,
        )

    return Ensemble(
        tuple(tuple(build_tree(4) for _ in range(classes)) for _ in range(rounds))
    )


def csv_line(row: dict, labelled: bool = True) -> str:
    """Serialise a row as a CSV line in the site's delivery format."""
    values = (row.get(name) for name in log_schema(labelled).names)
    return ",".join(
        "NULL" if value is None else "NaN" if value != value else str(value)
        for value in values
    )


def _make_log(rng: random.Random, num_searches: int) -> list[dict]:
    rows = []
    search_ids = [0, -5, BIG_ID, *range(1, num_searches - 2)]
    for search_id, num_hotels in zip(
        search_ids, [120, 1, 5, 5, 2] + [rng.randint(3, 14) for _ in search_ids]
    ):
        search_fields = _search(rng) | {"srch_id": search_id}
        hotel_ids = rng.sample(
            [BIG_ID + 1, -2, *range(max(num_hotels, 40))], num_hotels
        )
        for position, hotel_id in enumerate(hotel_ids, start=1):
            rows.append(
                search_fields
                | _make_impression(rng, hotel_id)
                | {"position": position + (rng.random() < 0.15)}
            )
        if search_id % 6 == 0:
            rows[-1] |= {
                "random_bool": 1 - search_fields["random_bool"],
                "site_id": 2,
                "srch_destination_id": 8,
            }
    rows += rng.choices(rows, k=12) + [rows[3]] * 30
    rng.shuffle(rows)
    return rows


def _search(rng: random.Random) -> dict:
    return {
        "date_time": rng.choice(_TIMES) + timedelta(days=rng.choice([0, 0, 1, 40])),
        "site_id": rng.choice([1, 1, 1, 2, 3, BIG_ID]),
        "visitor_location_country_id": rng.choice([1, 1, 2]),
        "visitor_hist_starrating": rng.choice([None, NAN, 3.5]),
        "visitor_hist_adr_usd": rng.choice([None, NAN, 0.0, 90.0, 140.5]),
        "srch_destination_id": rng.choice(
            [4, 4, 4, 5, 6, 100_000, -1, rng.randint(10, 99)]
        ),
        "srch_length_of_stay": rng.choice([0, 1, 1, 2, 2, 3, 7]),
        "srch_booking_window": rng.choice([0, 1, 30, 365]),
        "srch_adults_count": 2,
        "srch_children_count": rng.randint(0, 2),
        "srch_room_count": 1,
        "srch_saturday_night_bool": rng.randint(0, 1),
        "random_bool": int(rng.random() < 0.3),
    }


def _make_impression(rng: random.Random, hotel_id: int) -> dict:
    click, booking = rng.choices([(0, 0), (1, 0), (1, 1), (0, 1)], [30, 3, 3, 1])[0]
    row = {
        "prop_id": hotel_id,
        "prop_country_id": hotel_id % 2 + (rng.random() < 0.1),
        "prop_starrating": hotel_id % 6 if rng.random() < 0.9 else 3,
        "prop_review_score": rng.choice([None, NAN, 0.0, 3.5, 4.0, 4.0, 4.5]),
        "prop_brand_bool": hotel_id % 2,
        "prop_location_score1": rng.choice(
            [NAN, 0.0, 0.1, round(rng.uniform(0, 7), 2)]
        ),
        "prop_location_score2": rng.choice(
            [None, NAN, 0.125, 0.545, 0.1, round(rng.random(), 4)]
        ),
        "prop_log_historical_price": rng.choice([0.0, NAN, 4.5, 5.25]),
        "price_usd": rng.choice(
            [
                0.0,
                NAN,
                -3.0,
                0.1,
                100.0,
                100.0,
                1e6,
                *(rng.uniform(20, 300) for _ in range(6)),
            ]
        ),
        "promotion_flag": rng.randint(0, 1),
        "srch_query_affinity_score": rng.choice([None, NAN, -20.5, -7.0]),
        "orig_destination_distance": rng.choice([None, 100.0, 99.99, 2500.0]),
        "click_bool": click,
        "booking_bool": booking,
    }
    for slot in COMPETITOR_SLOTS[:-1]:
        if rng.random() < 0.4:
            row[f"comp{slot}_rate"] = rng.choice([None, -1, -1, 0, 1])
            row[f"comp{slot}_inv"] = rng.choice([None, -1, 0, 0, 1])
            row[f"comp{slot}_rate_percent_diff"] = rng.choice(
                [None, NAN, 0.0, 2.5, 12.0, 95.0, 99.0, 100.0]
            )
    return row


def _make_delivered_lines(
    rng: random.Random, labelled: list[dict], unlabelled: list[dict]
) -> list[dict]:
    edge_case_overrides = [
        {"price_usd": "12,5"},
        {"price_usd": "1e999"},
        {"price_usd": "2.5E+2"},
        {"price_usd": "€88", "site_id": "n/a"},
        {"prop_starrating": "2147483648"},
        {"prop_starrating": "-2147483648"},
        {"prop_starrating": "NaN"},
        {"promotion_flag": " 1"},
        {"date_time": "2025-02-29 10:00:00"},
        {"date_time": ""},
        {"prop_id": None},
        {"prop_id": "", "srch_id": "NaN"},
        {"srch_id": None, "srch_room_count": "null"},
    ]
    lines = []
    for is_test, log in ((False, labelled), (True, unlabelled)):
        updated_rows = [
            row | {"price_usd": 55.5, "prop_review_score": None} for row in log[:12]
        ]
        new_rows = [row | {"srch_id": 9000} for row in log[:6]]
        rows = [
            *log[:20],
            *updated_rows,
            *new_rows,
            *(rng.choice(log) | override for override in edge_case_overrides),
        ]
        raw_lines = [
            csv_line(row, not is_test) + rng.choice(["", "", "\r"]) for row in rows
        ]
        full_line = csv_line(log[0], not is_test)
        raw_lines += [
            "",
            "\r",
            ",".join(log_schema(not is_test).names),
            full_line[:40],
            full_line * 90,
            full_line + "\r\r",
            " ",
        ]
        lines += [(is_test, raw_line) for raw_line in raw_lines]
    rng.shuffle(lines)
    line_ids = rng.sample(range(1, 10 * len(lines)), len(lines))
    return [
        {
            "line_id": line_id,
            "file_name": f"{'test' if is_test else 'train'}.csv",
            "line_no": line_id,
            "is_test": is_test,
            "received_at": _TIMES[0],
            "raw_line": raw_line,
        }
        for line_id, (is_test, raw_line) in zip(line_ids, lines)
    ]
