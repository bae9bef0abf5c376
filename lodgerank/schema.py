"""Input table schemas and column names shared across jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SEARCH_ID = "srch_id"
HOTEL_ID = "prop_id"
DESTINATION_ID = "srch_destination_id"
COUNTRY_ID = "prop_country_id"
STARS = "prop_starrating"
DISPLAY_MODE = "random_bool"
POSITION = "position"
CLICK = "click_bool"
BOOKING = "booking_bool"
IS_TEST = "is_test"

IMPRESSION_KEY = (SEARCH_ID, HOTEL_ID)
PAIR_KEY = (HOTEL_ID, DESTINATION_ID)
OUTCOME_FLAGS = {"booking": BOOKING, "click": CLICK}

# Only available after the results page is shown, so absent from the unlabelled log.
OUTCOME_COLUMNS = (POSITION, CLICK, "gross_bookings_usd", BOOKING)

# Columns in which the site logs 0 for "unknown".
ZERO_MEANS_UNKNOWN = (
    STARS,
    "prop_review_score",
    "prop_log_historical_price",
    "price_usd",
    "visitor_hist_adr_usd",
)

COMPETITOR_SLOTS = range(1, 9)
DESTINATION_ID_LIMIT = 100_000


def _struct(columns: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_COMPETITOR_FIELDS = {
    "rate": IntegerType(),
    "inv": IntegerType(),
    "rate_percent_diff": DoubleType(),
}

LABELLED_LOG_SCHEMA = _struct(
    {
        SEARCH_ID: LongType(),
        "date_time": TimestampNTZType(),
        "site_id": LongType(),
        "visitor_location_country_id": LongType(),
        "visitor_hist_starrating": DoubleType(),
        "visitor_hist_adr_usd": DoubleType(),
        COUNTRY_ID: LongType(),
        HOTEL_ID: LongType(),
        STARS: IntegerType(),
        "prop_review_score": DoubleType(),
        "prop_brand_bool": IntegerType(),
        "prop_location_score1": DoubleType(),
        "prop_location_score2": DoubleType(),
        "prop_log_historical_price": DoubleType(),
        POSITION: IntegerType(),
        "price_usd": DoubleType(),
        "promotion_flag": IntegerType(),
        DESTINATION_ID: LongType(),
        "srch_length_of_stay": IntegerType(),
        "srch_booking_window": IntegerType(),
        "srch_adults_count": IntegerType(),
        "srch_children_count": IntegerType(),
        "srch_room_count": IntegerType(),
        "srch_saturday_night_bool": IntegerType(),
        "srch_query_affinity_score": DoubleType(),
        "orig_destination_distance": DoubleType(),
        DISPLAY_MODE: IntegerType(),
        **{
            f"comp{slot}_{field}": data_type
            for slot in COMPETITOR_SLOTS
            for field, data_type in _COMPETITOR_FIELDS.items()
        },
        CLICK: IntegerType(),
        "gross_bookings_usd": DoubleType(),
        BOOKING: IntegerType(),
    }
)

UNLABELLED_LOG_SCHEMA = StructType(
    [field for field in LABELLED_LOG_SCHEMA if field.name not in OUTCOME_COLUMNS]
)

DELIVERED_LINES_SCHEMA = _struct(
    {
        "line_id": LongType(),
        "file_name": StringType(),
        "line_no": IntegerType(),
        IS_TEST: BooleanType(),
        "received_at": TimestampNTZType(),
        "raw_line": StringType(),
    }
)

# One row per node of a tree ensemble. Single-output models may omit class_no.
TREE_NODES_SCHEMA = _struct(
    {
        "node_id": LongType(),
        "tree_no": IntegerType(),
        "class_no": IntegerType(),
        "node_no": IntegerType(),
        "is_leaf": BooleanType(),
        "feature": StringType(),
        "threshold": DoubleType(),
        "left_values": ArrayType(LongType()),
        "missing_left": BooleanType(),
        "left_no": IntegerType(),
        "right_no": IntegerType(),
        "gain": DoubleType(),
        "cover": LongType(),
        "leaf_value": DoubleType(),
    }
)


def log_schema(labelled: bool) -> StructType:
    """Return the schema of the labelled or unlabelled log."""
    return LABELLED_LOG_SCHEMA if labelled else UNLABELLED_LOG_SCHEMA


def schema_differences(actual: StructType, expected: StructType) -> list[str]:
    """Return a message for each missing column, unexpected column or type mismatch."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    return [
        f"{name}: expected {expected_types.get(name, 'no such column')}, found {actual_types.get(name, 'no such column')}"
        for name in {**expected_types, **actual_types}
        if expected_types.get(name) != actual_types.get(name)
    ]
