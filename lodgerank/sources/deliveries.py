"""Validate raw lines from CSV deliveries and parse them into typed impressions.

Each line is skipped (empty or a header), rejected with a reason, or accepted. Validation is stricter than
Spark's CSV reader, which trims whitespace and accepts ``Infinity``, ``1d`` or a bare year, so that
malformed lines are quarantined rather than loaded with coerced values.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgerank.functions.columns import with_column_evaluated_once
from lodgerank.operators.groups import Grouping
from lodgerank.schema import (
    DELIVERED_LINES_SCHEMA,
    IMPRESSION_KEY,
    IS_TEST,
    LABELLED_LOG_SCHEMA,
    POSITION,
    SEARCH_ID,
    UNLABELLED_LOG_SCHEMA,
)

# Strings that the site logs for a missing value.
_NULL_MARKERS = ("NULL", "NaN", "")

_TIMESTAMP_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

# Accepted format for each type. Values must also cast successfully, which checks their range.
_TYPE_PATTERNS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "double": "-?[0-9]+(?:[.][0-9]+)?(?:[eE][-+]?[0-9]+)?",
    "timestamp_ntz": _TIMESTAMP_PATTERN,
}

# Digit counts are capped so that matching numbers cannot overflow. A single whole-line match against
# these patterns lets nearly all lines skip per-field validation.
_FAST_PATH_PATTERNS = {
    "int": "-?[0-9]{1,9}",
    "bigint": "-?[0-9]{1,18}",
    "double": "-?[0-9]{1,18}(?:[.][0-9]+)?",
    "timestamp_ntz": _TIMESTAMP_PATTERN,
}


def read_delivered_files(
    spark: SparkSession, path: str, labelled: bool, after_line_id: int = 0
) -> DataFrame:
    """Read raw CSV lines into ``schema.DELIVERED_LINES_SCHEMA``, numbered in arrival order."""
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "value AS raw_line",
        f"{not labelled} AS {IS_TEST}",
        "_metadata.file_path AS file_name",
        "cast(_metadata.file_modification_time AS timestamp_ntz) AS received_at",
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
    )
    with_line_no_df = Grouping(("file_name",)).number(lines_df, ["place"], "line_no")
    with_line_id_df = Grouping().number(
        with_line_no_df, ["received_at", "file_name", "line_no"], "line_id"
    )
    return with_line_id_df.withColumn("line_id", F.col("line_id") + after_line_id).to(
        DELIVERED_LINES_SCHEMA
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Drop empty lines and headers, and add a ``fault`` column with the validation error (null if valid)."""
    data_lines_df = lines_df.filter(
        ~F.col("raw_line").isin("", "\r")
        & ~F.col("raw_line").startswith(f"{SEARCH_ID},")
    )
    line = _text()
    search_time = F.substring_index(
        F.substring_index(line, ",", LABELLED_LOG_SCHEMA.names.index("date_time") + 1),
        ",",
        -1,
    )
    matches_pattern = _dispatch_by_schema(
        lambda schema: line.rlike(_fast_path_line_pattern(schema))
    )
    passes_fast_path = (
        matches_pattern & search_time.try_cast("timestamp_ntz").isNotNull()
    )
    return with_column_evaluated_once(
        data_lines_df,
        "fault",
        F.when(~passes_fast_path, _validation_error(F.split(line, ","))),
    )


def parse_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Parse valid lines into the labelled log's typed columns, keeping ``line_id`` and ``is_test``."""
    line = F.when(F.col(IS_TEST), _with_empty_outcomes(_text())).otherwise(_text())
    parsed = F.from_csv(
        F.replace(line, F.lit("NaN")),
        LABELLED_LOG_SCHEMA.toDDL(),
        {"nullValue": "NULL", "mode": "FAILFAST"},
    )
    return with_column_evaluated_once(
        validated_df.filter("fault IS NULL"), "typed", parsed
    ).select("line_id", IS_TEST, "typed.*")


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return each invalid raw line with its source file, line number and validation error.

    ``reason`` is the first failed check, in the order ``field_count``, ``bad_value``, ``missing_key``.
    """
    return validated_df.filter("fault IS NOT NULL").select(
        "line_id", "file_name", "line_no", "fault.*", "raw_line"
    )


def _text() -> Column:
    return F.expr(
        r"if(endswith(raw_line, '\r'), left(raw_line, length(raw_line) - 1), raw_line)"
    )


def _dispatch_by_schema(build_expr: Callable[[StructType], Column]) -> Column:
    return F.when(F.col(IS_TEST), build_expr(UNLABELLED_LOG_SCHEMA)).otherwise(
        build_expr(LABELLED_LOG_SCHEMA)
    )


def _with_empty_outcomes(unlabelled_line: Column) -> Column:
    """Pad a line to the labelled schema with empty fields for position (mid-line) and the other outcomes (at the end)."""
    position_index = LABELLED_LOG_SCHEMA.names.index(POSITION)
    head, tail = (
        F.substring_index(unlabelled_line, ",", count)
        for count in (position_index, position_index - len(UNLABELLED_LOG_SCHEMA))
    )
    return F.concat(
        head,
        F.lit(",,"),
        tail,
        F.lit("," * (len(LABELLED_LOG_SCHEMA) - len(UNLABELLED_LOG_SCHEMA) - 1)),
    )


def _fast_path_line_pattern(schema: StructType) -> str:
    field_patterns = (
        (
            _FAST_PATH_PATTERNS[field.dataType.simpleString()],
            *(() if field.name in IMPRESSION_KEY else _NULL_MARKERS),
        )
        for field in schema
    )
    return (
        r"\A"
        + ",".join(f"(?:{'|'.join(alternatives)})" for alternatives in field_patterns)
        + r"\z"
    )


def _validation_error(fields: Column) -> Column:
    names = F.split(
        _dispatch_by_schema(lambda schema: F.lit(",".join(schema.names))), ","
    )
    types = F.split(
        _dispatch_by_schema(
            lambda schema: F.lit(
                ",".join(field.dataType.simpleString() for field in schema)
            )
        ),
        ",",
    )

    def find_first_flagged_column(flags: Column) -> Column:
        return F.get(names, (F.array_position(flags, True) - 1).cast("int"))

    def build_error(reason: str, column_name: Column) -> Column:
        return F.struct(
            F.lit(reason).alias("reason"),
            F.size(fields).alias("fields_found"),
            column_name.alias("bad_column"),
        )

    def is_missing_key(text: Column, name: Column) -> Column:
        return name.isin(*IMPRESSION_KEY) & text.isin(*_NULL_MARKERS)

    invalid_column = find_first_flagged_column(
        F.zip_with(
            fields, types, lambda text, type_name: ~_is_valid_for_type(text, type_name)
        )
    )
    missing_key_column = find_first_flagged_column(
        F.zip_with(fields, names, is_missing_key)
    )
    return (
        F.when(
            F.size(fields) != F.size(names),
            build_error("field_count", F.lit(None).cast("string")),
        )
        .when(invalid_column.isNotNull(), build_error("bad_value", invalid_column))
        .when(
            missing_key_column.isNotNull(),
            build_error("missing_key", missing_key_column),
        )
    )


def _is_valid_for_type(text: Column, type_name: Column) -> Column:
    is_valid = F.when(text.isin(*_NULL_MARKERS), True)
    for candidate_type, pattern in _TYPE_PATTERNS.items():
        value = text.try_cast(candidate_type)
        in_range = (
            F.abs(value) < float("inf")
            if candidate_type == "double"
            else value.isNotNull()
        )
        is_valid = is_valid.when(
            type_name == candidate_type, text.rlike(rf"\A{pattern}\z") & in_range
        )
    return is_valid
