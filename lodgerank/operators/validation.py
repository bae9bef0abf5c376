"""Data-quality rules and queries for the rows that violate them.

Every rule checks the values associated with a key, so all rules share one scan of the logs: each row is exploded
into one row per rule, counted by key and value, and then aggregated per key and per rule. Every step uses partial
aggregation, so a very large search or a frequent hotel does not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgerank.operators.rates import outcome_counts
from lodgerank.operators.stacking import stack_logs
from lodgerank.schema import (
    BOOKING,
    CLICK,
    COUNTRY_ID,
    DESTINATION_ID,
    DESTINATION_ID_LIMIT,
    HOTEL_ID,
    IS_TEST,
    DISPLAY_MODE,
    POSITION,
    SEARCH_ID,
    STARS,
)
from lodgerank.session import create_small_df

HOTEL_ATTRIBUTES = {"stars": STARS, "countries": COUNTRY_ID}

# Rule scopes: the labelled log only, each log separately, or both logs combined.
LABELLED = ("train",)
EACH = ("train", "test")
BOTH = ("both",)

# Aggregates over a key's distinct values that rule expressions can reference.
_SUMMARY_AGGREGATES = {
    "pairs": "count(*)",
    "repeated": "count_if(rows > 1)",
    "rows": "sum(rows)",
    "rows_without": "sum(if(value IS NULL, rows, 0))",
    "varies": "min(value) < max(value)",
    "bits": "bit_or(value)",
    "in_both_logs": "bit_or(logs) = 3",
    "logs_differ": "bool_or(value IS NOT NULL AND logs != 3)",
}


@dataclass(frozen=True)
class ValidationRule:
    """A data-quality check on ``key`` and ``value``, which are integer SQL expressions over a log row.

    ``checked`` and ``violations`` are SQL expressions over ``key`` and its summary aggregates, summed across keys.
    A rule that is not ``per_key`` only needs totals over all key-value pairs, which avoids a shuffle.
    """

    name: str
    logs: tuple[str, ...]
    key: str
    value: str
    checked: str
    violations: str
    per_key: bool = False

    @classmethod
    def for_keys(
        cls, name: str, logs: tuple[str, ...], key: str, value: str, violation: str
    ) -> ValidationRule:
        """Create a per-key rule. The ``violation`` predicate is true for failing keys and null for skipped ones."""
        return cls(
            name,
            logs,
            key,
            value,
            f"int(({violation}) IS NOT NULL)",
            f"int(({violation}) IS TRUE)",
            per_key=True,
        )

    @classmethod
    def once_per_search(
        cls, name: str, logs: tuple[str, ...], column: str
    ) -> ValidationRule:
        """Create a uniqueness rule that checks each (search, ``column`` value) pair for duplicate rows."""
        return cls(name, logs, SEARCH_ID, column, "pairs", "repeated")

    @classmethod
    def never_missing(cls, logs: tuple[str, ...], column: str) -> ValidationRule:
        """Create a row-level not-null rule named after ``column``."""
        return cls(
            column, logs, "NULL", f"nvl2({column}, 0, NULL)", "rows", "rows_without"
        )


_LOGS_DIFFER_SQL = "if(in_both_logs, logs_differ, NULL)"
_OUTCOME_BITS = f"if({BOOKING} = 1, 2, 0) + if({CLICK} = 1, 1, 0)"

SANITY_RULES = (
    ValidationRule.once_per_search("hotel_once", EACH, HOTEL_ID),
    ValidationRule.once_per_search("position_once", LABELLED, POSITION),
    ValidationRule.for_keys(
        "one_display_mode", EACH, SEARCH_ID, DISPLAY_MODE, "varies"
    ),
    ValidationRule.for_keys("one_country", EACH, SEARCH_ID, COUNTRY_ID, "varies"),
    ValidationRule.for_keys(
        "booking_has_click",
        LABELLED,
        SEARCH_ID,
        _OUTCOME_BITS,
        "if(bits >= 2, bits = 2, NULL)",
    ),
    ValidationRule.for_keys(
        "destination_range",
        EACH,
        DESTINATION_ID,
        "NULL",
        f"key < 0 OR key >= {DESTINATION_ID_LIMIT}",
    ),
    ValidationRule.for_keys("same_stars", BOTH, HOTEL_ID, STARS, _LOGS_DIFFER_SQL),
    ValidationRule.for_keys(
        "same_country", BOTH, HOTEL_ID, COUNTRY_ID, _LOGS_DIFFER_SQL
    ),
)


def validate_logs(
    labelled_df: DataFrame,
    unlabelled_df: DataFrame,
    rules: Sequence[ValidationRule] = SANITY_RULES,
) -> DataFrame:
    """Return the checked and violation counts per ``log_name`` and ``rule_name``, even for empty logs."""
    counts_df = _summarise_by_rule(
        stack_logs(labelled_df, unlabelled_df), rules
    ).selectExpr(
        "CASE log_no WHEN 1 THEN 'train' WHEN 2 THEN 'test' ELSE 'both' END",
        _rule_case_sql([f"'{rule.name}'" for rule in rules]),
        _rule_case_sql([rule.checked for rule in rules]),
        _rule_case_sql([rule.violations for rule in rules]),
    )
    default_rows = (
        (log_name, rule.name, 0, 0) for rule in rules for log_name in rule.logs
    )
    schema = "log_name string, rule_name string, checked long, violations long"
    return (
        create_small_df(labelled_df.sparkSession, default_rows, schema)
        .union(counts_df)
        .groupBy("log_name", "rule_name")
        .agg(F.sum("checked").alias("checked"), F.sum("violations").alias("violations"))
        .withColumn("passed", F.col("violations") == 0)
    )


def count_required_nulls(
    log_df: DataFrame, required_cols: Sequence[str]
) -> dict[str, int]:
    """Return the null count of each required column that contains nulls."""
    null_counts = log_df.selectExpr(
        *(f"count(*) - count({name}) AS {name}" for name in required_cols)
    ).first()
    return {name: count for name, count in null_counts.asDict().items() if count}


def find_duplicates_within_search(log_df: DataFrame, column: str) -> DataFrame:
    """Return the values of ``column`` duplicated within a search, with their row and distinct hotel counts."""
    hotel_counts_df = log_df.groupBy(
        SEARCH_ID, F.expr(f"bigint({column}) AS key_value"), HOTEL_ID
    ).count()
    return (
        hotel_counts_df.groupBy(SEARCH_ID, "key_value")
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("hotels"))
        .filter("row_count > 1")
    )


def find_ambiguous_keys(
    df: DataFrame, key: str, dependent_col: str, count_col: str
) -> DataFrame:
    """Return outcome counts per key and dependent value, for keys that map to multiple values.

    ``count_col`` holds the number of distinct values per key. Each window partition has one row per value, so
    ``dependent_col`` should be a low-cardinality column such as country.
    """
    distinct_count = F.count("*").over(Window.partitionBy(key))
    return (
        outcome_counts(df, key, dependent_col)
        .withColumn(count_col, distinct_count)
        .filter(F.col(count_col) > 1)
    )


def _summarise_by_rule(
    logs_df: DataFrame, rules: Sequence[ValidationRule]
) -> DataFrame:
    """Aggregate by ``rule_no``, ``log_no`` and ``key``. ``log_no`` is a bitmask: 1 = train, 2 = test, 3 = both."""
    log_bit_sql = f"if({IS_TEST}, 2, 1)"
    log_no_by_scope = {
        LABELLED: f"if({IS_TEST}, NULL, 1)",
        EACH: log_bit_sql,
        BOTH: "3",
    }
    is_per_key = F.col("rule_no").isin(
        [i for i, rule in enumerate(rules) if rule.per_key]
    )
    return (
        logs_df.withColumn("rule_no", F.explode(F.lit(list(range(len(rules))))))
        .selectExpr(
            "rule_no",
            f"{_rule_case_sql([log_no_by_scope[rule.logs] for rule in rules])} AS log_no",
            f"bigint({_rule_case_sql([rule.key for rule in rules])}) AS key",
            f"bigint({_rule_case_sql([rule.value for rule in rules])}) AS value",
            f"{log_bit_sql} AS logs",
        )
        .filter("log_no IS NOT NULL")
        .groupBy("rule_no", "log_no", "key", "value")
        .agg(F.count("*").alias("rows"), F.bit_or("logs").alias("logs"))
        .groupBy("rule_no", "log_no", F.when(is_per_key, F.col("key")).alias("key"))
        .agg(*(F.expr(sql).alias(name) for name, sql in _SUMMARY_AGGREGATES.items()))
    )


def _rule_case_sql(exprs: Sequence[str]) -> str:
    """Build a SQL CASE expression that selects from ``exprs`` by ``rule_no``."""
    return f"CASE rule_no {' '.join(f'WHEN {i} THEN {sql}' for i, sql in enumerate(exprs))} END"
