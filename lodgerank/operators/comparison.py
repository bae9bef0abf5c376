"""Compare two logs by shared ids, attribute consistency and overlapping impressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgerank.operators.lookup import many_to_many_join
from lodgerank.operators.ranking import deduplicate_impressions, deduplicate_full_rows
from lodgerank.operators.stacking import stack_logs
from lodgerank.schema import (
    DESTINATION_ID,
    HOTEL_ID,
    IMPRESSION_KEY,
    IS_TEST,
    SEARCH_ID,
)
from lodgerank.session import create_small_df
from lodgerank.sources.scratch import materialize

# Columns that identify a search independently of its id.
SEARCH_FINGERPRINT = ("date_time", "site_id", DESTINATION_ID)


def flag_membership(stacked_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns`` in stacked logs, flagged ``in_first`` and ``in_second``."""
    return stacked_df.groupBy(*columns).agg(
        F.expr(f"bool_or(NOT {IS_TEST}) AS in_first"),
        F.expr(f"bool_or({IS_TEST}) AS in_second"),
    )


def compare_sets(
    stacked_df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Count each key's distinct attribute combinations that are ``in_first``, ``in_second`` and ``in_both``."""
    return (
        flag_membership(stacked_df, [key, *attributes])
        .groupBy(key)
        .agg(
            F.count_if("in_first").alias("in_first"),
            F.count_if("in_second").alias("in_second"),
            F.count_if(F.col("in_first") & F.col("in_second")).alias("in_both"),
        )
    )


def compare_shared_keys(
    stacked_df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return ``compare_sets`` for the keys in both logs, with an ``agree`` flag for equal attribute sets."""
    shared_df = compare_sets(stacked_df, key, attributes).filter(
        "in_first > 0 AND in_second > 0"
    )
    return shared_df.withColumn(
        "agree", F.expr("in_both = in_first AND in_both = in_second")
    )


def compare_attribute_values(
    stacked_df: DataFrame, key: str, attributes: Mapping[str, str]
) -> DataFrame:
    """Return ``train_<name>`` and ``test_<name>`` value arrays and a ``<name>_agree`` flag for keys in both logs.

    Intended for low-cardinality attributes such as star rating. ``compare_shared_keys`` handles any cardinality.
    """
    split_flags = {"train": "in_first", "test": "in_second"}
    value_aggs = (
        F.expr(
            f"sort_array(collect_set({column}) FILTER (WHERE {flag})) AS {split}_{name}"
        )
        for name, column in attributes.items()
        for split, flag in split_flags.items()
    )
    is_shared = F.expr("bool_or(in_first) AND bool_or(in_second) AS shared")
    values_df = (
        flag_membership(stacked_df, [key, *attributes.values()])
        .groupBy(key)
        .agg(*value_aggs, is_shared)
    )
    agreement_cols = {
        f"{name}_agree": F.expr(f"train_{name} = test_{name}") for name in attributes
    }
    return values_df.filter("shared").drop("shared").withColumns(agreement_cols)


def key_coverage(
    first_df: DataFrame, second_df: DataFrame, id_kinds: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count the distinct ids in each log and in both, per ``kind``. An id is one or more integer columns."""
    width = max(map(len, id_kinds.values()))
    fields = [f"part_{i}" for i in range(width)]

    def build_id_struct(columns: Sequence[str]) -> Column:
        padded = [*columns, *["0"] * (width - len(columns))]
        return F.expr(
            f"struct({', '.join(f'bigint({value}) AS {field}' for value, field in zip(padded, fields))})"
        )

    ids_df = stack_logs(first_df, second_df).select(
        IS_TEST, F.posexplode(F.array(*map(build_id_struct, id_kinds.values())))
    )
    # One row per id kind, so this is safe to broadcast.
    counts_df = compare_sets(ids_df.select(IS_TEST, "pos", "col.*"), "pos", fields)
    kinds_df = create_small_df(
        first_df.sparkSession, enumerate(id_kinds), "pos int, kind string"
    )
    return kinds_df.join(F.broadcast(counts_df), "pos", "left").drop("pos").fillna(0)


def count_unseen_ids(
    seen_df: DataFrame, new_df: DataFrame, id_kinds: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count the distinct ids in ``new_df`` that are missing from ``seen_df``, per id kind."""
    return key_coverage(seen_df, new_df, id_kinds).selectExpr(
        "kind AS id_kind",
        "in_first AS seen_ids",
        "in_second AS new_ids",
        "in_second - in_both AS unseen_ids",
        "try_divide(in_second - in_both, in_second) AS unseen_share",
    )


def overlapping_impressions(
    log_df: DataFrame, archive_df: DataFrame, id_offset: int
) -> DataFrame:
    """Return the archive impressions whose key is in ``log_df`` after subtracting ``id_offset`` from the search id.

    The result uses the log's search id and adds ``archive_srch_id`` and ``same_context``, which is
    false when the ids match but the search fingerprints differ.
    """
    context = F.struct(*SEARCH_FINGERPRINT)
    log_keys_df = deduplicate_impressions(log_df).select(
        *IMPRESSION_KEY, context.alias("logged_context")
    )
    shifted_df = archive_df.withColumns(
        {
            "archive_srch_id": F.col(SEARCH_ID),
            SEARCH_ID: F.try_subtract(F.col(SEARCH_ID), F.lit(id_offset)),
        }
    )
    matched_df = deduplicate_full_rows(shifted_df).join(
        log_keys_df, list(IMPRESSION_KEY)
    )
    return matched_df.withColumn(
        "same_context", context == F.col("logged_context")
    ).drop("logged_context")


def search_id_offsets(log_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Join impressions on hotel and search fingerprint, and count ``matches`` and ``searches`` per search id offset."""
    join_keys = (HOTEL_ID, *SEARCH_FINGERPRINT)
    archive_keys_df = deduplicate_impressions(archive_df).select(
        *join_keys, F.col(SEARCH_ID).alias("archive_srch_id")
    )
    log_keys_df = deduplicate_impressions(log_df).select(*join_keys, SEARCH_ID)
    return (
        many_to_many_join(
            materialize(log_keys_df), materialize(archive_keys_df), join_keys
        )
        .groupBy(F.expr(f"archive_srch_id - {SEARCH_ID} AS id_offset"), SEARCH_ID)
        .count()
        .groupBy("id_offset")
        .agg(F.sum("count").alias("matches"), F.count("*").alias("searches"))
    )
