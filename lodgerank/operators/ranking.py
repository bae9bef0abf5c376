"""Group impressions by search, deduplicate them, and rank the hotels within each search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgerank.functions.columns import pack_columns, unpack_columns
from lodgerank.limits import MAX_SEARCH_ROWS
from lodgerank.operators.groups import Grouping, Order, top_n_per_group
from lodgerank.schema import HOTEL_ID, IS_TEST, POSITION, SEARCH_ID

NUM_RECOMMENDATIONS = 5

DISPLAYED_ORDER = (POSITION, HOTEL_ID)


def search_keys(df: DataFrame) -> tuple[str, ...]:
    """Return a search's key columns. Ids are only unique within a log, so stacked logs also need ``is_test``."""
    return (IS_TEST, SEARCH_ID) if IS_TEST in df.columns else (SEARCH_ID,)


def get_search_grouping(log_df: DataFrame) -> Grouping:
    """Return the per-search grouping. Measuring it reads one column and lets most jobs avoid a shuffle."""
    # A sort only compares full rows when the leading key ties, so put the search id before the is_test flag.
    return Grouping.measure(log_df, search_keys(log_df)[::-1], MAX_SEARCH_ROWS)


def deduplicate_impressions(
    log_df: DataFrame, grouping: Grouping | None = None
) -> DataFrame:
    """Drop duplicate impressions. Pass the search ``grouping`` to share the shuffle with later per-search steps."""
    return (grouping or Grouping(search_keys(log_df))).distinct(log_df, HOTEL_ID)


def deduplicate_full_rows(log_df: DataFrame) -> DataFrame:
    """Drop duplicate impressions for jobs that keep all columns.

    Twice as fast as ``deduplicate_impressions``, but prevents column pruning.
    """
    keys = [*search_keys(log_df), HOTEL_ID]
    return unpack_columns(pack_columns(log_df, keys).dropDuplicates(keys)).selectExpr(
        *log_df.columns
    )


def order_by_score(score: Column | str = "score") -> Order:
    """Return the ranking sort order: score descending, with ties broken by hotel id."""
    return (F.desc(score), HOTEL_ID)


def rank_hotels(
    df: DataFrame,
    grouping: Grouping,
    order: Order | None = None,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Add a 1-based rank within each search, ordered by descending ``score`` by default."""
    return grouping.number(df, order or order_by_score(), rank_col).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def top_hotels(
    df: DataFrame, score: Column | str = "score", n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return the top ``n`` impressions per search by score, with their ``rank_no``."""
    return top_n_per_group(df, search_keys(df), order_by_score(score), n, "rank_no")
