"""Exact de-duplication behind a two-pass Bloom filter. Built-in functions only.

The first pass adds every text's hash to a counting Bloom filter and keeps, as a bitmap, the cells that were
hit twice. The second pass probes that bitmap. A hash with a cell that is not marked occurs once for certain,
so its row passes straight through. Only the other rows are shuffled and compared by their full hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgerank.llm.bloom import MAX_FILTER_BYTES, BloomFilter
from lodgerank.operators.groups import top_n_per_group
from lodgerank.operators.lookup import LookupTable, join_lookups
from lodgerank.sources.scratch import materialize

# White space that is not already a single space. Replacing only this spares a match per word.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def text_digest() -> Column:
    """SHA-256, in hex, of ``text`` with each run of ASCII white space as one space. Null is the empty text."""
    return F.sha2(
        F.regexp_replace(
            F.coalesce(F.col("text").cast("string"), F.lit("")),
            _IRREGULAR_WHITESPACE,
            " ",
        ),
        256,
    )


def build_duplicate_filter(
    digests: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> BloomFilter:
    """The first pass: a filter of at most ``max_bytes`` that holds every repeated ``text_sha256`` of a stored frame."""
    return BloomFilter.build(digests, "text_sha256", min_count=2, max_bytes=max_bytes)


def find_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when their ``text_digest`` is, so null equals empty, and texts of any length count whole.
    Exactly one row of each group is ``kept``: the one with the smallest ``doc_id``, null last, and any one of
    them if that row is repeated. Other columns are ignored. An empty frame gives an empty one.
    """
    row_no = F.monotonically_increasing_id().alias("row_no")
    digests = materialize(
        docs.select("doc_id", text_digest().alias("text_sha256"), row_no)
    )
    unique, suspects = build_duplicate_filter(digests, max_filter_bytes).split(digests)

    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_no")
    groups = suspects.groupBy("text_sha256").agg(
        F.min(place).alias("first"), F.count("*").alias("group_size")
    )
    grouped = join_lookups(suspects, LookupTable.build(groups, ["text_sha256"]))
    alone = unique.withColumns({"first": place, "group_size": F.lit(1).cast("long")})
    return alone.unionByName(grouped).selectExpr(
        "doc_id",
        "first.doc_id AS keep_id",
        "group_size",
        "row_no = first.row_no AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """The rows that ``find_copies`` keeps, with all their columns as they were.

    Each task passes on only its own first row of a group, so a giant group of copies is no hot key.
    """
    hashed = docs.select(F.struct("*").alias("row"), text_digest().alias("text_sha256"))
    unique, suspects = build_duplicate_filter(
        materialize(hashed.drop("row")), max_filter_bytes
    ).split(hashed)
    order = [F.asc_nulls_last("row.doc_id"), F.asc_nulls_last("row.text")]
    firsts = top_n_per_group(suspects, ["text_sha256"], order, 1, "place")
    return unique.select("row.*").union(firsts.select("row.*"))
