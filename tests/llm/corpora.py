"""Small test corpora. All text in this folder is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgerank.session import create_small_df
from lodgerank.sources.tables import table_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = "row key draw block bitmap place version row_no anchor ordinary digest rare first width a.b".split()

_SYLLABLES = {
    "aa": "ka lo mi tu ne ra so pi".split(),
    "bb": "sch ung ein ver ü ß keit zu".split(),
    "cc": "да не ко ли сто про вы".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate random words in one of three synthetic languages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.getrandbits(32)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text``, ``lang`` and ``source``. Omitted fields are null."""
    return create_small_df(spark, rows, DOCUMENTS_SCHEMA).repartition(num_partitions)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential ids starting at 0."""
    return documents(spark, enumerate(texts))


def with_conflicting_columns(docs_df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a column with the literal 'mine' for every internal column name and each of ``extra_names``."""
    return docs_df.withColumns(
        {name: F.lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *extra_names)}
    )


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    """Assert that columns added by ``with_conflicting_columns`` under internal names appear once each, unchanged."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert {
        tuple(row)
        for row in result_df.select(
            *(f"`{name}`" for name in INTERNAL_COLUMN_NAMES)
        ).collect()
    } == {("mine",) * len(INTERNAL_COLUMN_NAMES)}


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def read_sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the text tables and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(table_path(data_dir, table)).to_table(table)
        return connection.sql(query).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
