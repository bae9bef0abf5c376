"""Shared test helpers for running reference SQL in DuckDB and comparing tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from lodgerank.schema import IMPRESSION_KEY
from lodgerank.sources import tables


def expected_table(sql: str, data_dir: str | Path) -> pa.Table:
    """Run ``sql`` in DuckDB against the input tables in ``data_dir`` and return the result."""
    with duckdb.connect(config={"memory_limit": "4GB", "temp_directory": ""}) as conn:
        for name in tables.SCHEMAS:
            path = Path(tables.table_path(data_dir, name))
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).to_table(name)
        return conn.sql(sql).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order. Floats use a tolerance of 1e-9."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert (
                actual_col.to_pylist() == expected_col.to_pylist()
            ), f"values differ in {name}"


def _sort_table(table: pa.Table) -> pa.Table:
    fields = [field for field in table.schema if not pa.types.is_nested(field.type)]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def read_pandas(data_dir: str | Path, table_name: str) -> pd.DataFrame:
    """Read an impression table into pandas, deduplicated and sorted by search and hotel."""
    keys = list(IMPRESSION_KEY)
    return (
        pd.read_parquet(tables.table_path(data_dir, table_name))
        .drop_duplicates(keys)
        .sort_values(keys, ignore_index=True)
    )


def to_sorted_pandas(df: DataFrame, *keys: str) -> pd.DataFrame:
    """Convert a small DataFrame to pandas and sort it by ``keys``."""
    return df.toArrow().to_pandas().sort_values(list(keys), ignore_index=True)


def rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()))


def read_csv_lines(directory: str) -> list[str]:
    """Read the lines of all CSV part files in filename order, keeping only the first header."""
    parts = [
        path.read_text().splitlines()
        for path in sorted(Path(directory).glob("part-*.csv"))
    ]
    return parts[0][:1] + [line for part in parts for line in part[1:]]
