"""Tests that the sorted log is written with a bounded number of rows per task."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from lodgerank.plans.datasets import query_groups


@pytest.mark.usefixtures("small_tasks")
def test_large_log_is_written_to_more_files_without_splitting_searches(
    spark, awkward_dir, tmp_path
):
    query_groups(spark, awkward_dir, tmp_path)
    ids_per_file = [
        pq.read_table(path)["srch_id"].to_pylist()
        for path in sorted(tmp_path.glob("impressions/*/*.parquet"))
    ]
    search_ids = [search_id for ids in ids_per_file for search_id in ids]
    assert len(ids_per_file) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert search_ids == sorted(search_ids) and sum(
        len(set(ids)) for ids in ids_per_file
    ) == len(set(search_ids))
