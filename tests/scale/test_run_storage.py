"""Tests that the end-to-end run reads compressed logs and writes zstd-compressed stage outputs."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from lodgerank.plans import ranking_run
from lodgerank.sources import tables


def test_stage_outputs_use_zstd_and_session_config_is_restored(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def abort_run(logs):
        raise ConnectionError("stopped by the test")

    for table_name in (tables.LABELLED, tables.UNLABELLED):
        writer = tables.read_table(spark, awkward_dir, table_name).write.options(
            header=True, compression="gzip"
        )
        writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(
            str(tmp_path / f"{table_name}.csv")
        )
    monkeypatch.setattr(ranking_run, "_validate", abort_run)
    with pytest.raises(ConnectionError):
        ranking_run.rank_csv_logs(spark, str(tmp_path), str(tmp_path / "run"))
    file_metadata = [
        pq.read_metadata(path) for path in (tmp_path / "run").rglob("part-*.parquet")
    ]
    assert (
        sum(metadata.num_rows for metadata in file_metadata)
        == tables.read_stacked_logs(spark, awkward_dir).count()
    )
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    } == {"ZSTD"}
    assert spark.conf.get("spark.sql.parquet.compression.codec") == "snappy"
