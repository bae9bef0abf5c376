"""Streaming results match batch results regardless of arrival order, failures and restarts."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lodgerank import limits
from lodgerank.catalogue import discover_jobs
from lodgerank.plans.sql import load_statement
from lodgerank.session import session_settings, create_small_df
from lodgerank.sources import tables
from lodgerank.sources.folders import Folder
from lodgerank.sources.keyed_table import KeyedTable
from lodgerank.sources.outputs import Outputs
from lodgerank.streaming import monitors
from lodgerank.streaming.change_log import ChangeLog
from lodgerank.streaming.runner import StreamRunner
from tests.support import assert_same_table, expected_table, rows

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_replay_of_uncommitted_batch_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    original_run = StreamRunner.run
    written_batch_ids = []

    def run_and_fail_once(runner, changes, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            written_batch_ids.append(batch_id)
            if written_batch_ids == [0, 1]:
                raise ConnectionError("stopped by the test")

        original_run(runner, changes, write_then_fail)

    monkeypatch.setattr(StreamRunner, "run", run_and_fail_once)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        STREAMING_JOBS[name](spark, awkward_dir, tmp_path)
    assert_same_table(
        STREAMING_JOBS[name](spark, awkward_dir, tmp_path),
        expected_table(load_statement(name), awkward_dir),
    )
    assert written_batch_ids == [0, 1, 1, 2]

    if name == "stream_ingest_impressions":
        quarantine = ChangeLog(
            Folder(spark, str(tmp_path)) / "quarantine", ("line_id",)
        )
        assert_same_table(
            quarantine.read(),
            expected_table(load_statement("ingest_quarantine"), awkward_dir),
        )


def test_restart_handles_late_and_duplicate_rows(spark, awkward_dir, tmp_path):
    log_df = tables.read_labelled_log(spark, awkward_dir)
    input_dir = str(tmp_path / "inbox")
    runner = StreamRunner(Outputs.of(spark, "test", tmp_path / "out"))
    for batch_df in (log_df.filter("position > 2"), log_df.filter("position <= 4")):
        batch_df.write.mode("append").parquet(input_dir)
        result_df = monitors.search_quality(
            spark.readStream.schema(log_df.schema).parquet(input_dir), runner
        )
    assert_same_table(
        result_df, expected_table(load_statement("stream_search_ndcg"), awkward_dir)
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def add_part_files(
    source_dir: str, data_dir: Path, num_parts: int, part_ids: range
) -> None:
    """Write the selected part files of each table to its directory, with backdated modification times."""
    for name in tables.SCHEMAS:
        table = pq.read_table(tables.table_path(source_dir, name))
        table_dir = Path(tables.table_path(data_dir, name))
        table_dir.mkdir(parents=True, exist_ok=True)
        for part_id in range(num_parts) if name == tables.RANKER else part_ids:
            pq.write_table(
                table.take(list(range(part_id, len(table), num_parts))),
                table_dir / f"{part_id}.parquet",
            )
            os.utime(table_dir / f"{part_id}.parquet", (1e9 - part_id * 1e7,) * 2)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_restart_processes_new_files(spark, awkward_dir, tmp_path, name):
    for part_id in range(2):
        add_part_files(awkward_dir, tmp_path / "data", 2, range(part_id, part_id + 1))
        result_df = STREAMING_JOBS[name](spark, tmp_path / "data", tmp_path / "out")
        assert_same_table(
            result_df, expected_table(load_statement(name), tmp_path / "data")
        )
    assert not (tmp_path / "out" / "inbox").exists()


def test_max_batch_bytes_limits_micro_batch_size(spark, awkward_dir, tmp_path):
    add_part_files(awkward_dir, tmp_path / "data", 8, range(8))
    with session_settings(spark, {limits.MAX_BATCH_BYTES.key: "1"}):
        STREAMING_JOBS["stream_daily_position_rates"](
            spark, tmp_path / "data", tmp_path / "out"
        )
    assert len(list(tmp_path.glob("out/checkpoint/commits/[0-9]*"))) == 8


def test_restart_rejects_modified_single_file_input(
    spark, awkward_dir, data_dir, tmp_path
):
    job = STREAMING_JOBS["stream_daily_position_rates"]
    path = tables.table_path(tmp_path, tables.LABELLED)
    shutil.copyfile(tables.table_path(awkward_dir, tables.LABELLED), path)
    job(spark, tmp_path, tmp_path / "out")
    shutil.copyfile(tables.table_path(data_dir, tables.LABELLED), path)
    with pytest.raises(ValueError, match="inputs"):
        job(spark, tmp_path, tmp_path / "out")


def test_snapshot_supersedes_earlier_batches(spark, tmp_path):
    table = ChangeLog(Folder(spark, str(tmp_path)), ("key",), snapshot_every=2)
    for batch_id, keys in [(0, "ab"), (1, "bc"), (1, "bc"), (2, "ad")]:
        table.upsert(
            create_small_df(
                spark, [(key, batch_id) for key in keys], "key string, changed bigint"
            ),
            batch_id,
        )
    assert rows(table.read()) == [("a", 2), ("b", 1), ("c", 1), ("d", 2)]
    assert not any("batch-000000000000" in path for path in table.read().inputFiles())


@pytest.mark.usefixtures("small_limits")
@pytest.mark.parametrize("first_key", [0, 2**60])
def test_merge_reads_and_rewrites_only_affected_files(spark, tmp_path, first_key):
    table = KeyedTable(Folder(spark, str(tmp_path)), ("key",))
    files_read = []

    def sum_totals(updates_df, existing_df):
        files_read.append(set(existing_df.inputFiles()))
        return (
            updates_df.union(existing_df)
            .groupBy("key")
            .agg(F.sum("total").alias("total"))
        )

    keys = range(first_key, first_key + 900_000, 1000)
    table.merge(
        create_small_df(spark, [(key, 1) for key in keys], "key long, total long"),
        0,
        lambda df, _: df,
    )
    initial_files = set(table.read().inputFiles())
    for _ in range(2):
        table.merge(
            create_small_df(
                spark, [(keys[0], 5), (keys[1] + 1, 7), (-9, 9)], "key long, total long"
            ),
            1,
            sum_totals,
        )

    assert dict(table.read().collect()) == dict.fromkeys(keys, 1) | {
        keys[0]: 6,
        keys[1] + 1: 7,
        -9: 9,
    }
    assert (
        len(initial_files) == 3
        and files_read == [initial_files - set(table.read().inputFiles())]
        and len(files_read[0]) == 1
    )
