"""Tests for listing and running jobs from the command line."""

from __future__ import annotations

from lodgerank.__main__ import main
from lodgerank.catalogue import discover_jobs
from lodgerank.sources.outputs import Outputs


def test_every_job_is_listed(capsys):
    main([])
    listing = capsys.readouterr().out
    assert [name for name in discover_jobs() if name not in listing] == []


def test_job_accepts_options_and_writes_result(spark, data_dir, tmp_path, capsys):
    main(["sample_impressions", data_dir, "--size", "7", "--out-dir", str(tmp_path)])
    assert "sample_no" in capsys.readouterr().out
    assert Outputs.of(spark, "test", tmp_path)["result"].read().count() == 7
