"""Versioned storage for job outputs.

Each output is a folder of numbered versions, of which the latest committed one is current. A rerun
replaces an output by committing a new version. Unlike overwriting in place, this leaves the
previous result intact if the run fails partway, and readers never see a partial table.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from lodgerank.session import run_concurrently
from lodgerank.sources.folders import Folder
from lodgerank.sources.scratch import get_checkpoint_root

logger = logging.getLogger(__name__)

_VERSION_PREFIX = "version-"
_RUN_FILE = "run.json"


@dataclass(frozen=True)
class Output:
    """A single named, versioned job output."""

    folder: Folder

    def current_path(self) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        versions = (
            self.folder / name for name in reversed(self.folder.names(_VERSION_PREFIX))
        )
        return next(
            (version.path for version in versions if version.holds("_SUCCESS")), None
        )

    def publish(self, writer: DataFrameWriter) -> str:
        """Save the next version using a configured writer and return its path."""
        version_numbers = [
            int(name.removeprefix(_VERSION_PREFIX))
            for name in self.folder.names(_VERSION_PREFIX)
        ]
        path = (
            self.folder / f"{_VERSION_PREFIX}{max(version_numbers, default=0) + 1:08d}"
        ).path
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            path
        )
        logger.info("wrote %s", path)
        return path

    def write(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Publish ``df`` as Parquet and read it back."""
        path = self.publish(df.write.format("parquet").partitionBy(*partition_by))
        written_df = self.folder.spark.read.schema(df.schema).parquet(path)
        return written_df.selectExpr(*df.columns) if partition_by else written_df

    def read(self) -> DataFrame:
        """Read the current version of a Parquet output."""
        path = self.current_path()
        if path is None:
            raise FileNotFoundError(f"no finished version in {self.folder.path}")
        return self.folder.spark.read.parquet(path)

    def read_or_build(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the committed output, or build and write it if missing, so restarted runs skip completed stages."""
        return self.read() if self.current_path() else self.write(build())


@dataclass(frozen=True)
class Outputs:
    """The folder containing all outputs of a job."""

    folder: Folder

    @classmethod
    def of(cls, spark: SparkSession, job_name: str, out_dir: str | None) -> Outputs:
        """Return outputs in ``out_dir``, defaulting to a new folder named after the job under the checkpoint root."""
        return cls(
            Folder(spark, str(out_dir))
            if out_dir
            else get_checkpoint_root(spark).fresh(job_name)
        )

    def __getitem__(self, name: str) -> Output:
        return Output(self.folder / name)

    def within(self, name: str) -> Outputs:
        """Return outputs scoped to a subfolder, for one part of the job."""
        return Outputs(self.folder / name)

    def write_all(self, table_builders: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Build and publish independent tables concurrently."""

        def write_table(name: str) -> None:
            self[name].write(table_builders[name]())

        run_concurrently(
            self.folder.spark, *(partial(write_table, name) for name in table_builders)
        )

    def report(self, name: str, summary_df: DataFrame) -> DataFrame:
        """Publish and log a summary. Logging collects it, so its size must be bounded, e.g. one row per split."""
        written_df = self[name].write(summary_df)
        if logger.isEnabledFor(logging.INFO):
            for row in written_df.collect():
                logger.info("%s: %s", name, row.asDict())
        return written_df

    def claim(self, run_config: Mapping[str, Any]) -> None:
        """Record the run config for this folder, or raise ``ValueError`` if it conflicts with the saved one."""
        run_config = json.loads(json.dumps(run_config))
        if not self.folder.holds(_RUN_FILE):
            self.folder.write_json(_RUN_FILE, run_config)
            return
        saved_config = self.folder.read_json(_RUN_FILE)
        changed_keys = [
            key for key in run_config if saved_config.get(key) != run_config[key]
        ]
        if changed_keys:
            raise ValueError(
                f"{self.folder.path} holds a run with other {changed_keys}; use a new folder"
            )

    def claim_inputs(self, paths: Iterable[str], **settings: Any) -> None:
        """Call ``claim`` with the current input signatures and settings, so that stale stages are never reused."""
        self.claim(
            {
                "inputs": {
                    path: Folder(self.folder.spark, path).signature() for path in paths
                },
                **settings,
            }
        )
