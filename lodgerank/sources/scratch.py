"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates lineage, protects against executor loss, and allows column pruning for
each reader. Cleanup only ever deletes folders allocated by this process.
"""

from __future__ import annotations

import atexit
import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from lodgerank.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_process_folders: list[Folder] = []
_scope_folders: ContextVar[list[Folder]] = ContextVar(
    "scratch_folders", default=_process_folders
)


def get_checkpoint_root(spark: SparkSession) -> Folder:
    """The library's part of ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lodgerank-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path) / "lodgerank"


def scratch_folder(spark: SparkSession) -> Folder:
    """Allocate a unique folder, deleted when the enclosing ``scratch_scope`` exits or otherwise at process exit."""
    folder = get_checkpoint_root(spark).fresh("scratch")
    _scope_folders.get().append(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch folder and read it back, so it is computed only once."""
    spark = df.sparkSession
    folder = scratch_folder(spark)
    df.write.parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.path)


class RollingTable:
    """A scratch table for iteration state, read through ``spark``. Only the latest version is retained."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = scratch_folder(spark)
        self._current: list[Folder] = []

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and read it back. ``df`` may depend on the current version."""
        version = self._folder.fresh("version")
        df.write.parquet(version.path)
        _remove(self._current)
        self._current = [version]
        return self._spark.read.schema(df.schema).parquet(version.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created inside the block on exit, invalidating any DataFrames that read from them."""
    folders: list[Folder] = []
    token = _scope_folders.set(folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        _remove(folders)


def _remove(folders: list[Folder]) -> None:
    for folder in folders:
        file_system, path = folder.hadoop()
        file_system.delete(path, True)


@atexit.register
def _remove_at_exit() -> None:
    with suppress(Py4JError, OSError):
        _remove(_process_folders)
