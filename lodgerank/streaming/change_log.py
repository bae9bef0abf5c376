"""A merge-on-read table for micro-batch upserts, backed by plain Parquet.

Each batch writes only its changed rows under its batch id, and readers deduplicate to the latest row per
key. Writing changes does not read existing data. A batch replayed after a restart replaces its own
output, so no rows are lost or duplicated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgerank.operators.merge import get_latest_rows
from lodgerank.sources.folders import Folder
from lodgerank.sources.outputs import Output


@dataclass(frozen=True)
class ChangeLog:
    """A table with one row per key, compacted into a snapshot every ``snapshot_every`` batches to keep reads fast."""

    folder: Folder
    keys: tuple[str, ...]
    snapshot_every: int = 50

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        changes_df = self._changes()
        if changes_df is None:
            raise FileNotFoundError(f"no batch has been written to {self.folder.path}")
        return self._latest(changes_df)

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. ``updates_df`` must have one row per key."""
        self._write(updates_df, batch_id, "changes")
        if (batch_id + 1) % self.snapshot_every == 0:
            self._write(self.read(), batch_id, "snapshot")

    def _write(self, df: DataFrame, batch_id: int, kind: str) -> None:
        batch_df = df.withColumn("_batch", F.lit(batch_id).cast("long"))
        Output(self.folder / f"batch-{batch_id:012d}-{kind}").publish(
            batch_df.write.format("parquet")
        )

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        return get_latest_rows(changes_df, self.keys, "_batch").drop("_batch")

    def _changes(self) -> DataFrame | None:
        """Read the latest committed snapshot and all later committed batches, or return None if there are none."""
        paths = []
        for name in reversed(self.folder.names("batch-")):
            if path := Output(self.folder / name).current_path():
                paths.append(path)
                if name.endswith("snapshot"):
                    break
        return self.folder.spark.read.parquet(*paths) if paths else None
