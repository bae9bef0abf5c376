"""A copy-on-write table whose merges rewrite only the files with a key range covering an incoming key.

Rows are stored in Parquet files sorted by key. A small manifest lists the current files with the min and max of
their first key column, and each merge commits by writing a new manifest. Until the commit, readers and restarted
jobs see the previous snapshot. Files that are no longer referenced are not deleted.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgerank.session import cached, create_small_df
from lodgerank.sources.folders import Folder

_MANIFEST_PREFIX = "manifest-"


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key. The first key column is numeric and should cluster new rows, e.g. a search id.

    Set ``combined_in_ranges`` if the merge function's output is already range-partitioned by the keys, to avoid a
    shuffle.
    """

    folder: Folder
    keys: tuple[str, ...]
    combined_in_ranges: bool = False

    @property
    def last_step(self) -> int:
        """The step number of the last committed merge, or -1 if there is none."""
        manifest_names = self.folder.names(_MANIFEST_PREFIX)
        return (
            int(manifest_names[-1].removeprefix(_MANIFEST_PREFIX).removesuffix(".json"))
            if manifest_names
            else -1
        )

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        if (step := self.last_step) < 0:
            raise FileNotFoundError(f"nothing has been merged into {self.folder.path}")
        return self._rows(**self.folder.read_json(_manifest_name(step)))

    def merge(
        self,
        updates_df: DataFrame,
        step: int,
        merge_fn: Callable[[DataFrame, DataFrame | None], DataFrame],
    ) -> None:
        """Rewrite the affected files with ``merge_fn(updates_df, existing_df)``.

        ``existing_df`` holds the rows of those files, or is None on the first merge. Steps must increase.
        An already committed step leaves the table unchanged, so replaying a batch is idempotent.
        """
        last_step = self.last_step
        if step <= last_step:
            # A stateful stream only commits its state once the batch is fully consumed.
            updates_df.write.format("noop").mode("append").save()
        elif last_step < 0:
            self._publish(merge_fn(updates_df, None), [], step)
        else:
            manifest = self.folder.read_json(_manifest_name(last_step))
            with cached(updates_df):
                affected_files, unaffected_files = self._divide(
                    manifest["files"], updates_df
                )
                self._publish(
                    merge_fn(
                        updates_df, self._rows(manifest["schema"], affected_files)
                    ),
                    unaffected_files,
                    step,
                )

    def _rows(self, schema: dict, files: list[dict]) -> DataFrame:
        spark = self.folder.spark
        table_schema = StructType.fromJson(schema)
        paths = [(self.folder / file["path"]).path for file in files]
        return (
            spark.read.schema(table_schema).parquet(*paths)
            if paths
            else create_small_df(spark, [], table_schema.toNullable())
        )

    def _divide(
        self, files: list[dict], updates_df: DataFrame
    ) -> tuple[list[dict], list[dict]]:
        """Split files into those whose range covers an incoming key and the rest. Collects at most two values per file."""
        if not files:
            return [], []
        bounds = {
            bound
            for file in files
            for bound in (file["low"], math.nextafter(file["high"], math.inf))
        }
        splits = [-math.inf, *sorted(bounds), math.inf]
        keys_df = updates_df.select(F.col(self.keys[0]).cast("double").alias("key"))
        buckets_df = (
            Bucketizer(splits=splits, inputCol="key", outputCol="stretch")
            .transform(keys_df)
            .select("stretch")
        )
        bucket_starts = [
            *sorted(
                splits[int(row.stretch)] for row in buckets_df.distinct().collect()
            ),
            math.inf,
        ]
        affected_files, unaffected_files = [], []
        for file in files:
            (
                affected_files
                if bucket_starts[bisect_left(bucket_starts, file["low"])]
                <= file["high"]
                else unaffected_files
            ).append(file)
        return affected_files, unaffected_files

    def _publish(self, df: DataFrame, unaffected_files: list[dict], step: int) -> None:
        target = self.folder.fresh("data")
        partitioned_df = (
            df if self.combined_in_ranges else df.repartitionByRange(*self.keys)
        )
        partitioned_df.sortWithinPartitions(*self.keys).write.parquet(target.path)
        relative_path = F.concat(
            F.lit(f"{target.path.rpartition('/')[2]}/"), "_metadata.file_name"
        ).alias("path")
        # Casting to double preserves order, so precision loss can only widen a key range.
        key = F.col(self.keys[0]).cast("double")
        written_df = self.folder.spark.read.schema(df.schema).parquet(target.path)
        key_ranges = (
            written_df.groupBy(relative_path)
            .agg(F.min(key).alias("low"), F.max(key).alias("high"))
            .collect()
        )
        files = unaffected_files + [row.asDict() for row in key_ranges]
        self.folder.write_json(
            _manifest_name(step), {"schema": df.schema.jsonValue(), "files": files}
        )


def _manifest_name(step: int) -> str:
    return f"{_MANIFEST_PREFIX}{step:012d}.json"
