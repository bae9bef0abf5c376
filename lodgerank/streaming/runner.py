"""Run checkpointed streaming queries and read stored tables as streams."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lodgerank.limits import MAX_BATCH_BYTES
from lodgerank.session import session_settings, filter_unset_settings
from lodgerank.sources.folders import Folder
from lodgerank.sources.keyed_table import KeyedTable
from lodgerank.sources.outputs import Outputs
from lodgerank.streaming.change_log import ChangeLog

# Even small tables are read in about this many micro-batches.
_MIN_BATCHES = 3
_MAX_ROWS_PER_CHUNK = 1_000_000

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_FEWEST_BYTES_PER_PARTITION = 2 << 20
_MOST_BYTES_PER_PARTITION = 64 << 20

# There are no watermarks, so state never expires. RocksDB keeps it on disk rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRunner:
    """Runs a streaming query, given a location for its tables and checkpoint and a state partition count."""

    outputs: Outputs
    partitions: int | None = None

    def table(self, name: str, *keys: str) -> KeyedTable:
        """Return a keyed table that merges each micro-batch with the stored rows."""
        return KeyedTable(self.outputs.folder / name, keys)

    def change_log(self, name: str, *keys: str) -> ChangeLog:
        """Return a change log that upserts rows without reading the stored ones."""
        return ChangeLog(self.outputs.folder / name, keys)

    def run(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Pass all new data since the last run to ``write_batch`` in micro-batches, blocking until done."""
        spark = stream_df.sparkSession
        settings = filter_unset_settings(spark, _STATE_DEFAULTS)
        if self.partitions:
            settings[_SHUFFLE_PARTITIONS_SETTING] = str(self.partitions)
        # A query copies the session's settings when it starts.
        with session_settings(spark, settings):
            query = (
                stream_df.writeStream.outputMode("update")
                .foreachBatch(write_batch)
                .option("checkpointLocation", (self.outputs.folder / "checkpoint").path)
                .trigger(availableNow=True)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()


Monitor = Callable[[DataFrame, StreamRunner], DataFrame]


def stream_table(
    source: Folder, schema: StructType, monitor: Monitor, outputs: Outputs
) -> DataFrame:
    """Stream the files of a Parquet table that no earlier run on ``outputs`` has read, in batches of bounded size.

    A folder is read in place. A single file cannot span batches or be appended to, so it is first rewritten as chunks
    in ``inbox``, and a later run rejects the file if it has changed.
    """
    spark = source.spark
    table_bytes = source.signature()["bytes"]
    if source.is_file():
        outputs.claim_inputs([source.path])
        source_df = spark.read.schema(schema).parquet(source.path)
        rows_per_chunk = min(
            math.ceil(source_df.count() / _MIN_BATCHES), _MAX_ROWS_PER_CHUNK
        )
        writer = source_df.write.format("parquet").option(
            "maxRecordsPerFile", rows_per_chunk
        )
        source = Folder(
            spark, outputs["inbox"].current_path() or outputs["inbox"].publish(writer)
        )
    else:
        outputs.claim({"inputs": source.path})
    batch_bytes = min(
        source.signature()["bytes"] // _MIN_BATCHES + 1,
        MAX_BATCH_BYTES.in_session(spark),
    )
    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    # A file moved into the folder may keep an old modification time and must not be skipped because of it.
    stream = stream.option("maxFileAge", "36500d").parquet(source.path)
    return monitor(stream, StreamRunner(outputs, _state_partitions(spark, table_bytes)))


def _state_partitions(spark: SparkSession, table_bytes: int) -> int:
    """Return the state partition count: up to one per core, or more if partitions would otherwise be too large.

    Adaptive execution cannot coalesce state partitions. Each costs a commit per batch, and every task reports a metric
    for each of them to the driver, so that traffic grows quadratically with the partition count.
    """
    base_partitions = min(
        spark.sparkContext.defaultParallelism,
        2 + table_bytes // _FEWEST_BYTES_PER_PARTITION,
    )
    return min(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)),
        max(base_partitions, table_bytes // _MOST_BYTES_PER_PARTITION),
    )
