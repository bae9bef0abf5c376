"""Size thresholds at which operators switch execution plans. They affect speed and memory, never results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Limit:
    """A size threshold whose default can be overridden by the Spark config setting ``key``."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the effective value for the DataFrame's session."""
        return self.in_session(df.sparkSession)

    def in_session(self, spark: SparkSession) -> int:
        """Return the effective value for the given session."""
        return int(spark.conf.get(self.key, str(self.default)))


# Searches with more rows than this indicate a crawler or a logging error rather than a real result page.
MAX_SEARCH_ROWS = Limit("spark.lodgerank.maxSearchRows", 10_000)

# Maximum rows sent to a single task for one join key or for any group other than a search.
MAX_GROUP_ROWS = Limit("spark.lodgerank.maxGroupRows", 500_000)

# Maximum rows per sort or window task when repartitioning by group. Larger tables get more partitions.
MAX_TASK_ROWS = Limit("spark.lodgerank.maxTaskRows", 150_000)

# Maximum size (rows x columns) of a broadcast lookup table: about 64 MB of numeric data.
MAX_BROADCAST_CELLS = Limit("spark.lodgerank.maxBroadcastCells", 8_000_000)

# Maximum candidate points per cell in the nearest-neighbour join.
MAX_CELL_POINTS = Limit("spark.lodgerank.maxCellPoints", 50_000)

# Maximum candidates with identical coordinates before the nearest-neighbour join prunes them.
MAX_IDENTICAL_POINTS = Limit("spark.lodgerank.maxIdenticalPoints", 100)

# Maximum queries that the nearest-neighbour join may broadcast.
MAX_BROADCAST_QUERIES = Limit("spark.lodgerank.maxBroadcastQueries", 2_000)

# Maximum input bytes per streaming micro-batch, unless a single file is larger.
MAX_BATCH_BYTES = Limit("spark.lodgerank.maxBatchBytes", 8 << 30)
