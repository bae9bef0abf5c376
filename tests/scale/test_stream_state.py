"""The number of streaming state partitions is limited by state size and available cores."""

from __future__ import annotations

from lodgerank.session import session_settings
from lodgerank.streaming.runner import _state_partitions


def test_state_partitions_exceed_core_count_only_for_large_tables(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        partition_counts = [
            _state_partitions(spark, size_mb << 20)
            for size_mb in (1, 200, 2_560, 100_000)
        ]
    assert partition_counts == [2, spark.sparkContext.defaultParallelism, 40, 200]
