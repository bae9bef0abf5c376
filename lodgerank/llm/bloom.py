"""A size-bounded Bloom filter for pruning rows before a shuffle, using only built-in Spark functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgerank.sources.scratch import materialize

MAX_FILTER_BYTES = 1 << 28

# All probes for a key fall in one block, sized to match Spark's bitmap aggregate.
_CELL_BITS = 15
_PROBES = 3
_CELLS_PER_KEY = 32
_BITS_PER_MARK = 6


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter on the column ``key``. ``bitmaps`` has at most ``blocks`` rows of 4 kB each."""

    key: str
    bitmaps: DataFrame
    blocks: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        key: str,
        min_count: int = 1,
        max_bytes: int = MAX_FILTER_BYTES,
    ) -> BloomFilter:
        """Build a filter of all ``key`` values that occur at least ``min_count`` times in a materialized DataFrame.

        Values are first inserted into a distributed counting filter sized by the row count. Cells that reach
        ``min_count`` are then folded into a bitmap sized by the number of such cells and capped at ``max_bytes``.
        Hitting the cap raises the false positive rate but never causes false negatives.
        """
        counting_blocks = _required_blocks(df.count() * _CELLS_PER_KEY)
        probes = df.select(
            _block_index(key, counting_blocks).alias("block"),
            F.explode(F.array(_probe_positions(key))).alias("cell"),
        )
        set_bits = materialize(
            probes.groupBy("block", "cell")
            .count()
            .filter(F.col("count") >= min_count)
            .drop("count")
        )
        max_blocks = 1 << (max(max_bytes * 8 >> _CELL_BITS, 1).bit_length() - 1)
        num_blocks = min(
            counting_blocks,
            _required_blocks(set_bits.count() * _BITS_PER_MARK),
            max_blocks,
        )
        bits_by_block = set_bits.groupBy((F.col("block") % num_blocks).alias("block"))
        return cls(
            key,
            bits_by_block.agg(F.bitmap_construct_agg("cell").alias("bitmap")),
            num_blocks,
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into definite non-matches and possible matches, without shuffling either."""
        joined = df.join(
            F.broadcast(self.bitmaps),
            _block_index(self.key, self.blocks) == F.col("block"),
            "left",
        )
        might_contain = F.col("bitmap").isNotNull()
        for cell in _probe_positions(self.key):
            byte = F.conv(
                F.hex(F.substring("bitmap", F.shiftright(cell, 3).cast("int") + 1, 1)),
                16,
                10,
            )
            might_contain &= F.bit_get(byte.cast("int"), (cell % 8).cast("int")) == 1
        # The coalesce stops the optimiser from inferring null checks that would recompute an expensive key.
        might_contain = F.coalesce(might_contain, F.lit(False))
        return joined.filter(~might_contain).select(*df.columns), joined.filter(
            might_contain
        ).select(*df.columns)


def _required_blocks(num_bits: int) -> int:
    """Return the block count, rounded up to a power of two so a larger filter can be folded into a smaller one."""
    return 1 << (max(num_bits - 1, 0) >> _CELL_BITS).bit_length()


def _block_index(key: str, num_blocks: int) -> Column:
    return F.xxhash64(key).bitwiseAND(num_blocks - 1)


def _probe_positions(key: str) -> list[Column]:
    key_hash = F.xxhash64(key, F.lit(1))
    return [
        F.shiftright(key_hash, _CELL_BITS * probe).bitwiseAND((1 << _CELL_BITS) - 1)
        for probe in range(_PROBES)
    ]
