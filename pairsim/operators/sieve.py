"""A DataFrame-backed split-block Bloom filter (Putze, Sanders and Singler, 2007) to prune rows before a shuffle.

Each key hashes to one row of the table and one bit in each of that row's eight words. Building takes one aggregation
and probing takes one broadcast join, so both stay within Spark's generated code.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsim.functions.columns import (
    ColumnOrName,
    quote_column_names,
    unique_column_name,
)

MAX_BLOOM_FILTER_BYTES_KEY = "spark.pairsim.maxSieveBytes"
MAX_BLOOM_FILTER_BYTES = 64 * 2**20

WORDS_PER_BLOCK = 8
BLOCK_BYTES = 8 * (1 + WORDS_PER_BLOCK)

# The false positive rate is 0.1% at this load, 3% at twice the load and about 33% at four times the load.
KEYS_PER_BLOCK = 32


def _bit_masks(key_hash: Column) -> list[Column]:
    """Return a key's single-bit mask for each word of its block."""
    bit_offsets = (
        F.shiftrightunsigned(F.shiftleft(key_hash, 6 * word_idx), 58).cast("int")
        for word_idx in range(WORDS_PER_BLOCK)
    )
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in bit_offsets
    ]


class BloomFilter:
    """A Bloom filter on `key`, sized for about `n_keys` keys and capped at `spark.pairsim.maxSieveBytes`.

    The cap keeps it small enough to broadcast. Exceeding capacity adds false positives but never false negatives.
    """

    def __init__(self, df: DataFrame, key: ColumnOrName, n_keys: int):
        max_bytes = int(
            df.sparkSession.conf.get(
                MAX_BLOOM_FILTER_BYTES_KEY, str(MAX_BLOOM_FILTER_BYTES)
            )
        )
        self.n_blocks = max(
            min(math.ceil(n_keys / KEYS_PER_BLOCK), max_bytes // BLOCK_BYTES), 1
        )
        key_hash = F.xxhash64(key)
        self.blocks = df.groupBy(self._block(key_hash)).agg(
            *map(F.bit_or, _bit_masks(key_hash))
        )

    def _block(self, key_hash: Column) -> Column:
        return F.pmod(F.xxhash64(key_hash), F.lit(self.n_blocks))

    def mark(self, df: DataFrame, key: ColumnOrName, output_col: str) -> DataFrame:
        """Add `output_col`: true for inserted keys and rare false positives. `key` must have the inserted keys' type."""
        hash_col, block_col, *word_cols = (
            unique_column_name(f"sieve_{i}", df) for i in range(2 + WORDS_PER_BLOCK)
        )
        # Compute the hash before the join so it is evaluated once rather than once per word.
        key_hash = F.col(hash_col)
        blocks = F.broadcast(self.blocks.toDF(block_col, *word_cols))
        probed = df.withColumn(hash_col, F.xxhash64(key)).join(
            blocks, self._block(key_hash) == F.col(block_col), "left"
        )
        all_bits_set = reduce(
            and_,
            (
                F.col(word_col).bitwiseAND(mask) != 0
                for word_col, mask in zip(word_cols, _bit_masks(key_hash))
            ),
        )
        return probed.select(
            *quote_column_names(df.columns),
            (F.isnotnull(block_col) & all_bits_set).alias(output_col),
        )
