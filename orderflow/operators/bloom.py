"""Thinning out a large table before it meets a batch, so that what is shuffled follows the batch.

The batch's keys are summed up by their range and by a split-block Bloom filter (Putze, Sanders and
Singler, 2007): a key hashes to one block of eight words, and sets one bit in each. The filter is an
ordinary table, built by an aggregation and probed by a broadcast join, so both run in generated code.
"""

import math
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from orderflow.session import is_broadcastable

WORDS, BIT_NUMBER_BITS = 8, 6
# At 16 bits a key, about one stranger in a thousand passes.
KEYS_PER_BLOCK = 32
# The bound on the broadcast: 64 MB of bits. Beyond 33 million keys the blocks fill up, and more strangers pass.
MAX_BLOCKS = 2**20
# With so many keys in a block, most strangers would pass.
SATURATION_THRESHOLD = 192


class KeyBloomFilter:
    """The non-null values of a batch's bigint column `key`. The batch is read twice, so it should be cheap to read."""

    def __init__(self, batch: DataFrame, key: str):
        self._keys = batch.select(col(key).cast("bigint").alias("key")).dropna()

    def __call__(self, table: DataFrame, column: str) -> DataFrame:
        """Every row of `table` whose `column` holds one of the keys, and few others. Nothing is shuffled.

        The range reaches the Parquet scan, which skips most files if ids rise with time. A table that is
        small enough to be broadcast is not worth a filter, and stays whole.
        """
        if is_broadcastable(table):
            return table
        in_range = table.filter(self._in_range(column))
        if self.blocks is None:
            return in_range
        return in_range.join(
            broadcast(self.blocks), self._in_block(column), "left_semi"
        )

    def ruled_out(self, table: DataFrame, column: str) -> DataFrame:
        """Exactly the rows of `table` that calling the filter leaves out. They can go around a join to the batch."""
        if is_broadcastable(table):
            return table.limit(0)
        if self.blocks is None:
            return table.filter(~coalesce(self._in_range(column), lit(False)))
        return table.join(
            broadcast(self.blocks),
            self._in_range(column) & self._in_block(column),
            "left_anti",
        )

    @cached_property
    def blocks(self) -> DataFrame | None:
        """The blocks that hold a key. None if there are no keys, or so many that the filter would let most rows by."""
        if not 0 < self._extent.keys <= SATURATION_THRESHOLD * MAX_BLOCKS:
            return None
        words = [bit_or(bit).alias(name) for name, bit in _bits(col("key")).items()]
        return self._keys.groupBy(self._block(col("key")).alias("_block")).agg(*words)

    @cached_property
    def _extent(self) -> Row:
        figures = self._keys.agg(
            F.min("key"), F.max("key"), approx_count_distinct("key")
        )
        return figures.toDF("least", "greatest", "keys").first()

    def _in_range(self, column: str) -> Column:
        return col(column).between(lit(self._extent.least), lit(self._extent.greatest))

    def _in_block(self, column: str) -> Column:
        key = col(column).cast("bigint")
        has_bits = reduce(
            and_, (col(name).bitwiseAND(bit) != 0 for name, bit in _bits(key).items())
        )
        return (self._block(key) == col("_block")) & has_bits

    def _block(self, key: Column) -> Column:
        return pmod(
            xxhash64(key, lit(0)),
            lit(min(math.ceil(self._extent.keys / KEYS_PER_BLOCK), MAX_BLOCKS)),
        )


def _bits(key: Column) -> dict[str, Column]:
    """The key's bit in each word. Each is numbered by another six bits of one hash."""
    distances = (
        shiftright(xxhash64(key), BIT_NUMBER_BITS * word).bitwiseAND(63)
        for word in range(WORDS)
    )
    one = lit(1).cast("bigint")
    return {
        f"_word_{n}": call_function("shiftleft", one, by.cast("int"))
        for n, by in enumerate(distances)
    }
