"""Deterministic random values derived from a seed and a row key.

`rand(seed)` depends on partitioning, so its output can change whenever a task that reads a shuffle is retried.
Hashing the key instead, as counter-based generators do, gives each row the same value regardless of
partitioning or recomputation.
"""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower, lpad, rint, shiftrightunsigned, xxhash64

DOUBLE_BITS = 53


class KeyedRandom:
    """Generator of deterministic random columns for rows identified by `keys`.

    Samples that differ in seed, namespace, label or key are independent.
    """

    def __init__(self, seed: int, namespace: str, *keys: Column | str):
        self._name = f"{seed}:{namespace}"
        self._keys = keys

    def bits(self, label: str) -> Column:
        """Return 64 random bits as a bigint."""
        digest = hashlib.sha256(f"{self._name}:{label}".encode()).digest()
        stream_id = lit(int.from_bytes(digest[:8], "big", signed=True))
        return xxhash64(stream_id, *self._keys, stream_id)

    def uniform(self, label: str) -> Column:
        """Return a uniformly distributed double in [0, 1)."""
        return shiftrightunsigned(self.bits(label), 64 - DOUBLE_BITS) / float(
            2**DOUBLE_BITS
        )

    def between(self, label: str, low: float | Column, high: float | Column) -> Column:
        """Return a uniformly distributed double in [low, high)."""
        return self.uniform(label) * (high - low) + low

    def nearest_whole(
        self, label: str, low: int | Column, high: int | Column
    ) -> Column:
        """Return `between` rounded to the nearest integer. Endpoints are half as likely as interior values."""
        return rint(self.between(label, low, high)).cast("bigint")

    def flag(self, label: str, probability: float) -> Column:
        """Return a boolean that is true with the given probability."""
        return self.uniform(label) < probability

    def hex_token(self, label: str, length: int) -> Column:
        """Return a random lowercase hex string of `length` digits (at most 16)."""
        return lower(
            lpad(
                F.hex(shiftrightunsigned(self.bits(label), 64 - 4 * length)),
                length,
                "0",
            )
        )
