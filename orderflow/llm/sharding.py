"""Size-balanced sharding by histogram sort (Kale and Krishnan, 1993), using only DataFrame operations.

The sort key is (text hash, id hash), which randomizes the corpus order and keeps duplicate texts
adjacent. Splitters are computed from exact byte counts below probe keys, without shuffling documents.
The same counts give the starting offset of each range in a shard, so a shard of any size is numbered
in parallel and the documents are shuffled only once.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    floor,
    get,
    lit,
    octet_length,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from orderflow.functions.numbers import array_literal
from orderflow.llm.tasks import unpack_row, pack_row
from orderflow.session import get_shuffle_partitions
from orderflow.sources.scratch import materialize, release

SortKey = tuple[int, int]

KEY_BITS = 62
LOWEST_KEY = (0, 0)
BEYOND_ALL_KEYS = (2**KEY_BITS, 0)
PROBES_PER_PASS, MIN_PROBES_PER_CELL = 4_000, 8
# Groups of duplicate texts up to this fraction of a shard stay together: co-locating them is worth the skew.
LIGHT_GROUP_SHARE = 0.02


class Splitter(NamedTuple):
    key: SortKey
    rows_below: int


def shard_documents(
    docs: DataFrame, num_shards: int, tolerance: float = 0.001
) -> DataFrame:
    """Add `size` (UTF-8 bytes of `text`, plus 1), a zero-based `shard`, and `slot`, a gapless index within the shard.

    A shard's byte size deviates from the mean by at most the fraction `tolerance`, or by the largest document or
    light group if that is larger. A group of duplicate texts is light if it is at most 2% of a shard and at most
    half of one task's range. Light groups stay in one shard; larger ones are split as needed to meet the bound.

    Null text has size 1, and a null doc_id is treated as a regular id. Rows with the same doc_id and
    text share a sort key, so they get consecutive slots in one shard, even if that exceeds the bound.
    Other columns are preserved unless they share a name with a new one. Small inputs may leave shards
    empty, and empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError(f"Cannot make {num_shards} shards")
    keyed = docs.select(
        pack_row().alias("row"),
        _hash_key_part("text").alias("text_key"),
        _hash_key_part("doc_id").alias("id_key"),
        (coalesce(octet_length("text"), lit(0)).cast("bigint") + 1).alias("size"),
    )
    ranges_per_shard = -(-get_shuffle_partitions(docs.sparkSession) // num_shards)
    keys = materialize(keyed.drop("row"), "shard-keys")
    splitters = find_splitters(keys, num_shards, ranges_per_shard, tolerance)
    release(keys)

    row_offsets = [0, *(splitter.rows_below for splitter in splitters)]
    slot_offsets = [
        offset - row_offsets[index - index % ranges_per_shard]
        for index, offset in enumerate(row_offsets)
    ]
    repartitioned = _with_bucket(
        keyed, [splitter.key for splitter in splitters]
    ).repartitionById(len(row_offsets), "cell")
    index_in_range = (
        row_number().over(Window.partitionBy("cell").orderBy("text_key", "id_key")) - 1
    )
    new_columns = {
        "size": col("size"),
        "shard": floor(col("cell") / ranges_per_shard).cast("int"),
        "slot": get(array_literal(slot_offsets, "bigint"), "cell") + index_in_range,
    }
    return unpack_row(repartitioned, new_columns)


def find_splitters(
    keys: DataFrame, num_shards: int, ranges_per_shard: int, tolerance: float
) -> list[Splitter]:
    """Find the start key of every range except the first. Each pass collects one row per probe."""
    num_ranges = num_shards * ranges_per_shard
    probes = [
        (key, 0)
        for key in _evenly_spaced_points(
            0, 2**KEY_BITS, max(PROBES_PER_PASS, num_ranges * MIN_PROBES_PER_CELL)
        )
    ]
    while buckets := _compute_histogram(keys, probes):
        starts = [LOWEST_KEY, *probes]
        edges = [*(starts[bucket.cell] for bucket in buckets), BEYOND_ALL_KEYS]
        cumulative_bytes = list(
            accumulate((bucket.bytes for bucket in buckets), initial=0)
        )
        cumulative_rows = list(
            accumulate((bucket.rows for bucket in buckets), initial=0)
        )
        total_bytes = cumulative_bytes[-1]
        max_doc_bytes = max(bucket.largest for bucket in buckets)
        light_group_limit = min(
            LIGHT_GROUP_SHARE * total_bytes / num_shards, total_bytes / num_ranges / 2
        )

        splitters, bracketing_keys, buckets_to_refine = [], set(), set()
        for range_idx in range(1, num_ranges):
            target_bytes = total_bytes * range_idx // num_ranges
            bucket_idx = bisect_right(cumulative_bytes, target_bytes) - 1
            error, nearest_edge = min(
                (abs(cumulative_bytes[edge] - target_bytes), edge)
                for edge in (bucket_idx, bucket_idx + 1)
            )
            splitters.append(
                Splitter(edges[nearest_edge], cumulative_rows[nearest_edge])
            )
            bracketing_keys.update(edges[bucket_idx : bucket_idx + 2])
            # Ranges within a shard only distribute work across tasks, so they may be off by half their size.
            max_error = (
                total_bytes / num_ranges / 2
                if range_idx % ranges_per_shard
                else total_bytes / num_shards * tolerance
            ) / 2
            split_duplicates = (
                error > max_doc_bytes / 2
                and buckets[bucket_idx].bytes > light_group_limit
            )
            if error > max_error and _is_splittable(
                buckets[bucket_idx], split_duplicates
            ):
                buckets_to_refine.add(bucket_idx)
        if not buckets_to_refine:
            return splitters
        probes_per_bucket = max(
            PROBES_PER_PASS // len(buckets_to_refine), MIN_PROBES_PER_CELL
        )
        probes = sorted(
            bracketing_keys.union(
                *(
                    _generate_probes(buckets[bucket_idx], probes_per_bucket)
                    for bucket_idx in buckets_to_refine
                )
            )
        )
    return [Splitter(BEYOND_ALL_KEYS, 0)] * (num_ranges - 1)


def _compute_histogram(keys: DataFrame, probes: Sequence[SortKey]) -> list[Row]:
    """Return the non-empty buckets between the probes, in order, with exact totals and min/max keys."""
    min_max_aggs = [
        agg_func(key_column).alias(f"{prefix}_{key_column}")
        for key_column in ("text_key", "id_key")
        for prefix, agg_func in (("least", F.min), ("greatest", F.max))
    ]
    size_aggs = [
        F.sum("size").alias("bytes"),
        F.count("*").alias("rows"),
        F.max("size").alias("largest"),
    ]
    return sorted(
        _with_bucket(keys, probes)
        .groupBy("cell")
        .agg(*size_aggs, *min_max_aggs)
        .collect()
    )


def _with_bucket(df: DataFrame, boundaries: Sequence[SortKey]) -> DataFrame:
    """Add the bucket index `cell`: the number of sorted boundaries at or below the row's key, found by binary search."""
    steps = len(boundaries).bit_length()
    padded = [
        LOWEST_KEY,
        *boundaries,
        *[BEYOND_ALL_KEYS] * (2**steps - 1 - len(boundaries)),
    ]
    text_keys, id_keys = (array_literal(values, "bigint") for values in zip(*padded))

    def advance(bucket_idx: Column, stride: Column) -> Column:
        boundary = array(
            get(text_keys, bucket_idx + stride), get(id_keys, bucket_idx + stride)
        )
        return when(
            boundary <= array("text_key", "id_key"), bucket_idx + stride
        ).otherwise(bucket_idx)

    strides = lit([2**step for step in reversed(range(steps))]).cast("array<int>")
    return df.withColumn("cell", aggregate(strides, lit(0), advance))


def _is_splittable(bucket: Row, split_duplicates: bool) -> bool:
    return bucket.least_text_key < bucket.greatest_text_key or (
        split_duplicates and bucket.least_id_key < bucket.greatest_id_key
    )


def _generate_probes(bucket: Row, count: int) -> list[SortKey]:
    if bucket.least_text_key < bucket.greatest_text_key:
        return [
            (key, 0)
            for key in _evenly_spaced_points(
                bucket.least_text_key, bucket.greatest_text_key, count
            )
        ]
    return [
        (bucket.least_text_key, key)
        for key in _evenly_spaced_points(
            bucket.least_id_key, bucket.greatest_id_key, count
        )
    ]


def _evenly_spaced_points(least: int, greatest: int, count: int) -> list[int]:
    """Return `count` evenly spaced integers in the interval (`least`, `greatest`]."""
    return [
        greatest - (greatest - least) * step // count for step in reversed(range(count))
    ]


def _hash_key_part(column: str) -> Column:
    return shiftrightunsigned(xxhash64(column), 64 - KEY_BITS)
