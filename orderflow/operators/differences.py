"""Exact quantiles of end - start over all pairs of a key's starts and ends, without enumerating the pairs.

With both lists sorted, the differences form a matrix whose rows and columns are sorted, and the entries
below any value can be counted by binary search (Johnson and Mizoguchi, 1978). Each quantile is found by
iterative histogram refinement: a pass splits the search range into bins, counts the pairs in each, and
keeps the bin containing the target rank.

The lists are split into blocks so that no task has to hold an entire key. A block of starts and a block of
ends form a tile of the matrix, and only tiles that span a bin boundary need their values scanned.
"""

from collections.abc import Iterator, Mapping
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    map_from_arrays,
    sort_array,
)

from orderflow.operators.joins import skew_join, repartition_for_fan_out
from orderflow.operators.numbering import number_rows
from orderflow.sources.scratch import run_with_cleanup, materialize

# With at most this many values on one side, a key's pair count is linear in its rows, so its pairs are enumerated.
SHORT_LIST_THRESHOLD = 16
BLOCK_VALUES = 2**15
NUM_BINS = 256
# SQL template for the bin index of a value in [low, high], and the columns that hold a search's state.
BIN_INDEX_SQL = "({} - low) div width"
SEARCH_COLUMNS = ["group", "name", "rank", "low", "high", "width"]


def crowded_keys(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """Materialize the hot keys, which have more than `SHORT_LIST_THRESHOLD` rows on both sides."""
    hot_starts, hot_ends = (
        side.groupBy("key").count().filter(col("count") > SHORT_LIST_THRESHOLD)
        for side in (starts, ends)
    )
    return materialize(
        hot_starts.join(hot_ends, "key", "left_semi").select("key"), "crowded-keys"
    )


def enumerate_differences(
    starts: DataFrame, ends: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    """Return the `group` and `difference` of every pair whose key is not in `hot_keys`."""
    pairs = skew_join(skew_join(starts, hot_keys, "key", "left_anti"), ends, "key")
    return pairs.selectExpr("group", "end - start AS difference")


def difference_quantiles(
    starts: DataFrame, ends: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the pair count n (`pairs`) and each named quantile q, at 1-based rank ceil(q * n), per non-empty `group`.

    `starts` has the columns key and start; `ends` has key, end and the key's group. All must be non-null
    bigints, and duplicate rows are counted separately. Both inputs are scanned multiple times.
    """
    if not quantiles or not all(0 <= q <= 1 for q in quantiles.values()):
        raise ValueError(f"Quantiles lie between 0 and 1, unlike {quantiles}")

    def compute_quantiles() -> DataFrame:
        hot_keys = crowded_keys(starts, ends)
        differences = enumerate_differences(starts, ends, hot_keys)
        tiles = differences.selectExpr(
            "group", "difference AS least", "difference AS greatest", "1L AS pairs"
        )
        blocks = None
        if not hot_keys.isEmpty():
            blocks = _build_sorted_blocks(
                starts, hot_keys, "start"
            ), _build_sorted_blocks(ends, hot_keys, "end")
            tiles = tiles.unionByName(
                _compute_tile_stats(*blocks), allowMissingColumns=True
            )
        tiles = materialize(tiles, "tiles")

        totals = tiles.groupBy("group").agg(
            F.sum("pairs").alias("pairs"), F.min("least"), F.max("greatest")
        )
        totals = materialize(
            totals.toDF("group", "pairs", "low", "high"), "pair-totals"
        )
        searches = _init_searches(totals, quantiles)
        has_unresolved = True
        while has_unresolved:
            progress = Observation()
            narrowed = _narrow_searches(searches, tiles, blocks).observe(
                progress, expr("any(low < high) AS is_open")
            )
            searches = materialize(narrowed, "searches")
            has_unresolved = progress.get["is_open"]
        quantile_values = (
            searches.groupBy("group").pivot("name", list(quantiles)).min("low")
        )
        return materialize(
            totals.select("group", "pairs").join(quantile_values, "group"), "quantiles"
        )

    return run_with_cleanup(starts.sparkSession, compute_quantiles)


def _build_sorted_blocks(side: DataFrame, hot_keys: DataFrame, value: str) -> DataFrame:
    """Split each hot key's sorted values into `<value>s` arrays, each identified by `<value>_block`."""
    ranked = number_rows(
        skew_join(side, hot_keys, "key", "left_semi"), ["key", value], "position"
    )
    blocks = ranked.groupBy(
        *side.drop(value).columns, expr(f"position div {BLOCK_VALUES}").alias("block")
    )
    agg_exprs = F.min("position").alias(f"{value}_block"), sort_array(
        collect_list(value)
    ).alias(f"{value}s")
    return materialize(blocks.agg(*agg_exprs).drop("block"), "sorted-blocks")


def _compute_tile_stats(start_blocks: DataFrame, end_blocks: DataFrame) -> DataFrame:
    """Compute the minimum difference, maximum difference and pair count of each tile."""
    starts = start_blocks.selectExpr(
        "key",
        "start_block",
        "starts[0] AS a",
        "array_max(starts) AS b",
        "size(starts) m",
    )
    ends = end_blocks.selectExpr(
        "key",
        "group",
        "end_block",
        "ends[0] AS c",
        "array_max(ends) AS d",
        "size(ends) AS n",
    )
    return skew_join(
        repartition_for_fan_out(starts, "start_block"), ends, "key"
    ).selectExpr(
        "group",
        "c - b AS least",
        "d - a AS greatest",
        "bigint(m) * n AS pairs",
        "start_block",
        "end_block",
    )


def _init_searches(totals: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    """Initialize one search per group and quantile, with a target `rank` and the bounds `low` and `high`."""
    ranks = (
        greatest(ceil(col("pairs") * Decimal(str(q))), lit(1))
        for q in quantiles.values()
    )
    target_ranks = map_from_arrays(
        lit(list(quantiles)), array(*ranks).cast("array<bigint>")
    )
    return totals.select(
        "group", explode(target_ranks).alias("name", "rank"), "low", "high"
    )


def _narrow_searches(
    searches: DataFrame, tiles: DataFrame, blocks: tuple[DataFrame, DataFrame] | None
) -> DataFrame:
    """Narrow each search to the range of possible differences within the bin containing its target rank."""
    searches = searches.withColumn("width", expr(f"(high - low) div {NUM_BINS} + 1"))
    overlapping = skew_join(tiles, searches, "group").filter(
        "greatest >= low AND least <= high"
    )
    in_one_bin = expr(
        f"least >= low AND greatest <= high AND {BIN_INDEX_SQL.format('least')} = {BIN_INDEX_SQL.format('greatest')}"
    )
    counts = overlapping.filter(in_one_bin).select(
        *SEARCH_COLUMNS, "least", "greatest", "pairs"
    )
    if blocks:
        counts = counts.union(
            _opened(
                overlapping.filter(~in_one_bin), *blocks, schema=counts.schema.toDDL()
            )
        )

    bins = counts.groupBy(
        "group", "name", "rank", expr(BIN_INDEX_SQL.format("least")).alias("bin")
    ).agg(
        F.sum("pairs").alias("pairs"),
        F.min("least").alias("low"),
        F.max("greatest").alias("high"),
    )
    preceding_count = F.sum("pairs").over(
        Window.partitionBy("group", "name").orderBy("bin")
    ) - col("pairs")
    relative_ranks = bins.withColumn("rank", col("rank") - preceding_count)
    return relative_ranks.filter("rank BETWEEN 1 AND pairs").select(
        "group", "name", "rank", "low", "high"
    )


def _opened(
    tiles: DataFrame, start_blocks: DataFrame, end_blocks: DataFrame, schema: str
) -> DataFrame:
    """Count each tile's pairs per search bin by binary searching its ends for every start and bin edge."""
    search_columns = list(SEARCH_COLUMNS)

    def count_pairs_per_bin(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            starts, ends = (
                tile[name].flatten().to_numpy() for name in ("starts", "ends")
            )
            low, high, width = (
                tile[name][0].as_py() for name in ("low", "high", "width")
            )
            edges = np.append(np.arange(low, high + 1, width), high + 1)
            edges = np.unique(
                edges.clip(ends[0] - starts[-1], ends[-1] - starts[0] + 1)
            )
            pair_counts = np.diff(
                [np.searchsorted(ends, starts + edge).sum() for edge in edges]
            )
            search_state = {
                name: pa.repeat(tile[name][0], len(pair_counts))
                for name in search_columns
            }
            yield pa.record_batch(
                search_state
                | {"least": edges[:-1], "greatest": edges[1:] - 1, "pairs": pair_counts}
            )

    joined = repartition_for_fan_out(
        tiles.join(start_blocks.drop("key"), "start_block"), "end_block"
    )
    joined = joined.join(end_blocks.drop("key", "group"), "end_block")
    return repartition_for_fan_out(
        joined, "start_block", "end_block", "name"
    ).mapInArrow(count_pairs_per_bin, schema)
