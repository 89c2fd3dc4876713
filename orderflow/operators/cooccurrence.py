"""Item co-occurrence counts across baskets.

A basket of n items produces O(n^2) pairs, so only ordinary baskets are expanded within a single task.
Each item's largest bulk baskets are used only for membership lookups, and the rest are expanded with
a tiled self-join distributed across many tasks. Both approaches are exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from orderflow.functions.numbers import multiset_fingerprint
from orderflow.operators.baskets import Baskets
from orderflow.operators.joins import skew_join, repartition_for_fan_out
from orderflow.operators.ranking import highest_first, top_per_group
from orderflow.sources.scratch import materialize


def pair_counts(baskets: Baskets, min_count: int) -> DataFrame:
    """Return the pairs (item < other) that co-occur in at least `min_count` baskets, with their pair_count.

    A qualifying pair still co-occurs after excluding `min_count` - 1 of the item's baskets. The remaining
    baskets therefore generate every candidate, and the excluded ones are only needed to complete the counts.
    """
    pairs = _generate_ordinary_pairs(baskets)
    if baskets.bulk is None:
        counts = pairs.groupBy("item", "other").count()
    else:
        excluded = _select_largest_baskets(baskets.bulk, min_count - 1)
        pairs = pairs.unionByName(
            _generate_tiled_pairs(baskets.bulk, excluded, baskets.bulk_size).filter(
                "item < other"
            )
        )
        candidates = materialize(pairs.groupBy("item", "other").count(), "pairs")
        excluded_matches = _filter_by_basket_membership(
            skew_join(candidates, excluded, "item"), baskets.bulk, "left_semi"
        )
        counts = candidates.unionByName(
            excluded_matches.selectExpr("item", "other", "1L AS count")
        )
        counts = counts.groupBy("item", "other").agg(F.sum("count").alias("count"))
    return counts.filter(col("count") >= min_count).withColumnRenamed(
        "count", "pair_count"
    )


def neighbour_counts(baskets: Baskets) -> DataFrame:
    """Count each item's distinct co-occurring items as neighbour_count, omitting items that have none."""
    pairs = (
        _generate_ordinary_pairs(baskets)
        .distinct()
        .selectExpr("stack(2, item, other, other, item) AS (item, other)")
    )
    if baskets.bulk is None:
        return pairs.groupBy("item").agg(count("*").alias("neighbour_count"))
    bulk_neighbours = _BulkNeighbours(baskets.bulk, baskets.bulk_size)
    counts = bulk_neighbours.counts().unionByName(
        bulk_neighbours.remove_from(pairs).selectExpr("item", "1L AS count")
    )
    return counts.groupBy("item").agg(F.sum("count").alias("neighbour_count"))


class _BulkNeighbours:
    """Co-occurrence index for bulk baskets that avoids enumerating every pair.

    Items in exactly the same bulk baskets form a group of size `twins`, represented by its smallest item,
    the `leader`. An item's neighbours are the other items in its largest basket, plus every group outside
    that basket whose leader co-occurs with the item's own leader in another basket.
    """

    def __init__(self, bulk_df: DataFrame, tile_size: int):
        self._bulk = bulk_df
        fingerprints = bulk_df.groupBy("item").agg(
            multiset_fingerprint("basket").alias("kind")
        )
        groups = fingerprints.groupBy("kind").agg(
            F.min("item").alias("leader"), count("*").alias("twins")
        )
        items = (
            skew_join(fingerprints, groups, "kind")
            .drop("kind")
            .join(_select_largest_baskets(bulk_df, 1), "item")
        )
        self._items = materialize(items, "bulk-items")

        leaders = skew_join(
            bulk_df, self._items.filter("item = leader"), "item", "left_semi"
        )
        leader_pairs = self._outside_largest_basket(
            _generate_tiled_pairs(leaders, self._items, tile_size)
        )
        self._meetings = materialize(
            leader_pairs.select("leader", "other_leader", "other_twins").distinct(),
            "meetings",
        )

    def counts(self) -> DataFrame:
        """Return partial (item, count) rows that sum to each item's bulk neighbour count."""
        outside_counts = self._meetings.groupBy("leader").agg(
            F.sum("other_twins").alias("count")
        )
        largest_basket_counts = self._items.selectExpr("item", "size - 1 AS count")
        return largest_basket_counts.unionByName(
            skew_join(self._items, outside_counts, "leader").select("item", "count")
        )

    def remove_from(self, pairs: DataFrame) -> DataFrame:
        """Filter out the (item, other) pairs that co-occur in a bulk basket."""
        leaders = array("leader", "other_leader").alias("leaders")
        outside_pairs = self._outside_largest_basket(pairs).select(
            "item", "other", leaders
        )
        return skew_join(
            outside_pairs, self._meetings.select(leaders), "leaders", "left_anti"
        ).drop("leaders")

    def _outside_largest_basket(self, pairs: DataFrame) -> DataFrame:
        """Keep pairs whose `other` is not in the item's largest basket, adding both leaders where they exist."""
        outside_pairs = _filter_by_basket_membership(
            skew_join(pairs, self._items, "item", "left"), self._bulk, "left_anti"
        )
        other_items = self._items.selectExpr(
            "item AS other", "leader AS other_leader", "twins AS other_twins"
        )
        return skew_join(outside_pairs, other_items, "other", "left")


def _generate_ordinary_pairs(baskets: Baskets) -> DataFrame:
    """Generate one row for each pair (item < other) in each ordinary basket."""
    exploded = repartition_for_fan_out(baskets.ordinary, "basket").selectExpr(
        "explode(items) AS item", "items"
    )
    return exploded.selectExpr("item", "explode(items) AS other").filter("item < other")


def _select_largest_baskets(bulk_df: DataFrame, top_n: int) -> DataFrame:
    return top_per_group(
        bulk_df, "item", highest_first("size", "basket"), top_n, "place"
    ).drop("place")


def _generate_tiled_pairs(
    bulk_df: DataFrame, excluded: DataFrame, tile_size: int
) -> DataFrame:
    """Pair each item with the other items in its bulk baskets, skipping the baskets `excluded` for that item."""
    num_tiles = ceil(col("size") / tile_size)
    left = bulk_df.join(
        excluded.select("basket", "item"), ["basket", "item"], "left_anti"
    )
    left = left.select(
        "basket", "item", explode(sequence(lit(0), num_tiles - 1)).alias("tile")
    )
    right = bulk_df.select(
        "basket",
        col("item").alias("other"),
        pmod(xxhash64("item"), num_tiles).alias("tile"),
    )
    # Force a sort-merge join: a broadcast would generate all pairs in the few tasks that read the left side.
    return (
        left.join(right.hint("merge"), ["basket", "tile"])
        .filter("item <> other")
        .select("item", "other")
    )


def _filter_by_basket_membership(
    pairs: DataFrame, bulk_df: DataFrame, how: str
) -> DataFrame:
    """Filter pairs with a semi or anti join on whether `other` belongs to the row's bulk `basket`."""
    return pairs.join(
        bulk_df.selectExpr("basket", "item AS other"), ["basket", "other"], how
    )
