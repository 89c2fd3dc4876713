"""Item baskets, and aggregations over them that avoid generating item pairs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
)

from orderflow.operators.joins import salt_hot_keys, skew_join
from orderflow.session import get_shuffle_partitions
from orderflow.sources.scratch import materialize, materialize_bucketed

BULK_BASKET_THRESHOLD = 512


class Baskets:
    """The distinct items of each basket in (basket, item) `purchases`, materialized for repeated reads.

    `ordinary` has one row with an `items` array per basket of up to `bulk_size` purchases. Larger
    baskets are never collected in a single task: `bulk` has one row per basket and item, with the
    basket size. It is None if there are no such baskets.
    """

    def __init__(self, purchases: DataFrame, bulk_size: int = BULK_BASKET_THRESHOLD):
        self.bulk_size = bulk_size
        self.bulk: DataFrame | None = None
        large_baskets = (
            purchases.groupBy("basket").count().filter(col("count") > bulk_size)
        )
        self._bulk_ids = materialize(large_baskets.select("basket"), "bulk-ids")
        if not self._bulk_ids.isEmpty():
            members = skew_join(
                purchases, self._bulk_ids, "basket", "left_semi"
            ).distinct()
            sizes = members.groupBy("basket").agg(F.count("*").alias("size"))
            self.bulk = materialize(skew_join(members, sizes, "basket"), "bulk-baskets")
            purchases = skew_join(purchases, self._bulk_ids, "basket", "left_anti")
        self.ordinary = materialize(
            purchases.groupBy("basket").agg(collect_set("item").alias("items")),
            "baskets",
        )

    def ordinary_members(self) -> DataFrame:
        """Return one row per (basket, item), excluding bulk baskets."""
        return self.ordinary.selectExpr("basket", "explode(items) AS item")

    def members(self) -> DataFrame:
        """Return one row per (basket, item) across all baskets."""
        ordinary = self.ordinary_members()
        return (
            ordinary
            if self.bulk is None
            else ordinary.unionByName(self.bulk.drop("size"))
        )

    def count(self) -> int:
        """Return the number of baskets."""
        return self.ordinary.select("basket").union(self._bulk_ids).count()

    def support(self, min_count: int) -> DataFrame:
        """Return the items that appear in at least `min_count` baskets, with their basket `count`."""
        return materialize(
            self.members().groupBy("item").count().filter(col("count") >= min_count),
            "support",
        )


def group_support(baskets: Baskets, groups: DataFrame) -> DataFrame:
    """Count the baskets containing any item of each `group`. `groups` maps each item to an array of its groups."""
    by_basket = skew_join(baskets.ordinary_members(), groups, "item").groupBy("basket")
    basket_groups = by_basket.agg(
        explode(array_distinct(flatten(collect_list("groups")))).alias("group")
    )
    if baskets.bulk is not None:
        bulk_groups = skew_join(baskets.bulk, groups, "item").select(
            "basket", explode("groups").alias("group")
        )
        basket_groups = basket_groups.unionByName(bulk_groups.distinct())
    return basket_groups.groupBy("group").count()


def weighted_degrees(baskets: Baskets) -> DataFrame:
    """Compute each item's weighted `degree`: the number of other items, summed over its baskets."""
    members = baskets.ordinary.selectExpr(
        "size(items) AS size", "explode(items) AS item"
    )
    if baskets.bulk is not None:
        members = members.unionByName(baskets.bulk.drop("basket"))
    return members.groupBy("item").agg(
        F.sum(col("size") - 1).cast("double").alias("degree")
    )


class PairCountMatrix:
    """An implicit item co-occurrence matrix for repeated matrix-vector products. It is never materialized.

    Set `small_vectors` if a vector with one row per item is small enough to broadcast. The members of
    ordinary baskets are then bucketed by basket, and a multiplication does not shuffle them at all.
    Otherwise they are bucketed by item, with hot items salted. The join with the vector then reuses
    that bucketing, so a multiplication shuffles them only once, by basket.
    """

    def __init__(self, baskets: Baskets, small_vectors: bool = False):
        members = baskets.ordinary_members()
        self._bulk = baskets.bulk
        self._copied_to_salts = None
        if small_vectors:
            self.members = materialize_bucketed(members, "basket-members", "basket")
        else:
            rows_per_bucket = (
                members.count() // get_shuffle_partitions(members.sparkSession) + 1
            )
            salted, self._copied_to_salts = salt_hot_keys(
                members, "item", rows_per_bucket
            )
            self.members = materialize_bucketed(
                salted, "basket-members", "item", "_salt"
            )

    def times(self, vector: DataFrame) -> DataFrame:
        """Multiply by `vector` (one value per item). An item's `total` sums the other values in each of its baskets."""
        if self._copied_to_salts is None:
            joined = self.members.join(broadcast(vector), "item")
        else:
            joined = self.members.join(
                self._copied_to_salts(vector), ["item", "_salt"]
            ).drop("_salt")
        joined = joined.withColumn(
            "in_basket", F.sum("value").over(Window.partitionBy("basket"))
        )
        if self._bulk is not None:
            bulk = skew_join(self._bulk.drop("size"), vector, "item")
            basket_sums = bulk.groupBy("basket").agg(F.sum("value").alias("in_basket"))
            joined = joined.unionByName(skew_join(bulk, basket_sums, "basket"))
        return joined.groupBy("item").agg(
            F.sum(col("in_basket") - col("value")).alias("total")
        )
