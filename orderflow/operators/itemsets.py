"""Frequent itemset mining by pattern growth, one itemset size per pass.

MLlib's FP-growth builds each item's conditional tree recursively in a single task, which does not
scale to a very frequent item or a single large basket. Here the same projected baskets are DataFrame
rows, so they are counted with partial aggregation and distributed across any number of tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    explode,
    sort_array,
)

from orderflow.operators.baskets import Baskets
from orderflow.operators.joins import skew_join, union_all
from orderflow.sources.scratch import materialize, release


def find_frequent_itemsets(baskets: Baskets, min_count: int) -> DataFrame:
    """Return every itemset found in at least `min_count` baskets, as ascending `items` with a support `count`.

    Each row of the projected table represents `count` baskets containing the prefix `items` followed
    by the suffix `rest`. Infrequent items are pruned before baskets are collected into arrays, so no
    array is longer than the sum of all basket sizes divided by `min_count`.
    """
    frequent_items = baskets.support(min_count)
    basket_items = skew_join(baskets.members(), frequent_items, "item", "left_semi")
    projected = basket_items.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("rest")
    )
    projected = projected.selectExpr(
        "CAST(array() AS array<bigint>) AS items", "rest", "1L AS count"
    )

    itemsets = [frequent_items.selectExpr("array(item) AS items", "count")]
    support_count = F.sum("count").alias("count")
    to_release = []
    while True:
        merged = materialize(
            projected.filter("size(rest) > 1")
            .groupBy("items", "rest")
            .agg(support_count),
            "projected-baskets",
        )
        release(*to_release)
        extended = _extend_itemsets(merged)
        to_release = [merged]
        counts = (
            extended.withColumn("item", explode("rest"))
            .groupBy("items", "item")
            .agg(support_count)
        )
        frequent = materialize(
            counts.filter(col("count") >= min_count), "frequent-sets"
        )
        if frequent.isEmpty():
            release(merged, frequent)
            return union_all(itemsets)
        itemsets.append(
            frequent.selectExpr("array_append(items, item) AS items", "count")
        )
        extensions = frequent.groupBy("items").agg(collect_list("item").alias("useful"))
        projected = skew_join(extended, extensions, "items").withColumn(
            "rest", array_intersect("rest", "useful")
        )


def _extend_itemsets(projected: DataFrame) -> DataFrame:
    """Extend the prefix `items` with each item of `rest` but the last, keeping the later items as the new suffix."""
    return (
        projected.selectExpr("*", "posexplode(rest) AS (place, item)")
        .filter("place + 1 < size(rest)")
        .selectExpr(
            "array_append(items, item) AS items",
            "slice(rest, place + 2, size(rest)) AS rest",
            "count",
        )
    )
