"""Market basket analysis over all orders, regardless of size or status."""

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from orderflow.operators.cooccurrence import neighbour_counts, pair_counts
from orderflow.operators.itemsets import find_frequent_itemsets
from orderflow.operators.joins import skew_join
from orderflow.operators.pagerank import page_rank
from orderflow.parallel import run_together
from orderflow.plans.orders import order_baskets, order_lines
from orderflow.sources.scratch import materialize
from orderflow.sources.shop import Source, open_shop


def item_pair_affinity(
    spark: SparkSession, source: Source, min_baskets: int = 3
) -> DataFrame:
    """Return the item pairs that co-occur in at least `min_baskets` baskets, with their lift.

    A lift above 1 indicates candidates for bundles and adjacent shelf placement. pair_count is the number
    of baskets containing both items; count_a and count_b are the basket counts of each item.
    """
    baskets = order_baskets(order_lines(open_shop(spark, source)))
    support, basket_count = run_together(
        spark, lambda: baskets.support(min_baskets), baskets.count
    )
    pairs = pair_counts(baskets, min_baskets).toDF("item_a", "item_b", "pair_count")
    for side in "ab":
        pairs = skew_join(
            pairs, support.toDF(f"item_{side}", f"count_{side}"), f"item_{side}"
        )
    lift = col("pair_count") * float(basket_count) / expr("double(count_a) * count_b")
    return pairs.select(
        "item_a", "item_b", "pair_count", "count_a", "count_b", lift.alias("lift")
    )


def frequent_baskets(
    spark: SparkSession,
    source: Source,
    min_baskets: int = 10,
    min_support: float = 0.002,
) -> DataFrame:
    """Return itemsets of any size found in at least `min_baskets` baskets and a `min_support` fraction of all baskets.

    At most (mean basket size / `min_support`) items can be frequent, regardless of dataset or order size.
    """
    baskets = order_baskets(order_lines(open_shop(spark, source)))
    min_count = max(min_baskets, math.ceil(Decimal(str(min_support)) * baskets.count()))
    itemsets = find_frequent_itemsets(baskets, min_count)
    return itemsets.selectExpr(
        "items AS item_ids", "size(items) AS set_size", "count AS basket_count"
    )


def item_copurchase_rank(
    spark: SparkSession, source: Source, damping: float = 0.85
) -> DataFrame:
    """Return each purchased item's neighbour count and weighted PageRank in the co-purchase graph.

    A stockout of an item with high centrality affects many kinds of basket. Scores sum to
    1, and each is within 0.01% of its exact value.
    """
    baskets = order_baskets(order_lines(open_shop(spark, source)))
    scores, neighbours = run_together(
        spark,
        lambda: page_rank(baskets, damping),
        lambda: materialize(neighbour_counts(baskets), "neighbours"),
    )
    ranked = scores.join(neighbours, "item", "left").fillna(0, "neighbour_count")
    return ranked.selectExpr("item AS item_id", "neighbour_count", "score")
