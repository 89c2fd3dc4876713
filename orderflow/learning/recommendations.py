"""Recommend items that a customer has not bought yet but is likely to buy."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, sqrt

from orderflow.functions.times import timestamp_literal
from orderflow.operators.cooccurrence import pair_counts
from orderflow.operators.joins import skew_join, repartition_for_fan_out, union_all
from orderflow.operators.numbering import number_rows
from orderflow.operators.ranking import highest_first, top_per_group
from orderflow.parallel import run_together
from orderflow.plans.orders import order_baskets, order_lines, orders
from orderflow.sources.scratch import materialize
from orderflow.sources.shop import Source, open_shop

CUTOFF = datetime(2024, 5, 1)
# Minimum support (in baskets), confidence and lift for an association rule.
# The confidence threshold also caps the number of rules per item at
# (its mean basket size / MIN_CONFIDENCE).
MIN_RULE_BASKETS = 5
MIN_CONFIDENCE = 0.05
MIN_LIFT = 3
# Confidences are summed as integer millionths so that scores do not depend on summation order.
CONFIDENCE_SCALE = 1_000_000
RANKS_PER_BLOCK = 1_000


def recommend_items(
    spark: SparkSession, source: Source, cutoff: datetime = CUTOFF, k: int = 10
) -> DataFrame:
    """Return the top `k` recommendations for each customer with a purchase before `cutoff`.

    Only items that other customers had bought, and this customer had not, are eligible.

    The base score is the item's popularity: the fraction of customers who bought it. It is divided by the
    fraction of all purchases that are of items the customer does not own, since a customer who owns the
    best sellers is more likely to buy other items. A further term adds the confidence of the association
    rules from the customer's purchases to the item. The top `k` is exact: an item with no matching rule
    can only qualify if it is one of the `k` most popular items the customer does not own.
    """
    shop = open_shop(spark, source)
    past_orders = orders(shop).filter(col("time_placed") < timestamp_literal(cutoff))
    lines = skew_join(order_lines(shop).filter("quantity > 0"), past_orders, "order_id")
    lines = materialize(
        lines.select("order_id", "customer_id", "item_id", "quantity"), "past-lines"
    )
    (purchases, ranked_items, customers), rules = run_together(
        spark,
        lambda: _aggregate_purchases(lines),
        lambda: _mine_association_rules(lines),
    )

    candidates = _generate_candidates(purchases, ranked_items, customers, rules, k)
    popularity = col("buyers") / customers.agg(count("*")).scalar()
    unowned_share = 1 - col("buyers_of_owned") / customers.agg(F.sum("owned")).scalar()
    score = popularity / unowned_share + col("pull") / CONFIDENCE_SCALE / sqrt("owned")
    scored = skew_join(
        skew_join(candidates, ranked_items, "item_id"), customers, "customer_id"
    ).withColumn("score", score)
    top_items = top_per_group(
        scored, "customer_id", highest_first("score", "item_id"), k, "item_rank"
    )
    return top_items.select("customer_id", "item_rank", "item_id", "score")


def _aggregate_purchases(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return distinct purchases, items ranked by buyer count, and per-customer totals of owned items and their buyers."""
    purchases = materialize(
        lines.select("customer_id", "item_id").distinct(), "purchases"
    )
    buyer_counts = purchases.groupBy("item_id").agg(count("*").alias("buyers"))
    customer_aggs = count("*").alias("owned"), F.sum("buyers").alias("buyers_of_owned")
    ranked_items, customers = run_together(
        lines.sparkSession,
        lambda: number_rows(buyer_counts, highest_first("buyers", "item_id"), "place"),
        lambda: materialize(
            skew_join(purchases, buyer_counts, "item_id")
            .groupBy("customer_id")
            .agg(*customer_aggs),
            "buyers",
        ),
    )
    return purchases, ranked_items, customers


def _mine_association_rules(lines: DataFrame) -> DataFrame:
    """Return association rules as item_id (antecedent), suggestion (consequent) and pull (scaled confidence)."""
    baskets = order_baskets(lines)
    support = baskets.support(MIN_RULE_BASKETS)
    both_directions = "stack(2, item, other, other, item) AS (item_id, suggestion)"
    rules = pair_counts(baskets, MIN_RULE_BASKETS).selectExpr(
        both_directions, "pair_count"
    )
    rules = skew_join(rules, support.toDF("item_id", "item_baskets"), "item_id")
    rules = skew_join(
        rules, support.toDF("suggestion", "suggestion_baskets"), "suggestion"
    )
    confidence = expr("pair_count / item_baskets")
    lift = confidence * baskets.count() / col("suggestion_baskets")
    strong_rules = rules.filter((confidence >= MIN_CONFIDENCE) & (lift >= MIN_LIFT))
    return materialize(
        strong_rules.select(
            "item_id", "suggestion", floor(confidence * CONFIDENCE_SCALE).alias("pull")
        ),
        "rules",
    )


def _generate_candidates(
    purchases: DataFrame,
    ranked_items: DataFrame,
    customers: DataFrame,
    rules: DataFrame,
    k: int,
) -> DataFrame:
    """Return each customer's unowned popular or rule-based candidates, with summed rule confidence as `pull`."""
    key_cols = ["customer_id", "item_id"]
    candidate_dfs = [
        skew_join(
            _explode_popularity_ranks(customers, k), ranked_items, "place"
        ).selectExpr(*key_cols, "0L AS pull"),
        skew_join(purchases, rules, "item_id").selectExpr(
            "customer_id", "suggestion AS item_id", "pull"
        ),
        purchases.selectExpr(*key_cols, "true AS is_owned"),
    ]
    aggs = F.sum("pull").alias("pull"), count("is_owned").alias("times_owned")
    return (
        union_all(candidate_dfs).groupBy(key_cols).agg(*aggs).filter("times_owned = 0")
    )


def _explode_popularity_ranks(customers: DataFrame, k: int) -> DataFrame:
    """Generate the top (owned + `k`) popularity ranks per customer, so at least `k` are not owned.

    Ranks are split into blocks and shuffled before exploding, to avoid skew from customers who own many items.
    """
    blocks = customers.selectExpr(
        "customer_id",
        f"owned + {k} AS last",
        f"explode(sequence(1, owned + {k}, {RANKS_PER_BLOCK})) AS first",
    )
    ranks_expr = (
        f"explode(sequence(first, least(last, first + {RANKS_PER_BLOCK - 1}))) AS place"
    )
    return repartition_for_fan_out(blocks, "customer_id", "first").selectExpr(
        "customer_id", ranks_expr
    )
