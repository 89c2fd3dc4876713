"""Customer spend and revenue reports.

The customer reports add an order's total once per confirmation. The revenue reports count a
confirmed order once. Both include duplicate and negative order lines.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    to_date,
    unix_date,
    when,
)

from orderflow.functions.labels import first_matching_label
from orderflow.operators.joins import skew_join
from orderflow.operators.numbering import running_totals
from orderflow.operators.ranking import (
    highest_first,
    top_fraction,
    top_k,
    top_per_group,
)
from orderflow.plans.orders import (
    ORDER_TOTAL_TYPE,
    confirmed_orders,
    customer_spend,
    join_order_lines,
    order_spend,
    order_totals,
)
from orderflow.sources.scratch import materialize
from orderflow.sources.shop import Shop, Source, open_shop

TOP_CUSTOMERS_LIMIT = 10
TOP_FRACTION = 0.05
# Cumulative revenue percentage at which each ABC class ends; the remainder is class C.
REVENUE_CLASSES = {"A": 80, "B": 95}


def top_customers(
    spark: SparkSession, source: Source, k: int = TOP_CUSTOMERS_LIMIT
) -> DataFrame:
    """Return the top `k` customers by spend on confirmed orders, breaking ties by lowest id.

    Returns all customer columns, including password and confirmation code. An id missing from the
    customer table still counts toward `k`.
    """
    shop = open_shop(spark, source)
    return pick_top_customers(shop, order_spend(shop), k)


def customers_of_top_orders(
    spark: SparkSession, source: Source, fraction: float = TOP_FRACTION
) -> DataFrame:
    """Return the full customer record for each of the highest-value confirmed orders, one row per order.

    The number of orders selected is `fraction` of the *line count* across all orders, confirmed or not.
    `top_fraction_of_orders` uses a fraction of the order count instead.
    """
    shop = open_shop(spark, source)
    return pick_customers_of_top_orders(
        shop, materialize(order_spend(shop), "order-figures"), fraction
    )


def top_fraction_of_orders(
    spark: SparkSession, source: Source, fraction: float = TOP_FRACTION
) -> DataFrame:
    """Return the top `fraction` of confirmed orders with lines, ranked by total with ties broken by lowest id.

    Returns order_id, customer_id, order_total and order_rank. An order with multiple confirmations
    counts once.
    """
    shop = open_shop(spark, source)
    confirmed_totals = confirmed_orders(shop).join(order_totals(shop), "order_id")
    confirmed_totals = materialize(
        confirmed_totals.select("order_id", "customer_id", "order_total"),
        "order-figures",
    )
    return top_fraction(
        confirmed_totals, "order_total", "order_id", fraction, "order_rank"
    )


def customer_spend_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank customers by spend, as defined in `top_customers`, and add a running total.

    running_spend is the cumulative spend through each spend_rank, which shows revenue concentration.
    Customers without a confirmed order are excluded, and ties are broken by lowest id.
    """
    ranked = running_totals(
        customer_spend(order_spend(open_shop(spark, source))),
        highest_first("total_spend", "customer_id"),
        {"spend_rank": lit(1), "running_spend": col("total_spend")},
    )
    return ranked.withColumn(
        "running_spend", col("running_spend").cast("decimal(24,2)")
    )


def daily_city_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return the confirmed order count, distinct customer count and revenue per delivery city and day.

    Orders are grouped by the date they were placed. revenue_7d is a rolling sum over that day and the
    previous six, which smooths out weekly seasonality. Days without orders are omitted.
    """
    shop = open_shop(spark, source)
    daily_totals = (
        confirmed_orders(shop)
        .join(order_totals(shop), "order_id", "left")
        .groupBy("delivery_city_id", to_date("time_placed").alias("order_date"))
        .agg(
            count("*").alias("order_count"),
            count_distinct("customer_id").alias("customer_count"),
            coalesce(F.sum("order_total"), lit(0))
            .cast(ORDER_TOTAL_TYPE)
            .alias("revenue"),
        )
    )
    window_7d = (
        Window.partitionBy("delivery_city_id")
        .orderBy(unix_date("order_date"))
        .rangeBetween(-6, 0)
    )
    return daily_totals.withColumn(
        "revenue_7d", F.sum("revenue").over(window_7d).cast("decimal(24,2)")
    )


def top_items_per_city(spark: SparkSession, source: Source, k: int = 5) -> DataFrame:
    """Return the top `k` items by confirmed revenue for each city, breaking ties by lowest item id.

    Supports inventory planning per city. Returns the item's name, revenue, total_units and item_rank.
    Cities and items missing from their dimension tables are excluded.
    """
    shop = open_shop(spark, source)
    sales = (
        _confirmed_lines(shop)
        .groupBy(col("delivery_city_id").alias("city_id"), "item_id")
        .agg(F.sum("price").alias("revenue"), F.sum("quantity").alias("total_units"))
        .join(shop["item"].selectExpr("id AS item_id", "item_name"), "item_id")
    )
    return (
        top_per_group(
            sales, "city_id", highest_first("revenue", "item_id"), k, "item_rank"
        )
        .join(shop["city"].selectExpr("id AS city_id"), "city_id")
        .select(
            "city_id", "item_id", "item_name", "revenue", "total_units", "item_rank"
        )
    )


def item_revenue_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each item's confirmed revenue, rank and ABC class.

    Class A covers the first 80% of revenue, B the next 15% and C the rest, separating items that must
    stay in stock from the long tail. An item that crosses a threshold stays in the higher class, and
    items with zero or negative revenue are in class C.
    """
    shop = open_shop(spark, source)
    sales = (
        _confirmed_lines(shop).groupBy("item_id").agg(F.sum("price").alias("revenue"))
    )
    item_revenue = (
        shop["item"]
        .selectExpr("id AS item_id")
        .join(sales, "item_id", "left")
        .fillna(0, "revenue")
    )
    item_revenue = materialize(item_revenue, "item-revenue")
    positive_revenue = greatest("revenue", lit(0))
    total_revenue = item_revenue.agg(F.sum(positive_revenue)).scalar()
    ranked = running_totals(
        item_revenue,
        highest_first("revenue", "item_id"),
        {"revenue_rank": lit(1), "so_far": positive_revenue},
    )
    preceding_revenue = when(positive_revenue > 0, col("so_far") - positive_revenue)
    revenue_class = first_matching_label(
        {
            name: preceding_revenue * 100 < total_revenue * percent
            for name, percent in REVENUE_CLASSES.items()
        },
        "C",
    )
    return ranked.select(
        "item_id", "revenue", "revenue_rank", revenue_class.alias("revenue_class")
    )


def pick_top_customers(
    shop: Shop, spend: DataFrame, k: int = TOP_CUSTOMERS_LIMIT
) -> DataFrame:
    """Build the `top_customers` report from the output of `order_spend`."""
    return _lookup_accounts(
        shop,
        top_k(customer_spend(spend), highest_first("total_spend", "customer_id"), k),
    )


def pick_customers_of_top_orders(
    shop: Shop, spend: DataFrame, fraction: float = TOP_FRACTION
) -> DataFrame:
    """Build the `customers_of_top_orders` report from the materialized output of `order_spend`."""
    return _lookup_accounts(
        shop,
        top_fraction(
            spend, "spend", "order_id", fraction, rank=None, base=col("line_count")
        ),
    )


def _lookup_accounts(shop: Shop, ranked: DataFrame) -> DataFrame:
    """Look up the customer record for each row's customer_id. Unlike a semi join, this preserves duplicates."""
    return skew_join(ranked.selectExpr("customer_id AS id"), shop["customer"], "id")


def _confirmed_lines(shop: Shop) -> DataFrame:
    return join_order_lines(shop, confirmed_orders(shop))
