"""Orders with their totals, confirmations and deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from orderflow.operators.baskets import Baskets
from orderflow.operators.bloom import KeyBloomFilter
from orderflow.operators.joins import skew_join, tiled_join
from orderflow.plans.events import order_milestones, status_events
from orderflow.schema import CONFIRMED
from orderflow.sources.shop import Shop, is_colocated, with_tables

ORDER_TOTAL_TYPE = "decimal(20,2)"


def orders(shop: Shop) -> DataFrame:
    """Return the order headers, with id renamed to order_id."""
    return shop["placed_order"].withColumnRenamed("id", "order_id")


def order_lines(shop: Shop) -> DataFrame:
    """Return the order lines: line_id, order_id, item_id, quantity and price (the line total)."""
    return shop["order_item"].withColumnsRenamed(
        {"id": "line_id", "placed_order_id": "order_id"}
    )


def deliveries(shop: Shop) -> DataFrame:
    """Return the deliveries, with their keys renamed to delivery_id and order_id."""
    return shop["delivery"].withColumnsRenamed(
        {"id": "delivery_id", "placed_order_id": "order_id"}
    )


def join_order_lines(shop: Shop, per_order: DataFrame) -> DataFrame:
    """Join `order_lines` to one row per order_id, using a bucketed join if colocated and a skew join otherwise."""
    lines = order_lines(shop)
    return (
        lines.join(per_order, "order_id")
        if is_colocated(shop)
        else skew_join(lines, per_order, "order_id")
    )


def prefilter_shop(shop: Shop, batch: DataFrame) -> Shop:
    """Prefilter the shop's headers, lines and deliveries for a join, using a Bloom filter on the batch's order_id."""
    bloom_filter = KeyBloomFilter(batch, "order_id")
    join_keys = {
        "placed_order": "id",
        "order_item": "placed_order_id",
        "delivery": "placed_order_id",
    }
    return with_tables(
        shop,
        **{
            name: bloom_filter(shop[name], key)
            for name, key in join_keys.items()
            if name in shop
        }
    )


def order_totals(shop: Shop) -> DataFrame:
    """Return line_count, units and order_total for each order_id that has lines."""
    measures = (
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum("price").alias("order_total"),
    )
    return order_lines(shop).groupBy("order_id").agg(*measures)


def order_baskets(lines: DataFrame) -> Baskets:
    """Build one basket per order from the given `order_lines` rows that have a positive quantity."""
    return Baskets(
        lines.filter("quantity > 0").selectExpr("order_id AS basket", "item_id AS item")
    )


def delivery_totals(shop: Shop) -> DataFrame:
    """Aggregate deliveries by order_id into delivery_count, last_delivery_id and last_actual (null if none completed)."""
    return (
        deliveries(shop)
        .groupBy("order_id")
        .agg(
            count("*").alias("delivery_count"),
            F.max("delivery_id").alias("last_delivery_id"),
            F.max("delivery_time_actual").alias("last_actual"),
        )
    )


def confirmed_orders(shop: Shop) -> DataFrame:
    """Return one row per order that was ever confirmed, with confirmed_at and confirmed_events."""
    return orders(shop).join(order_milestones(shop, CONFIRMED), "order_id")


def order_spend(shop: Shop, confirmations: DataFrame | None = None) -> DataFrame:
    """Return order_id, customer_id, line_count and spend (null if unconfirmed) for each order that has lines.

    Spend is the order total times the order's row count in `confirmations`, which defaults to all
    confirmation events. An order confirmed twice therefore counts double.
    """
    confirmations = (
        status_events(shop, CONFIRMED) if confirmations is None else confirmations
    )
    return (
        orders(shop)
        .join(order_totals(shop), "order_id")
        .join(confirmations.groupBy("order_id").count(), "order_id", "left")
        .selectExpr(
            "order_id", "customer_id", "line_count", "order_total * count AS spend"
        )
    )


def customer_spend(spend: DataFrame) -> DataFrame:
    """Aggregate the confirmed orders in `order_spend` into order_count and total_spend per customer_id."""
    measures = count("*").alias("order_count"), F.sum("spend").cast(
        ORDER_TOTAL_TYPE
    ).alias("total_spend")
    return spend.filter("spend IS NOT NULL").groupBy("customer_id").agg(*measures)


def box_contents(shipments: DataFrame, shop: Shop) -> DataFrame:
    """Return one row per (shipment, delivery, line) of each existing order. `shipments` must have an order_id."""
    shipments = skew_join(shipments, orders(shop).select("order_id"), "order_id")
    return tiled_join(
        [
            deliveries(shop).select("order_id", "delivery_id"),
            shipments,
            order_lines(shop),
        ],
        "order_id",
    )


def order_overview(shop: Shop) -> DataFrame:
    """Return each order's customer sign-up time, integer unit total, and event, delivery, line and box counts."""
    event_counts = (
        status_events(shop).groupBy("order_id").agg(count("*").alias("event_count"))
    )
    shipment_counts = (
        deliveries(shop)
        .join(shop["box"].groupBy("delivery_id").count(), "delivery_id", "left")
        .groupBy("order_id")
        .agg(count("*").alias("delivery_count"), F.sum("count").alias("box_count"))
    )
    count_cols = ["event_count", "delivery_count", "line_count", "units", "box_count"]
    return (
        skew_join(
            orders(shop),
            shop["customer"].selectExpr("id AS customer_id", "time_inserted"),
            "customer_id",
        )
        .join(event_counts, "order_id", "left")
        .join(shipment_counts, "order_id", "left")
        .join(
            order_totals(shop).withColumn("units", col("units").cast("bigint")),
            "order_id",
            "left",
        )
        .fillna(0, count_cols)
        .select("order_id", "customer_id", "time_inserted", "time_placed", *count_cols)
    )
