"""Report on orders with recent status events."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from orderflow.defaults import NOW
from orderflow.plans.events import status_events
from orderflow.plans.orders import delivery_totals, order_totals, orders
from orderflow.plans.recent import recent_shop
from orderflow.schema import IN_TRANSIT
from orderflow.sources.shop import Source, open_shop


def recent_status_orders(
    spark: SparkSession,
    source: Source,
    status: str = IN_TRANSIT,
    age: timedelta = timedelta(days=5),
    now: datetime = NOW,
) -> DataFrame:
    """Return orders with a `status` event after `now - age`, regardless of when they were placed.

    Events later than `now` are included. By default, this lists the orders dispatched in the last five days.
    Returns order_id, customer_id, delivery_city_id and time_placed; the event_count and last_status_time of
    the matching events; and the order's line_count, order_total, delivery_count and last_actual delivery time.
    If the source was written by `publish_dated_facts`, only months containing matching orders are scanned.
    """
    shop = recent_shop(open_shop(spark, source), now - age, status)
    event_aggs = count("*").alias("event_count"), F.max("status_time").alias(
        "last_status_time"
    )
    return (
        orders(shop)
        .select("order_id", "customer_id", "delivery_city_id", "time_placed")
        .join(
            status_events(shop, status).groupBy("order_id").agg(*event_aggs), "order_id"
        )
        .join(order_totals(shop).drop("units"), "order_id", "left")
        .join(delivery_totals(shop).drop("last_delivery_id"), "order_id", "left")
        .fillna(0, ["line_count", "order_total", "delivery_count"])
    )
