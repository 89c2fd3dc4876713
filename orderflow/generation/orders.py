"""Generate order headers and their status histories."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, element_at, lit, when

from orderflow.defaults import NOW, SEED
from orderflow.functions.randomness import KeyedRandom
from orderflow.functions.times import interpolate_timestamp, jitter, timestamp_literal
from orderflow.generation.draws import get_customer_weights, with_order_rate
from orderflow.operators.dealing import generate_draws
from orderflow.operators.integrity import validate_values
from orderflow.operators.lookup import lookup_first
from orderflow.operators.numbering import explode_numbered
from orderflow.schema import (
    CONFIRMED,
    DELIVERED,
    IN_TRANSIT,
    ORDER_LIFECYCLE,
    ORDER_STATUS,
    PLACED_ORDER,
)
from orderflow.sources.database import Database, publish_table
from orderflow.sources.shop import Source, open_shop

# Order age thresholds. Below the first, an order is only placed; below the second, only confirmed.
# Below the third, it is still in transit with the given probability. All other orders are delivered.
CONFIRMED_FROM_AGE = timedelta(hours=1)
IN_TRANSIT_FROM_AGE = timedelta(hours=5)
DELIVERED_FROM_AGE = timedelta(days=5)
STILL_IN_TRANSIT_PROBABILITY = 0.8

# Upper bound of the uniformly distributed delay between each status and the previous one.
MAX_STATUS_DELAYS = {
    CONFIRMED: timedelta(hours=4),
    IN_TRANSIT: timedelta(days=2),
    DELIVERED: timedelta(days=3),
}


def make_orders(
    count: int, customers: DataFrame, seed: int, now: datetime, first_id: int = 1
) -> DataFrame:
    """Generate `count` orders with ids starting at `first_id`, sampling customers by placed_orders_rate.

    Each order is placed between its customer's sign-up and `now`. Only customers who signed up by then and
    have a delivery city and address are eligible. Orders are generated per customer to avoid shuffling them.
    """
    address_columns = ["delivery_city_id", "delivery_address"]
    eligible_customers = customers.dropna(subset=address_columns).filter(
        col("time_inserted") <= timestamp_literal(now)
    )
    customer_weights = get_customer_weights(
        eligible_customers.select(
            "id", "placed_orders_rate", "time_inserted", *address_columns
        )
    )
    orders = generate_draws(
        customer_weights, "customer_id", count, seed, "id"
    ).withColumn("id", col("id") + (first_id - 1))
    time_placed = interpolate_timestamp(
        col("time_inserted"),
        timestamp_literal(now),
        KeyedRandom(seed, "order", "id").uniform("time placed"),
    )
    return orders.select(
        "id",
        "customer_id",
        "placed_orders_rate",
        time_placed.alias("time_placed"),
        *address_columns
    )


def status_times(seed: int, now: datetime) -> Column:
    """Return an array of timestamps, one per status an order has reached given its age. They may be after `now`."""
    rng = KeyedRandom(seed, "order", "placed_order_id")
    time_placed = col("time_placed")
    stage_count = (
        when(time_placed > timestamp_literal(now - CONFIRMED_FROM_AGE), 1)
        .when(time_placed > timestamp_literal(now - IN_TRANSIT_FROM_AGE), 2)
        .when(
            (time_placed > timestamp_literal(now - DELIVERED_FROM_AGE))
            & rng.flag("under way", STILL_IN_TRANSIT_PROBABILITY),
            3,
        )
        .otherwise(4)
    )
    timestamps = [time_placed]
    for status, max_delay in MAX_STATUS_DELAYS.items():
        timestamps.append(jitter(timestamps[-1], max_delay, rng.uniform(status)))
    return F.slice(array(timestamps), 1, stage_count)


def with_statuses(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the status_name for each event's 1-based `stage`, and the first status_catalog_id matching that name."""
    named_events = events.withColumn(
        "status_name", element_at(lit(list(ORDER_LIFECYCLE)), col("stage"))
    )
    return lookup_first(named_events, catalog, "status_name").withColumn(
        "status_catalog_id", col("match.id")
    )


def make_status_history(
    orders: DataFrame, catalog: DataFrame, seed: int, now: datetime
) -> DataFrame:
    """Explode each order's `status_times` into status events, with ids starting at 1."""
    orders = orders.selectExpr("id AS placed_order_id", "time_placed")
    events = explode_numbered(
        orders, ["placed_order_id"], status_times(seed, now), "status_time", "stage"
    )
    columns = [
        "id",
        "placed_order_id",
        "status_name",
        "status_catalog_id",
        "status_time",
    ]
    return with_statuses(events, catalog).select(columns)


def generate_orders(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    count: int | None = None,
    seed: int = SEED,
    now: datetime = NOW,
) -> DataFrame:
    """Generate and write `count` orders for the source's customers. `count` defaults to the source's order count.

    Each customer is assigned an order rate; a lower rate means more orders. Each order uses its customer's
    delivery address and is placed between their sign-up and `now`.
    """
    shop = open_shop(spark, source)
    count = shop[PLACED_ORDER.name].count() if count is None else count
    orders = make_orders(count, with_order_rate(shop["customer"], seed), seed, now)
    stored_orders = publish_table(
        PLACED_ORDER.conform(orders), target, PLACED_ORDER.name
    )
    return with_order_rate(stored_orders, seed, "customer_id").select(orders.columns)


def generate_status_history(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    seed: int = SEED,
    now: datetime = NOW,
    strict: bool = False,
) -> DataFrame:
    """Generate and write a status history for each source order, and return it with status names.

    Orders under an hour old at `now` are only placed, and those under five hours only confirmed. Of the rest
    under five days old, 80% are still in transit. All others are delivered. A status missing from the catalog
    is logged or, if `strict`, fails validation so that nothing is published.
    """
    shop = open_shop(spark, source)
    events = make_status_history(
        shop[PLACED_ORDER.name], shop["status_catalog"], seed, now
    )
    database = Database(spark, target)
    database.replace(ORDER_STATUS.name, ORDER_STATUS.conform(events))
    validate_values(database, [ORDER_STATUS], strict)
    database.publish()
    return events.drop("id")
