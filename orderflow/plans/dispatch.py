"""Dispatch time: the time from confirmation to actual delivery, over all such pairs of an order.

The pairs are never materialized. With c confirmations and f completed deliveries, the c x f durations
sum to c x (sum of delivery times) - f x (sum of confirmation times).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from orderflow.functions.numbers import rounded_mean, overflow_safe_sum
from orderflow.functions.times import epoch_micros, micros_between
from orderflow.operators.joins import skew_join
from orderflow.plans.events import status_events
from orderflow.plans.orders import deliveries, join_order_lines, orders
from orderflow.schema import CONFIRMED
from orderflow.sources.shop import Shop


def aggregate_confirmations(confirmations: DataFrame) -> DataFrame:
    """Return the confirmation count and the sum and minimum of confirmation times per order_id."""
    return confirmations.groupBy("order_id").agg(
        count("*").alias("confirmations"),
        overflow_safe_sum(epoch_micros("status_time")).alias("confirmed_sum_us"),
        F.min("status_time").alias("confirmed_at"),
    )


def aggregate_delivery_times(order_deliveries: DataFrame) -> DataFrame:
    """Return the delivery count and the count, sum and maximum of actual delivery times per order_id."""
    return order_deliveries.groupBy("order_id").agg(
        count("*").alias("deliveries"),
        count("delivery_time_actual").alias("arrivals"),
        coalesce(overflow_safe_sum(epoch_micros("delivery_time_actual")), lit(0)).alias(
            "arrival_sum_us"
        ),
        F.max("delivery_time_actual").alias("last_actual"),
    )


def pair_totals() -> dict[str, Column]:
    """Return expressions for an order's finished_count, open_count and total_us.

    Requires the columns from `aggregate_confirmations` and `aggregate_delivery_times`.
    """
    return {
        "finished_count": expr("confirmations * arrivals"),
        "open_count": expr("confirmations * (deliveries - arrivals)"),
        "total_us": expr(
            "confirmations * arrival_sum_us - arrivals * confirmed_sum_us"
        ),
    }


def order_dispatch(shop: Shop) -> DataFrame:
    """Return the city, time_placed, `pair_totals` and longest_us of each order with a confirmation and a delivery."""
    measures = {
        **pair_totals(),
        "longest_us": micros_between("confirmed_at", "last_actual"),
    }
    return (
        orders(shop)
        .join(aggregate_confirmations(status_events(shop, CONFIRMED)), "order_id")
        .join(aggregate_delivery_times(deliveries(shop)), "order_id")
        .withColumns(measures)
        .select("order_id", "delivery_city_id", "time_placed", *measures)
    )


def aggregate_dispatch(dispatch: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate `order_dispatch` rows by `keys` into finished_count, open_count, mean dispatch_time_us and longest_us."""
    return dispatch.groupBy(*keys).agg(
        F.sum("finished_count").alias("finished_count"),
        F.sum("open_count").alias("open_count"),
        rounded_mean(F.sum("total_us"), F.sum("finished_count")).alias(
            "dispatch_time_us"
        ),
        F.max("longest_us").alias("longest_us"),
    )


def item_dispatch(shop: Shop, dispatch: DataFrame) -> DataFrame:
    """Apply `aggregate_dispatch` by item_id, including unknown items. An order counts once per line for the item."""
    return aggregate_dispatch(join_order_lines(shop, dispatch), "item_id")


def dispatch_starts(shop: Shop) -> DataFrame:
    """Return each confirmation's order id (`key`) and time in microseconds (`start`), for `operators.differences`."""
    confirmations = status_events(shop, CONFIRMED).dropna(
        subset=["order_id", "status_time"]
    )
    return confirmations.select(
        col("order_id").alias("key"), epoch_micros("status_time").alias("start")
    )


def dispatch_ends(shop: Shop) -> DataFrame:
    """Return the order id (`key`), time (`end`) and city (`group`) of each completed delivery of an existing order."""
    ends = deliveries(shop).select(
        col("order_id").alias("key"), epoch_micros("delivery_time_actual").alias("end")
    )
    cities = orders(shop).selectExpr("order_id AS key", "delivery_city_id AS group")
    return skew_join(ends.dropna(), cities.dropna(), "key")
