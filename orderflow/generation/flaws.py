"""Optionally inject data quality defects that pass all constraints, for testing audit and repair jobs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from orderflow.functions.times import timestamp_literal
from orderflow.generation.orders import IN_TRANSIT_FROM_AGE
from orderflow.schema import (
    DELIVERY,
    EMPLOYEE,
    ORDER_LIFECYCLE,
    ORDER_STATUS,
    PLACED,
    PLACED_ORDER,
)
from orderflow.sources.shop import Shop


def build_tables_with_defects(shop: Shop, now: datetime) -> dict[str, DataFrame]:
    """Return three tables from a generated dataset, each with one injected defect.

    - order_status: orders too recent to be in transit get a duplicate placed status instead of confirmed.
    - employee: non-id values are shifted one column to the left.
    - delivery: the courier's employee_id is missing.
    """
    recent_orders = shop[PLACED_ORDER.name].filter(
        col("time_placed") > timestamp_literal(now - IN_TRANSIT_FROM_AGE)
    )
    recent_orders = recent_orders.select(
        col("id").alias("placed_order_id"),
        lit(ORDER_LIFECYCLE.index(PLACED) + 1).alias("placed_id"),
    )
    events = shop[ORDER_STATUS.name].join(recent_orders, "placed_order_id", "left")
    events = events.withColumn(
        "status_catalog_id", coalesce("placed_id", "status_catalog_id")
    )
    shifted = (
        shop[EMPLOYEE.name]
        .select("id", "first_name", "last_name", "employee_code")
        .toDF(*EMPLOYEE.columns)
    )
    return {
        ORDER_STATUS.name: ORDER_STATUS.conform(events),
        EMPLOYEE.name: shifted,
        DELIVERY.name: DELIVERY.conform(shop[DELIVERY.name].drop("employee_id")),
    }
