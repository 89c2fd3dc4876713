"""Reconcile the delivery table with the status log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from orderflow.operators.numbering import next_id, number_rows
from orderflow.plans.events import order_milestones
from orderflow.plans.orders import delivery_totals, orders
from orderflow.schema import DELIVERED, DELIVERY, IN_TRANSIT
from orderflow.sources.scratch import materialize
from orderflow.sources.shop import Source, open_shop, open_working_copy

PLANNED_DELIVERY_DURATION = timedelta(hours=24)


def merge_delivery_times(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert times from the status log into the delivery table of `target`, and return it with each row's action.

    - updated: none of a delivered order's deliveries had an actual time, so the last is backfilled from the log.
    - inserted: an order went in transit without a delivery row.

    Existing actual times are never overwritten, so the merge is idempotent.
    """
    shop = open_shop(spark, source)
    database = open_working_copy(spark, shop, target, DELIVERY)
    existing = database[DELIVERY.name]
    is_missing_time = expr(
        "last_delivery_id IS NOT NULL AND last_actual IS NULL AND delivered_at IS NOT NULL"
    )
    is_missing_delivery = expr("last_delivery_id IS NULL AND transit_at IS NOT NULL")
    changes = materialize(
        orders(shop)
        .join(order_milestones(shop, IN_TRANSIT, DELIVERED), "order_id")
        .join(delivery_totals(database), "order_id", "left")
        .filter(is_missing_time | is_missing_delivery)
        .selectExpr(
            "last_delivery_id AS id",
            "order_id",
            "transit_at",
            "delivered_at AS delivery_time_actual",
        ),
        "delivery-gaps",
    )

    first_new_id = next_id(existing)
    updates = existing.drop("delivery_time_actual").join(changes, "id")
    inserts = number_rows(
        changes.filter("id IS NULL"), ["order_id"], "id", first_new_id
    ).withColumns(
        {
            "placed_order_id": col("order_id"),
            "delivery_time_planned": col("transit_at") + lit(PLANNED_DELIVERY_DURATION),
        }
    )
    database.upsert(
        DELIVERY.name,
        DELIVERY.conform(updates).unionByName(DELIVERY.conform(inserts)),
        ["id"],
    )
    database.publish()

    action = (
        when(col("id") >= first_new_id, "inserted")
        .when(col("had_gap"), "updated")
        .otherwise("unchanged")
    )
    merged = database[DELIVERY.name].join(
        changes.selectExpr("id", "true AS had_gap"), "id", "left"
    )
    return merged.select(
        "id",
        "placed_order_id",
        "delivery_time_planned",
        "delivery_time_actual",
        "employee_id",
        action.alias("action"),
    )
