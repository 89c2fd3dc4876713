"""Reconciliation of box contents against order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull

from orderflow.functions.labels import first_matching_label
from orderflow.operators.joins import skew_join, union_all
from orderflow.plans.orders import deliveries, order_lines
from orderflow.session import small_tasks
from orderflow.sources.scratch import materialize
from orderflow.sources.shop import Source, open_shop


def audit_box_contents(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per delivery and item where packed_quantity differs from ordered_quantity.

    The fault column is one of:

    - missing: the item was ordered but is in none of the delivery's boxes; packed_quantity is null.
    - not_ordered: the item was packed but has no matching order line; ordered_quantity is null.
    - short, surplus: less or more was packed than ordered. A duplicate in-transit event packs an order twice.

    Each delivery is compared with its entire order, as in `delivery_manifests`. Requires the box and
    item_in_box tables. Use `check_foreign_keys` to find contents of missing boxes or deliveries.
    """
    shop = open_shop(spark, source)
    group_keys = ["delivery_id", "item_id"]
    delivery_orders = deliveries(shop).select("delivery_id", "order_id")
    ordered = skew_join(order_lines(shop), delivery_orders, "order_id")
    packed = skew_join(
        shop["item_in_box"],
        shop["box"].selectExpr("id AS box_id", "delivery_id"),
        "box_id",
    )
    mismatches = (
        union_all(
            [
                ordered.selectExpr(*group_keys, "quantity AS ordered"),
                packed.selectExpr(*group_keys, "quantity AS packed"),
            ]
        )
        .groupBy(group_keys)
        .agg(
            F.sum("ordered").alias("ordered_quantity"),
            F.sum("packed").alias("packed_quantity"),
        )
        .filter("ordered_quantity IS DISTINCT FROM packed_quantity")
    )
    # The grouping keys are nearly unique, so a task's aggregation state is about as large as its input.
    with small_tasks(mismatches.sparkSession):
        mismatches = materialize(mismatches, "box-differences")
    fault_conditions = {
        "missing": isnull("packed_quantity"),
        "not_ordered": isnull("ordered_quantity"),
        "short": expr("packed_quantity < ordered_quantity"),
    }
    return (
        skew_join(mismatches, delivery_orders, "delivery_id")
        .selectExpr(
            *group_keys,
            "order_id AS placed_order_id",
            "ordered_quantity",
            "packed_quantity"
        )
        .withColumn("fault", first_matching_label(fault_conditions, "surplus"))
    )
