"""Warehouse packing workload report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date

from orderflow.operators.joins import skew_join
from orderflow.plans.events import order_milestones
from orderflow.plans.orders import deliveries
from orderflow.schema import IN_TRANSIT
from orderflow.sources.shop import Source, open_shop


def packer_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Return the box count, total units and replacement count per packer and day.

    Shows the workload distribution for shift planning. Boxes have no timestamp, so packing_date is the
    date the order first went in transit, or null if no such event was logged. Empty boxes are included.
    The source must contain the box and item_in_box tables.
    """
    shop = open_shop(spark, source)
    shipments = skew_join(
        deliveries(shop), order_milestones(shop, IN_TRANSIT), "order_id"
    )
    packing_dates = shipments.select(
        "delivery_id", to_date("transit_at").alias("packing_date")
    )
    box_totals = (
        shop["item_in_box"]
        .groupBy(col("box_id").alias("id"))
        .agg(
            F.sum("quantity").alias("units"),
            count_if("is_replacement").alias("replacements"),
        )
    )
    boxes = (
        shop["box"].join(box_totals, "id", "left").fillna(0, ["units", "replacements"])
    )
    return (
        skew_join(boxes, packing_dates, "delivery_id", "left")
        .groupBy("employee_id", "packing_date")
        .agg(
            count("*").alias("box_count"),
            F.sum("units").cast("decimal(24,3)").alias("total_units"),
            F.sum("replacements").alias("replacement_count"),
        )
    )
