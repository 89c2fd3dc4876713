"""Generate deliveries, courier assignments and boxes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from orderflow.defaults import SEED
from orderflow.functions.randomness import KeyedRandom
from orderflow.functions.times import jitter
from orderflow.generation.draws import assign_random_employees, build_employee_pool
from orderflow.operators.integrity import ConstraintError
from orderflow.operators.numbering import number_rows
from orderflow.plans.events import order_milestones, status_events
from orderflow.plans.orders import box_contents
from orderflow.schema import BOX, DELIVERED, DELIVERY, IN_TRANSIT, ITEM_IN_BOX
from orderflow.sources.database import Database, publish_table
from orderflow.sources.shop import Shop, Source, open_shop

# Planned transit time range, box code format, and the probability that a box holds a replacement.
SHORTEST_PLANNED_TRIP = timedelta(hours=12)
LONGEST_PLANNED_TRIP = timedelta(hours=36)
BOX_CODE_PREFIX = "BX"
REPLACEMENT_PROBABILITY = 0.01

BOX_KEY = ["event_id", "delivery_id", "line_id"]


def with_delivery_plan(
    deliveries: DataFrame, employees: DataFrame, seed: int
) -> DataFrame:
    """Add a delivery_time_planned after transit_time and a random courier's employee_id for each placed_order_id."""
    rng = KeyedRandom(seed, "delivery", "placed_order_id")
    earliest_time = col("transit_time") + lit(SHORTEST_PLANNED_TRIP)
    planned_time = jitter(
        earliest_time,
        LONGEST_PLANNED_TRIP - SHORTEST_PLANNED_TRIP,
        rng.uniform("planned time"),
    )
    return assign_random_employees(deliveries, employees, rng).withColumn(
        "delivery_time_planned", planned_time
    )


def make_deliveries(shop: Shop, seed: int) -> DataFrame:
    """Generate one delivery per order with an in-transit event, with ids from 1. Delivered events set the actual time."""
    shipped_orders = (
        order_milestones(shop, IN_TRANSIT, DELIVERED)
        .dropna(subset="transit_at")
        .selectExpr(
            "order_id AS placed_order_id",
            "transit_at AS transit_time",
            "delivered_at AS delivery_time_actual",
        )
    )
    return with_delivery_plan(
        number_rows(shipped_orders, ["placed_order_id"], "id"),
        build_employee_pool(shop),
        seed,
    ).select(
        "id",
        "placed_order_id",
        "transit_time",
        "delivery_time_planned",
        "delivery_time_actual",
        "employee_id",
    )


def with_packing_details(
    contents: DataFrame, employees: DataFrame, seed: int
) -> DataFrame:
    """Add box_code, a packer's employee_id and is_replacement to rows of `BOX_KEY`, box_id, item_id and quantity.

    is_replacement is only a flag: the item and quantity still match the order line.
    """
    if employees.isEmpty() and not contents.isEmpty():
        raise ConstraintError("A box needs a packer, and the shop has no employees")
    rng = KeyedRandom(seed, "box", *BOX_KEY)
    return assign_random_employees(contents, employees, rng).select(
        *BOX_KEY,
        "box_id",
        concat(lit(BOX_CODE_PREFIX), col("box_id") - 1).alias("box_code"),
        "employee_id",
        "item_id",
        "quantity",
        rng.flag("replacement", REPLACEMENT_PROBABILITY).alias("is_replacement"),
    )


def generate_boxes(shop: Shop, seed: int) -> DataFrame:
    """Generate one box per combination of an order's in-transit events, deliveries and lines, with box_id from 1."""
    contents = box_contents(status_events(shop, IN_TRANSIT), shop).select(
        *BOX_KEY, "item_id", "quantity"
    )
    return with_packing_details(
        number_rows(contents, BOX_KEY, "box_id"), build_employee_pool(shop), seed
    )


def build_box_tables(boxes: DataFrame) -> dict[str, DataFrame]:
    """Conform the output of `with_packing_details` to the box and item_in_box schemas."""
    return {
        table.name: table.conform(boxes.withColumn("id", col("box_id")))
        for table in (BOX, ITEM_IN_BOX)
    }


def generate_deliveries(
    spark: SparkSession, source: Source, target: str | None = None, seed: int = SEED
) -> DataFrame:
    """Generate and write a delivery, with a planned time and a random courier, for every shipped order.

    The planned time is 12 to 36 hours after the order's first in-transit event. The actual time is set only
    if the order has a delivered event.
    """
    deliveries = make_deliveries(open_shop(spark, source), seed)
    publish_table(DELIVERY.conform(deliveries), target, DELIVERY.name)
    return deliveries


def pack_boxes(
    spark: SparkSession, source: Source, target: str | None = None, seed: int = SEED
) -> DataFrame:
    """Generate a box, with a random packer, for every line of every shipped order, once per shipment.

    Writes the box and item_in_box tables. Returns each box with its source event, delivery and order line,
    its contents and its is_replacement flag. Raises ConstraintError if there are boxes but no employees.
    """
    boxes = generate_boxes(open_shop(spark, source), seed)
    database = Database(spark, target)
    database.replace_all(build_box_tables(boxes))
    database.publish()
    return boxes


def assign_missing_couriers(
    spark: SparkSession, source: Source, seed: int = SEED
) -> DataFrame:
    """Return each delivery's courier, filling a null employee_id with a random employee.

    was_assigned flags the rows that were filled. Nothing is written.
    """
    shop = open_shop(spark, source)
    with_fallback = assign_random_employees(
        shop["delivery"],
        build_employee_pool(shop),
        KeyedRandom(seed, "stand-in courier", "id"),
        "stand_in_id",
    )
    return with_fallback.selectExpr(
        "id AS delivery_id",
        "placed_order_id",
        "coalesce(employee_id, stand_in_id) AS employee_id",
        "employee_id IS NULL AND stand_in_id IS NOT NULL AS was_assigned",
    )
