"""Append orders and their child records to a dataset that already has customers, items and employees."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, get, posexplode

from orderflow.defaults import NOW, SEED
from orderflow.generation.draws import (
    build_item_sampler,
    build_employee_pool,
    with_order_rate,
)
from orderflow.generation.lines import (
    MEAN_UNITS,
    make_order_lines,
    generate_unit_budgets,
    with_quantities,
)
from orderflow.generation.orders import make_orders, status_times, with_statuses
from orderflow.generation.shipping import (
    build_box_tables,
    with_packing_details,
    with_delivery_plan,
)
from orderflow.operators.integrity import next_free_ids, enforce_constraints
from orderflow.operators.joins import natural_join, skew_join
from orderflow.operators.numbering import running_totals
from orderflow.parallel import run_together
from orderflow.plans.orders import order_overview
from orderflow.schema import (
    BOX,
    DELIVERED,
    DELIVERY,
    IN_TRANSIT,
    ITEM_IN_BOX,
    ORDER_LIFECYCLE,
    ORDER_ITEM,
    ORDER_RATES,
    ORDER_STATUS,
    PLACED_ORDER,
)
from orderflow.sources.buckets import BucketedDatabase
from orderflow.sources.scratch import materialize
from orderflow.sources.shop import (
    Shop,
    Source,
    get_business_tables,
    copy_missing_tables,
    open_shop,
    with_tables,
)

ORDER_TABLES = (PLACED_ORDER, ORDER_STATUS, ORDER_ITEM, DELIVERY, BOX, ITEM_IN_BOX)
TRANSIT_STAGE, DELIVERED_STAGE = (
    ORDER_LIFECYCLE.index(status) + 1 for status in (IN_TRANSIT, DELIVERED)
)


def generate_order_tables(
    shop: Shop,
    customers: DataFrame,
    count: int,
    mean_units: int,
    seed: int,
    now: datetime,
) -> dict[str, DataFrame]:
    """Generate the `ORDER_TABLES` rows for `count` new orders, starting at the next available ids.

    `customers` must include order rates, as returned by `get_customers_with_rates`.

    Only one row per order is sorted and materialized, with running counts of its child records. Every table is
    derived from those rows, so child ids are assigned without another sort or a join on the order id.
    """
    spark = customers.sparkSession
    first_ids = next_free_ids(shop, ORDER_TABLES)
    build_plans = partial(
        _build_order_plans,
        count,
        first_ids[PLACED_ORDER],
        customers,
        mean_units,
        seed,
        now,
    )
    plans, item_sampler, employee_pool = run_together(
        spark,
        build_plans,
        lambda: build_item_sampler(shop),
        lambda: build_employee_pool(shop),
    )
    if count and plans.isEmpty():
        raise ValueError(
            "No customer can order: none has signed up with a delivery address in a known city"
        )

    def child_id(first_id: int, child_type: str, position: Column | int) -> Column:
        return col(f"{child_type}_before") + position + (first_id - 1)

    def event_id(stage: Column | int) -> Column:
        return child_id(first_ids[ORDER_STATUS], "events", stage)

    events = plans.select("*", posexplode("times").alias("index", "status_time"))
    events = events.withColumn("stage", col("index") + 1).withColumn(
        "id", event_id(col("stage"))
    )
    line_id = child_id(first_ids[ORDER_ITEM], "lines", col("line_no"))
    lines = make_order_lines(plans, item_sampler, seed).withColumn("id", line_id)
    delivery_columns = {
        "id": child_id(first_ids[DELIVERY], "deliveries", 1),
        "transit_time": get("times", TRANSIT_STAGE - 1),
        "delivery_time_actual": get("times", DELIVERED_STAGE - 1),
    }
    box_columns = {
        "box_id": child_id(
            max(first_ids[BOX], first_ids[ITEM_IN_BOX]), "boxes", col("line_no")
        ),
        "event_id": event_id(TRANSIT_STAGE),
        "delivery_id": delivery_columns["id"],
        "line_id": line_id,
    }
    table_dfs = {
        PLACED_ORDER: plans,
        ORDER_STATUS: with_statuses(events, shop["status_catalog"]),
        ORDER_ITEM: lines,
        DELIVERY: with_delivery_plan(
            plans.filter("is_shipped").withColumns(delivery_columns),
            employee_pool,
            seed,
        ),
    }
    boxes = with_packing_details(
        lines.filter("is_shipped").withColumns(box_columns), employee_pool, seed
    )
    return {
        table.name: table.conform(df) for table, df in table_dfs.items()
    } | build_box_tables(boxes)


def extend_dataset(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    orders: int | None = None,
    mean_units: int = MEAN_UNITS,
    seed: int = SEED,
    now: datetime = NOW,
) -> DataFrame:
    """Append synthetic orders to the dataset in `target`, for example for load testing.

    `orders` defaults to the current order count. New orders reference existing customers, items and employees,
    and include events, lines, deliveries and boxes. Existing rows are unchanged, and ids they reference are
    never reused. The new rows are validated, then published atomically. Returns one row per new order,
    like `generate_dataset`.
    """
    database = BucketedDatabase(spark, target)
    shop = with_tables(open_shop(spark, source), **database)
    count = shop[PLACED_ORDER.name].count() if orders is None else orders

    def generate_new_rows() -> dict[str, DataFrame]:
        customers_with_rates = natural_join(
            shop["customer"],
            database.replace(ORDER_RATES.name, _backfill_order_rates(shop, seed)),
        )
        city_ids = shop["city"].selectExpr("id AS delivery_city_id")
        customers = skew_join(
            customers_with_rates, city_ids, "delivery_city_id", "left_semi"
        )
        return generate_order_tables(shop, customers, count, mean_units, seed, now)

    new_rows, _ = run_together(
        spark,
        generate_new_rows,
        lambda: copy_missing_tables(shop, database, get_business_tables(shop)),
    )
    new_batch = with_tables(database, **database.append_all(new_rows))
    enforce_constraints(new_batch, ORDER_TABLES)
    database.publish()
    return order_overview(new_batch)


def _build_order_plans(
    count: int,
    first_id: int,
    customers: DataFrame,
    mean_units: int,
    seed: int,
    now: datetime,
) -> DataFrame:
    """Build one row per order with its header, status `times`, line `quantities` and an id offset per child type."""
    orders = materialize(make_orders(count, customers, seed, now, first_id), "orders")
    numbered_orders = orders.withColumns(
        {"order_no": col("id") - (first_id - 1), "placed_order_id": col("id")}
    )
    budgets = generate_unit_budgets(
        numbered_orders, mean_units, seed
    ).withColumnRenamed("units", "budget")
    plans = with_quantities(budgets.drop("order_no", "pair_no"), seed).withColumn(
        "times", status_times(seed, now)
    )
    plans = plans.withColumn("is_shipped", array_size("times") >= TRANSIT_STAGE)
    line_count = array_size("quantities")
    delivery_count = col("is_shipped").cast("int")
    child_counts = {
        "events": array_size("times"),
        "lines": line_count,
        "deliveries": delivery_count,
        "boxes": line_count * delivery_count,
    }
    totals = running_totals(plans, ["id"], child_counts)
    offsets = {
        f"{name}_before": col(name) - child_count
        for name, child_count in child_counts.items()
    }
    return materialize(totals.withColumns(offsets).drop(*child_counts), "order-plans")


def _backfill_order_rates(shop: Shop, seed: int) -> DataFrame:
    """Return the existing order rates, plus generated rates for customers without one."""
    customers = shop["customer"].select("id")
    existing_rates = (
        shop[ORDER_RATES.name]
        if ORDER_RATES.name in shop
        else ORDER_RATES.conform(customers.limit(0))
    )
    return existing_rates.unionByName(
        with_order_rate(customers.join(existing_rates, "id", "left_anti"), seed)
    )
