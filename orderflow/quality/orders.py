"""Business rule checks for order errors that schema constraints do not catch."""

from datetime import timedelta
from itertools import combinations, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    struct,
)

from orderflow.functions.labels import all_matching_labels, any_of
from orderflow.functions.numbers import multiset_fingerprint
from orderflow.functions.times import to_micros, micros_between
from orderflow.operators.joins import skew_join, union_all
from orderflow.operators.numbering import number_rows, with_previous
from orderflow.plans.events import STAGE_NAMES, order_milestones, status_events
from orderflow.plans.orders import ORDER_TOTAL_TYPE, deliveries, order_lines, orders
from orderflow.schema import DELIVERED, IN_TRANSIT, ORDER_LIFECYCLE
from orderflow.sources.shop import Source, open_shop


def audit_status_histories(spark: SparkSession, source: Source) -> DataFrame:
    """Validate order status histories, returning one row per order and fault.

    - no_events: the order has none of the four statuses.
    - repeated: a status was logged more than once, which causes double counting in the spend reports.
    - skipped: a status is missing although a later one is present.
    - out_of_order: a status was first reached before one that precedes it in the lifecycle.
    - before_order: an event predates the order's time_placed.
    """
    shop = open_shop(spark, source)
    event_counts = [col(f"{stage}_events") for stage in STAGE_NAMES.values()]
    stage_times = [col(f"{stage}_at") for stage in STAGE_NAMES.values()]
    fault_conditions = {
        "no_events": isnull(least(*stage_times)),
        "repeated": greatest(*event_counts) > 1,
        "skipped": any_of(
            isnull(earlier) & isnotnull(later)
            for earlier, later in pairwise(stage_times)
        ),
        "out_of_order": any_of(
            later < earlier for earlier, later in combinations(stage_times, 2)
        ),
        "before_order": least(*stage_times) < col("time_placed"),
    }
    histories = orders(shop).join(
        order_milestones(shop, *ORDER_LIFECYCLE), "order_id", "left"
    )
    return histories.select(
        "order_id", explode(all_matching_labels(fault_conditions)).alias("fault")
    )


def reconcile_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the delivery table with the status log, returning one row per order and discrepancy.

    - missing_delivery, no_transit: only one source records the order as shipped.
    - not_signed_off, not_logged: only one source records the order as delivered.
    - time_mismatch: both record it as delivered, but no timestamps match.
    - several_deliveries: the order has more than one delivery.

    Events and deliveries are aggregated by order and timestamp to find matching times without a pairwise join.
    """
    shop = open_shop(spark, source)
    event_sources = [
        status_events(shop, IN_TRANSIT, DELIVERED).selectExpr(
            "order_id", "status_time AS instant", "status_name"
        ),
        deliveries(shop).selectExpr(
            "order_id", "delivery_time_actual AS instant", "delivery_id"
        ),
    ]
    summary = (
        union_all(event_sources)
        .groupBy("order_id", "instant")
        .agg(
            count_if(col("status_name") == IN_TRANSIT).alias("departures"),
            count_if(col("status_name") == DELIVERED).alias("arrivals"),
            count("delivery_id").alias("deliveries"),
        )
        .groupBy("order_id")
        .agg(
            expr("bool_or(departures > 0) AS left_depot"),
            expr("bool_or(arrivals > 0) AS logged"),
            expr("bool_or(deliveries > 0 AND instant IS NOT NULL) AS signed_off"),
            expr("bool_or(deliveries > 0 AND arrivals > 0) AS times_agree"),
            expr("sum(deliveries) AS deliveries"),
        )
    )
    fault_conditions = {
        "missing_delivery": expr("left_depot AND deliveries = 0"),
        "no_transit": expr("deliveries > 0 AND NOT left_depot"),
        "several_deliveries": expr("deliveries > 1"),
        "not_signed_off": expr("logged AND deliveries > 0 AND NOT signed_off"),
        "not_logged": expr("signed_off AND NOT logged"),
        "time_mismatch": expr("logged AND signed_off AND NOT times_agree"),
    }
    return (
        orders(shop)
        .join(summary, "order_id")
        .select(
            "order_id", explode(all_matching_labels(fault_conditions)).alias("fault")
        )
    )


def audit_line_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Find order lines whose total differs from quantity times the item's unit price, rounded to cents.

    Surfaces discounts, price changes and errors. difference is the line's price minus expected_price.
    Lines that reference missing items cannot be checked.
    """
    shop = open_shop(spark, source)
    return (
        skew_join(
            order_lines(shop),
            shop["item"].selectExpr("id AS item_id", "price AS unit_price"),
            "item_id",
        )
        .withColumn(
            "expected_price", expr("quantity * unit_price").cast(ORDER_TOTAL_TYPE)
        )
        .filter("price <> expected_price")
        .selectExpr(
            "line_id",
            "order_id AS placed_order_id",
            "item_id",
            "price",
            "expected_price",
        )
        .withColumn("difference", expr("price - expected_price").cast(ORDER_TOTAL_TYPE))
    )


def audit_order_headers(spark: SparkSession, source: Source) -> DataFrame:
    """Find orders placed before the customer signed up, or whose destination differs from the customer record.

    These may indicate clock errors, address changes or account misuse. The before_signup, other_city and
    other_address flags identify the mismatch; nulls in the customer record do not count as mismatches.
    """
    shop = open_shop(spark, source)
    customers = shop["customer"].selectExpr(
        "id AS customer_id",
        "time_inserted",
        "delivery_city_id AS usual_city_id",
        "delivery_address AS usual_address",
    )
    flags = skew_join(orders(shop), customers, "customer_id").selectExpr(
        "order_id",
        "customer_id",
        "time_placed < time_inserted AS before_signup",
        "(delivery_city_id <> usual_city_id) IS TRUE AS other_city",
        "(delivery_address <> usual_address) IS TRUE AS other_address",
    )
    return flags.filter("before_signup OR other_city OR other_address")


def find_double_orders(
    spark: SparkSession, source: Source, within: timedelta = timedelta(minutes=2)
) -> DataFrame:
    """Find duplicate orders placed `within` the given interval of the customer's previous order of the same basket.

    A basket is the multiset of an order's (item, quantity) pairs, hashed to a fingerprint.
    Orders are sorted globally, and each is compared only with the preceding row.
    """
    shop = open_shop(spark, source)
    baskets = (
        order_lines(shop)
        .groupBy("order_id")
        .agg(multiset_fingerprint("item_id", "quantity").alias("basket"))
    )
    sort_keys = ["customer_id", "basket", "time_placed", "order_id"]
    numbered_orders = number_rows(
        orders(shop).join(baskets, "order_id").select(sort_keys), sort_keys, "order_no"
    )
    return (
        with_previous(numbered_orders, "order_no", "previous", struct(sort_keys))
        .filter("previous.customer_id = customer_id AND previous.basket = basket")
        .withColumn("gap_us", micros_between("previous.time_placed", "time_placed"))
        .filter(col("gap_us") <= to_micros(within))
        .selectExpr(
            "order_id",
            "previous.order_id AS previous_order_id",
            "customer_id",
            "gap_us",
        )
    )
