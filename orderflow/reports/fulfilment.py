"""Fulfilment reports: order lifecycle progress and on-time delivery performance."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    inline,
    isnull,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
)

from orderflow.defaults import NOW
from orderflow.functions.labels import first_matching_label
from orderflow.functions.numbers import rounded_mean, overflow_safe_sum
from orderflow.functions.times import (
    to_micros,
    micros_between,
    timestamp_literal,
    week_start,
)
from orderflow.operators.joins import skew_join
from orderflow.plans.events import STAGE_NAMES, order_milestones, status_events
from orderflow.plans.orders import (
    deliveries,
    delivery_totals,
    order_lines,
    order_totals,
    orders,
)
from orderflow.schema import CONFIRMED, DELIVERED, IN_TRANSIT, ORDER_LIFECYCLE
from orderflow.sources.database import publish_table
from orderflow.sources.shop import Source, open_shop

AGE_BUCKETS = {
    "under_1h": timedelta(hours=1),
    "under_5h": timedelta(hours=5),
    "under_5d": timedelta(days=5),
}
LOWEST_GRADE, HIGHEST_GRADE = 1, 5


def order_lifecycle_facts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write and return a fact table with one row per order: its total, earliest milestones and deliveries.

    Downstream reports can read this table instead of joining lines, events and deliveries again.
    dispatch_time_us is the time from the first confirmation to the last actual delivery. A rerun overwrites
    the table.
    """
    shop = open_shop(spark, source)
    facts = (
        orders(shop)
        .join(order_totals(shop), "order_id", "left")
        .join(
            order_milestones(shop, CONFIRMED, IN_TRANSIT, DELIVERED), "order_id", "left"
        )
        .join(delivery_totals(shop), "order_id", "left")
        .fillna(0, ["line_count", "order_total", "delivery_count"])
        .select(
            "order_id",
            "customer_id",
            "delivery_city_id",
            "time_placed",
            "line_count",
            "order_total",
            "confirmed_at",
            "transit_at",
            "delivered_at",
            "delivery_count",
            "last_actual",
            micros_between("confirmed_at", "last_actual").alias("dispatch_time_us"),
        )
    )
    return publish_table(facts, target, "order_lifecycle_facts")


def open_orders_by_age(
    spark: SparkSession, source: Source, now: datetime = NOW
) -> DataFrame:
    """Return orders placed but not delivered as of `now`, with their age and latest status at that time.

    This is the dispatchers' work list. age_class is the first matching bucket of under_1h, under_5h and
    under_5d, otherwise older. The status is null for orders without events.
    """
    shop = open_shop(spark, source)
    latest_status = (
        status_events(shop)
        .filter(col("status_time") <= timestamp_literal(now))
        .groupBy("order_id")
        .agg(
            F.max(struct("status_time", "event_id", "status_name")).alias("latest"),
            bool_or(col("status_name") == DELIVERED).alias("delivered"),
        )
    )
    age = micros_between("time_placed", timestamp_literal(now))
    age_class = first_matching_label(
        {name: age < to_micros(limit) for name, limit in AGE_BUCKETS.items()}, "older"
    )
    return (
        orders(shop)
        .filter(col("time_placed") <= timestamp_literal(now))
        .join(latest_status, "order_id", "left")
        .filter("delivered IS NOT TRUE")
        .withColumns({"age_us": age, "age_class": age_class})
        .select(
            "order_id",
            "delivery_city_id",
            "age_us",
            "age_class",
            "latest.status_name",
            "latest.status_time",
        )
    )


def weekly_status_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of orders that reached each status and their mean wait, per order week.

    Shows where orders drop off or are delayed. Weeks start on Monday, and each has a row for all four
    statuses. The wait is the time from order placement to the earliest event of that status.
    """
    shop = open_shop(spark, source)
    stage_structs = []
    for status, stage in STAGE_NAMES.items():
        reached_count = count(f"{stage}_at")
        mean_wait = rounded_mean(
            overflow_safe_sum(micros_between("time_placed", f"{stage}_at")),
            reached_count,
        )
        fields = (
            lit(status).alias("status_name"),
            reached_count.alias("reached_count"),
            mean_wait.alias("mean_wait_us"),
        )
        stage_structs.append(struct(*fields))
    return (
        orders(shop)
        .join(order_milestones(shop, *ORDER_LIFECYCLE), "order_id", "left")
        .groupBy(week_start("time_placed").alias("week_start"))
        .agg(count("*").alias("order_count"), array(stage_structs).alias("stages"))
        .select("week_start", "order_count", inline("stages"))
        .withColumn("reached_share", try_divide("reached_count", "order_count"))
        .select(
            "week_start",
            "status_name",
            "order_count",
            "reached_count",
            "reached_share",
            "mean_wait_us",
        )
    )


def daily_transit_backlog(
    spark: SparkSession, source: Source, now: datetime = NOW
) -> DataFrame:
    """Count orders in transit at end of day, and how many of them shipped that day, per city and day up to `now`.

    Each order contributes +1 on its departure date and -1 on its arrival date. Only the per-city
    running totals are exploded into daily rows, so stalled orders cost no more to process than others.
    """
    shop = open_shop(spark, source)
    end_date_exclusive = lit(now.date() + timedelta(days=1))
    transit_intervals = (
        orders(shop)
        .join(order_milestones(shop, IN_TRANSIT, DELIVERED), "order_id")
        .withColumns(
            {
                "leaves": to_date("transit_at"),
                "arrives": least(to_date("delivered_at"), end_date_exclusive),
            }
        )
        .filter("leaves < arrives")
    )
    daily_deltas = (
        transit_intervals.selectExpr(
            "delivery_city_id", "stack(2, leaves, 1, arrives, -1) AS (day, change)"
        )
        .groupBy("delivery_city_id", "day")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("departures"),
        )
    )
    window = Window.partitionBy("delivery_city_id").orderBy("day")
    return (
        daily_deltas.withColumns(
            {
                "backlog_count": F.sum("change").over(window),
                "next_change": lead("day").over(window),
            }
        )
        .filter("backlog_count > 0")
        .withColumn(
            "days_since", explode(sequence(lit(0), datediff("next_change", "day") - 1))
        )
        .selectExpr(
            "delivery_city_id",
            "date_add(day, days_since) AS backlog_date",
            "backlog_count",
            "IF(days_since = 0, departures, 0) AS new_count",
        )
    )


def delivery_manifests(spark: SparkSession, source: Source) -> DataFrame:
    """List the items on each delivery of orders with an in-transit event. Each delivery lists the entire order.

    Couriers check their loads against this manifest. Returns one row per delivery and item, aggregated over
    the item's order lines. Names are null if the item or its unit is missing.
    """
    shop = open_shop(spark, source)
    shipped_orders = (
        orders(shop)
        .join(order_milestones(shop, IN_TRANSIT), "order_id")
        .select("order_id")
    )
    shipped_deliveries = skew_join(deliveries(shop), shipped_orders, "order_id")
    catalog = shop["item"].selectExpr("id AS item_id", "item_name", "unit_id")
    catalog = catalog.join(
        shop["unit"].selectExpr("id AS unit_id", "unit_name"), "unit_id", "left"
    )
    item_totals = (
        order_lines(shop)
        .groupBy("order_id", "item_id")
        .agg(count("*").alias("line_count"), F.sum("quantity").alias("quantity"))
    )
    return skew_join(
        skew_join(item_totals, shipped_deliveries, "order_id"),
        catalog,
        "item_id",
        "left",
    ).selectExpr(
        "delivery_id",
        "item_id",
        "order_id AS placed_order_id",
        "item_name",
        "unit_name",
        "line_count",
        "quantity",
    )


def courier_punctuality(spark: SparkSession, source: Source) -> DataFrame:
    """Compute total, completed and late delivery counts and the mean delay (negative if early) per employee.

    A delivery is late if it arrived after its planned time. Employees with no completed deliveries are
    included, with null late_share and mean_delay_us.
    """
    shop = open_shop(spark, source)
    delay = col("delay_us")
    delivery_stats = (
        shop["delivery"]
        .withColumn(
            "delay_us", micros_between("delivery_time_planned", "delivery_time_actual")
        )
        .groupBy("employee_id")
        .agg(
            count("*").alias("delivery_count"),
            count(delay).alias("finished_count"),
            count_if(delay > 0).alias("late_count"),
            try_divide(count_if(delay > 0), count(delay)).alias("late_share"),
            rounded_mean(overflow_safe_sum(delay), count(delay)).alias("mean_delay_us"),
        )
    )
    employees = shop["employee"].selectExpr("id AS employee_id", "employee_code")
    return employees.join(delivery_stats, "employee_id", "left").fillna(
        0, ["delivery_count", "finished_count", "late_count"]
    )


def grades_by_lateness(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate valid customer and courier grades by the lateness of the order's last completed delivery.

    Shows how delays affect satisfaction. Orders are bucketed as on_time, within_day (up to a day late),
    over_day or undelivered. Grades outside 1 to 5 are ignored.
    """
    shop = open_shop(spark, source)
    delay = micros_between("delivery_time_planned", "delivery_time_actual")
    last_delays = (
        deliveries(shop)
        .filter("delivery_time_actual IS NOT NULL")
        .groupBy("order_id")
        .agg(
            max_by(delay, struct("delivery_time_actual", "delivery_id")).alias(
                "delay_us"
            )
        )
    )
    lateness_buckets = {
        "undelivered": isnull("delay_us"),
        "on_time": col("delay_us") <= 0,
        "within_day": col("delay_us") <= to_micros(timedelta(days=1)),
    }
    agg_exprs = [count("*").alias("order_count")]
    for grader in ("customer", "employee"):
        grade = col(f"grade_{grader}")
        valid_grade = when(grade.between(LOWEST_GRADE, HIGHEST_GRADE), grade)
        agg_exprs += [
            count(valid_grade).alias(f"{grader}_grades"),
            avg(valid_grade).alias(f"mean_grade_{grader}"),
        ]
    orders_with_delay = orders(shop).join(last_delays, "order_id", "left")
    return orders_with_delay.groupBy(
        first_matching_label(lateness_buckets, "over_day").alias("lateness")
    ).agg(*agg_exprs)
