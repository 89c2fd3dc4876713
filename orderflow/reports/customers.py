"""Customer reports: cohort retention and delivery address history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    struct,
    try_divide,
)

from orderflow.functions.times import month_start
from orderflow.operators.joins import skew_join
from orderflow.operators.numbering import number_rows, with_next, with_previous
from orderflow.sources.shop import Source, open_shop


def signup_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of each monthly sign-up cohort that ordered in that month and in each later month.

    Use it to compare retention across cohorts. month_offset is the number of calendar months since
    cohort_month, and retention is active_customers / cohort_size. Orders of any status count, unless
    they predate the sign-up.
    """
    shop = open_shop(spark, source)
    customers = shop["customer"].select(
        col("id").alias("customer_id"),
        "time_inserted",
        month_start("time_inserted").alias("cohort_month"),
    )
    cohort_sizes = customers.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    month_offset = expr(
        "12 * (year(time_placed) - year(cohort_month)) + month(time_placed) - month(cohort_month)"
    )
    return (
        skew_join(shop["placed_order"], customers, "customer_id")
        .filter("time_placed >= time_inserted")
        .groupBy("cohort_month", month_offset.alias("month_offset"))
        .agg(
            count_distinct("customer_id").alias("active_customers"),
            count("*").alias("order_count"),
        )
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month",
            "month_offset",
            "cohort_size",
            "active_customers",
            "order_count",
        )
        .withColumn("retention", try_divide("active_customers", "cohort_size"))
    )


def delivery_address_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per period in which a customer's consecutive orders had the same city and address.

    Uses global row numbers instead of a window partitioned by customer to avoid skew: a wholesale
    account with a large share of the orders is spread across many tasks.
    """
    address_keys = ["customer_id", "delivery_city_id", "delivery_address"]
    order_headers = open_shop(spark, source)["placed_order"].select(
        "id", "time_placed", *address_keys
    )
    numbered_orders = number_rows(
        order_headers, ["customer_id", "time_placed", "id"], "order_no"
    )
    address_changes = with_previous(
        numbered_orders, "order_no", "previous", struct(address_keys)
    )
    address_changes = address_changes.filter(
        ~struct(address_keys).eqNullSafe(col("previous"))
    ).drop("previous")

    period_starts = number_rows(address_changes, ["order_no"], "start_no")
    first_starts = period_starts.groupBy("customer_id").agg(
        F.min("start_no").alias("first_start_no")
    )
    periods = with_next(
        period_starts,
        "start_no",
        "next",
        struct("customer_id", "order_no", "time_placed"),
    )
    return skew_join(periods, first_starts, "customer_id").select(
        "customer_id",
        expr("start_no - first_start_no + 1").alias("period_no"),
        "delivery_city_id",
        "delivery_address",
        (
            coalesce("next.order_no", lit(numbered_orders.count() + 1))
            - col("order_no")
        ).alias("order_count"),
        col("time_placed").alias("valid_from"),
        expr("IF(next.customer_id = customer_id, next.time_placed, NULL)").alias(
            "valid_to"
        ),
    )
