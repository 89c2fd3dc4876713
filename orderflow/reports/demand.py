"""Demand reports: order size distribution, sales by price band and customers per capita."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    try_divide,
)

from orderflow.loading.pools import read_pool_records
from orderflow.plans.orders import ORDER_TOTAL_TYPE, order_totals, orders
from orderflow.schema import CITY_POOL
from orderflow.sources.shop import Source, open_shop

TOTAL_UNITS_TYPE = "decimal(24,3)"


def units_per_order(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate order counts and units by line count, including orders with no lines.

    Use it to check a generated shop's mean order size. Units are the summed quantity, including refunds;
    each row reports their total, minimum, maximum and mean.
    """
    shop = open_shop(spark, source)
    order_sizes = (
        orders(shop)
        .join(order_totals(shop), "order_id", "left")
        .fillna(0, ["line_count", "units"])
    )
    return order_sizes.groupBy("line_count").agg(
        count("*").alias("order_count"),
        F.sum("units").cast(TOTAL_UNITS_TYPE).alias("total_units"),
        F.min("units").alias("min_units"),
        F.max("units").alias("max_units"),
        (F.sum("units").cast("double") / count("*")).alias("mean_units"),
    )


def demand_by_price_band(
    spark: SparkSession, source: Source, band_width: int = 5
) -> DataFrame:
    """Aggregate items and their sales by unit price band, regardless of order status.

    Shows how strongly demand favours cheap items. Each band_start has the total and unsold item counts,
    line count, units, revenue and lines_per_item.
    """
    shop = open_shop(spark, source)
    sales = (
        shop["order_item"]
        .groupBy(col("item_id").alias("id"))
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum("price").alias("revenue"),
        )
    )
    items = (
        shop["item"].join(sales, "id", "left").fillna(0, ["lines", "units", "revenue"])
    )
    band_start = (floor(col("price") / band_width) * band_width).cast("bigint")
    return items.groupBy(band_start.alias("band_start")).agg(
        count("*").alias("item_count"),
        count_if(col("lines") == 0).alias("unsold_items"),
        F.sum("lines").alias("line_count"),
        F.sum("units").cast(TOTAL_UNITS_TYPE).alias("total_units"),
        F.sum("revenue").cast(ORDER_TOTAL_TYPE).alias("revenue"),
        try_divide(F.sum("lines"), count("*")).alias("lines_per_item"),
    )


def customers_per_population(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the resident customer count for each city name with its population in the city pool.

    Shows how concentrated customers are in large cities. Both figures are summed across cities with the
    same name. population and customers_per_thousand are null if the pool has no positive population.
    """
    shop = open_shop(spark, source)
    counts_by_city_id = shop["customer"].groupBy(col("city_id").alias("id")).count()
    customer_counts = (
        shop["city"]
        .join(counts_by_city_id, "id", "left")
        .groupBy("city_name")
        .agg(coalesce(F.sum("count"), lit(0)).alias("customer_count"))
    )
    populations = (
        read_pool_records(spark, source, CITY_POOL)
        .filter("population > 0")
        .groupBy(col("city").alias("city_name"))
        .agg(F.sum("population").alias("population"))
    )
    per_thousand = expr("1000 * customer_count / population")
    return customer_counts.join(populations, "city_name", "left").withColumn(
        "customers_per_thousand", per_thousand
    )
