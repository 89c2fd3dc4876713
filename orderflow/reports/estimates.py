"""Approximate reports built on mergeable sketches, whose size is bounded regardless of group size."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    percentile_approx,
    spark_partition_id,
    try_divide,
)

from orderflow.functions.times import month_start
from orderflow.operators.differences import (
    crowded_keys,
    difference_quantiles,
    enumerate_differences,
)
from orderflow.operators.joins import skew_join
from orderflow.plans.dispatch import dispatch_ends, dispatch_starts
from orderflow.plans.orders import ORDER_TOTAL_TYPE, confirmed_orders, order_totals
from orderflow.reports.quantiles import DISPATCH_QUANTILES, format_city_quantiles
from orderflow.sources.shop import Source, open_shop

# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_BITS = 14
# The relative rank error of `percentile_approx` is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
# A KLL sketch ingests values several times faster. At this size it is exact up to KLL_SIZE values and stays under 0.5 MB.
KLL_SIZE = 20_000
# Tracking this multiple of the maximum number of heavy hitters keeps the count error within 10% of the threshold.
TRACKING_FACTOR = 30
SKETCH_GROUPS = 256


def approx_active_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders and estimate distinct customers per city and month, per city, per month and overall.

    Orders are scanned once to build a HyperLogLog sketch per city and month; rollups merge those sketches.
    """
    city_month_sketches = (
        open_shop(spark, source)["placed_order"]
        .groupBy("delivery_city_id", month_start("time_placed").alias("month_start"))
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("customer_id", HLL_BITS).alias("customers"),
        )
    )
    totals = city_month_sketches.cube("delivery_city_id", "month_start").agg(
        get(
            lit(["city_month", "city", "month", "all"]), grouping_id().cast("int")
        ).alias("grain"),
        F.sum("orders").alias("order_count"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("customer_estimate"),
    )
    return totals.select(
        "grain", "delivery_city_id", "month_start", "order_count", "customer_estimate"
    )


def approx_dispatch_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each city's median, 90th and 99th percentile time from confirmation to actual delivery.

    Each confirmation of an order is paired with each of its completed deliveries, and the durations feed a
    KLL sketch per city. The count is exact, and each estimate is an observed duration with a rank error within
    about 0.02%. Cities with an order that has too many pairs to enumerate fall back to exact `dispatch_quantiles`.
    """
    shop = open_shop(spark, source)
    starts = dispatch_starts(shop)
    ends = dispatch_ends(shop)
    hot_keys = crowded_keys(starts, ends)
    quantiles = {
        name: kll_sketch_get_quantile_bigint("sketch", lit(q))
        for name, q in DISPATCH_QUANTILES.items()
    }
    approx_results = (
        enumerate_differences(starts, ends, hot_keys)
        .groupBy("group")
        .agg(
            count("*").alias("pairs"),
            kll_sketch_agg_bigint("difference", KLL_SIZE).alias("sketch"),
        )
        .withColumns(quantiles)
        .drop("sketch")
    )
    if hot_keys.isEmpty():
        return format_city_quantiles(shop, approx_results)
    fallback_cities = (
        skew_join(ends, hot_keys, "key", "left_semi").select("group").distinct()
    )
    exact_results = difference_quantiles(
        starts,
        skew_join(ends, fallback_cities, "group", "left_semi"),
        DISPATCH_QUANTILES,
    )
    return format_city_quantiles(
        shop,
        approx_results.join(exact_results, "group", "left_anti").unionByName(
            exact_results
        ),
    )


def approx_top_order_cutoff(
    spark: SparkSession, source: Source, fraction: float = 0.05
) -> DataFrame:
    """Estimate, per month, the order total above which a confirmed order is in the top `fraction`.

    Gives a threshold for large orders without ranking them. cutoff_total is an observed order total
    with a rank error of at most 0.01%; order_count and max_total are exact.
    """
    shop = open_shop(spark, source)
    cutoff_cents = percentile_approx(
        (col("order_total") * 100).cast("bigint"), 1 - fraction, PERCENTILE_ACCURACY
    )
    return (
        confirmed_orders(shop)
        .join(order_totals(shop), "order_id")
        .groupBy(month_start("time_placed").alias("month_start"))
        .agg(
            count("*").alias("order_count"),
            F.max("order_total").alias("max_total"),
            (cutoff_cents.cast("decimal(20,0)") / 100)
            .cast(ORDER_TOTAL_TYPE)
            .alias("cutoff_total"),
        )
    )


def approx_heavy_items(
    spark: SparkSession, source: Source, min_share: float = 0.005
) -> DataFrame:
    """Find items that appear on at least `min_share` of all order lines, with their estimated line counts.

    A frequent-items sketch never undercounts a tracked item, so no heavy hitter is missed. Sketches
    are merged in two stages, and the long tail of items is never shuffled.
    """
    max_items_tracked = math.ceil(TRACKING_FACTOR / min_share)
    partial_sketches = (
        open_shop(spark, source)["order_item"]
        .groupBy(spark_partition_id() % SKETCH_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(item_id, {max_items_tracked}) AS sketch"),
            count("*").alias("lines"),
        )
    )
    # Group by a constant so that an empty table, which has no sketches to merge, produces no row.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("lines").alias("total_lines"),
    )
    return (
        merged_sketch.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_items_tracked}))", "total_lines"
        )
        .selectExpr("item AS item_id", "count AS line_estimate", "total_lines")
        .filter(try_divide("line_estimate", "total_lines") >= min_share)
    )
