"""Dispatch time reports by city and item.

Dispatch time is the duration from confirmation to actual delivery; each confirmation of an order is
paired with each of its deliveries. Means are exact, in microseconds (convert with `as_interval`), and
null if no delivery has been completed.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number

from orderflow.functions.times import month_start
from orderflow.operators.ranking import highest_first, max_with_ties, top_k
from orderflow.plans.dispatch import aggregate_dispatch, item_dispatch, order_dispatch
from orderflow.schema import CITY, ITEM
from orderflow.sources.shop import Shop, Source, open_shop

SLOWEST_CITIES_LIMIT = 5


def slowest_cities(
    spark: SparkSession, source: Source, k: int = SLOWEST_CITIES_LIMIT
) -> DataFrame:
    """Return the `k` cities with the longest mean dispatch time. Null means (no completed delivery) rank first.

    Each row has the city's columns and dispatch_time_us. Ties are broken by lowest id.
    """
    shop = open_shop(spark, source)
    return pick_slowest_cities(shop, order_dispatch(shop), k)


def slowest_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return all items tied for the longest mean dispatch time, weighting order lines equally.

    Each row has dispatch_time_us followed by the item's columns. Items never delivered are excluded.
    """
    shop = open_shop(spark, source)
    return pick_slowest_items(shop, order_dispatch(shop))


def item_dispatch_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean and maximum dispatch time of every shipped item.

    `slowest_items` returns the top of this list. finished_count is the number of completed durations
    in the mean, and open_count is the number still in progress.
    """
    shop = open_shop(spark, source)
    item_names = shop["item"].selectExpr("id AS item_id", "item_name")
    return item_names.join(item_dispatch(shop, order_dispatch(shop)), "item_id")


def monthly_city_dispatch(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean dispatch time per city and order month, ranking cities as in `slowest_cities`.

    Distinguishes consistently slow cities from those with one bad month; slow_rank 1 is the month's slowest.
    finished_count and open_count are the numbers of completed and in-progress durations.
    """
    shop = open_shop(spark, source)
    group_keys = col("delivery_city_id").alias("city_id"), month_start(
        "time_placed"
    ).alias("month_start")
    means = aggregate_dispatch(order_dispatch(shop), *group_keys).join(
        shop["city"].selectExpr("id AS city_id"), "city_id"
    )
    month_window = Window.partitionBy("month_start").orderBy(
        highest_first("dispatch_time_us", "city_id")
    )
    return means.drop("longest_us").withColumn(
        "slow_rank", row_number().over(month_window).cast("bigint")
    )


def pick_slowest_cities(
    shop: Shop, dispatch: DataFrame, k: int = SLOWEST_CITIES_LIMIT
) -> DataFrame:
    """Compute `slowest_cities` from the output of `order_dispatch`."""
    means = aggregate_dispatch(dispatch, col("delivery_city_id").alias("id"))
    cities = shop["city"].join(means, "id").select(*CITY.columns, "dispatch_time_us")
    return top_k(cities, highest_first("dispatch_time_us", "id"), k)


def pick_slowest_items(shop: Shop, dispatch: DataFrame) -> DataFrame:
    """Compute `slowest_items` from the output of `order_dispatch`. Large text columns are joined only after filtering."""
    means = item_dispatch(shop, dispatch).selectExpr(
        "item_id AS id", "dispatch_time_us"
    )
    slowest = max_with_ties(
        means.join(shop["item"].select("id"), "id"), "dispatch_time_us"
    )
    return slowest.join(shop["item"], "id").select("dispatch_time_us", *ITEM.columns)
