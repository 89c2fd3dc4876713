"""Exact quantiles of dispatch times."""

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators.differences import difference_quantiles
from orderflow.plans.dispatch import dispatch_ends, dispatch_starts
from orderflow.sources.scratch import materialize
from orderflow.sources.shop import Shop, Source, open_shop

DISPATCH_QUANTILES = {"p50_us": 0.5, "p90_us": 0.9, "p99_us": 0.99}


def dispatch_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact p50, p90 and p99 time from confirmation to actual delivery for each city.

    Intended for SLAs such as "90% arrive within four days", which approximate quantiles cannot verify.
    Each confirmation is paired with every completed delivery of the same order. Quantile q is the duration at
    rank ceil(q x finished_count). Cost scales with the row count, even if one order yields billions of pairs.
    """
    shop = open_shop(spark, source)
    end_times = materialize(dispatch_ends(shop), "arrivals")
    return format_city_quantiles(
        shop, difference_quantiles(dispatch_starts(shop), end_times, DISPATCH_QUANTILES)
    )


def format_city_quantiles(shop: Shop, quantiles: DataFrame) -> DataFrame:
    """Rename the output columns of `difference_quantiles` for reporting and keep only known cities."""
    city_quantiles = quantiles.withColumnsRenamed(
        {"group": "city_id", "pairs": "finished_count"}
    )
    return city_quantiles.join(shop["city"].selectExpr("id AS city_id"), "city_id")
