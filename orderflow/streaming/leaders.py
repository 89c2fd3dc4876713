"""Streaming top-k rankings of customers by spend and cities by dispatch time, maintained from running totals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, row_number

from orderflow.functions.numbers import rounded_mean
from orderflow.maintenance.spend import upsert_customer_spend
from orderflow.operators.bloom import KeyBloomFilter
from orderflow.operators.joins import union_all
from orderflow.operators.ranking import highest_first, top_k
from orderflow.plans.dispatch import (
    aggregate_confirmations,
    aggregate_delivery_times,
    pair_totals,
)
from orderflow.plans.events import status_events
from orderflow.plans.orders import deliveries, orders
from orderflow.schema import CONFIRMED
from orderflow.sources.database import Database
from orderflow.sources.scratch import materialize
from orderflow.sources.shop import ParquetExport, Shop
from orderflow.streaming.runner import run_stream, open_streaming_shop

TOP_SPENDERS_TABLE = "top_spenders"
SPEND_TOTALS_TABLE = "streamed_customer_spend"
TOP_SPENDERS_LIMIT_KEY = "top spenders listed"
SLOW_CITIES_TABLE = "slow_cities"
ORDER_SUMS_TABLE = "order_dispatch_sums"
CITY_TOTALS_TABLE = "city_dispatch_totals"
SUM_COLUMNS = [
    "confirmations",
    "confirmed_sum_us",
    "deliveries",
    "arrivals",
    "arrival_sum_us",
]


def stream_top_customers(
    spark: SparkSession, source: str, target: str | None = None, k: int = 10
) -> DataFrame:
    """Maintain the top `k` customers by confirmed spend. All totals are stored because refunds can lower them.

    Spend is computed as in `top_customers`. Returns customer_id, total_spend and spend_rank.
    """
    shop = ParquetExport(spark, source)
    sort_order = highest_first("total_spend", "customer_id")

    def write_batch(database: Database, confirmations_df: DataFrame) -> None:
        upsert_customer_spend(database, SPEND_TOTALS_TABLE, shop, confirmations_df)
        top_df = top_k(_get_top_k_candidates(database, k), sort_order, k)
        # An unpartitioned window is safe here because it covers at most k rows.
        database.replace(
            TOP_SPENDERS_TABLE,
            top_df.withColumn(
                "spend_rank", row_number().over(Window.orderBy(sort_order))
            ),
        )
        database.marks[TOP_SPENDERS_LIMIT_KEY] = k

    stream_df = status_events(
        open_streaming_shop(shop, "order_status"), CONFIRMED
    ).select("order_id")
    return run_stream(stream_df, target, TOP_SPENDERS_TABLE, write_batch)[
        TOP_SPENDERS_TABLE
    ]


def stream_slowest_cities(
    spark: SparkSession, source: str, target: str | None = None, k: int = 5
) -> DataFrame:
    """Maintain the `k` cities with the longest mean dispatch time from the confirmation and delivery streams.

    Each confirmation is paired with every delivery of its order, regardless of arrival order. Pair totals
    are derived from one row of five running sums per order, so neither stream's rows need to be retained.
    """
    shop = ParquetExport(spark, source)
    streaming_shop = open_streaming_shop(shop, "order_status", "delivery")
    stream_df = union_all(
        [
            status_events(streaming_shop, CONFIRMED).select("order_id", "status_time"),
            deliveries(streaming_shop).select("order_id", "delivery_time_actual"),
        ]
    )

    def write_batch(database: Database, batch_df: DataFrame) -> None:
        city_means_df = _update_city_totals(database, shop, batch_df).select(
            "city_id",
            expr("finished_count + open_count").alias("pair_count"),
            rounded_mean(col("total_us"), col("finished_count")).alias(
                "dispatch_time_us"
            ),
        )
        candidates_df = city_means_df.filter("pair_count > 0").join(
            shop["city"].selectExpr("id AS city_id"), "city_id"
        )
        database.replace(
            SLOW_CITIES_TABLE,
            top_k(candidates_df, highest_first("dispatch_time_us", "city_id"), k),
        )

    return run_stream(stream_df, target, SLOW_CITIES_TABLE, write_batch)[
        SLOW_CITIES_TABLE
    ]


def _get_top_k_candidates(database: Database, k: int) -> DataFrame:
    """Return customer_id and total_spend for every top-`k` candidate, after a batch's spend has been upserted.

    A customer unchanged by the batch can only enter the top `k` if a top customer's spend drops or `k` increases.
    Otherwise, only the previous top customers and the batch's customers need to be ranked.
    """
    totals_df = database[SPEND_TOTALS_TABLE]
    columns = ["customer_id", "total_spend"]
    if (
        TOP_SPENDERS_TABLE not in database
        or database.marks.get(TOP_SPENDERS_LIMIT_KEY, 0) < k
    ):
        return totals_df.select(columns)
    changed_df = materialize(
        totals_df.filter(col("changed_in") == database.next_version), "changed-totals"
    )
    top_df = database[TOP_SPENDERS_TABLE]
    if (
        not changed_df.filter("total_spend < previous_spend")
        .join(top_df, "customer_id", "left_semi")
        .isEmpty()
    ):
        return totals_df.select(columns)
    # No top customer's spend decreased, so the larger of a customer's two totals is the current one.
    return (
        union_all([changed_df, top_df])
        .groupBy("customer_id")
        .agg(F.max("total_spend").alias("total_spend"))
    )


def _update_city_totals(
    database: Database, shop: Shop, batch_df: DataFrame
) -> DataFrame:
    """Merge the batch into the per-order sums and apply the resulting deltas to the per-city totals.

    To get the deltas, each order's totals are computed twice: with the batch (sign 1) and without it (sign -1).
    """
    bloom_filter = KeyBloomFilter(batch_df, "order_id")
    batch_sums_df = union_all(
        [
            aggregate_confirmations(batch_df.filter("status_time IS NOT NULL")),
            aggregate_delivery_times(batch_df.filter("status_time IS NULL")),
        ]
    )
    increments_df = batch_sums_df.select("order_id", *SUM_COLUMNS).fillna(0)
    stored_df = (
        database[ORDER_SUMS_TABLE]
        if ORDER_SUMS_TABLE in database
        else increments_df.limit(0)
    )
    previous_df = bloom_filter(stored_df, "order_id").join(
        batch_df.select("order_id").distinct(), "order_id", "left_semi"
    )
    signed_dfs = [
        increments_df.withColumn("sign", lit(1)),
        previous_df.withColumn("sign", explode(lit([1, -1]))),
    ]
    order_sums_df = (
        union_all(signed_dfs)
        .groupBy("order_id", "sign")
        .agg(*[F.sum(name).alias(name) for name in SUM_COLUMNS])
    )
    order_sums_df = materialize(order_sums_df, "order-sums")
    database.upsert(
        ORDER_SUMS_TABLE,
        order_sums_df.filter("sign = 1").drop("sign").orderBy("order_id"),
        ["order_id"],
    )

    deltas_df = (
        order_sums_df.join(bloom_filter(orders(shop), "order_id"), "order_id")
        .withColumns(
            {name: total * col("sign") for name, total in pair_totals().items()}
        )
        .selectExpr("delivery_city_id AS city_id", *pair_totals())
    )
    if CITY_TOTALS_TABLE in database:
        deltas_df = deltas_df.unionByName(database[CITY_TOTALS_TABLE])
    totals_df = deltas_df.groupBy("city_id").agg(
        *[F.sum(name).alias(name) for name in pair_totals()]
    )
    return database.replace(CITY_TOTALS_TABLE, totals_df)
