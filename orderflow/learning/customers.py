"""Repeat purchase prediction and customer segmentation."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    isnull,
    lit,
    log1p,
    to_date,
    when,
)

from orderflow.defaults import NOW, SEED
from orderflow.functions.times import hours_between, timestamp_literal
from orderflow.learning.models import fit_clusters, fit_logistic
from orderflow.plans.orders import ORDER_TOTAL_TYPE, order_totals, orders
from orderflow.sources.scratch import materialize
from orderflow.sources.shop import Source, open_shop

CUTOFF = datetime(2024, 5, 15)
HORIZON = timedelta(days=30)


def predict_customer_return(
    spark: SparkSession,
    source: Source,
    cutoff: datetime = CUTOFF,
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Return the probability and actual outcome of a repeat order within `horizon`, per customer who ordered before `cutoff`.

    The model is trained on a snapshot from one horizon earlier, so its labels are known by the cutoff.
    The strongest feature is the number of orders a customer has missed, given their usual order frequency.
    """
    order_headers = orders(open_shop(spark, source))
    order_frequency = expr("past_orders / (days_known + 7)")
    missed_orders = order_frequency * col("days_silent")
    features = [
        "past_orders",
        "last_month",
        "last_quarter",
        "days_silent",
        "days_known",
        order_frequency,
        missed_orders,
    ]
    training_df = materialize(
        _build_customer_features(order_headers, cutoff - horizon, horizon), "habits"
    )
    probability = fit_logistic(
        training_df, [log1p(feature) for feature in features], col("ordered_again")
    )
    return _build_customer_features(order_headers, cutoff, horizon).select(
        "customer_id",
        "past_orders",
        "ordered_again",
        probability.alias("return_probability"),
    )


def segment_customers(
    spark: SparkSession,
    source: Source,
    segments: int = 5,
    now: datetime = NOW,
    seed: int = SEED,
) -> DataFrame:
    """Cluster customers with orders by log-scaled recency, frequency and spend (RFM). Segment 0 has the lowest spend.

    The segments separate regular, occasional and lapsed customers. Returns each customer's recency_days,
    order_count, total_spend and segment.
    """
    shop = open_shop(spark, source)
    profiles = materialize(
        orders(shop)
        .join(order_totals(shop), "order_id", "left")
        .groupBy("customer_id")
        .agg(
            datediff(lit(now.date()), to_date(F.max("time_placed"))).alias(
                "recency_days"
            ),
            count("*").alias("order_count"),
            coalesce(F.sum("order_total"), lit(0))
            .cast(ORDER_TOTAL_TYPE)
            .alias("total_spend"),
        ),
        "profiles",
    )
    features = [
        log1p(greatest(name, lit(0.0)))
        for name in ("total_spend", "order_count", "recency_days")
    ]
    return profiles.withColumn(
        "segment", fit_clusters(profiles, features, segments, "customer_id", seed)
    )


def _build_customer_features(
    order_headers: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Compute each customer's features as of `cutoff`, labelled with whether they ordered again within `horizon`."""
    days_before_cutoff = hours_between("time_placed", timestamp_literal(cutoff)) / 24
    return (
        order_headers.filter(col("time_placed") < timestamp_literal(cutoff + horizon))
        .withColumn("age", when(days_before_cutoff > 0, days_before_cutoff))
        .groupBy("customer_id")
        .agg(
            count("age").alias("past_orders"),
            count_if(col("age") <= 30).alias("last_month"),
            count_if(col("age") <= 90).alias("last_quarter"),
            F.min("age").alias("days_silent"),
            F.max("age").alias("days_known"),
            bool_or(isnull("age")).alias("ordered_again"),
        )
        .filter("past_orders > 0")
    )
