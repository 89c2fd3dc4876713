"""Forecast daily orders per city for courier planning."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    floor,
    lit,
    pmod,
    posexplode,
    to_date,
    try_divide,
)

from orderflow.functions.numbers import deterministic_sum
from orderflow.sources.scratch import materialize
from orderflow.sources.shop import Source, open_shop

START = date(2024, 6, 1)
DAYS_PER_WEEK = 7
HALF_LIFE_DAYS = 28
FIT_ITERATIONS = 100


def forecast_city_orders(
    spark: SparkSession, source: Source, start: date = START, days: int = 14
) -> DataFrame:
    """Return actual and forecast daily orders per city for `days` days from `start`, fitted on earlier orders.

    Most cities have too few orders to estimate their own trend or weekly seasonality, so the forecast is
    top-down: the shop total is forecast, then allocated by each city's share of orders. Both steps use the
    full history, exponentially weighted with a four-week half-life.
    """
    day_offset = datediff(to_date("time_placed"), lit(start)).alias("day")
    order_headers = open_shop(spark, source)["placed_order"]
    daily_counts = materialize(
        order_headers.groupBy("delivery_city_id", day_offset).count(), "daily-orders"
    )
    history = daily_counts.filter("day < 0")

    weighted_orders = deterministic_sum(_recency_weight(), times=col("count"))
    city_share = coalesce(
        try_divide("recent_orders", history.agg(weighted_orders).scalar()), lit(0.0)
    )
    return (
        history.groupBy("delivery_city_id")
        .agg(weighted_orders.alias("recent_orders"))
        .select(
            "*",
            posexplode(lit(_forecast_total_orders(history, days))).alias(
                "day", "shop_orders"
            ),
        )
        .join(daily_counts, ["delivery_city_id", "day"], "left")
        .select(
            "delivery_city_id",
            date_add(lit(start), "day").alias("order_date"),
            coalesce("count", lit(0)).alias("actual_orders"),
            (city_share * col("shop_orders")).alias("forecast_orders"),
        )
    )


def _forecast_total_orders(history: DataFrame, days: int) -> list[float]:
    """Forecast total orders for days 0, 1, ... as a linear weekly trend times a seasonal factor per weekday.

    Trend and seasonality are fitted alternately by weighted least squares, using five sums per weekday.
    """
    week_moments = np.zeros((DAYS_PER_WEEK, 3))
    order_moments = np.zeros((DAYS_PER_WEEK, 2))
    for weekday, week_sums, order_sums in _aggregate_by_weekday(history).collect():
        week_moments[weekday], order_moments[weekday] = week_sums, order_sums

    seasonality = np.ones(DAYS_PER_WEEK)
    for _ in range(FIT_ITERATIONS):
        (sum_w, sum_wx, sum_wxx), (sum_wy, sum_wxy) = (
            seasonality @ week_moments,
            order_moments.sum(axis=0),
        )
        # The slope cannot be estimated if the history falls within a single week.
        determinant = sum_w * sum_wxx - sum_wx**2
        slope = (
            0.0
            if np.isclose(determinant, 0)
            else (sum_w * sum_wxy - sum_wx * sum_wy) / determinant
        )
        intercept = (sum_wy - slope * sum_wx) / sum_w
        expected = week_moments[:, :2] @ [intercept, slope]
        seasonality = np.divide(
            order_moments[:, 0],
            expected,
            out=np.ones(DAYS_PER_WEEK),
            where=expected > 0,
        )
    return [
        max(
            float(
                (intercept + slope * (day // DAYS_PER_WEEK))
                * seasonality[day % DAYS_PER_WEEK]
            ),
            0.0,
        )
        for day in range(days)
    ]


def _aggregate_by_weekday(history: DataFrame) -> DataFrame:
    """Compute weighted sums of 1, week, week^2, orders and week * orders per weekday, including days with no orders."""
    first_day = history.agg(F.min("day")).first()[0] or -1
    zero_counts = history.sparkSession.range(first_day, 0).selectExpr(
        "id AS day", "0L AS count"
    )
    daily_totals = (
        zero_counts.union(history.select("day", "count"))
        .groupBy("day")
        .agg(F.sum("count").alias("count"))
    )
    weighted_terms = [
        _recency_weight() * floor(col("day") / DAYS_PER_WEEK) ** power
        for power in range(3)
    ]
    return daily_totals.groupBy(pmod("day", lit(DAYS_PER_WEEK))).agg(
        array([deterministic_sum(term) for term in weighted_terms]),
        array(
            [deterministic_sum(term, times=col("count")) for term in weighted_terms[:2]]
        ),
    )


def _recency_weight() -> Column:
    return F.pow(lit(2.0), col("day") / HALF_LIFE_DAYS)
