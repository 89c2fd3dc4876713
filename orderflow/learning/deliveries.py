"""Predict delivery durations and late deliveries.

Both models are trained on deliveries that were ordered and completed before the cutoff, and
score the deliveries of all later orders.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expm1,
    expr,
    isnull,
    lit,
    log1p,
    signum,
    to_date,
    weekday,
)

from orderflow.functions.numbers import deterministic_mean
from orderflow.functions.times import hours_between, timestamp_literal
from orderflow.learning.models import (
    mean_centre,
    fit_linear,
    fit_logistic,
    fit_target_encoding,
    with_target_encoding,
)
from orderflow.operators.joins import skew_join
from orderflow.plans.events import order_milestones
from orderflow.plans.orders import confirmed_orders, deliveries, order_lines, orders
from orderflow.schema import IN_TRANSIT
from orderflow.sources.scratch import materialize
from orderflow.sources.shop import Shop, Source, open_shop

CUTOFF = datetime(2024, 5, 1)
CATEGORICAL_FEATURES = ["delivery_city_id", "employee_id", "weekday"]
BASKET_FEATURES = ["log_lines", "slowest_item", "average_item"]


def predict_dispatch_time(
    spark: SparkSession, source: Source, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the actual and predicted hours from an order's first confirmation to each of its deliveries.

    The features are city, courier, weekday, basket size and basket items. The label is the signed
    logarithm of the hours, so predictions approximate the median and are robust to a few stalled orders.
    Deliveries that precede their confirmation (negative durations) stay in the training data.
    """
    shop = open_shop(spark, source)
    measures = {"actual_hours": hours_between("confirmed_at", "delivery_time_actual")}
    deliveries_df = _build_delivery_features(
        shop, confirmed_orders(shop), measures, cutoff
    )
    is_training = col("is_past")
    label = _log_hours("actual_hours")
    training_df = deliveries_df.filter(is_training)
    centred_log_hours = mean_centre(training_df, label)

    features_df = skew_join(
        deliveries_df,
        _build_basket_features(shop, training_df, centred_log_hours),
        "order_id",
        "left",
    )
    features_df = with_target_encoding(
        features_df.fillna(0.0, BASKET_FEATURES),
        training_df,
        CATEGORICAL_FEATURES,
        centred_log_hours,
    )
    features_df = materialize(features_df, "dispatch-features")

    features = [
        *_categorical_effect_columns(),
        *map(col, BASKET_FEATURES),
        col("log_lines") ** 2,
    ]
    predicted_log_hours = fit_linear(features_df.filter(is_training), features, label)
    predicted_hours = signum(predicted_log_hours) * expm1(F.abs(predicted_log_hours))
    return features_df.filter("is_future").select(
        "delivery_id", "actual_hours", predicted_hours.alias("predicted_hours")
    )


def predict_late_delivery(
    spark: SparkSession, source: Source, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return whether each delivery missed its planned time, and the predicted probability as of departure.

    The model compares the planned duration with typical transit times for the city, courier and weekday.
    If there is no in-transit event, the planned duration is measured from time_placed.
    """
    shop = open_shop(spark, source)
    measures = {
        "is_late": expr("delivery_time_actual > delivery_time_planned"),
        "road_hours": hours_between("transit_at", "delivery_time_actual"),
        "allowed_hours": hours_between(
            coalesce("transit_at", "time_placed"), "delivery_time_planned"
        ),
        "unlogged": isnull("transit_at").cast("double"),
    }
    deliveries_df = _build_delivery_features(
        shop,
        orders(shop).join(order_milestones(shop, IN_TRANSIT), "order_id", "left"),
        measures,
        cutoff,
    )
    history = deliveries_df.filter("is_past AND road_hours IS NOT NULL")
    centred_log_hours = mean_centre(history, _log_hours("road_hours"))
    features_df = materialize(
        with_target_encoding(
            deliveries_df, history, CATEGORICAL_FEATURES, centred_log_hours
        ),
        "lateness-features",
    )

    log_allowed_hours = _log_hours("allowed_hours")
    features = [
        *_categorical_effect_columns(),
        log_allowed_hours,
        col("unlogged"),
        col("unlogged") * log_allowed_hours,
    ]
    probability = fit_logistic(features_df.filter("is_past"), features, col("is_late"))
    return features_df.filter("is_future").select(
        "delivery_id", "is_late", probability.alias("late_probability")
    )


def _build_delivery_features(
    shop: Shop, orders_df: DataFrame, measures: dict[str, Column], cutoff: datetime
) -> DataFrame:
    """Return the deliveries of `orders_df` with categorical features, `measures` and the is_past and is_future flags."""
    columns = {
        **measures,
        "weekday": weekday(to_date("time_placed")),
        "is_past": (col("time_placed") < timestamp_literal(cutoff))
        & (col("delivery_time_actual") < timestamp_literal(cutoff)),
        "is_future": col("time_placed") >= timestamp_literal(cutoff),
    }
    deliveries_df = skew_join(deliveries(shop), orders_df, "order_id").withColumns(
        columns
    )
    return materialize(
        deliveries_df.select(
            "delivery_id", "order_id", "delivery_city_id", "employee_id", *columns
        ),
        "trips",
    )


def _build_basket_features(
    shop: Shop, training_df: DataFrame, centred_log_hours: Column
) -> DataFrame:
    """Compute the log line count and the max and mean item target encoding for each order that has lines."""
    past_orders = training_df.groupBy("order_id").agg(
        F.min(centred_log_hours).alias("slowness")
    )
    past_lines = skew_join(order_lines(shop), past_orders, "order_id")
    item_effects = materialize(
        fit_target_encoding(past_lines, "item_id", col("slowness")), "item-effects"
    )
    effect = coalesce("item_id_effect", lit(0.0))
    return (
        skew_join(order_lines(shop), item_effects, "item_id", "left")
        .groupBy("order_id")
        .agg(
            log1p(count("*")).alias("log_lines"),
            F.max(effect).alias("slowest_item"),
            deterministic_mean(effect).alias("average_item"),
        )
    )


def _categorical_effect_columns() -> list[Column]:
    return [col(f"{name}_effect") for name in CATEGORICAL_FEATURES]


def _log_hours(hours_column: str) -> Column:
    return signum(hours_column) * log1p(F.abs(hours_column))
