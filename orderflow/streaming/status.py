"""Streaming aggregations of status events: current order status, hourly counts and overdue alerts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    count,
    expr,
    lit,
    shiftright,
    struct,
)

from orderflow.defaults import NOW
from orderflow.functions.times import EPOCH, hour_start, to_micros, timestamp_literal
from orderflow.plans.events import order_milestones, status_events
from orderflow.schema import CONFIRMED, DELIVERED
from orderflow.sources.database import Database
from orderflow.sources.shop import ParquetExport
from orderflow.streaming.runner import run_stream, open_streaming_shop, upsert_stream

CURRENT_STATUS_TABLE = "current_status"
HOURLY_COUNTS_TABLE = "hourly_status_counts"
BLOCK_COUNTS_TABLE = "hourly_status_block_counts"
OVERDUE_ORDERS_TABLE = "overdue_orders"
UNMET_DEADLINES_TABLE = "unmet_deadlines"
ALERTS_AS_OF_KEY = "alerts as of"

ORDER_BLOCK_BITS = 12


def stream_current_status(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain each order's latest event, by time and then event ID, along with its event count.

    A late-arriving older event is counted but never overwrites a newer status.
    """
    latest_status_df = (
        status_events(open_streaming_shop(ParquetExport(spark, source), "order_status"))
        .groupBy(col("order_id").alias("placed_order_id"))
        .agg(
            F.max(struct("status_time", "event_id", "status_name")).alias("last"),
            count("*").alias("event_count"),
        )
        .select(
            "placed_order_id",
            "last.event_id",
            "last.status_name",
            "last.status_time",
            "event_count",
        )
    )
    return upsert_stream(
        latest_status_df, target, CURRENT_STATUS_TABLE, ["placed_order_id"]
    )


def stream_hourly_status_counts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain the event count and exact distinct order count per clock hour and status.

    State holds each hour's order IDs in sets, one per block of consecutive IDs. This bounds the set size,
    spreads a skewed hour across tasks, and needs far fewer state entries than one per order.
    """
    key_columns = ["hour_start", "status_name"]
    block_counts_df = (
        status_events(open_streaming_shop(ParquetExport(spark, source), "order_status"))
        .withColumns(
            {
                "hour_start": hour_start("status_time"),
                "block": shiftright("order_id", ORDER_BLOCK_BITS),
            }
        )
        .groupBy(*key_columns, "block")
        .agg(
            count("*").alias("event_count"),
            array_size(collect_set("order_id")).alias("order_count"),
        )
    )

    def write_batch(database: Database, changed_df: DataFrame) -> None:
        database.upsert(BLOCK_COUNTS_TABLE, changed_df, [*key_columns, "block"])
        changed_groups = (
            database[BLOCK_COUNTS_TABLE]
            .join(changed_df.select(key_columns).distinct(), key_columns)
            .groupBy(key_columns)
        )
        totals_df = changed_groups.agg(
            F.sum("event_count").alias("event_count"),
            F.sum("order_count").alias("order_count"),
        )
        database.upsert(HOURLY_COUNTS_TABLE, totals_df, key_columns)

    return run_stream(block_counts_df, target, HOURLY_COUNTS_TABLE, write_batch)[
        HOURLY_COUNTS_TABLE
    ]


def stream_overdue_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    allowance: timedelta = timedelta(days=5),
    now: datetime = NOW,
) -> DataFrame:
    """Maintain an alert for every order not delivered within `allowance` of its first confirmation.

    Each batch inserts, updates and deletes alerts, then commits them. Unmet deadlines, both past and
    future, are also stored. A run with a different `now` first recomputes the alerts from those
    deadlines, so an order can become overdue without any new event.
    """
    milestones_df = order_milestones(
        open_streaming_shop(ParquetExport(spark, source), "order_status"),
        CONFIRMED,
        DELIVERED,
    )
    deadlines_df = milestones_df.dropna(subset="confirmed_at").select(
        col("order_id").alias("placed_order_id"),
        "confirmed_at",
        (col("confirmed_at") + lit(allowance)).alias("deadline"),
        "delivered_at",
    )
    is_on_time = expr("delivered_at <= deadline")
    is_past_due = col("deadline") < timestamp_literal(now)
    initial_database = Database(spark, target)
    as_of_us = to_micros(now - EPOCH)
    if (
        UNMET_DEADLINES_TABLE in initial_database
        and initial_database.marks.get(ALERTS_AS_OF_KEY) != as_of_us
    ):
        initial_database.replace(
            OVERDUE_ORDERS_TABLE,
            initial_database[UNMET_DEADLINES_TABLE].filter(is_past_due),
        )
        initial_database.marks[ALERTS_AS_OF_KEY] = as_of_us
        initial_database.publish()

    def write_batch(database: Database, changed_df: DataFrame) -> None:
        database.upsert(
            UNMET_DEADLINES_TABLE, changed_df, ["placed_order_id"], delete=is_on_time
        )
        database.upsert(
            OVERDUE_ORDERS_TABLE,
            changed_df,
            ["placed_order_id"],
            delete=is_on_time | ~is_past_due,
        )
        database.marks[ALERTS_AS_OF_KEY] = as_of_us

    return run_stream(
        deadlines_df, initial_database.folder, UNMET_DEADLINES_TABLE, write_batch
    )[OVERDUE_ORDERS_TABLE]
