"""Partition pruning for queries on orders with recent activity.

In a date-partitioned shop, headers, lines, events and deliveries are partitioned by the month the order
was placed, and events are subpartitioned by their own month. Event partitions can be pruned statically
by time. Order partitions cannot, since an old order may receive a new event at any time. Spark therefore
derives those months from the events at runtime and skips the rest (dynamic partition pruning).
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from orderflow.functions.times import timestamp_literal, month_start
from orderflow.operators.lookup import decode
from orderflow.sources.buckets import ORDER_KEYS
from orderflow.sources.shop import Shop, with_tables

ORDER_MONTH = "order_month"
STATUS_MONTH = "status_month"
DATED_TABLE_NAMES = {name: f"dated_{name}" for name in ORDER_KEYS}


def recent_shop(shop: Shop, since: datetime, *statuses: str) -> Shop:
    """Filter the shop to events after `since`, keeping at least the orders with such an event in `statuses`.

    Rows of other orders are excluded only where whole partitions can be pruned.
    """
    is_recent = col("status_time") > timestamp_literal(since)
    if not all(name in shop for name in DATED_TABLE_NAMES.values()):
        return with_tables(shop, order_status=shop["order_status"].filter(is_recent))

    events = shop[DATED_TABLE_NAMES["order_status"]].filter(
        is_recent & (col(STATUS_MONTH) >= month_start(timestamp_literal(since)))
    )
    status_lookup = shop["status_catalog"].selectExpr(
        "id AS status_catalog_id", "status_name"
    )
    matching_events = decode(
        events, status_lookup.filter(col("status_name").isin(*statuses))
    )
    # At most one row per month. Spark uses the broadcast to prune the other tables' partitions.
    months = broadcast(matching_events.select(ORDER_MONTH).distinct())

    def prune_partitions(name: str) -> DataFrame:
        return shop[name].join(months, ORDER_MONTH, "left_semi").drop(ORDER_MONTH)

    tables = {
        name: prune_partitions(dated_name)
        for name, dated_name in DATED_TABLE_NAMES.items()
    }
    return with_tables(
        shop, **tables | {"order_status": events.drop(ORDER_MONTH, STATUS_MONTH)}
    )
