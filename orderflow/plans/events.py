"""Order status events with status ids resolved to names. Several catalog rows may share a name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from orderflow.operators.lookup import decode
from orderflow.schema import CONFIRMED, DELIVERED, IN_TRANSIT, PLACED
from orderflow.sources.shop import Shop

STAGE_NAMES = {
    PLACED: "placed",
    CONFIRMED: "confirmed",
    IN_TRANSIT: "transit",
    DELIVERED: "delivered",
}


def status_events(shop: Shop, *statuses: str) -> DataFrame:
    """Return event_id, order_id, status_name and status_time of events in `statuses` (default: any known status)."""
    status_lookup = shop["status_catalog"].selectExpr(
        "id AS status_catalog_id", "status_name"
    )
    if statuses:
        status_lookup = status_lookup.filter(col("status_name").isin(*statuses))
    events = decode(shop["order_status"], status_lookup)
    return events.selectExpr(
        "id AS event_id", "placed_order_id AS order_id", "status_name", "status_time"
    )


def order_milestones(shop: Shop, *statuses: str) -> DataFrame:
    """Return each status's earliest time (`<stage>_at`) and count (`<stage>_events`) per order with any of `statuses`."""
    measures = []
    for status in statuses:
        event_time = when(col("status_name") == status, col("status_time"))
        stage = STAGE_NAMES[status]
        measures += [
            F.min(event_time).alias(f"{stage}_at"),
            count(event_time).alias(f"{stage}_events"),
        ]
    return status_events(shop, *statuses).groupBy("order_id").agg(*measures)
