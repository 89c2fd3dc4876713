"""Jobs that modify stored tables. Each publishes its changes atomically and is safe to rerun."""

from orderflow.maintenance.archive import archive_closed_orders
from orderflow.maintenance.deliveries import merge_delivery_times
from orderflow.maintenance.ids import next_table_ids
from orderflow.maintenance.intake import insert_checked_orders
from orderflow.maintenance.notes import collect_order_notes
from orderflow.maintenance.renumber import renumber_orders
from orderflow.maintenance.spend import refresh_customer_spend

__all__ = [
    "archive_closed_orders",
    "collect_order_notes",
    "insert_checked_orders",
    "merge_delivery_times",
    "next_table_ids",
    "refresh_customer_spend",
    "renumber_orders",
]
