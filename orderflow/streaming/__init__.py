"""Streaming jobs that incrementally update tables from files arriving in an export directory.

Each job processes the files added since its last run on the same target, then returns its table.
No job sets a watermark, because rows can arrive days late and must not be dropped. The result does
not depend on batch boundaries, arrival order or restarts.
"""

from orderflow.streaming.leaders import stream_slowest_cities, stream_top_customers
from orderflow.streaming.status import (
    stream_current_status,
    stream_hourly_status_counts,
    stream_overdue_orders,
)
from orderflow.streaming.warehouse import stream_intake_validation, stream_pack_boxes

__all__ = [
    "stream_current_status",
    "stream_hourly_status_counts",
    "stream_intake_validation",
    "stream_overdue_orders",
    "stream_pack_boxes",
    "stream_slowest_cities",
    "stream_top_customers",
]
