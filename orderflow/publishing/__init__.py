"""Jobs that publish partitioned, bucketed or masked copies of a shop for downstream consumers."""

from orderflow.publishing.dated import publish_dated_facts
from orderflow.publishing.masking import mask_shop_copy
from orderflow.publishing.named import publish_named_tables, publish_new_orders

__all__ = [
    "mask_shop_copy",
    "publish_dated_facts",
    "publish_named_tables",
    "publish_new_orders",
]
