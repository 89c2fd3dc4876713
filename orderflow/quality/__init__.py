"""Data quality checks for schema constraint violations and inconsistent records."""

from orderflow.quality.boxes import audit_box_contents
from orderflow.quality.constraints import (
    audit_shop_constraints,
    audit_side_tables,
    check_foreign_keys,
)
from orderflow.quality.intake import (
    check_intake_references,
    check_primary_keys,
    check_required_columns,
    check_type_bounds,
)
from orderflow.quality.orders import (
    audit_line_prices,
    audit_order_headers,
    audit_status_histories,
    find_double_orders,
    reconcile_deliveries,
)
from orderflow.quality.repeats import audit_natural_keys, find_copied_rows

__all__ = [
    "audit_box_contents",
    "audit_line_prices",
    "audit_natural_keys",
    "audit_order_headers",
    "audit_shop_constraints",
    "audit_side_tables",
    "audit_status_histories",
    "check_foreign_keys",
    "check_intake_references",
    "check_primary_keys",
    "check_required_columns",
    "check_type_bounds",
    "find_copied_rows",
    "find_double_orders",
    "reconcile_deliveries",
]
