"""Generate consistent synthetic shop data at any scale.

The `make_*` functions are DataFrame transformations; the `generate_*` jobs read a source and
write the result. The same seed produces the same rows, regardless of input order or partitioning.
"""

from orderflow.generation.catalog import generate_items
from orderflow.generation.dataset import generate_and_report, generate_dataset
from orderflow.generation.draws import (
    city_win_probabilities,
    customer_win_probabilities,
    item_win_probabilities,
    sample_cities_by_population,
    sample_customers_by_rate,
    sample_items_by_price,
)
from orderflow.generation.growth import extend_dataset
from orderflow.generation.lines import allocate_order_units, generate_order_lines
from orderflow.generation.master_data import extend_master_data
from orderflow.generation.orders import generate_orders, generate_status_history
from orderflow.generation.people import generate_customers, generate_employees
from orderflow.generation.shipping import (
    assign_missing_couriers,
    generate_deliveries,
    pack_boxes,
)

__all__ = [
    "allocate_order_units",
    "assign_missing_couriers",
    "city_win_probabilities",
    "customer_win_probabilities",
    "extend_dataset",
    "extend_master_data",
    "generate_and_report",
    "generate_customers",
    "generate_dataset",
    "generate_deliveries",
    "generate_employees",
    "generate_items",
    "generate_order_lines",
    "generate_orders",
    "generate_status_history",
    "item_win_probabilities",
    "pack_boxes",
    "sample_cities_by_population",
    "sample_customers_by_rate",
    "sample_items_by_price",
]
