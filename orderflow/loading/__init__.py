"""Database setup and pool file ingestion."""

from orderflow.loading.checked import import_checked_shop
from orderflow.loading.dimensions import (
    append_pool_cities,
    get_or_create_units,
    lookup_city_ids,
)
from orderflow.loading.install import install_shop_database
from orderflow.loading.pools import (
    load_brand_files,
    load_pool_files,
    quarantine_pool_lines,
)
from orderflow.loading.records import load_multiline_notes

__all__ = [
    "append_pool_cities",
    "get_or_create_units",
    "import_checked_shop",
    "install_shop_database",
    "load_brand_files",
    "load_multiline_notes",
    "load_pool_files",
    "lookup_city_ids",
    "quarantine_pool_lines",
]
