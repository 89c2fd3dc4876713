"""Generate a complete shop dataset, validate its constraints and publish it atomically."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderflow.defaults import NOW, SEED
from orderflow.generation.catalog import generate_catalog
from orderflow.generation.flaws import build_tables_with_defects
from orderflow.generation.growth import ORDER_TABLES, generate_order_tables
from orderflow.generation.lines import MEAN_UNITS
from orderflow.generation.people import (
    DEFAULT_EMPLOYEE_COUNT,
    make_customers,
    make_employees,
    get_customers_with_rates,
    store_order_rates,
)
from orderflow.loading.install import recreate_tables, status_catalog
from orderflow.loading.pools import Pools, write_pools
from orderflow.operators.integrity import enforce_constraints
from orderflow.operators.joins import union_all
from orderflow.operators.numbering import id_range
from orderflow.operators.sampling import POSITION_COLUMN
from orderflow.parallel import run_together
from orderflow.plans.orders import order_overview
from orderflow.reports.publish import write_reports
from orderflow.schema import (
    BUSINESS_TABLES,
    CITY,
    CITY_POOL,
    CUSTOMER,
    EMPLOYEE,
    NOTES,
    PHONE_POOL,
    POOLS,
    PRODUCT_POOL,
)
from orderflow.sources.database import Database
from orderflow.sources.shop import Source, open_shop

ORDERS_PER_CUSTOMER = 8


@dataclass(frozen=True)
class DatasetSizes:
    """Size parameters for a dataset. `mean_units` is the mean total quantity per order, not the line count."""

    customers: int
    orders: int
    items: int
    mean_units: int = MEAN_UNITS
    employees: int = DEFAULT_EMPLOYEE_COUNT

    def __post_init__(self):
        required_counts = (self.customers, self.items, self.employees)
        if (
            self.mean_units < 1
            or min(self.orders, *required_counts) < 0
            or (self.orders and not all(required_counts))
        ):
            raise ValueError(f"No consistent data set has {self}")


def build_dataset(
    database: Database,
    pools: Pools,
    sizes: DatasetSizes,
    seed: int = SEED,
    now: datetime = NOW,
) -> None:
    """Overwrite all business tables and the order rates, without validating or publishing them."""
    spark = database.spark
    database.recreate(NOTES.name, NOTES.schema)
    for table in ORDER_TABLES:
        database.drop(table.name)

    def write_customers() -> None:
        database.replace(
            CUSTOMER.name,
            make_customers(id_range(spark, sizes.customers), pools, seed, now),
        )
        store_order_rates(database, seed)

    def write_catalog() -> None:
        database.replace_all(
            generate_catalog(id_range(spark, sizes.items), pools, seed)
        )

    def write_reference_tables() -> None:
        cities = pools[CITY_POOL].selectExpr(
            f"{POSITION_COLUMN} AS id", "city AS city_name", "zips AS postal_code"
        )
        employees = make_employees(id_range(spark, sizes.employees), pools, seed)
        database.replace_all(
            {
                "status_catalog": status_catalog(spark),
                CITY.name: cities,
                EMPLOYEE.name: employees,
            }
        )

    run_together(spark, write_customers, write_catalog, write_reference_tables)
    customers_with_rates = get_customers_with_rates(database)
    database.append_all(
        generate_order_tables(
            database, customers_with_rates, sizes.orders, sizes.mean_units, seed, now
        )
    )


def generate_dataset(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    customers: int | None = None,
    orders: int | None = None,
    items: int | None = None,
    mean_units: int = MEAN_UNITS,
    seed: int = SEED,
    now: datetime = NOW,
    flawed: bool = False,
) -> DataFrame:
    """Generate a dataset from the source pools, validate it and publish it atomically to `target`.

    Each size defaults to the row count of the matching source table. Setting `flawed` injects duplicate
    statuses, shifted employee columns and missing couriers. Returns one row per stored order, with its
    total units and its event, delivery, line and box counts.
    """
    shop = open_shop(spark, source)
    database = Database(spark, target)
    counts = {"customer": customers, "placed_order": orders, "item": items}
    sizes = DatasetSizes(
        *[
            shop[name].count() if size is None else size
            for name, size in counts.items()
        ],
        mean_units,
    )
    build_dataset(database, Pools(spark, source), sizes, seed, now)
    if flawed:
        database.replace_all(build_tables_with_defects(database, now))
    enforce_constraints(database, BUSINESS_TABLES)
    database.publish()
    return order_overview(database)


def generate_and_report(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    customers: int | None = None,
    orders: int | None = None,
    items: int | None = None,
    mean_units: int = MEAN_UNITS,
    seed: int = SEED,
    now: datetime = NOW,
) -> DataFrame:
    """Create and populate a database in `target` using only pool files, and write the four reports alongside it.

    Defaults to one customer per phone number, one item per product and eight orders per
    customer. Returns the union of all reports, with columns report, entity_id, entity_name and dispatch_time_us.
    """
    database = Database(spark, target)
    pools = Pools(spark, source)
    customers = pools.size(PHONE_POOL) if customers is None else customers
    orders = ORDERS_PER_CUSTOMER * customers if orders is None else orders
    sizes = DatasetSizes(
        customers,
        orders,
        pools.size(PRODUCT_POOL) if items is None else items,
        mean_units,
    )
    recreate_tables(database)
    run_together(
        spark,
        lambda: build_dataset(database, pools, sizes, seed, now),
        lambda: write_pools(database, pools.records, POOLS),
    )
    reports, _ = run_together(
        spark,
        lambda: write_reports(database, database),
        lambda: enforce_constraints(database, BUSINESS_TABLES),
    )
    database.publish()

    renames = dict.fromkeys(["user_name", "city_name", "item_name"], "entity_name")
    report_dfs = [
        df.withColumnsRenamed(renames).withColumn("report", lit(name))
        for name, df in reports.items()
    ]
    return union_all(report_dfs).selectExpr(
        "report", "id AS entity_id", "entity_name", "dispatch_time_us"
    )
