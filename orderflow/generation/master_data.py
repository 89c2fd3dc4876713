"""Append generated customers, items and employees to an existing shop."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from orderflow.defaults import NOW, SEED
from orderflow.generation.catalog import generate_catalog
from orderflow.generation.draws import with_order_rate
from orderflow.generation.people import (
    DEFAULT_EMPLOYEE_COUNT,
    make_customers,
    make_employees,
)
from orderflow.loading.pools import Pools, write_pools, read_raw_records
from orderflow.operators.integrity import next_free_ids, enforce_constraints
from orderflow.operators.joins import union_all
from orderflow.operators.numbering import id_range
from orderflow.parallel import run_together
from orderflow.schema import CUSTOMER, EMPLOYEE, ITEM, ORDER_RATES, POOLS, UNIT, Table
from orderflow.sources.database import Database
from orderflow.sources.scratch import materialize
from orderflow.sources.shop import (
    Shop,
    Source,
    copy_missing_tables,
    open_shop,
    with_physical_table_names,
    with_tables,
)

# The tables to extend, each mapped to the column holding its human-readable label.
LABEL_COLUMNS = {
    CUSTOMER: "user_name",
    ITEM: "item_name",
    EMPLOYEE: "employee_code",
    UNIT: "unit_name",
}


def extend_master_data(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    customers: int | None = None,
    items: int | None = None,
    employees: int = DEFAULT_EMPLOYEE_COUNT,
    seed: int = SEED,
    now: datetime = NOW,
) -> DataFrame:
    """Append generated customers, items and employees to `target`, doubling customers and items by default.

    The source's pools are loaded into the target and sampled from there. New customers are assigned an
    existing city and an order rate, and new items reuse existing units by name. New ids start above every
    existing or referenced id, so orphaned foreign keys cannot match a new row. The new rows are validated
    and all changes are published atomically.

    The job is idempotent: repeating a request returns the same rows. Change the seed to append another batch.
    Returns the added rows: table_name, id, label and, where applicable, names, city_id, unit_id and price.
    """
    shop = open_shop(spark, source)
    database = Database(spark, target)
    request_key = (
        f"master data {customers} {items} {employees} {seed} {now.isoformat()}"
    )
    if f"{request_key}: first {CUSTOMER.name}" not in database.marks:
        current_shop = with_tables(shop, **database)
        first_ids, pools, _ = run_together(
            spark,
            lambda: next_free_ids(current_shop, list(LABEL_COLUMNS)),
            lambda: _load_pools(shop, database),
            lambda: copy_missing_tables(
                shop,
                database,
                [
                    table
                    for table in (*LABEL_COLUMNS, ORDER_RATES)
                    if table.name in shop
                ],
            ),
        )
        row_counts = {CUSTOMER: customers, ITEM: items, EMPLOYEE: employees}
        row_counts = {
            table: current_shop[table.name].count() if count is None else count
            for table, count in row_counts.items()
        }
        added_dfs = _append_master_data(
            database, current_shop["city"], pools, row_counts, first_ids, seed, now
        )
        # Foreign keys may reference any unit, but only the new units are validated.
        shop_with_all_units = with_tables(
            current_shop, **added_dfs | {UNIT.name: database[UNIT.name]}
        )
        row_counts[UNIT], *_ = run_together(
            spark,
            added_dfs[UNIT.name].count,
            lambda: enforce_constraints(
                shop_with_all_units, [CUSTOMER, ITEM, EMPLOYEE]
            ),
            lambda: enforce_constraints(added_dfs, [UNIT]),
        )
        for table, count in row_counts.items():
            database.marks[f"{request_key}: first {table.name}"] = first_ids[table]
            database.marks[f"{request_key}: last {table.name}"] = (
                first_ids[table] + count - 1
            )
        database.publish()
    return with_physical_table_names(_get_added_rows(request_key, database), shop)


def _load_pools(shop: Shop, database: Database) -> Pools:
    write_pools(
        database,
        materialize(read_raw_records(database.spark, shop, POOLS), "pools"),
        POOLS,
    )
    return Pools(database.spark, database)


def _append_master_data(
    database: Database,
    cities: DataFrame,
    pools: Pools,
    row_counts: dict[Table, int],
    first_ids: dict[Table, int],
    seed: int,
    now: datetime,
) -> dict[str, DataFrame]:
    """Generate and append the new rows, and return them as stored, keyed by table name."""
    ids = {
        table: id_range(database.spark, count, first_ids[table])
        for table, count in row_counts.items()
    }

    def append_people() -> dict[str, DataFrame]:
        customers = make_customers(
            ids[CUSTOMER], pools, seed, now, first_ids[CUSTOMER], cities
        )
        employees = make_employees(ids[EMPLOYEE], pools, seed, first_ids[EMPLOYEE])
        stored_dfs = database.append_all(
            {CUSTOMER.name: customers, EMPLOYEE.name: employees}
        )
        database.append(ORDER_RATES.name, with_order_rate(ids[CUSTOMER], seed))
        return stored_dfs

    def append_catalog() -> dict[str, DataFrame]:
        return database.append_all(
            generate_catalog(
                ids[ITEM], pools, seed, database[UNIT.name], first_ids[UNIT]
            )
        )

    people_dfs, catalog_dfs = run_together(
        database.spark, append_people, append_catalog
    )
    return people_dfs | catalog_dfs


def _get_added_rows(request_key: str, database: Database) -> DataFrame:
    added_df = union_all(
        database[table.name]
        .filter(
            col("id").between(
                *[
                    database.marks[f"{request_key}: {bound} {table.name}"]
                    for bound in ("first", "last")
                ]
            )
        )
        .withColumns({"table_name": lit(table.name), "label": col(label_column)})
        for table, label_column in LABEL_COLUMNS.items()
    )
    return added_df.select(
        "table_name",
        "id",
        "label",
        "first_name",
        "last_name",
        "city_id",
        "unit_id",
        "price",
    )
