"""Load an export into a database, enforcing all declared constraints."""

from collections.abc import Mapping
from concurrent.futures import Future
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, explode

from orderflow.operators.integrity import find_key_violations, with_violations
from orderflow.operators.joins import skew_join, union_all
from orderflow.parallel import in_background
from orderflow.schema import Table
from orderflow.sources.database import Database
from orderflow.sources.shop import (
    Shop,
    Source,
    get_business_tables,
    open_shop,
    with_physical_table_names,
)


def import_checked_shop(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Copy the business tables to `target`, rejecting rows that violate a constraint or reference a rejected row.

    Rejecting an order cascades to its line items, events and deliveries. Rejected rows are quarantined in
    full in `refused_<table>`. Returns one row per rejected row and violated constraint: table_name,
    row_id and violation.

    All tables are validated concurrently. Each waits only for the few rejected rows of its parent
    tables, never for their valid rows to be written.
    """
    shop = open_shop(spark, source)
    database = Database(spark, target)
    tables = get_business_tables(shop)
    reject_futures = {}
    key_violations = find_key_violations(shop, tables)
    with in_background(spark, 2 * len(tables)) as submit:
        for table in tables:
            rows, parents = shop[table.name], {
                field.parent: reject_futures[field.parent]
                for field in table.foreign_keys
            }
            reject_futures[table.name] = submit(
                partial(
                    _write_rejected_rows, database, table, rows, key_violations, parents
                )
            )
            submit(
                partial(
                    _write_valid_rows, database, table, rows, reject_futures[table.name]
                )
            )
    database.publish()

    violations = union_all(
        future.result().selectExpr(
            f"'{name}' AS table_name", "id AS row_id", "violations"
        )
        for name, future in reject_futures.items()
    )
    return with_physical_table_names(violations, shop).select(
        "table_name", "row_id", explode("violations").alias("violation")
    )


def _write_rejected_rows(
    database: Database,
    table: Table,
    rows: DataFrame,
    faulty: DataFrame,
    parents: Mapping[str, Future],
) -> DataFrame:
    """Write the rows that violate a constraint or reference a rejected row in one of the `parents`."""
    validated = with_violations(
        rows, table, faulty, {name: future.result() for name, future in parents.items()}
    )
    return database.replace(
        f"refused_{table.name}", validated.filter(array_size("violations") > 0)
    )


def _write_valid_rows(
    database: Database, table: Table, rows: DataFrame, refused: Future
) -> None:
    """Write the valid rows via an anti join instead of revalidating: they never share an id with a rejected row."""
    rows_with_id = table.conform(rows).dropna(subset="id")
    database.replace(
        table.name,
        skew_join(
            rows_with_id, refused.result().select("id").distinct(), "id", "left_anti"
        ),
    )
