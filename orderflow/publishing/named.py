"""Publishing the shop as catalog tables for SQL users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.maintenance.intake import insert_checked_orders
from orderflow.operators.profile import profile_columns
from orderflow.reports.statements import REPORT_QUERIES
from orderflow.sources.buckets import BucketedDatabase
from orderflow.sources.catalog import (
    register_tables,
    require_replaceable,
    create_session_for_database,
)
from orderflow.sources.scratch import materialize
from orderflow.sources.shop import Source, get_business_tables, open_shop

COLUMN_PROFILE_TABLE = "column_profile"
ORDERS_IN_RANGE_SQL = """
SELECT placed_order.id AS order_id, customer_id, time_placed, delivery_city_id, line_count, order_total
FROM placed_order JOIN (
    SELECT placed_order_id, count(*) AS line_count, sum(price) AS order_total FROM order_item GROUP BY placed_order_id
) ON placed_order_id = placed_order.id
WHERE placed_order.id BETWEEN :first AND :last
"""


def publish_named_tables(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    name: str = "shop",
    buckets: int | None = None,
) -> DataFrame:
    """Copy the shop to `target`, with its order tables in matching `buckets`, and register each as `<name>.<table>`.

    All rows are copied unchanged, including invalid ones. Any session of the application can then query the
    tables in SQL, and any job can use `target` as its source; neither needs a shuffle on the order key.
    Rerunning replaces the tables without affecting readers of the previous version.

    A new session verifies the registration by running the four standard SQL reports, which are stored
    alongside the tables, and profiling the columns. Returns table_name, column_name, position, data_type,
    and the exact row_count, null_count and distinct_count.
    """
    shop = open_shop(spark, source)
    database = BucketedDatabase(spark, target)
    tables = {
        table.name: table.conform(shop[table.name])
        for table in get_business_tables(shop)
    }
    require_replaceable(spark, name, tables)
    database.replace_all_in_buckets(tables, buckets)
    for derived_table in (*REPORT_QUERIES, COLUMN_PROFILE_TABLE):
        database.drop(derived_table)
    database.publish()
    register_tables(database, name, tables)

    session = create_session_for_database(spark, name)
    reports = {report: session.sql(query) for report, query in REPORT_QUERIES.items()}
    database.replace_all(
        reports
        | {
            COLUMN_PROFILE_TABLE: profile_columns(
                {table: session.table(table) for table in tables}
            )
        }
    )
    database.publish()
    return database[COLUMN_PROFILE_TABLE]


def publish_new_orders(
    spark: SparkSession, source: Source, target: str | None = None, name: str = "shop"
) -> DataFrame:
    """Append valid orders from the source's intake to the catalog tables in `target`, without rewriting them.

    Orders are validated by `insert_checked_orders` and appended to the existing buckets, so reports still need
    no shuffle on the order key. Tables missing from the target are first copied from the source. Each batch is
    written exactly once, even across reruns and failures. Without a target, tables register as `<name>_trial.<table>`.

    Returns the batch as read from the catalog by a new session: order_id, customer_id, time_placed,
    delivery_city_id, and the line_count and order_total of all lines that reference the order.
    """
    shop = open_shop(spark, source)
    database = BucketedDatabase(spark, target)
    name = name if target else f"{name}_trial"
    missing_tables = {
        t.name: t.conform(shop[t.name])
        for t in get_business_tables(shop)
        if t.name not in database
    }
    _publish_for_catalog(database, name, missing_tables)
    lines = insert_checked_orders(spark, shop, database.folder)
    refresh_catalog_tables(spark, database.folder, name)

    id_bounds = lines.agg(
        F.min("placed_order_id").alias("first"), F.max("placed_order_id").alias("last")
    ).first()
    return materialize(
        create_session_for_database(spark, name).sql(
            ORDERS_IN_RANGE_SQL, id_bounds.asDict()
        ),
        "new-orders",
        spark,
    )


def refresh_catalog_tables(
    spark: SparkSession, path: str, name: str = "shop"
) -> list[str]:
    """Point `<name>.<table>` at the latest version of each business table in a database that jobs update in place.

    Only tables that lack the required layout are rewritten; their names are returned. This can also
    register a newly installed database, including empty tables. Stored reports are not recomputed.
    """
    database = BucketedDatabase(spark, path)
    rewritten = _publish_for_catalog(database, name, {})
    register_tables(
        database, name, [table.name for table in get_business_tables(database)]
    )
    return rewritten


def _publish_for_catalog(
    database: BucketedDatabase, name: str, new_tables: dict[str, DataFrame]
) -> list[str]:
    """Publish the business tables and `new_tables` in a catalog-compatible layout. Returns the written tables' names."""
    table_names = [table.name for table in get_business_tables(database)]
    require_replaceable(database.spark, name, [*table_names, *new_tables])
    if written := database.restore_layout(table_names, new_tables):
        database.publish()
    return written
