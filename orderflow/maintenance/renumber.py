"""Renumbering of order and line ids into contiguous sequences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderflow.operators.joins import skew_join
from orderflow.operators.numbering import number_rows
from orderflow.parallel import run_together
from orderflow.schema import ORDER_ITEM, PLACED_ORDER, get_foreign_keys_to
from orderflow.sources.database import Database
from orderflow.sources.shop import Source, open_shop


def renumber_orders(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Copy orders and lines to `target` with ids starting at 1, sorting orders by time and lines by order.

    Orphaned lines are dropped. Returns the mapping from old to new ids: one row per line, plus one
    per order without lines. `target` must differ from the source and must not contain events,
    deliveries or notes, which would still reference the old order ids.
    """
    shop = open_shop(spark, source)
    database = Database(spark, target)
    if isinstance(shop, Database) and shop.folder == database.folder:
        raise ValueError("Orders cannot be renumbered in place")
    child_tables = [
        table.name
        for table, _ in get_foreign_keys_to(PLACED_ORDER)
        if table != ORDER_ITEM
    ]
    if non_empty_tables := [
        name
        for name in child_tables
        if name in database and not database[name].isEmpty()
    ]:
        raise ValueError(
            f"The target's {', '.join(non_empty_tables)} would be detached from their orders"
        )
    headers = shop[PLACED_ORDER.name].withColumnRenamed("id", "old_order_id")
    headers = number_rows(headers, ["time_placed", "old_order_id"], "new_order_id")
    order_ids = headers.select("old_order_id", "new_order_id")

    def write_headers() -> None:
        database.replace(
            PLACED_ORDER.name,
            PLACED_ORDER.conform(headers.withColumnRenamed("new_order_id", "id")),
        )

    def write_lines() -> DataFrame:
        lines = shop[ORDER_ITEM.name].withColumnsRenamed(
            {"id": "old_line_id", "placed_order_id": "old_order_id"}
        )
        lines = number_rows(
            skew_join(lines, order_ids, "old_order_id"),
            ["new_order_id", "old_line_id"],
            "new_line_id",
        )
        new_ids = {"id": col("new_line_id"), "placed_order_id": col("new_order_id")}
        database.replace(
            ORDER_ITEM.name, ORDER_ITEM.conform(lines.withColumns(new_ids))
        )
        return lines.select(
            "old_order_id", "new_order_id", "old_line_id", "new_line_id"
        )

    _, line_ids = run_together(spark, write_headers, write_lines)
    database.publish()
    empty_orders = order_ids.join(
        line_ids.select("old_order_id").distinct(), "old_order_id", "left_anti"
    )
    return line_ids.unionByName(empty_orders, allowMissingColumns=True)
