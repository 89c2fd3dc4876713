"""Monthly partitioning of the order tables, for reports on recent activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from orderflow.functions.numbers import overflow_safe_sum
from orderflow.functions.times import month_start
from orderflow.operators.joins import skew_join, union_all
from orderflow.plans.recent import DATED_TABLE_NAMES, ORDER_MONTH, STATUS_MONTH
from orderflow.schema import ORDER_STATUS, PLACED_ORDER, STATUS_CATALOG, TABLES
from orderflow.sources.database import Database
from orderflow.sources.shop import Shop, Source, open_shop


def publish_dated_facts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Copy headers, lines, events and deliveries to `dated_<table>` in `target`, partitioned by order_month.

    With `target` as its source, `recent_status_orders` scans a few months rather than the full history.
    Orphaned rows are kept in the null partition. The copy is a snapshot, so it cannot share a target with
    live tables, where it would go stale. Returns row_count and id_sum per table_name and order_month.
    """
    shop = open_shop(spark, source)
    database = Database(spark, target)
    if any(name in database for name in DATED_TABLE_NAMES):
        raise ValueError(
            f"{database.folder} has live order tables; give the dated copy a target of its own"
        )
    copies = {STATUS_CATALOG.name: STATUS_CATALOG.conform(shop[STATUS_CATALOG.name])}
    database.drop(STATUS_CATALOG.name)
    for name, dated_name in DATED_TABLE_NAMES.items():
        df = _with_month_columns(shop, name)
        partition_cols = [
            column for column in (ORDER_MONTH, STATUS_MONTH) if column in df.columns
        ]
        database.recreate(dated_name, df.schema, partitioned_by=partition_cols)
        # Rebalance by month to avoid small files while still splitting months too large for one task.
        copies[dated_name] = df.hint("rebalance", *partition_cols)
    database.append_all(copies)
    database.publish()

    published = union_all(
        database[dated_name].withColumn("table_name", lit(name))
        for name, dated_name in DATED_TABLE_NAMES.items()
    )
    measures = count("*").alias("row_count"), overflow_safe_sum(col("id")).alias(
        "id_sum"
    )
    return published.groupBy("table_name", ORDER_MONTH).agg(*measures)


def _with_month_columns(shop: Shop, table_name: str) -> DataFrame:
    df = TABLES[table_name].conform(shop[table_name])
    order_month = month_start("time_placed").alias(ORDER_MONTH)
    if table_name == PLACED_ORDER.name:
        return df.select("*", order_month)
    month_lookup = shop[PLACED_ORDER.name].select(
        col("id").alias("placed_order_id"), order_month
    )
    joined = skew_join(df, month_lookup, "placed_order_id", "left").select(
        *df.columns, ORDER_MONTH
    )
    return (
        joined.withColumn(STATUS_MONTH, month_start("status_time"))
        if table_name == ORDER_STATUS.name
        else joined
    )
