"""Detection of duplicates that the schema allows because only ids have a uniqueness constraint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from orderflow.functions.numbers import row_fingerprint
from orderflow.operators.joins import skew_join, union_all
from orderflow.schema import DELIVERY, ORDER_ITEM, ORDER_STATUS, Table
from orderflow.sources.scratch import materialize
from orderflow.sources.shop import Shop, Source, open_shop, with_physical_table_names

# Maps each table to the natural key column that users and lookups identify its rows by.
NATURAL_KEYS = {
    "unit": "unit_name",
    "city": "city_name",
    "customer": "user_name",
    "employee": "employee_code",
    "status_catalog": "status_name",
    "box": "box_code",
}
RESENT_TABLES = (ORDER_ITEM, ORDER_STATUS, DELIVERY)


def audit_natural_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate natural keys: user names, employee and box codes, and unit, city and status names.

    A lookup on a duplicate key only ever returns the row with first_id. Values are compared
    exactly. Returns table_name, column_name, value, row_count and first_id.
    """
    shop = open_shop(spark, source)
    key_values = union_all(
        shop[table].selectExpr(
            f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            f"{column} AS value",
            "id",
        )
        for table, column in NATURAL_KEYS.items()
        if table in shop
    )
    agg_exprs = count("value").alias("row_count"), F.min("id").alias("first_id")
    key_counts = key_values.groupBy("table_name", "column_name", "value").agg(
        *agg_exprs
    )
    return with_physical_table_names(key_counts.filter("row_count > 1"), shop)


def find_copied_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Find order lines, status events and deliveries that duplicate an earlier row in every column except id.

    They may have been sent twice, and the standard reports count each one. Returns table_name, the
    duplicate's row_id and original_id, the lowest id in its duplicate group.

    Rows are reduced to fingerprints before the shuffle. Most have at most one duplicate, which is then the
    highest id in its group; only larger groups are joined back to the fingerprints.
    """
    shop = open_shop(spark, source)
    fingerprints = union_all(_fingerprint_rows(shop, table) for table in RESENT_TABLES)
    agg_exprs = (
        F.min("row_id").alias("original_id"),
        F.max("row_id").alias("last_id"),
        count("*").alias("size"),
    )
    groups = materialize(
        fingerprints.groupBy("table_name", "content")
        .agg(*agg_exprs)
        .filter("size > 1"),
        "copied-rows",
    )
    large_group_rows = skew_join(
        fingerprints, groups.filter("size > 2").drop("table_name"), "content"
    )
    duplicates = [
        groups.withColumn("row_id", col("last_id")),
        large_group_rows.filter("original_id < row_id AND row_id < last_id"),
    ]
    return union_all(duplicates).select("table_name", "row_id", "original_id")


def _fingerprint_rows(shop: Shop, table: Table) -> DataFrame:
    table_name = lit(table.name)
    fingerprint = row_fingerprint(
        table_name, *[column for column in table.columns if column != "id"]
    )
    return shop[table.name].select(
        table_name.alias("table_name"),
        col("id").alias("row_id"),
        fingerprint.alias("content"),
    )
