"""Report the largest and next available id of each table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, map_from_arrays

from orderflow.operators.integrity import get_id_extents, find_used_ids_above
from orderflow.schema import create_table_names_df
from orderflow.sources.shop import (
    Source,
    get_business_tables,
    open_shop,
    with_physical_table_names,
)


def next_table_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return row_count, largest_id and the next_id that is safe to assign for each table_name.

    External systems writing to the shop should start their sequences at next_id. ids_above counts the ids
    above largest_id that appear in foreign keys or archives; next_id skips those too, so an orphaned row
    never resolves to a new parent. Statistics are read from file footers, regardless of table size.
    """
    shop = open_shop(spark, source)
    tables = get_business_tables(shop)
    extents = get_id_extents(shop, tables)
    agg_exprs = count("*").alias("ids_above"), F.max("id").alias("largest_above")
    used_id_stats = (
        find_used_ids_above(shop, extents).groupBy("table_name").agg(*agg_exprs)
    )
    extent_literals = [
        lit(list(extents[table])).cast("array<bigint>") for table in tables
    ]
    extent_by_table = map_from_arrays(
        lit([table.name for table in tables]), array(extent_literals)
    )
    summary = create_table_names_df(spark, tables).withColumn(
        "extent", extent_by_table[col("table_name")]
    )
    return with_physical_table_names(
        summary.join(used_id_stats, "table_name", "left"), shop
    ).selectExpr(
        "table_name",
        "extent[0] AS row_count",
        "extent[1] AS largest_id",
        "coalesce(ids_above, 0) AS ids_above",
        "coalesce(largest_above, extent[1], 0) + 1 AS next_id",
    )
