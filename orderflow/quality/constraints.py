"""Validation of declared constraints across a shop's business tables."""

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators.integrity import count_violations, find_orphans
from orderflow.schema import SIDE_TABLES, Table
from orderflow.sources.shop import (
    Shop,
    Source,
    get_business_tables,
    open_shop,
    with_physical_table_names,
)


def audit_shop_constraints(
    spark: SparkSession, source: Source, side_tables: bool = False
) -> DataFrame:
    """Count rows and primary key, not-null, foreign key and length violations per business table.

    Files do not enforce constraints, so run this on every export. key_faults counts rows and the other three
    count values; a table passes if all four are 0. `side_tables` includes notes, boxes and box contents.
    """
    shop = open_shop(spark, source)
    return with_physical_table_names(
        count_violations(shop, _audited_tables(shop, side_tables)), shop
    )


def audit_side_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Run the `audit_shop_constraints` checks on only boxes, box contents and notes, which are stored unvalidated.

    Duplicate rows are counted individually. An existing parent row satisfies a foreign key even if it is invalid.
    """
    return count_violations(open_shop(spark, source), SIDE_TABLES)


def check_foreign_keys(
    spark: SparkSession, source: Source, side_tables: bool = False
) -> DataFrame:
    """Find every row and column that references a missing parent. Nulls pass, and violations do not cascade.

    Orphaned rows silently drop out of joins. Returns child_table, child_column, the child's row_id and the
    missing_id. `side_tables` includes notes, boxes and box contents.
    """
    shop = open_shop(spark, source)
    return with_physical_table_names(
        find_orphans(shop, _audited_tables(shop, side_tables)), shop
    ).selectExpr(
        "table_name AS child_table",
        "column_name AS child_column",
        "row_id",
        "value AS missing_id",
    )


def _audited_tables(shop: Shop, side_tables: bool) -> list[Table]:
    return [
        table
        for table in get_business_tables(shop)
        if side_tables or table not in SIDE_TABLES
    ]
