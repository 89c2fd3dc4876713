"""Validation rules that incoming order rows must pass before they are stored.

- required: no column is null.
- type: string values conform to the length, decimal or timestamp type of their target column.
- reference: the referenced customer, city and item exist.
- key: the line id is not already stored or used by a different incoming row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, isnotnull, isnull

from orderflow.functions.labels import all_matching_labels, any_of
from orderflow.functions.parsing import parse, type_error_reason
from orderflow.operators.bloom import KeyBloomFilter
from orderflow.operators.integrity import (
    find_missing_parents,
    find_missing_values,
    prefilter_parent_tables,
    find_nonconforming_values,
    with_key_exists,
)
from orderflow.operators.joins import skew_join, union_all
from orderflow.schema import ORDER_INTAKE, ORDER_ITEM, PLACED_ORDER
from orderflow.sources.shop import Shop, Source, open_shop

# Target fields for the intake's raw string columns.
TARGET_FIELDS = (
    PLACED_ORDER["time_placed"],
    PLACED_ORDER["delivery_address"],
    ORDER_ITEM["quantity"],
    ORDER_ITEM["price"],
)


def typed_columns() -> dict[str, Column]:
    """Return expressions that parse the intake's string columns into their target types."""
    return {field.name: parse(col(field.name), field) for field in TARGET_FIELDS}


def with_rule_violations(df: DataFrame, shop: Shop) -> DataFrame:
    """Add `broken_rules`, an array of the row-level rules each row violates: required, type and reference."""
    joined, orphan_conditions = df, []
    for field in ORDER_INTAKE.foreign_keys:
        parent_keys = shop[field.parent].selectExpr(
            f"id AS {field.name}", f"true AS {field.parent}_exists"
        )
        joined = skew_join(joined, parent_keys, field.name, "left")
        orphan_conditions.append(
            isnotnull(field.name) & isnull(f"{field.parent}_exists")
        )
    violation_conditions = {
        "required": any_of(isnull(name) for name in ORDER_INTAKE.columns),
        "type": any_of(
            isnotnull(type_error_reason(col(field.name), field))
            for field in TARGET_FIELDS
        ),
        "reference": any_of(orphan_conditions),
    }
    return joined.select(
        *df.columns, all_matching_labels(violation_conditions).alias("broken_rules")
    )


def deduplicate_with_counts(intake: DataFrame) -> DataFrame:
    """Deduplicate incoming rows, recording each row's occurrence count in `copies`."""
    return intake.groupBy(ORDER_INTAKE.columns).agg(count("*").alias("copies"))


def line_id_usage(deduplicated: DataFrame, stored_lines: DataFrame) -> DataFrame:
    """Aggregate `deduplicate_with_counts` output by line_id into row_count, distinct_rows and taken (already stored)."""
    usage = deduplicated.groupBy("line_id").agg(
        F.sum("copies").alias("row_count"), count("*").alias("distinct_rows")
    )
    return with_key_exists(usage, "line_id", stored_lines)


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find incoming line ids that are null, duplicated or already stored.

    Returns one row per line_id and fault: null_key, repeated or taken. Exact duplicates have distinct_rows = 1.
    """
    shop = open_shop(spark, source)
    fault_conditions = {
        "null_key": isnull("line_id"),
        "repeated": expr("line_id IS NOT NULL AND row_count > 1"),
        "taken": col("taken"),
    }
    intake = shop["order_intake"]
    usage = line_id_usage(
        deduplicate_with_counts(intake),
        KeyBloomFilter(intake, "line_id")(shop["order_item"], "id"),
    )
    return usage.select(
        "line_id",
        explode(all_matching_labels(fault_conditions)).alias("fault"),
        "row_count",
        "distinct_rows",
    )


def check_intake_references(spark: SparkSession, source: Source) -> DataFrame:
    """Find customers, cities and items that are referenced by incoming rows but missing from the shop.

    Returns column_name, missing_id and the row_count of referencing rows; nulls pass. Use it to
    identify the master data to load before `insert_checked_orders` rejects those orders.
    """
    shop = open_shop(spark, source)
    tables = prefilter_parent_tables(shop, ORDER_INTAKE, shop[ORDER_INTAKE.name])
    missing_parents = union_all(
        find_missing_parents(tables, ORDER_INTAKE, field)
        for field in ORDER_INTAKE.foreign_keys
    )
    return missing_parents.selectExpr("column_name", "value AS missing_id", "row_count")


def check_required_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per null value in the incoming order rows. Empty strings do not count as null.

    Each row has the order_ref, the line_id and the column_name that the sender must populate.
    """
    intake = open_shop(spark, source)["order_intake"]
    return find_missing_values(intake, ORDER_INTAKE.columns).select(
        "order_ref", "line_id", "column_name"
    )


def check_type_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per incoming value that is too long, malformed or out of range for its target column.

    Each row has the order_ref, line_id, column_name, raw_value and fault: too_long, bad_form or
    out_of_range. Extra decimal places are allowed because they are rounded.
    """
    intake = open_shop(spark, source)["order_intake"]
    return find_nonconforming_values(intake, TARGET_FIELDS).select(
        "order_ref", "line_id", "column_name", "raw_value", "fault"
    )
