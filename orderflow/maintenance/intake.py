"""Batch ingestion of incoming orders into the order tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, concat, lit, min_by, struct, when

from orderflow.functions.labels import all_matching_labels
from orderflow.functions.numbers import multiset_fingerprint
from orderflow.operators.bloom import KeyBloomFilter
from orderflow.operators.integrity import prefilter_parent_tables
from orderflow.operators.joins import skew_join
from orderflow.operators.numbering import next_id, number_rows
from orderflow.parallel import run_together
from orderflow.quality.intake import (
    deduplicate_with_counts,
    line_id_usage,
    typed_columns,
    with_rule_violations,
)
from orderflow.schema import ORDER_INTAKE, ORDER_ITEM, PLACED_ORDER
from orderflow.sources.database import Database
from orderflow.sources.scratch import materialize
from orderflow.sources.shop import Shop, Source, open_shop, open_working_copy

HEADER_COLUMNS = ["customer_id", "time_placed", "delivery_city_id", "delivery_address"]
QUARANTINE_TABLE = "refused_order_rows"


def insert_checked_orders(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append the valid intake orders to the order tables of `target`, and return the stored lines.

    Identical rows are deduplicated. If any row violates a rule, its entire order is rejected and
    quarantined with the reasons. The database tracks each batch by a fingerprint of its content,
    so reruns are idempotent.
    """
    shop = open_shop(spark, source)
    database, intake = run_together(
        spark,
        lambda: open_working_copy(spark, shop, target, PLACED_ORDER, ORDER_ITEM),
        lambda: materialize(
            deduplicate_with_counts(shop[ORDER_INTAKE.name]), "distinct-intake"
        ),
    )
    high, low = intake.agg(multiset_fingerprint(*ORDER_INTAKE.columns)).first()[0]
    batch_key = f"intake {high} {low}"
    if batch_key not in database.marks:
        _append_or_quarantine(
            database, _validate_intake(intake, shop, database[ORDER_ITEM.name])
        )
        database.marks[batch_key] = database.next_version
        database.publish()

    headers, lines = (
        database.added_in(database.marks[batch_key], table.name)
        for table in (PLACED_ORDER, ORDER_ITEM)
    )
    inserted = skew_join(
        lines,
        headers.selectExpr("id AS placed_order_id", *HEADER_COLUMNS),
        "placed_order_id",
    )
    return inserted.select(
        "id", "placed_order_id", *HEADER_COLUMNS, "item_id", "quantity", "price"
    )


def _validate_intake(
    intake: DataFrame, shop: Shop, existing_lines: DataFrame
) -> DataFrame:
    """Return the deduplicated intake rows with all their broken_rules, including primary key conflicts."""
    candidate_lines = KeyBloomFilter(intake, "line_id")(existing_lines, "id")
    key_conflicts = line_id_usage(intake, candidate_lines).filter(
        "taken OR distinct_rows > 1"
    )
    validated = with_rule_violations(
        intake, prefilter_parent_tables(shop, ORDER_INTAKE, intake)
    )
    joined = skew_join(
        validated,
        key_conflicts.selectExpr("line_id", "true AS clash"),
        "line_id",
        "left",
    )
    violations = concat("broken_rules", all_matching_labels({"key": col("clash")}))
    return materialize(
        joined.select(*ORDER_INTAKE.columns, violations.alias("broken_rules")),
        "judged-intake",
    )


def _append_or_quarantine(database: Database, validated: DataFrame) -> None:
    """Append the headers and lines of valid orders, and quarantine all rows of invalid orders."""
    typed = validated.withColumns(typed_columns())
    violation_count = array_size("broken_rules")
    valid_orders = (
        typed.groupBy("order_ref")
        .agg(
            F.max(violation_count).alias("faults"),
            min_by(struct(HEADER_COLUMNS), "line_id").alias("header"),
        )
        .filter("faults = 0")
        .select("order_ref", "header.*")
    )
    headers = number_rows(
        valid_orders, ["order_ref"], "id", next_id(database[PLACED_ORDER.name])
    )
    order_ids = headers.selectExpr("order_ref", "id AS placed_order_id")
    lines = skew_join(typed.withColumnRenamed("line_id", "id"), order_ids, "order_ref")
    rejected = skew_join(validated, order_ids, "order_ref", "left_anti")
    reasons = when(violation_count > 0, col("broken_rules")).otherwise(
        lit(["rest_of_order"])
    )
    database.append_all(
        {
            PLACED_ORDER.name: PLACED_ORDER.conform(headers),
            ORDER_ITEM.name: ORDER_ITEM.conform(lines),
            QUARANTINE_TABLE: rejected.select(
                *ORDER_INTAKE.columns, reasons.alias("reasons")
            ),
        }
    )
