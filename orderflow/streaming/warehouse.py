"""Streaming warehouse jobs: order intake validation and box packing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get

from orderflow.operators.joins import union_all
from orderflow.plans.events import status_events
from orderflow.plans.orders import box_contents, prefilter_shop
from orderflow.quality.intake import typed_columns, with_rule_violations
from orderflow.schema import IN_TRANSIT, ORDER_INTAKE
from orderflow.sources.database import Database
from orderflow.sources.scratch import materialize
from orderflow.sources.shop import ParquetExport
from orderflow.streaming.runner import (
    deduplicate_stream,
    run_distinct_stream,
    run_stream,
    open_streaming_shop,
)

ACCEPTED_ROWS_TABLE = "accepted_intake_rows"
REJECTED_ROWS_TABLE = "refused_intake_rows"
ISSUED_BOXES_TABLE = "issued_boxes"


def stream_intake_validation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate each distinct order intake row independently and return the validation results.

    Valid rows are stored with typed columns. Invalid rows are quarantined unchanged, with the first rule they violate.
    """
    shop = ParquetExport(spark, source)
    intake_df = open_streaming_shop(shop, ORDER_INTAKE.name)[ORDER_INTAKE.name]

    def write_batch(database: Database, batch_df: DataFrame) -> None:
        validation_df = (
            with_rule_violations(batch_df, shop)
            .withColumn("verdict", get("broken_rules", 0))
            .drop("broken_rules")
        )
        results_df = materialize(validation_df, "judged-intake")
        accepted_df = (
            results_df.filter("verdict IS NULL")
            .withColumns(typed_columns())
            .drop("verdict")
        )
        database.append_all(
            {
                ACCEPTED_ROWS_TABLE: accepted_df,
                REJECTED_ROWS_TABLE: results_df.filter("verdict IS NOT NULL"),
            }
        )

    database = run_distinct_stream(intake_df, target, ACCEPTED_ROWS_TABLE, write_batch)
    id_columns = ["order_ref", "line_id", "received_at"]
    stored_dfs = [
        database[ACCEPTED_ROWS_TABLE].select(id_columns),
        database[REJECTED_ROWS_TABLE].select(*id_columns, "verdict"),
    ]
    return union_all(stored_dfs).fillna("accepted", "verdict")


def stream_pack_boxes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Issue one box per delivery and order line, exactly once, when the order's first in-transit event arrives.

    The order's header, lines and deliveries must already exist by then. Returns all boxes issued so far.
    """
    shop = ParquetExport(spark, source)
    in_transit_df = deduplicate_stream(
        status_events(open_streaming_shop(shop, "order_status"), IN_TRANSIT),
        ["order_id"],
    )

    def write_batch(database: Database, shipments_df: DataFrame) -> None:
        boxes_df = box_contents(shipments_df, prefilter_shop(shop, shipments_df))
        boxes_df = boxes_df.selectExpr(
            "delivery_id",
            "line_id",
            "order_id AS placed_order_id",
            "item_id",
            "quantity",
        )
        database.append(ISSUED_BOXES_TABLE, boxes_df)

    return run_stream(in_transit_df, target, ISSUED_BOXES_TABLE, write_batch)[
        ISSUED_BOXES_TABLE
    ]
