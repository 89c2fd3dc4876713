"""A table of total confirmed spend per customer, updated incrementally from new confirmations."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, when

from orderflow.functions.labels import first_matching_label
from orderflow.functions.times import timestamp_literal
from orderflow.operators.bloom import KeyBloomFilter
from orderflow.operators.numbering import next_id
from orderflow.plans.events import status_events
from orderflow.plans.orders import (
    ORDER_TOTAL_TYPE,
    customer_spend,
    prefilter_shop,
    order_spend,
)
from orderflow.schema import CONFIRMED
from orderflow.sources.database import Database
from orderflow.sources.scratch import materialize
from orderflow.sources.shop import Shop, Source, open_shop

SPEND_TABLE = "customer_spend"
# Metadata keys stored with the table: the exclusive event id watermarks of the initial load and the last merge,
# and the version published by the last merge.
OPENED_BELOW = "spend opened below event"
MERGED_BELOW = "spend merged below event"
MERGED_IN = "spend merged in"


def upsert_customer_spend(
    database: Database, table: str, shop: Shop, confirmations: DataFrame
) -> None:
    """Add the order spend of new `confirmations` to the totals in `table`, once per row with an order_id.

    Only affected customers are written, each with the previous total and the version that changed it.
    """
    if table in database:
        deltas = materialize(
            customer_spend(
                order_spend(prefilter_shop(shop, confirmations), confirmations)
            ),
            "gains",
        )
        previous = KeyBloomFilter(deltas, "customer_id")(database[table], "customer_id")
        deltas = deltas.join(
            previous.selectExpr("customer_id", "total_spend AS previous_spend"),
            "customer_id",
            "left",
        )
    else:
        deltas = customer_spend(order_spend(shop, confirmations)).withColumn(
            "previous_spend", lit(None).cast(ORDER_TOTAL_TYPE)
        )
    totals = deltas.select(
        "customer_id",
        expr("coalesce(previous_spend, 0) + total_spend")
        .cast(ORDER_TOTAL_TYPE)
        .alias("total_spend"),
        "previous_spend",
        lit(database.next_version).cast("bigint").alias("changed_in"),
    )
    database.upsert(table, totals, ["customer_id"])


def refresh_customer_spend(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    initial_cutoff: datetime = datetime(2024, 6, 1),
) -> DataFrame:
    """Merge unprocessed confirmations into the totals in `target`, and return the last merge's result per customer.

    A new table is first loaded from the confirmations before `initial_cutoff`. Event ids increase in arrival
    order, so publishing the next unseen id as a watermark with the totals prevents double counting.
    """
    shop = open_shop(spark, source)
    database = Database(spark, target)
    next_event_id = next_id(shop["order_status"])
    confirmations = status_events(shop, CONFIRMED).filter(
        col("event_id") < next_event_id
    )
    is_before_cutoff = col("status_time") < timestamp_literal(initial_cutoff)

    def merge_and_publish(condition: Column, marks: dict[str, int]) -> None:
        upsert_customer_spend(
            database, SPEND_TABLE, shop, confirmations.filter(condition)
        )
        database.marks |= marks
        database.publish()

    if OPENED_BELOW not in database.marks:
        merge_and_publish(is_before_cutoff, {OPENED_BELOW: next_event_id})
    merge_marks = {MERGED_BELOW: next_event_id, MERGED_IN: database.next_version}
    if MERGED_BELOW not in database.marks:
        merge_and_publish(
            ~is_before_cutoff | (col("event_id") >= database.marks[OPENED_BELOW]),
            merge_marks,
        )
    elif database.marks[MERGED_BELOW] < next_event_id:
        merge_and_publish(col("event_id") >= database.marks[MERGED_BELOW], merge_marks)

    is_unchanged = col("changed_in") < database.marks[MERGED_IN]
    return database[SPEND_TABLE].select(
        "customer_id",
        when(is_unchanged, col("total_spend"))
        .otherwise(col("previous_spend"))
        .alias("total_before"),
        col("total_spend").alias("total_after"),
        first_matching_label(
            {"unchanged": is_unchanged, "inserted": isnull("previous_spend")}, "updated"
        ).alias("action"),
    )
