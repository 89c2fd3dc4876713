"""Consolidation of all free text about orders into a single notes table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.maintenance.inserts import insert_rows
from orderflow.operators.joins import skew_join, union_all
from orderflow.schema import NOTES
from orderflow.sources.shop import Shop, Source, open_shop, open_working_copy

NOTE_KEY_COLUMNS = ["note_time", "placed_order_id", "note_text"]
AUTHOR_TABLES = {"employee_id": "employee", "customer_id": "customer"}


def collect_order_notes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Add the free text on orders, status events and deliveries to the notes of `target`, and return all notes.

    Order details are attributed to the customer, and delivery notes to the courier at the planned delivery
    time. Event details have no author. Text containing only spaces or referencing a missing order is
    dropped, and an unknown author is set to null. Notes are deduplicated by order, time and text,
    so a rerun inserts only new notes.
    """
    shop = open_shop(spark, source)
    database = open_working_copy(
        spark, shop, target, *([NOTES] if NOTES.name in shop else [])
    )
    notes = _extract_distinct_notes(shop)
    if NOTES.name in database:
        notes = notes.join(
            database[NOTES.name].select(NOTE_KEY_COLUMNS).distinct(),
            NOTE_KEY_COLUMNS,
            "left_anti",
        )
    insert_rows(
        database,
        NOTES,
        _enforce_foreign_keys(notes, shop),
        NOTE_KEY_COLUMNS,
        parents=shop,
    )
    database.publish()
    return database[NOTES.name]


def _extract_distinct_notes(shop: Shop) -> DataFrame:
    """Return the shop's free text deduplicated on `NOTE_KEY_COLUMNS`, with the lowest id in each author column."""
    note_sources = [
        shop["placed_order"]
        .select("time_placed", "id", "details", "customer_id")
        .toDF(*NOTE_KEY_COLUMNS, "customer_id"),
        shop["order_status"]
        .select("status_time", "placed_order_id", "details")
        .toDF(*NOTE_KEY_COLUMNS),
        shop["delivery"]
        .select("delivery_time_planned", "placed_order_id", "notes", "employee_id")
        .toDF(*NOTE_KEY_COLUMNS, "employee_id"),
    ]
    non_blank = union_all(note_sources).filter(
        "note_text IS NOT NULL AND trim(note_text) <> ''"
    )
    return non_blank.groupBy(NOTE_KEY_COLUMNS).agg(
        *[F.min(column).alias(column) for column in AUTHOR_TABLES]
    )


def _enforce_foreign_keys(notes: DataFrame, shop: Shop) -> DataFrame:
    """Drop notes whose order does not exist, and set unknown author ids to null."""
    order_ids = shop["placed_order"].selectExpr("id AS placed_order_id")
    notes = skew_join(notes, order_ids, "placed_order_id", "left_semi")
    for author_col, table in AUTHOR_TABLES.items():
        notes = skew_join(
            notes,
            shop[table].selectExpr(f"id AS {author_col}", "id AS known_id"),
            author_col,
            "left",
        )
        notes = notes.drop(author_col).withColumnRenamed("known_id", author_col)
    return notes
