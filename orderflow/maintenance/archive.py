"""Move closed orders from the live tables to the archive."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count, isnotnull, isnull, lit

from orderflow.functions.numbers import multiset_fingerprint, overflow_safe_sum
from orderflow.functions.times import timestamp_literal, month_start
from orderflow.operators.bitmaps import pack_labels, with_label
from orderflow.operators.joins import union_all
from orderflow.parallel import run_together
from orderflow.plans.events import status_events
from orderflow.schema import (
    BOX,
    DELIVERED,
    DELIVERY,
    ITEM_IN_BOX,
    NOTES,
    ORDER_ITEM,
    ORDER_STATUS,
    PLACED_ORDER,
    STATUS_CATALOG,
    Table,
    get_foreign_keys_to,
)
from orderflow.session import is_broadcastable
from orderflow.sources.buckets import BucketedDatabase
from orderflow.sources.database import Database
from orderflow.sources.files import qualify_path
from orderflow.sources.scratch import materialize, release
from orderflow.sources.shop import (
    Shop,
    Source,
    copy_missing_tables,
    open_shop,
    with_tables,
)

CUTOFF = datetime(2024, 3, 15)
ARCHIVED_TABLES = (
    PLACED_ORDER,
    ORDER_ITEM,
    ORDER_STATUS,
    NOTES,
    DELIVERY,
    BOX,
    ITEM_IN_BOX,
)
MONTH_COLUMN = "order_month"


def archive_closed_orders(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Move delivered orders with no event at or after `cutoff` to the archive of `target`.

    Archiving cascades to their line items, events, notes, deliveries, boxes and box contents. Rows move to
    `archived_<table>` tables partitioned by order_month. Late-arriving rows of an archived order are
    archived in the next run. All other rows, including orphans, stay in the live tables,
    and a table with nothing to move is not rewritten.

    A later run may use a newer export as its source, whose new rows are ingested incrementally. Raises
    `ValueError` if previously ingested rows are missing from the source or have changed.

    Returns row_count and id_sum per table_name and order_month, which is null for live rows.
    """
    shop = open_shop(spark, source)
    database = BucketedDatabase(spark, target)
    in_place = isinstance(shop, Database) and qualify_path(
        spark, shop.folder
    ) == qualify_path(spark, database.folder)
    merged_tables = {} if in_place else _merge_new_rows(shop, database)
    copy_missing_tables(shop, database, [STATUS_CATALOG])
    live_tables = with_tables(
        database, **merged_tables, status_catalog=shop[STATUS_CATALOG.name]
    )
    _archive_cascade(
        database,
        merged_tables,
        PLACED_ORDER,
        "id",
        _find_archivable_orders(live_tables, cutoff),
    )
    database.publish()

    stored_rows = union_all(
        database[name].withColumn("table_name", lit(table.name))
        for table in ARCHIVED_TABLES
        for name in (table.name, table.archive_name)
    )
    agg_exprs = count("*").alias("row_count"), overflow_safe_sum(col("id")).alias(
        "id_sum"
    )
    return stored_rows.groupBy("table_name", MONTH_COLUMN).agg(*agg_exprs)


def _merge_new_rows(shop: Shop, database: Database) -> dict[str, DataFrame]:
    """Return the live tables that have new rows in the source, with those rows appended.

    Ids increase in arrival order, so the database tracks the last ingested id as a high-water mark. It also
    stores a fingerprint of the rows up to that id to verify that later runs use the same source.
    """
    marks, source_dfs = database.marks, {
        table.name: table.conform(shop[table.name]) for table in ARCHIVED_TABLES
    }
    is_new = {
        name: coalesce(col("id") > marks.get(f"{name} taken up to"), lit(False))
        for name in source_dfs
    }
    is_new |= {
        name: lit(True)
        for name in source_dfs
        if marks.get(f"{name} taken up to") is None
    }
    summaries = union_all(
        df.groupBy(lit(name).alias("name"), is_new[name].alias("is_new")).agg(
            F.max("id").alias("last_id"),
            multiset_fingerprint(*df.columns)["high"].alias("fingerprint"),
        )
        for name, df in source_dfs.items()
    ).collect()

    fingerprints = {
        summary.name: summary.fingerprint for summary in summaries if not summary.is_new
    }
    if changed := [
        name
        for name in source_dfs
        if name in database and fingerprints.get(name, 0) != marks.get(f"{name} taken")
    ]:
        raise ValueError(
            f"{database.folder} did not take its {', '.join(changed)} from this source. "
            "To archive a database's own rows, name it as both source and target."
        )
    merged_tables = {
        name: df for name, df in source_dfs.items() if name not in database
    }
    marks |= {f"{name} taken": 0 for name in merged_tables}
    for name, _, last_id, fingerprint in (
        summary for summary in summaries if summary.is_new
    ):
        if name in database:
            merged_tables[name] = database[name].union(
                source_dfs[name].filter(is_new[name])
            )
        marks[f"{name} taken up to"] = last_id
        marks[f"{name} taken"] += int(fingerprint)
    return merged_tables


def _find_archivable_orders(shop: Shop, cutoff: datetime) -> DataFrame:
    """Return the id and order_month of each order eligible for archiving."""
    delivered = status_events(shop, DELIVERED).selectExpr(
        "order_id AS id", "true AS may_go"
    )
    recent_events = shop[ORDER_STATUS.name].filter(
        col("status_time") >= timestamp_literal(cutoff)
    )
    eligibility_flags = delivered.unionByName(
        recent_events.selectExpr("placed_order_id AS id", "false AS may_go")
    )
    closed = (
        eligibility_flags.groupBy("id")
        .agg(bool_and("may_go").alias("may_go"))
        .filter("may_go")
    )
    return (
        shop[PLACED_ORDER.name]
        .join(closed, "id")
        .select("id", month_start("time_placed").alias(MONTH_COLUMN))
        .dropna()
    )


def _archive_cascade(
    database: Database, grown: Shop, table: Table, key: str, months: DataFrame
) -> None:
    """Archive the table's rows whose `key` matches an id in `months`, then recurse into its child tables.

    The archive is append-only, so only the part referenced by live rows is shuffled. The keys to archive are
    packed into bitmaps. If those can be broadcast, the table is not shuffled; otherwise it is shuffled once.
    """
    df = with_tables(database, **grown)[table.name]
    key_months = months.select(col("id").alias(key), MONTH_COLUMN)
    bitmaps = materialize(
        pack_labels(key_months, df, key, MONTH_COLUMN), "archived-keys"
    )
    labelled, has_rows_to_archive = (
        with_label(df.select(table.columns), bitmaps, key, MONTH_COLUMN),
        not bitmaps.isEmpty(),
    )
    if has_rows_to_archive and not is_broadcastable(bitmaps):
        labelled = materialize(labelled, "marked-rows", compression="zstd")
    rows_to_archive = labelled.filter(isnotnull(MONTH_COLUMN))
    if table.archive_name not in database:
        database.recreate(
            table.archive_name, rows_to_archive.schema, partitioned_by=[MONTH_COLUMN]
        )

    def write_archive() -> None:
        if has_rows_to_archive:
            database.append(table.archive_name, rows_to_archive)
        cascade = partial(
            _archive_cascade, database, grown, months=database[table.archive_name]
        )
        run_together(
            database.spark,
            *[
                partial(cascade, child, field.name)
                for child, field in get_foreign_keys_to(table)
            ],
        )

    def rewrite_live_table() -> None:
        if has_rows_to_archive or table.name in grown:
            database.replace(
                table.name, labelled.filter(isnull(MONTH_COLUMN)).drop(MONTH_COLUMN)
            )

    run_together(database.spark, write_archive, rewrite_live_table)
    release(bitmaps, labelled)
