"""Helpers for writing a stream to a database with exactly-once semantics."""

import logging
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    lit,
    sha2,
    to_json,
    unhex,
)

from orderflow.operators.joins import union_all
from orderflow.session import session_settings
from orderflow.sources.database import Database, is_database
from orderflow.sources.scratch import materialize, scratch_scope
from orderflow.sources.shop import ParquetExport, Shop, with_tables

BatchWriter = Callable[[Database, DataFrame], None]

BYTES_PER_BATCH = 64 * 2**30
# State never expires, so it must be stored on disk (RocksDB) rather than on the executor heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a lookup before every write and is only used for a metric.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

log = logging.getLogger(__name__)
_query_start_lock = threading.Lock()


def open_streaming_shop(export: ParquetExport, *streaming_tables: str) -> Shop:
    """Return the export's tables, reading `streaming_tables` as streams and the rest as static DataFrames."""
    if is_database(export.spark, export.folder):
        raise ValueError(
            f"{export.folder} is a database; a stream reads an export, to which files are only added"
        )
    return with_tables(
        export,
        **{name: export.stream(name, BYTES_PER_BATCH) for name in streaming_tables},
    )


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct value of `keys` once, in the first micro-batch that contains it.

    Unlike `dropDuplicates`, this combines duplicates before the shuffle. Batches are identified by
    `current_timestamp`, which is fixed per micro-batch and keeps its value on replay after a failure.
    """
    grouped = stream_df.withColumn("batch_time", current_timestamp()).groupBy(*keys)
    is_new = F.min("batch_time") == F.max("batch_time")
    return grouped.agg(is_new.alias("is_new")).filter("is_new").select(*keys)


def upsert_stream(
    stream_df: DataFrame,
    target: str | None,
    table: str,
    key: Sequence[str],
    delete: Column | None = None,
) -> DataFrame:
    """Upsert the new or changed rows of `stream_df` into `table` in the `target` database and return that table."""
    return _process_available_batches(
        stream_df,
        target,
        table,
        lambda database, batch_df: database.upsert(table, batch_df, key, delete),
    )[table]


def run_stream(
    stream_df: DataFrame, target: str | None, name: str, write_batch: BatchWriter
) -> Database:
    """Write the new or changed rows of `stream_df` to `target` using `write_batch` and return the database.

    Each batch is materialized first, so `write_batch` can reread it and join it with adaptive query execution.
    """

    def write_materialized_batch(database: Database, batch_df: DataFrame) -> None:
        write_batch(database, materialize(batch_df, "batch", database.spark))

    return _process_available_batches(stream_df, target, name, write_materialized_batch)


def run_distinct_stream(
    stream_df: DataFrame, target: str | None, name: str, write_batch: BatchWriter
) -> Database:
    """Like `run_stream`, but write each distinct row once, in the first micro-batch that contains it.

    The state store holds a 32-byte digest per row, regardless of row width. Each batch contains its rows
    plus the digests first seen in it, and only rows matching one of those digests are written.
    """
    columns = stream_df.columns
    row_json = to_json(array([col(column).cast("string") for column in columns]))
    hashed_df = stream_df.withColumn("_digest", unhex(sha2(row_json, 256)))
    new_digests_df = deduplicate_stream(hashed_df, ["_digest"]).withColumn(
        "_is_new", lit(True)
    )

    def write_new_rows(database: Database, batch_df: DataFrame) -> None:
        distinct_df = batch_df.filter("_is_new IS NULL").distinct()
        write_batch(
            database,
            distinct_df.join(batch_df.filter("_is_new"), "_digest", "left_semi").select(
                columns
            ),
        )

    return run_stream(
        union_all([hashed_df, new_digests_df]), target, name, write_new_rows
    )


def _process_available_batches(
    stream_df: DataFrame, target: str | None, name: str, write_batch: BatchWriter
) -> Database:
    """Run the streaming query until all available data has been processed.

    The output of `write_batch` is committed together with the batch ID, so a batch that is
    replayed after a failure is detected and not applied twice.
    """
    spark = stream_df.sparkSession
    initial_database = Database(spark, target)
    database_dir = initial_database.folder
    batch_id_key = f"{name} batch"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        database = Database(spark, database_dir)
        if batch_id_key in database.marks and batch_id <= database.marks[batch_id_key]:
            log.info(
                "Batch %d of %s is stored already; replaying it only to advance the stream's state",
                batch_id,
                name,
            )
            batch_df.write.format("noop").mode("overwrite").save()
            return
        with scratch_scope(spark):
            write_batch(database, batch_df)
        database.marks[batch_id_key] = batch_id
        database.publish()

    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .trigger(availableNow=True)
    )
    with _query_start_lock:
        default_conf = {
            key: value
            for key, value in STATE_STORE_CONF.items()
            if spark.conf.get(key, None) is None
        }
        # A streaming query copies the session config when it starts.
        with session_settings(spark, default_conf):
            query = writer.start(
                checkpointLocation=initial_database.stream_folder(name)
            )
    query.awaitTermination()
    if batch_id_key not in Database(spark, database_dir).marks:
        # No input files yet; process an empty batch to create the tables.
        process_batch(spark.createDataFrame([], stream_df.schema), -1)
    return Database(spark, database_dir)
