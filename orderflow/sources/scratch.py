"""Intermediate tables, kept where they outlive any executor: under `spark.checkpoint.dir`."""

import atexit
import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from orderflow.session import get_shuffle_partitions
from orderflow.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

log = logging.getLogger(__name__)
_written_in_scope: ContextVar[list[str]] = ContextVar("written_in_scope")
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It may be unset only in local mode, which falls back to a temporary directory in the Spark
    warehouse that is deleted on process exit.
    """
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _create_warehouse_scratch_folder(
        spark.sparkContext, spark.conf.get("spark.sql.warehouse.dir")
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the application's scratch directory, which can be deleted once it has ended."""
    return f"{get_shared_folder(spark)}/orderflow-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, prefix: str, spark: SparkSession | None = None, **options: str
) -> DataFrame:
    """Write `df` to scratch storage and read it back in `spark`, which defaults to the DataFrame's session.

    Besides truncating the lineage, this gives Spark accurate size statistics, so later joins broadcast
    the result exactly when it is under `spark.sql.autoBroadcastJoinThreshold`. `options` are passed
    to the Parquet writer.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, prefix)
    log.debug("Writing %s", path)
    df.write.options(**options).parquet(path)
    return _track_materialized(spark.read.schema(df.schema).parquet(path), path)


def materialize_bucketed(df: DataFrame, prefix: str, *keys: str) -> DataFrame:
    """Materialize `df` bucketed by `keys`, so that joins on those keys do not shuffle it again."""
    spark = df.sparkSession
    name = f"orderflow_{uuid.uuid4().hex}"
    path = new_scratch_path(spark, prefix)
    num_buckets = get_shuffle_partitions(spark)
    writer = (
        df.repartition(num_buckets, *keys)
        .write.format("parquet")
        .bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    # Bucketing metadata requires a catalog table. Once resolved, the DataFrame stays usable after the table is dropped.
    writer.saveAsTable(name, path=path)
    bucketed_df = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return _track_materialized(bucketed_df, path)


def release(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            _remove(df.sparkSession, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that were materialized within the block.

    A job's result may still depend on these tables, so write or show it inside the block.
    """
    written_paths: list[str] = []
    token = _written_in_scope.set(written_paths)
    try:
        yield
    finally:
        _written_in_scope.reset(token)
        for path in written_paths:
            _remove(spark, path)


def run_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Run `compute`, which must return a materialized DataFrame, and delete its other intermediate tables."""
    with scratch_scope(spark):
        result = compute()
        _written_in_scope.get().remove(_materialized_paths[result])
    return _track_materialized(result, _materialized_paths[result])


def _track_materialized(df: DataFrame, path: str) -> DataFrame:
    _written_in_scope.get([]).append(path)
    _materialized_paths[df] = path
    return df


def _remove(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = files.get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


@cache
def _create_warehouse_scratch_folder(context: SparkContext, warehouse: str) -> str:
    folder = f"{warehouse.rstrip('/')}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = files.get_filesystem_and_path(context, folder)

    @atexit.register
    def cleanup() -> None:
        with suppress(Py4JError, ConnectionError):
            fs.delete(hadoop_path, True)

    return folder
