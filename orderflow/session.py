"""SparkSession helpers and the default configuration that the jobs are tuned for."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cache

from pyspark import SparkConf, SparkContext
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Without this, map tasks report only their average block size above 2,000 partitions, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Prefer a shuffled hash join to a sort-merge join when every build-side partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Jobs share many steps. A larger codegen cache and a single class loader avoid recompiling their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SMALL_TASK_BYTES = 8 * 2**20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, `spark-submit` determines it."""
    builder = SparkSession.builder.appName("orderflow").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit shuffle partition coalescing to `SMALL_TASK_BYTES`. Skewed partitions are still split.

    Spark sizes tasks by compressed bytes. Narrow numeric rows take about 20 times as much memory in the
    sort buffers and hash table of a task that both joins and aggregates them.
    """
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(ADVISORY_PARTITION_SIZE_KEY)
        )
    )
    with session_settings(
        spark,
        (
            {ADVISORY_PARTITION_SIZE_KEY: str(SMALL_TASK_BYTES)}
            if advisory_bytes > SMALL_TASK_BYTES
            else {}
        ),
    ):
        yield


def clone_session(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Clone the session within the same application, applying `settings` as overrides. Temp views are not copied."""
    new_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | dict(settings or {})
    ).items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark's estimate of the rows' size is within `spark.sql.autoBroadcastJoinThreshold`."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def can_split_skewed_joins(spark: SparkSession) -> bool:
    """Return whether AQE skew join handling is enabled and has accurate enough block sizes to detect skew."""
    required_flags = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.skewJoin.enabled",
    )
    if any(spark.conf.get(flag).lower() != "true" for flag in required_flags):
        return False
    startup_conf = _get_startup_conf(spark.sparkContext)
    if float(startup_conf.get("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0:
        return True
    return get_shuffle_partitions(spark) <= int(
        startup_conf.get("spark.shuffle.minNumPartitionsToHighlyCompress", "2000")
    )


@cache
def _get_startup_conf(context: SparkContext) -> SparkConf:
    """Return the configuration that executors run with. Later session-level changes do not affect it."""
    return context.getConf()
