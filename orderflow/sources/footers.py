"""Aggregate pushdown: compute aggregates from Parquet footer statistics without scanning rows."""

import logging
from functools import cache
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from orderflow.session import clone_session

# Only the DataSource V2 Parquet reader supports aggregate pushdown. It lacks bucketing and the
# `_metadata` column, so it is enabled in a separate session.
AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}
# Spark's error messages for a row group that lacks a required statistic.
MISSING_STATISTICS_ERRORS = ("No min/max found", "Number of nulls not set")

log = logging.getLogger(__name__)
_parquet_paths: WeakKeyDictionary[DataFrame, tuple[str, ...]] = WeakKeyDictionary()


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read Parquet files with an explicit schema and register the result for aggregate pushdown."""
    return register_parquet_paths(spark.read.schema(schema).parquet(*paths), *paths)


def register_parquet_paths(table: DataFrame, *paths: str) -> DataFrame:
    """Register `table` as an unfiltered scan of the Parquet files at `paths`, regardless of how it was read."""
    _parquet_paths[table] = paths
    return table


def with_aggregate_pushdown(table: DataFrame) -> DataFrame:
    """Re-read a registered Parquet scan with count, min and max pushdown. Other DataFrames are returned unchanged."""
    if table not in _parquet_paths:
        return table
    return (
        _get_pushdown_session(table.sparkSession)
        .read.schema(table.schema)
        .parquet(*_parquet_paths[table])
    )


def summarize(table: DataFrame, *aggregates: Column) -> Row:
    """Compute table-wide count, min and max aggregates by pushdown, falling back to a scan if statistics are missing."""
    try:
        return with_aggregate_pushdown(table).agg(*aggregates).first()
    except (Py4JJavaError, PySparkException) as error:
        if not any(message in str(error) for message in MISSING_STATISTICS_ERRORS):
            raise
    log.info("A file has no statistics, so its table is scanned")
    return table.agg(*aggregates).first()


@cache
def _get_pushdown_session(spark: SparkSession) -> SparkSession:
    return clone_session(spark, AGGREGATE_PUSHDOWN_CONF)
