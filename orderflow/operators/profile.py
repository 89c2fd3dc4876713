"""Column-level data profiling."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    from_json,
    inline,
    isnull,
    lit,
    posexplode,
    when,
)

from orderflow.operators.joins import union_all

COLUMN_METADATA_SCHEMA = "array<struct<table_name: string, column_name: string, position: int, data_type: string>>"


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the exact row_count, null_count and distinct_count of every column.

    Each result row also has the table_name, column_name, 1-based position and data_type.
    Values are cast to strings, so all columns of all tables share one aggregation. Each table is scanned
    once, and duplicate values are combined map-side before the shuffle.
    """
    values = union_all(_values(table_name, df) for table_name, df in tables.items())
    counts = (
        values.groupBy("table_name", (col("pos") + 1).alias("position"), "col")
        .count()
        .groupBy("table_name", "position")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(isnull("col"), col("count"))).alias("null_count"),
            count("col").alias("distinct_count"),
        )
    )
    metadata = _build_column_metadata(tables)
    profile = metadata.join(counts, ["table_name", "position"], "left").fillna(0)
    return profile.select(
        *metadata.columns, "row_count", "null_count", "distinct_count"
    )


def _values(table_name: str, df: DataFrame) -> DataFrame:
    string_values = array([df[column].cast("string") for column in df.columns])
    return df.select(lit(table_name).alias("table_name"), posexplode(string_values))


def _build_column_metadata(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one metadata row per column, including the columns of empty tables."""
    columns = [
        {
            "table_name": table_name,
            "column_name": column,
            "position": position,
            "data_type": data_type,
        }
        for table_name, df in tables.items()
        for position, (column, data_type) in enumerate(df.dtypes, start=1)
    ]
    spark = next(iter(tables.values())).sparkSession
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(columns)), COLUMN_METADATA_SCHEMA))
    )
