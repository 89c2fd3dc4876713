"""Shared join, union and repartitioning helpers."""

import math
from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from orderflow.session import get_shuffle_partitions, can_split_skewed_joins
from orderflow.sources.scratch import materialize

ROWS_PER_SALT = 2_000_000
ROWS_PER_TILE = 1_000_000
# Maximum output rows per input row before a join key is considered for tiling.
MAX_FAN_OUT = 16
SALTABLE_JOINS = ("inner", "left", "left_semi", "left_anti")


def skew_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Perform `left.join(right, key, how)` where `left` may be heavily skewed on `key`.

    Adaptive query execution splits a skewed join partition across many tasks, but only if the join
    does not share its partitioning with an upstream or downstream step, such as an aggregation on the
    same key. This function gives the join its own shuffles. A small side is still broadcast.

    Falls back to `salted_join` if the session cannot split partitions, at the cost of an extra pass over `left`.
    """
    if not left.isStreaming and not can_split_skewed_joins(left.sparkSession):
        return salted_join(left, right, key, how)
    return _hide_partitioning(
        _hide_partitioning(left, key).join(_hide_partitioning(right, key), key, how),
        key,
    )


def salted_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Perform `left.join(right, key, how)`, salting each hot key of `left`, including null, across several tasks.

    A hot key gets one salt per `ROWS_PER_SALT` rows, and its rows in `right` are replicated for each salt.
    Rows in `left` are salted by input partition id, so exact duplicates are distributed too, and
    a retried task assigns every row the same salt as before.
    """
    if how not in SALTABLE_JOINS:
        raise ValueError(
            f"A salted join is one of {', '.join(SALTABLE_JOINS)}, not {how}"
        )
    salted_left, replicate = salt_hot_keys(left, key, ROWS_PER_SALT)
    return salted_left.join(replicate(right), [key, "_salt"], how).drop("_salt")


def salt_hot_keys(
    left: DataFrame, key: str, rows_per_salt: int
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Prepare a `salted_join`: return `left` with _salt, and a function that replicates rows across their key's salts."""
    hot_keys = broadcast(_find_hot_keys(left, key, rows_per_salt))

    def add_salt(salt_expr: str, df: DataFrame) -> DataFrame:
        joined = df.join(hot_keys, col(key).eqNullSafe(col("_hot_key")), "left").fillna(
            1, "_salts"
        )
        return joined.select(*df.columns, expr(salt_expr).alias("_salt"))

    return add_salt("spark_partition_id() % _salts", left), partial(
        add_salt, "explode(sequence(0, _salts - 1))"
    )


def tiled_join(sides: Sequence[DataFrame], key: str) -> DataFrame:
    """Inner join DataFrames where several sides may be skewed on the same value of `key`.

    Spark sizes tasks by their input, so one task would compute that key's entire Cartesian product. When
    a key's product exceeds `ROWS_PER_TILE`, each side is split into buckets, and every combination of
    buckets forms a tile that can be joined independently. Rows are bucketed by a hash of all their
    columns, so each side should have an id.

    Put the largest side last: it is counted only for keys whose fan-out from the other sides exceeds `MAX_FAN_OUT`.
    """
    bucket_columns = [f"_strip_{i}" for i in range(len(sides))]
    hot_keys = _find_keys_to_tile(sides, key, bucket_columns)
    if hot_keys is None:
        return reduce(partial(skew_join, key=key), sides)

    def assign_tiles(side: DataFrame, side_column: str) -> DataFrame:
        df = skew_join(side, hot_keys, key).withColumn(
            side_column, pmod(xxhash64(*side.columns), col(side_column))
        )
        for column in bucket_columns:
            if column != side_column:
                bucket_ids = explode(sequence(lit(0), col(column) - 1))
                df = repartition_for_fan_out(df, *df.columns).withColumn(
                    column, bucket_ids
                )
        return repartition_for_fan_out(df, key, *bucket_columns).hint("merge")

    tiled_df = reduce(
        lambda left, right: left.join(right, [key, *bucket_columns]),
        map(assign_tiles, sides, bucket_columns),
    )
    untiled_df = reduce(
        partial(skew_join, key=key),
        [skew_join(side, hot_keys, key, "left_anti") for side in sides],
    )
    return untiled_df.unionByName(tiled_df.drop(*bucket_columns))


def natural_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join on all common columns, which appear once at the start of the result."""
    join_keys = [name for name in left.columns if name in right.columns]
    if not join_keys:
        raise ValueError("The tables share no column to join on")
    return left.join(right, join_keys)


def union_all(dataframes: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Builds a balanced tree rather than a chain, because Spark reanalyses the plan on every union.
    """
    dataframes = list(dataframes)
    if not dataframes:
        raise ValueError("There is nothing to unite")
    if len(dataframes) == 1:
        return dataframes[0]
    middle = len(dataframes) // 2
    return union_all(dataframes[:middle]).unionByName(
        union_all(dataframes[middle:]), allowMissingColumns=True
    )


def repartition_for_fan_out(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before an operation that multiplies the row count.

    Spark sizes tasks by their input, so it would otherwise run the operation with too little parallelism.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def _find_keys_to_tile(
    sides: Sequence[DataFrame], key: str, bucket_columns: Sequence[str]
) -> DataFrame | None:
    """Return the keys that need tiling, with each side's bucket count in `bucket_columns`, or None if there are none."""
    *leading_columns, last_column = bucket_columns
    indicators = union_all(
        side.select(key, lit(1).alias(column))
        for side, column in zip(sides, leading_columns)
    )
    counts = indicators.groupBy(key).agg(
        *[count(column).cast("double").alias(column) for column in leading_columns]
    )
    fan_out_keys = materialize(
        counts.filter(math.prod(map(col, leading_columns)) > MAX_FAN_OUT),
        "multiplying-keys",
    )
    if fan_out_keys.isEmpty():
        return None
    matches = skew_join(sides[-1].select(key), fan_out_keys, key)
    counts = matches.groupBy(key, *leading_columns).agg(
        count("*").cast("double").alias(last_column)
    )
    bucket_counts = {
        column: ceil(col(column) / ROWS_PER_TILE ** (1 / len(sides)))
        for column in bucket_columns
    }
    hot_keys = counts.filter(
        math.prod(map(col, bucket_columns)) > ROWS_PER_TILE
    ).withColumns(bucket_counts)
    hot_keys = materialize(hot_keys, "crowded-keys")
    return None if hot_keys.isEmpty() else hot_keys


def _find_hot_keys(df: DataFrame, key: str, rows_per_salt: int) -> DataFrame:
    """Return each _hot_key and its _salts count, at most one key per shuffle partition, as rarer keys cannot fill one."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    counts = df.groupBy(col(key).alias("_hot_key")).count()
    hot_keys = (
        counts.filter(col("count") > rows_per_salt)
        .orderBy(desc("count"))
        .limit(num_partitions)
    )
    num_salts = least(ceil(col("count") / rows_per_salt), lit(num_partitions)).cast(
        "int"
    )
    return materialize(
        hot_keys.select("_hot_key", num_salts.alias("_salts")), "hot-keys"
    )


def _hide_partitioning(df: DataFrame, key: str) -> DataFrame:
    """Wrap `key` in a no-op expression so that Spark cannot reuse any existing partitioning on it."""
    return df.withColumn(key, greatest(key, key))
