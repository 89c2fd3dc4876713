"""Global row numbers, running totals and lag/lead values.

A window without a partition key, or with a heavily skewed one, runs in a single task. Instead, the
table is sorted into evenly sized shuffle partitions and materialized once so that the partition
boundaries stay fixed. Each partition then only needs one offset for the preceding partitions.
"""

from collections.abc import Mapping, Sequence
from decimal import localcontext
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    isnotnull,
    lag,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sequence,
    spark_partition_id,
)

from orderflow.functions.numbers import array_literal, integer_divide
from orderflow.sources.footers import summarize
from orderflow.sources.scratch import materialize

Ordering = Sequence[Column | str]

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
ROW_COUNTER_MASK = 2**33 - 1
MAX_DECIMAL_DIGITS = 38
# Small enough for blocks to spread evenly, and for Spark to buffer one without its external sorter.
NEIGHBOUR_BLOCK_ROWS = 1_000
MIN_TASK_ROWS, MAX_TASK_ROWS = 20_000, 4_000_000


def number_rows(
    df: DataFrame, order_by: Ordering, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive bigint row numbers from `start` as `output_col`. `order_by` should have no ties."""
    return _assign_row_numbers(df.orderBy(*order_by), output_col, start)


def explode_numbered(
    df: DataFrame, order_by: Ordering, array_col: Column, output_col: str, index: str
) -> DataFrame:
    """Explode `array_col` into `output_col`, adding the array position `index` and a global `id`, both 1-based.

    Only the parent rows are sorted; the arrays are computed after the sort.
    """
    # With a plain explode, Spark would evaluate the array a second time to filter out empty arrays.
    exploded = df.orderBy(*order_by).select(
        "*", posexplode_outer(array_col).alias(index, output_col)
    )
    return _assign_row_numbers(
        exploded.filter(isnotnull(index)).withColumn(index, col(index) + 1), "id", 1
    )


def running_totals(
    df: DataFrame, order_by: Ordering, exprs: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each of `exprs`. The expressions must be non-null."""
    partitioned = _materialize_sorted_partitions(
        df.orderBy(*order_by).withColumns(dict(exprs))
    )
    offsets = _compute_partition_offsets(
        partitioned, {name: col(name) for name in exprs}
    )
    window = (
        Window.partitionBy("_slice")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Hash partitioning on `_slice` would give some tasks several partitions and others none.
    repartitioned = partitioned.repartitionById(
        max(len(partitioned.inputFiles()), 1), "_slice"
    )
    local_totals = repartitioned.withColumns(
        {name: F.sum(name).over(window) for name in exprs}
    )
    global_totals = {
        name: (offsets[name] + col(name)).cast(local_totals.schema[name].dataType)
        for name in exprs
    }
    return local_totals.withColumns(global_totals).drop("_slice", "_row")


def with_previous(
    df: DataFrame, position_col: str, output_col: str, value: Column
) -> DataFrame:
    """Add the previous row's `value` (lag). `position_col` must come from `number_rows`."""
    return _with_neighbour(df, col(position_col), output_col, value)


def with_next(
    df: DataFrame, position_col: str, output_col: str, value: Column
) -> DataFrame:
    """Add the next row's `value` (lead). `position_col` must come from `number_rows`."""
    return _with_neighbour(df, -col(position_col), output_col, value)


def next_id(df: DataFrame) -> int:
    """Return the maximum id plus 1, or 1 if `df` is empty. For a stored table, only file footers are read."""
    max_id = summarize(df, F.max("id"))[0]
    return 1 if max_id is None else max_id + 1


def id_range(spark: SparkSession, count: int, first_id: int = 1) -> DataFrame:
    """Generate `count` consecutive ids from `first_id`, scaling the number of partitions with `count`."""
    if count < 0:
        raise ValueError(f"Cannot make {count} rows")
    return spark.range(
        first_id, first_id + count, numPartitions=task_count(spark, count)
    )


def task_count(spark: SparkSession, num_rows: int) -> int:
    """Return the number of tasks to use for generating `num_rows` rows."""
    return max(
        1,
        min(spark.sparkContext.defaultParallelism, num_rows // MIN_TASK_ROWS),
        num_rows // MAX_TASK_ROWS,
    )


def _assign_row_numbers(sorted_df: DataFrame, output_col: str, start: int) -> DataFrame:
    partitioned = _materialize_sorted_partitions(sorted_df)
    offset = _compute_partition_offsets(partitioned, {output_col: lit(1)})[output_col]
    return partitioned.withColumn(output_col, offset + col("_row") + start).drop(
        "_slice", "_row"
    )


def _materialize_sorted_partitions(sorted_df: DataFrame) -> DataFrame:
    """Materialize sorted rows with their partition id (`_slice`) and index within it (`_row`), both 0-based."""
    indices = {
        "_slice": spark_partition_id(),
        "_row": monotonically_increasing_id().bitwiseAND(ROW_COUNTER_MASK),
    }
    return materialize(sorted_df.withColumns(indices), "sorted")


def _compute_partition_offsets(
    partitioned: DataFrame, exprs: Mapping[str, Column]
) -> dict[str, Column]:
    """Return each expression's sum over all preceding partitions. Collects one row per partition to the driver."""
    sums_df = partitioned.groupBy("_slice").agg(
        *[F.sum(expr).alias(name) for name, expr in exprs.items()]
    )
    if len(partitioned.inputFiles()) <= 1:
        return {name: lit(0).cast(sums_df.schema[name].dataType) for name in exprs}

    sums = {row["_slice"]: row for row in sums_df.collect()}
    offsets = {}
    for name in exprs:
        subtotals = (
            sums[index][name] if index in sums else 0 for index in range(max(sums))
        )
        with localcontext(prec=MAX_DECIMAL_DIGITS):
            prefix_sums = array_literal(
                accumulate(subtotals, initial=0),
                sums_df.schema[name].dataType.simpleString(),
            )
        offsets[name] = get(prefix_sums, "_slice")
    return offsets


def _with_neighbour(
    df: DataFrame, position: Column, output_col: str, value: Column
) -> DataFrame:
    """Compute a lag within fixed-size blocks, replicating each block's last row into the next block."""
    block_id = integer_divide(position, lit(NEIGHBOUR_BLOCK_ROWS))
    next_row_block_id = integer_divide(position + 1, lit(NEIGHBOUR_BLOCK_ROWS))
    return (
        df.withColumn("_block", explode(sequence(block_id, next_row_block_id)))
        .withColumn(
            output_col, lag(value).over(Window.partitionBy("_block").orderBy(position))
        )
        .filter(col("_block") == block_id)
        .drop("_block")
    )
