"""Helpers for running NumPy code on DataFrames in size-bounded chunks and materializing intermediate results."""

import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from tempfile import SpooledTemporaryFile
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ArrowUDFType, arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderflow.llm.arrays import iter_batch_slices
from orderflow.session import session_settings
from orderflow.sources import files
from orderflow.sources.scratch import materialize

Columns = Mapping[str, object]
Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 2**20
ROW_BYTES, ELEMENT_BYTES = 64, 8
SMALL_FILE_BYTES = 32 * 2**20
TEXT_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())
# Rows contain entire texts or arrays. Keep row groups small, since readers and writers buffer a full group.
ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "4",
}
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
UNORDERED_PLAN_PATTERN = re.compile(r"\b(?:Exchange|ExistingRDD)\b")


def map_partitions(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
    bulky: bool = False,
) -> DataFrame:
    """Apply `func` to each partition, passing chunks of about `chunk_bytes`. Individual rows are never split.

    Set `bulky` for large outputs to buffer them with `held_back`.
    """
    to_batch = make_batch_builder(df.sparkSession, schema)
    wrap_output = held_back if bulky else iter
    return df.mapInArrow(
        lambda batches: wrap_output(
            map(to_batch, func(_split_batches(batches, chunk_bytes)))
        ),
        schema,
    )


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like `map_partitions`, but apply `func` to each chunk independently."""
    return map_partitions(df, lambda chunks: map(func, chunks), schema, chunk_bytes)


def add_columns(
    df: DataFrame,
    input_col: str,
    func: Callable[[pa.Array], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
    bulky: bool = False,
) -> DataFrame:
    """Add the columns in `schema`, computed from chunks of `input_col`, replacing columns with the same name.

    Only `input_col` is sent to the Python workers. Set `bulky` for large outputs to buffer them with `held_back`.
    """
    to_batch = make_batch_builder(df.sparkSession, schema)
    output_schema = StructType.fromDDL(schema)

    def compute_batches(values: pa.Array) -> Batches:
        for chunk in _split_batches(
            [pa.record_batch({input_col: values})], chunk_bytes
        ):
            yield to_batch(func(chunk[input_col]))

    def compute_unbuffered(values: pa.Array) -> pa.Array:
        return pa.concat_batches(list(compute_batches(values))).to_struct_array()

    def compute_buffered(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in held_back(
            batch for values in arrays for batch in compute_batches(values)
        ):
            yield batch.to_struct_array()

    compute_udf = (
        arrow_udf(compute_buffered, output_schema, ArrowUDFType.SCALAR_ITER)
        if bulky
        else arrow_udf(compute_unbuffered, output_schema)
    )
    # Mark the UDF nondeterministic so Spark does not inline it into filters on its result and evaluate it twice.
    computed_df = df.select(
        pack_row().alias("row"),
        compute_udf.asNondeterministic()(input_col).alias("added"),
    )
    return unpack_row(
        computed_df, {name: col("added")[name] for name in output_schema.names}
    )


def held_back(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Spool all batches to an anonymous temporary file and yield them only once the input is exhausted.

    A worker that writes a large output while Spark is still sending input fills the socket buffers in both
    directions. If the kernel then drops a packet, the two can deadlock.
    """
    with SpooledTemporaryFile(CHUNK_BYTES) as spool:
        batch_metadata = [
            (spool.write(batch.serialize()), batch.schema) for batch in batches
        ]
        spool.seek(0)
        for size, schema in batch_metadata:
            yield pa.ipc.read_record_batch(pa.py_buffer(spool.read(size)), schema)


def pack_row() -> Column:
    """Pack all columns into a struct to avoid name collisions with an operator's internal columns."""
    return struct("*")


def unpack_row(df: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Expand the `row` struct and append `new_columns`, replacing fields with the same name."""
    retained_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    columns = {name: col("row")[name] for name in retained_names} | dict(new_columns)
    return df.select(*[column.alias(name) for name, column in columns.items()])


def make_batch_builder(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    """Return a worker-side function that builds a record batch with `schema` from named lists or arrays."""
    _share_package_with_local_workers(spark)
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes").lower() == "true"
    )
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )
    return lambda columns: pa.record_batch(dict(columns), schema=arrow_schema)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition across cores only if the input is a few small files that Spark would process on a single core."""
    spark, paths = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if len(paths) >= cores:
        return df
    total_bytes = sum(files.size(spark, unquote(path)) for path in paths)
    return (
        df.repartition(min(cores, total_bytes // CHUNK_BYTES))
        if 2 * CHUNK_BYTES <= total_bytes < SMALL_FILE_BYTES
        else df
    )


def ensure_deterministic_order(df: DataFrame, *keys: str) -> DataFrame:
    """Make the row order within each partition deterministic across task retries, except for ties in `keys`.

    File scans are already deterministic. Shuffled rows are sorted, which is free after a sort-merge join on `keys`.
    """
    plan = df._jdf.queryExecution().executedPlan().toString()
    return df.sortWithinPartitions(*keys) if UNORDERED_PLAN_PATTERN.search(plan) else df


def materialize_large_rows(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize large rows and immediately delete the step's shuffle files, which are often as large as the corpus."""
    with session_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(df, purpose, compression="zstd", **ROW_GROUP_OPTIONS)


def _split_batches(batches: Iterable[pa.RecordBatch], chunk_bytes: int) -> Batches:
    for batch in batches:
        for row_slice in iter_batch_slices(
            ROW_BYTES + _estimate_variable_bytes(batch.to_struct_array()), chunk_bytes
        ):
            yield batch[row_slice]


def _estimate_variable_bytes(values: pa.Array) -> np.ndarray:
    """Estimate the bytes used by each row's string, binary and array values."""
    if pa.types.is_struct(values.type):
        return sum(map(_estimate_variable_bytes, values.flatten()))
    if pa.types.is_list(values.type):
        return ELEMENT_BYTES * values.value_lengths().fill_null(0).to_numpy().astype(
            np.int64
        )
    if values.type in TEXT_TYPES:
        return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    return np.zeros(len(values), np.int64)


def _share_package_with_local_workers(spark: SparkSession) -> None:
    """Add the package root to the workers' PYTHONPATH in local mode. Cluster workers need the package installed."""
    sc = spark.sparkContext
    package_root = str(Path(__file__).parents[2])
    python_paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and package_root not in python_paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*python_paths, package_root])
