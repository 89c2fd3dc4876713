"""Read and write a corpus as a single Simple-8b encoded stream of token ids, ordered by doc_id.

A token directory contains two tables. `segments` has one file per doc_id range partition (a *part*), with
one row per run of whole documents: their ids, lengths and encoded tokens. `parts` stores each partition's
offset in the stream and is written last. Parquet serves only as a container, so that Spark can commit the
files to any storage system and an executor failure leaves no partial output.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, spark_partition_id

from orderflow.llm import simple8b
from orderflow.llm.arrays import to_binary_column, lengths_to_offsets, iter_batch_slices
from orderflow.llm.tasks import (
    ROW_GROUP_OPTIONS,
    Batches,
    Columns,
    map_chunks,
    map_partitions,
)
from orderflow.llm.tokenizing import TEXT_CHUNK_BYTES, encode_documents

IDS_PER_SEGMENT = 2**17
SEGMENT_SCHEMA = "part int, start_in_part bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, coded binary"
PART_SCHEMA = "part int, part_start bigint"


def write_token_files(
    docs_df: DataFrame, token_dir: str, tokenizer_file: str, end_id: int
) -> None:
    """Tokenize each row's full `text`, append `end_id`, and write the ids to a new directory in `doc_id` order.

    A null or empty text produces only the end id. Null doc_ids sort first, and rows with duplicate doc_ids
    are all written, ordered by text. Other columns are ignored; empty input produces an empty dataset.
    """

    def encode_partition(chunks: Batches) -> Iterator[Columns]:
        tokens_written = 0
        for chunk in chunks:
            ids, offsets = encode_documents(chunk["text"], tokenizer_file, end_id)
            lengths = np.diff(offsets)
            for doc_slice in iter_batch_slices(lengths, IDS_PER_SEGMENT):
                start = offsets[doc_slice.start]
                stop = offsets[doc_slice.stop]
                yield {
                    "part": chunk["part"][:1],
                    "start_in_part": [tokens_written + start],
                    "n_tokens": [stop - start],
                    "doc_ids": [chunk["doc_id"][doc_slice].to_pylist()],
                    "lengths": [lengths[doc_slice]],
                    "coded": [simple8b.encode(ids[start:stop])],
                }
            tokens_written += len(ids)

    sorted_df = (
        docs_df.select(col("doc_id").cast("bigint"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("part", spark_partition_id())
    )
    segments_df = map_partitions(
        sorted_df, encode_partition, SEGMENT_SCHEMA, TEXT_CHUNK_BYTES
    )
    segments_df.write.options(compression="none", **ROW_GROUP_OPTIONS).parquet(
        f"{token_dir}/segments"
    )

    # One row per shuffle partition: small enough for a single-task cumulative sum and for readers to broadcast.
    part_sizes_df = (
        _read_segments(docs_df.sparkSession, token_dir)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
    part_sizes_df.select("part", part_start.alias("part_start")).write.parquet(
        f"{token_dir}/parts"
    )


def read_token_files(spark: SparkSession, token_dir: str) -> DataFrame:
    """Return one row per document with its doc_id, stream offset, token count and `ids` as little-endian uint32."""

    def decode_segments(segments: pa.RecordBatch) -> Columns:
        ids = np.concatenate(
            [simple8b.decode(encoded) for encoded in segments["coded"].to_pylist()]
        )
        offsets = lengths_to_offsets(segments["lengths"].flatten().to_numpy())
        shifts = (
            segments["start"].to_numpy()
            - lengths_to_offsets(segments["n_tokens"].to_numpy())[:-1]
        )
        return {
            "doc_id": segments["doc_ids"].flatten(),
            "start": offsets[:-1]
            + np.repeat(shifts, segments["lengths"].value_lengths().to_numpy()),
            "n_tokens": np.diff(offsets),
            "ids": to_binary_column(ids, offsets),
        }

    parts_df = broadcast(spark.read.schema(PART_SCHEMA).parquet(f"{token_dir}/parts"))
    segments_df = (
        _read_segments(spark, token_dir)
        .join(parts_df, "part")
        .withColumn("start", expr("part_start + start_in_part"))
    )
    return map_chunks(
        segments_df,
        decode_segments,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _read_segments(spark: SparkSession, token_dir: str) -> DataFrame:
    return spark.read.schema(SEGMENT_SCHEMA).parquet(f"{token_dir}/segments")
