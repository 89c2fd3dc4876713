"""Pack documents into sequences with balanced training cost.

Attention does not cross document boundaries, so a sequence with one long text costs more than one with
many short texts, and a training step waits for its most expensive sequence. Each batch is therefore packed
by longest-processing-time-first scheduling (Graham, 1969): in descending length order, each document goes
to the lowest-cost sequence with enough capacity. Documents that do not fit are split, which avoids padding.

Each task builds batches from its own partition, so packing needs no shuffle and has no hot keys.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, spark_partition_id

from orderflow.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    find_sequence_indices,
    concat_ranges,
)
from orderflow.llm.packing import CAPACITY
from orderflow.llm.tasks import (
    Batches,
    Columns,
    ensure_deterministic_order,
    repartition_small_input,
    map_partitions,
)
from orderflow.llm.tokenizing import TEXT_CHUNK_BYTES, encode_documents

BATCH_SEQUENCES = 512
# Each task's batch ids start at its partition id times this value.
BATCHES_PER_TASK = 2**24
PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, batch_id bigint, cost bigint"
)


@dataclass(frozen=True)
class AttentionCost:
    """Transformer compute cost of a document piece, up to a constant factor.

    A layer of width d takes 24 d^2 operations per token and 4 d per pair of tokens. The default is for d = 1,024.
    """

    linear: int = 6 * 1024
    quadratic: int = 1

    def __call__(self, length: int | np.ndarray) -> int | np.ndarray:
        return self.linear * length + self.quadratic * length * length


class Assignment(NamedTuple):
    """Placement of a document's tokens [`start`, `start` + `length`) at `offset` in `sequence`."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_balanced(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = CAPACITY,
    batch_sequences: int = BATCH_SEQUENCES,
    cost: AttentionCost = AttentionCost(),
) -> DataFrame:
    """Tokenize the full `text` of every row, append `end_id`, and pack the ids into sequences of `capacity` tokens.

    Returns one row per piece: doc_id, `start` in the document, length, `ids` as little-endian uint32,
    doc_tokens, sequence_id, `offset` in the sequence, batch_id and the piece's cost. A batch has
    `batch_sequences` full sequences. Only a task's last batch may have fewer, and its last sequence may be partial.

    Null or empty text produces only the end id, and very long text spans as many batches as needed.
    Each row is a document, even if its doc_id is null or duplicated; other columns are ignored. Documents
    of equal length are assigned in input order. Empty input produces an empty result.
    """
    if min(capacity, batch_sequences) < 1:
        raise ValueError(
            f"A batch cannot have {batch_sequences} sequences of {capacity} tokens"
        )

    def enumerate_batches(chunks: Batches) -> Iterator[tuple[int, _Tokens]]:
        for partition_id, partition_chunks in groupby(
            chunks, lambda chunk: chunk["task"][0].as_py()
        ):
            encoded = (
                _Tokens.of(chunk, tokenizer_file, end_id) for chunk in partition_chunks
            )
            yield from enumerate(
                _rebatch_tokens(encoded, capacity * batch_sequences),
                partition_id * BATCHES_PER_TASK,
            )

    def pack_partition(chunks: Batches) -> Iterator[Columns]:
        for batch_id, batch in enumerate_batches(chunks):
            n_full, remainder = divmod(len(batch.ids), capacity)
            assignments = balance_sequences(
                batch.lengths.tolist(), [capacity] * n_full + [remainder], cost
            )
            document, start, length, sequence, offset = np.array(
                list(assignments), np.int64
            ).T.copy()
            ids = batch.ids[
                concat_ranges(
                    lengths_to_offsets(batch.lengths)[document] + start, length
                )
            ]
            yield {
                "doc_id": batch.doc_ids.take(document),
                "start": batch.starts[document] + start,
                "length": length,
                "ids": to_binary_column(ids, lengths_to_offsets(length)),
                "doc_tokens": batch.totals[document],
                "sequence_id": batch_id * batch_sequences + sequence,
                "offset": offset,
                "batch_id": np.full(len(length), batch_id),
                "cost": cost(length),
            }

    texts = ensure_deterministic_order(
        repartition_small_input(docs.select(col("doc_id").cast("bigint"), "text")),
        "doc_id",
        "text",
    )
    return map_partitions(
        texts.withColumn("task", spark_partition_id()),
        pack_partition,
        PIECES_SCHEMA,
        TEXT_CHUNK_BYTES,
    )


def compute_batch_costs(pieces: DataFrame) -> DataFrame:
    """Return the sequence count, token count, and mean and maximum sequence cost for each batch_id."""
    sequence_aggs = F.sum("length").alias("tokens"), F.sum("cost").alias("cost")
    return (
        pieces.groupBy("batch_id", "sequence_id")
        .agg(*sequence_aggs)
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("sequences"),
            F.sum("tokens").alias("tokens"),
            avg("cost").alias("mean_cost"),
            F.max("cost").alias("max_cost"),
        )
    )


def balance_sequences(
    lengths: Sequence[int], capacities: Sequence[int], cost: AttentionCost
) -> Iterator[Assignment]:
    """Assign each document, longest first, to the lowest-cost sequence it fits in, breaking ties by lowest index.

    A document that does not fit fills the sequence with the most free space, and its remainder is requeued.
    Lengths never increase, so a sequence with enough space can stay in the `eligible` heap until it is chosen.
    """
    doc_queue = [(-length, document, 0) for document, length in enumerate(lengths)]
    pending = [
        (-free_space, 0, sequence)
        for sequence, free_space in enumerate(capacities)
        if free_space
    ]
    eligible: list[tuple[int, int, int]] = []
    heapify(doc_queue)
    heapify(pending)
    while doc_queue:
        negative_length, document, start = heappop(doc_queue)
        while pending and (pending[0][0] <= negative_length or not eligible):
            negative_free_space, load, sequence = heappop(pending)
            heappush(eligible, (load, sequence, -negative_free_space))
        load, sequence, free_space = heappop(eligible)
        piece_length = min(-negative_length, free_space)
        yield Assignment(
            document, start, piece_length, sequence, capacities[sequence] - free_space
        )
        if piece_length < free_space:
            heappush(
                pending,
                (piece_length - free_space, load + cost(piece_length), sequence),
            )
        if piece_length < -negative_length:
            heappush(
                doc_queue,
                (negative_length + piece_length, document, start + piece_length),
            )


class _Tokens(NamedTuple):
    """Document spans concatenated in `ids`: `starts` and `lengths` locate each in a document of `totals` tokens."""

    doc_ids: pa.Array
    starts: np.ndarray
    lengths: np.ndarray
    totals: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, chunk: pa.RecordBatch, tokenizer_file: str, end_id: int) -> "_Tokens":
        ids, offsets = encode_documents(chunk["text"], tokenizer_file, end_id)
        lengths = np.diff(offsets)
        return cls(chunk["doc_id"], np.zeros_like(lengths), lengths, lengths, ids)

    def followed_by(self, other: "_Tokens") -> "_Tokens":
        arrays = map(np.concatenate, zip(self[1:], other[1:]))
        return _Tokens(pa.concat_arrays([self.doc_ids, other.doc_ids]), *arrays)

    def between(self, start: int, end: int) -> "_Tokens":
        """Return the tokens in the range [`start`, `end`), which must not be empty."""
        offsets = lengths_to_offsets(self.lengths)
        doc_slice = slice(
            find_sequence_indices(offsets, start),
            find_sequence_indices(offsets, end - 1) + 1,
        )
        clipped_starts = offsets[:-1][doc_slice].clip(min=start)
        clipped_ends = offsets[1:][doc_slice].clip(max=end)
        starts = self.starts[doc_slice] + clipped_starts - offsets[:-1][doc_slice]
        return _Tokens(
            self.doc_ids[doc_slice],
            starts,
            clipped_ends - clipped_starts,
            self.totals[doc_slice],
            self.ids[start:end],
        )


def _rebatch_tokens(chunks: Iterable[_Tokens], size: int) -> Iterator[_Tokens]:
    """Regroup chunks into batches of exactly `size` tokens. The last batch may be smaller."""
    remainder = None
    for chunk in chunks:
        tokens = remainder.followed_by(chunk) if remainder else chunk
        count = len(tokens.ids)
        yield from (
            tokens.between(end - size, end) for end in range(size, count + 1, size)
        )
        remainder = (
            tokens.between(count - count % size, count) if count % size else None
        )
    if remainder:
        yield remainder
