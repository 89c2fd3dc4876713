"""Sequence packing for training data, without splitting documents that fit in one sequence.

Runs best-fit decreasing over the whole corpus (Ding et al., "Fewer truncations improve language
modeling", 2024) rather than per partition. Pieces of equal length are interchangeable, so the algorithm
only needs a histogram of lengths, and the packing plan stays small regardless of corpus size. Spark
then ranks the pieces by length and looks up each piece's placement in the plan.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from orderflow.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    find_sequence_indices,
    concat_ranges,
)
from orderflow.llm.tasks import (
    Columns,
    repartition_small_input,
    map_chunks,
    materialize_large_rows,
    unpack_row,
    pack_row,
)
from orderflow.llm.tokenizing import TEXT_CHUNK_BYTES, encode_documents
from orderflow.operators.numbering import number_rows

CAPACITY = 2048
PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class Placement(NamedTuple):
    """A plan entry: `sequences` consecutive sequences all get `each` pieces of size `length`, starting at `offset`."""

    first_sequence: int
    sequences: int
    offset: int
    length: int
    each: int


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each row's full `text`, append `end_id`, and split it into pieces of at most `capacity` tokens.

    A document's first piece holds the remainder, and the rest are full. Returns doc_id, piece (0-based), start,
    length and `ids` as little-endian uint32. A null or empty text produces one piece containing only `end_id`.
    Each row is a separate document, even if its doc_id is null or repeated; other columns are ignored.
    """

    def split_documents(chunk: pa.RecordBatch) -> Columns:
        token_ids, doc_offsets = encode_documents(chunk["text"], tokenizer_file, end_id)
        doc_lengths = np.diff(doc_offsets)
        piece_counts = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        length = np.minimum(end, capacity)
        return {
            "doc_id": chunk["doc_id"].take(doc_idx),
            "piece": piece_idx,
            "start": end - length,
            "length": length,
            "ids": to_binary_column(token_ids, lengths_to_offsets(length)),
        }

    return map_chunks(
        repartition_small_input(docs.select("doc_id", "text")),
        split_documents,
        PIECES_SCHEMA,
        TEXT_CHUNK_BYTES,
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a sequence_id (contiguous from 0) and an offset, replacing existing columns of those names.

    `pieces` must have doc_id, piece and a `length` between 1 and `capacity`; other columns are passed through.
    Pieces of equal length are placed in (doc_id, piece) order. Empty input returns no rows.
    """
    keyed_pieces = materialize_large_rows(
        pieces.select(
            pack_row().alias("row"), monotonically_increasing_id().alias("key")
        ),
        "pieces",
    )
    piece_lengths = keyed_pieces.select("key", "row.doc_id", "row.piece", "row.length")
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(piece_lengths.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces do not have a length from 1 to {capacity}"
        )
    plan = np.array(
        list(best_fit_decreasing(length_counts, capacity)), np.int64
    ).reshape(-1, len(Placement._fields))
    first_sequence, num_sequences, offset, length, pieces_per_sequence = plan.T
    first_ranks = lengths_to_offsets(num_sequences * pieces_per_sequence)

    def look_up_placements(chunk: pa.RecordBatch) -> Columns:
        ranks = chunk["rank"].to_numpy()
        plan_idx = find_sequence_indices(first_ranks, ranks)
        sequence_idx, slot = np.divmod(
            ranks - first_ranks[plan_idx], pieces_per_sequence[plan_idx]
        )
        return {
            "key": chunk["key"],
            "sequence_id": first_sequence[plan_idx] + sequence_idx,
            "offset": offset[plan_idx] + slot * length[plan_idx],
        }

    ranked = number_rows(
        piece_lengths, [desc("length"), "doc_id", "piece", "key"], "rank", start=0
    )
    placements = map_chunks(
        ranked.select("key", "rank"),
        look_up_placements,
        "key bigint, sequence_id bigint, offset bigint",
    )
    return unpack_row(
        keyed_pieces.join(placements, "key"),
        {"sequence_id": col("sequence_id"), "offset": col("offset")},
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: sequence_id, doc_ids, lengths and the concatenated `ids`."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


def best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Yield best-fit decreasing placements for `length_counts[length]` pieces of each length, longest first.

    The best-fit sequence for a piece remains the best fit while more pieces of that length fit, so
    sequences with equal free space are filled together as a run. Each length splits at most one run
    into three, so the plan size is bounded by the capacity alone.
    """
    open_runs = OpenSequences(capacity)
    open_runs.add(capacity, range(sum(length_counts.values())))
    for length, remaining in sorted(length_counts.items(), reverse=True):
        while remaining:
            free_space, run = open_runs.take_tightest(length)
            pieces_per_sequence = min(free_space // length, remaining)
            filled = run[: remaining // pieces_per_sequence]
            yield Placement(
                filled.start,
                len(filled),
                capacity - free_space,
                length,
                pieces_per_sequence,
            )
            open_runs.add(free_space, run[len(filled) :])
            open_runs.add(free_space - pieces_per_sequence * length, filled)
            remaining -= pieces_per_sequence * len(filled)


class OpenSequences:
    """Runs of sequences indexed by free space, with a segment tree tracking the maximum free space in each range."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.most_room = [0] * (2 * self.leaves)
        self.runs: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, run: range) -> None:
        if free_space and run:
            self.runs[free_space].append(run)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range]:
        """Pop the run with the least free space that still fits `length`, in logarithmic time."""
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.most_room[2 * node] < length)
        free_space = node - self.leaves
        run = self.runs[free_space].pop()
        self._update(free_space)
        return free_space, run

    def _update(self, free_space: int) -> None:
        node = self.leaves + free_space
        self.most_room[node] = free_space if self.runs[free_space] else 0
        while node := node // 2:
            self.most_room[node] = max(
                self.most_room[2 * node], self.most_room[2 * node + 1]
            )
