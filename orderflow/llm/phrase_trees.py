"""Count all frequent phrases with a suffix tree built in independent partitions (Mansour et al., "ERA", 2011).

Every word starts a suffix, which is truncated after a few words or at the next punctuation mark. A phrase's
count is the number of suffixes below its node. The tree is far too large for one machine, so it is
partitioned vertically:

1. Count the suffixes under each first word. Where they exceed the memory budget, extend the prefix
   by one word and count again.
2. Pack the prefixes into groups that fit the budget.
3. Build each group's subtrees in a separate task and emit only their frequent nodes. The few nodes
   above the prefixes are shared between groups and are aggregated afterwards.

Prefixes are counted per hash bucket (cell), which bounds the plan size regardless of vocabulary size.
Hashes are only used to route suffixes; the trees compare the actual words.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rtrim

from orderflow.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    get_bytes_and_offsets,
    changes,
    hash_column,
    splitmix64_mix,
)
from orderflow.llm.tasks import (
    Batches,
    Columns,
    make_batch_builder,
    repartition_small_input,
    map_partitions,
    materialize_large_rows,
)

# Segment delimiters, which phrases never cross, and delimiters that only separate words.
PIECE_ENDS, WORD_ENDS = b".,;:!?\n\v\f\r", b" \t"
SPACE, LINE_FEED = b" \n"
# Words are stored with a trailing space. The empty word pads suffixes that end early.
PADDING = b" "

# A task needs about 150 bytes for each suffix in its group.
GROUP_SUFFIXES = 2**20
# Prefixes using at most this fraction of the budget are not extended. Group packing reserves it as headroom.
PREFIX_SHARE = 0.5
# Enough buckets for a few terabytes of text. Too few cause needless prefix extension and more shared nodes.
PREFIX_CELLS = 2**20
# Per-task counts are aggregated in ranges of this many buckets.
CELLS_PER_RANGE = 2**14
CHUNK_BYTES, SUFFIXES_PER_STEP = 4 * 2**20, 2**20
COUNT_TYPE = np.dtype("<u4")

LEAVES_SCHEMA = (
    "subtrees bigint, prefix_words int, lang string, paths binary, counts binary"
)
NODES_SCHEMA = "lang string, phrase binary, words int, count bigint"


def count_phrases(
    texts: DataFrame,
    max_words: int,
    min_count: int,
    group_suffixes: int = GROUP_SUFFIXES,
    cells: int = PREFIX_CELLS,
) -> DataFrame:
    """Return, per non-null `lang`, each `phrase` with `words` <= `max_words` and an exact `count` >= `min_count`.

    Phrases are extracted from the full `text` of every row, with ASCII letters lowercased, and may overlap.
    The empty phrase holds the total word count of its language. The result is materialized.
    """
    spark = texts.sparkSession
    texts = repartition_small_input(texts.select("lang", "text"))
    broadcast_plan = spark.sparkContext.broadcast(
        plan_groups(texts, max_words, group_suffixes, cells)
    )
    to_batch = make_batch_builder(spark, NODES_SCHEMA)

    def partition_suffixes(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield from (
                suffixes.leaves(broadcast_plan.value)
                for suffixes in Suffixes.of(batch, max_words)
            )

    def build_subtrees(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            map(to_batch, _build_subtree_nodes(group, max_words, min_count))
        )

    nodes = (
        map_partitions(texts, partition_suffixes, LEAVES_SCHEMA, CHUNK_BYTES)
        .groupBy("subtrees")
        .applyInArrow(build_subtrees, NODES_SCHEMA)
    )
    by_phrase = nodes.groupBy(
        "lang", rtrim(col("phrase").cast("string")).alias("phrase"), "words"
    )
    return materialize_large_rows(
        by_phrase.agg(F.sum("count").alias("count")).filter(col("count") >= min_count),
        "phrase-counts",
    )


@dataclass(frozen=True)
class GroupPlan:
    """Prefix-to-group mapping. `levels[k]` covers prefixes of k + 1 words, by hash bucket; -1 means extend.

    Suffixes that are still too frequent at the last level are hash-partitioned on all their words across the
    `spare` groups. Each level uses four bytes per bucket.
    """

    levels: tuple[np.ndarray, ...] = ()
    spare: range = range(1)

    def route(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's group and prefix length in words, given the output of `Suffixes.prefix_hashes`."""
        groups = self.spare.start + hashes[-1] % len(self.spare)
        prefix_words = np.full(len(groups), len(hashes), np.int32)
        unassigned = np.arange(len(groups))
        for level, (bucket_groups, prefix_hashes) in enumerate(
            zip(self.levels, hashes), 1
        ):
            group_ids = bucket_groups[prefix_hashes[unassigned] % len(bucket_groups)]
            assigned = unassigned[group_ids >= 0]
            unassigned = unassigned[group_ids < 0]
            groups[assigned], prefix_words[assigned] = group_ids[group_ids >= 0], level
        return groups, prefix_words


def plan_groups(
    texts: DataFrame, max_words: int, group_suffixes: int, cells: int = PREFIX_CELLS
) -> GroupPlan:
    """Extend the prefixes by one word per pass over the texts until all groups fit within `group_suffixes`."""
    max_prefix_count = int(PREFIX_SHARE * group_suffixes)
    target_size = group_suffixes - max_prefix_count
    plan = GroupPlan()
    while len(plan.levels) < max(max_words - 1, 1):
        counts = _count_unassigned_prefixes(texts, plan, cells)
        fits = counts <= max_prefix_count
        groups = (
            plan.spare.start + lengths_to_offsets(counts * fits)[:-1] // target_size
        )
        first_spare = int(groups[-1]) + 1
        spare_groups = range(
            first_spare, first_spare + int(counts[~fits].sum()) // target_size + 1
        )
        plan = GroupPlan(
            (*plan.levels, np.where(fits, groups, -1).astype(np.int32)), spare_groups
        )
        if fits.all():
            break
    return plan


@dataclass(frozen=True)
class Suffixes:
    """Truncated suffixes. `paths[k]` holds the k-th word of each suffix as an index into `words`."""

    languages: pa.Array
    words: pa.Array
    word_hashes: np.ndarray
    language: np.ndarray
    paths: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, depth: int) -> Iterator["Suffixes"]:
        """Yield all suffixes of the batch's texts in chunks of bounded size."""
        tokens, segment_ids, text_offsets = _tokenize_words(batch["text"])
        encoded = tokens.dictionary_encode()
        languages = batch["lang"].dictionary_encode()
        vocab = pa.concat_arrays([encoded.dictionary, pa.array([PADDING], tokens.type)])
        word_ids, segment_ids = np.pad(encoded.indices.to_numpy(), (0, depth)), np.pad(
            segment_ids, (0, depth), constant_values=-1
        )
        lang_ids = np.repeat(languages.indices.to_numpy(), np.diff(text_offsets))
        word_hashes = hash_column(vocab)
        for start in range(0, len(lang_ids), SUFFIXES_PER_STEP):
            end = min(start + SUFFIXES_PER_STEP, len(lang_ids))
            windows = (slice(start + shift, end + shift) for shift in range(depth))
            paths = np.stack(
                [
                    np.where(
                        segment_ids[window] == segment_ids[start:end],
                        word_ids[window],
                        len(vocab) - 1,
                    )
                    for window in windows
                ]
            )
            yield cls(
                languages.dictionary, vocab, word_hashes, lang_ids[start:end], paths
            )

    def prefix_hashes(self) -> np.ndarray:
        """Return hashes that are stable across tasks. Row k covers each suffix's language and first k + 1 words."""
        hashes = [hash_column(self.languages)[self.language]]
        for word_ids in self.paths:
            hashes.append(splitmix64_mix(hashes[-1] + self.word_hashes[word_ids]))
        return (np.stack(hashes[1:]) >> 1).view(np.int64)

    def leaves(self, plan: GroupPlan) -> Columns:
        """Return one row per group and language, with the text and count of each distinct suffix."""
        groups, prefix_words = plan.route(self.prefix_hashes())
        keys = _row_keys([groups, self.language, *self.paths])
        order = np.argsort(keys)
        run_starts = np.flatnonzero(changes(keys[order]))
        leaves = order[run_starts]
        counts = np.diff(run_starts, append=len(order)).astype(COUNT_TYPE)
        row_offsets = np.append(
            np.flatnonzero(changes(groups[leaves], self.language[leaves])), len(leaves)
        )
        path_bytes, word_offsets = get_bytes_and_offsets(
            self.words.take(self.paths.T[leaves].ravel())
        )
        first_leaves = leaves[row_offsets[:-1]]
        return {
            "subtrees": groups[first_leaves],
            "prefix_words": prefix_words[first_leaves],
            "lang": self.languages.take(self.language[first_leaves]),
            "paths": to_binary_column(
                path_bytes, word_offsets[row_offsets * len(self.paths)]
            ),
            "counts": to_binary_column(counts, row_offsets),
        }


def _count_unassigned_prefixes(
    texts: DataFrame, plan: GroupPlan, cells: int
) -> np.ndarray:
    """Count unassigned suffixes per hash bucket, using prefixes of `len(plan.levels) + 1` words."""
    broadcast_plan = texts.sparkSession.sparkContext.broadcast(plan)
    prefix_words = len(plan.levels) + 1

    def count_partition(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(cells, np.int64)
        for batch in batches:
            for hashes in map(Suffixes.prefix_hashes, Suffixes.of(batch, prefix_words)):
                np.add.at(
                    counts,
                    hashes[-1][broadcast_plan.value.route(hashes)[1] == prefix_words]
                    % cells,
                    1,
                )
        for start in range(0, cells, CELLS_PER_RANGE):
            nonzero = np.flatnonzero(counts[start : start + CELLS_PER_RANGE])
            yield {
                "first": [start],
                "cells": [nonzero.astype(np.int16)],
                "counts": [counts[start + nonzero]],
            }

    def merge_counts(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(CELLS_PER_RANGE, np.int64)
        for batch in batches:
            np.add.at(
                totals,
                batch["cells"].flatten().to_numpy(),
                batch["counts"].flatten().to_numpy(),
            )
        yield pa.record_batch({"first": [key[0].as_py()], "totals": [totals.tobytes()]})

    partial_counts = map_partitions(
        texts,
        count_partition,
        "first bigint, cells array<smallint>, counts array<bigint>",
        CHUNK_BYTES,
    )
    totals = (
        partial_counts.groupBy("first")
        .applyInArrow(merge_counts, "first bigint, totals binary")
        .toArrow()
        .sort_by("first")
    )
    return np.resize(
        np.frombuffer(b"".join(totals["totals"].to_pylist()), np.int64), cells
    )


def _build_subtree_nodes(
    group: pa.Table, depth: int, min_count: int
) -> Iterator[Columns]:
    """Build a group's subtrees and yield, level by level, the nodes that are frequent or shared with other groups.

    Leaves are sorted by path, so each node is a contiguous run of leaves with the same prefix up to
    that node's depth. Its count is the sum of their counts.
    """
    path_bytes, _ = get_bytes_and_offsets(group["paths"].combine_chunks())
    encoded = to_binary_column(
        path_bytes, np.append(0, np.flatnonzero(path_bytes == SPACE) + 1)
    ).dictionary_encode()
    count_bytes, count_offsets = get_bytes_and_offsets(group["counts"].combine_chunks())
    languages = group["lang"].combine_chunks().dictionary_encode()
    lang_ids = np.repeat(
        languages.indices.to_numpy(), np.diff(count_offsets) // COUNT_TYPE.itemsize
    )
    paths = encoded.indices.to_numpy().reshape(-1, depth)

    order = np.argsort(_row_keys([lang_ids, *paths.T]))
    lang_ids = lang_ids[order]
    paths = paths[order]
    leaf_counts = count_bytes.view(COUNT_TYPE)[order].astype(np.int64)
    padding_id = pc.index(encoded.dictionary, PADDING).as_py()
    prefix_words = group["prefix_words"][0].as_py()
    is_node_start = changes(lang_ids)
    for level in range(depth + 1):
        if level:
            is_node_start |= changes(paths[:, level - 1])
        node_starts = np.flatnonzero(is_node_start)
        node_counts = np.add.reduceat(leaf_counts, node_starts)
        selected = np.flatnonzero((node_counts >= min_count) | (level < prefix_words))
        selected = selected[
            (paths[node_starts[selected], :level] != padding_id).all(axis=1)
        ]
        phrase_bytes, word_offsets = get_bytes_and_offsets(
            encoded.dictionary.take(paths[node_starts[selected], :level].ravel())
        )
        yield {
            "lang": languages.dictionary.take(lang_ids[node_starts[selected]]),
            "phrase": to_binary_column(
                phrase_bytes, word_offsets[np.arange(len(selected) + 1) * level]
            ),
            "words": np.full(len(selected), level, np.int32),
            "count": node_counts[selected],
        }


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the words (each with a trailing space), their segment ids, and the word offsets of each text."""
    data, offsets = get_bytes_and_offsets(texts)
    translation_table = bytes.maketrans(
        PIECE_ENDS + WORD_ENDS, b"\n" * len(PIECE_ENDS) + b" " * len(WORD_ENDS)
    ).lower()
    data = np.frombuffer(
        np.insert(data, offsets[1:], LINE_FEED).tobytes().translate(translation_table),
        np.uint8,
    )
    delimiter_positions = np.flatnonzero((data == SPACE) | (data == LINE_FEED))
    lengths = np.diff(delimiter_positions, prepend=-1)
    ends_segment = data[delimiter_positions] == LINE_FEED
    ends_word = lengths > 1
    space_delimited = data.copy()
    space_delimited[delimiter_positions] = SPACE
    words = to_binary_column(
        np.delete(space_delimited, delimiter_positions[~ends_word]),
        lengths_to_offsets(lengths[ends_word]),
    )
    segment_ids = (np.cumsum(ends_segment, dtype=np.int32) - ends_segment)[ends_word]
    return (
        words,
        segment_ids,
        np.searchsorted(
            delimiter_positions[ends_word], offsets + np.arange(len(offsets))
        ),
    )


def _row_keys(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Encode each row of `columns` as an integer key that preserves order and equality. Values must be non-negative."""
    keys = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        radix = int(column.max()) + 1
        if (int(keys.max()) + 1) * radix >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + column
    return keys
