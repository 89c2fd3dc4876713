"""Build a prefix trie of conversations to find shared prefixes and the savings from deduplicating them.

Turns are hashed up front. Conversations are then split by id range into shards of bounded size, whose tries
are built by `turn_bitmaps` and merged by node. A prefix shared by most conversations therefore takes only
one row per shard, and arbitrarily long conversations are distributed across shards in segments.
"""

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count,
    get,
    greatest,
    isnotnull,
    lit,
    octet_length,
    regexp_count,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from orderflow.llm.tasks import (
    Batches,
    Columns,
    map_chunks,
    map_partitions,
    materialize_large_rows,
)
from orderflow.llm.turn_bitmaps import (
    KEY_BYTES,
    ROOT_KEY,
    TrieNode,
    TurnSegment,
    descendant_key,
    walk_shard,
)
from orderflow.operators.joins import skew_join
from orderflow.operators.numbering import number_rows
from orderflow.sources.scratch import materialize, release

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
STRETCH_TURNS = 1024
# Fits about a thousand conversations per shard, so each bitset takes 128 bytes.
SHARD_BYTES = 160 * 2**10
ROWS_PER_BATCH = 10_000
SHARD_NODES_SCHEMA = (
    "node binary, parent binary, depth bigint, words_before bigint, words bigint, n_convs bigint, "
    "members array<bigint>, ends array<bigint>"
)


class PrefixTrie(NamedTuple):
    """A trie with one node per distinct prefix of turns. A node's members are the conversations with that prefix.

    `nodes` has one row per node: its key `node`, conv_id (the lowest member id, whose first `depth` turns
    form the prefix), depth, parent_conv_id, n_convs, n_children, and two metrics for the subtree rooted
    at the node: n_leaves and saved_tokens (the number of words saved by storing each turn once).

    `ends` lists the members that end at each `node`, in rows of ascending conv_ids with non-overlapping ranges.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None
) -> PrefixTrie:
    """Build the trie from `turns` (conv_id, turn, role, text), including conversations in `conv_ids` with no turns.

    Turns are ordered by `turn` (nulls first), then role and text; duplicate rows are separate turns. Turns
    are equal if their role and full text match, treating nulls as empty. Rows with a null conv_id are dropped
    and other columns are ignored. With no conversations, the trie is empty and has no root.
    """
    segments = _build_segments(turns.select("conv_id", "turn", "role", "text"))
    all_segments = (
        segments
        if conv_ids is None
        else segments.unionByName(_build_empty_segments(conv_ids, segments))
    )

    def build_shard_nodes(shard: pa.RecordBatch) -> Columns:
        return _rows_to_columns(
            list(walk_shard([TurnSegment(*row) for row in _iter_rows(shard)])),
            TrieNode._fields,
        )

    sorted_segments = all_segments.select(*TurnSegment._fields).orderBy(
        "depth", "conv_id"
    )
    shard_nodes = materialize_large_rows(
        map_chunks(sorted_segments, build_shard_nodes, SHARD_NODES_SCHEMA, SHARD_BYTES),
        "shard-nodes",
    )

    nodes = _merge_shard_nodes(shard_nodes)
    parents = nodes.filter("n_children > 0").selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    )
    enriched_nodes = skew_join(
        nodes.join(_aggregate_subtrees(shard_nodes, nodes), "node"),
        parents,
        "parent",
        "left",
    )
    columns = "node conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens".split()
    return PrefixTrie(
        enriched_nodes.select(columns),
        shard_nodes.filter("size(ends) > 0").selectExpr("node", "ends AS conv_ids"),
    )


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Add ends_sha256 to each node: the hash of the ascending, comma-separated conversation ids that end there.

    Hashing is order-dependent, so a node's id lists are streamed through a single task, one list at a time.
    """

    def compute_digests(chunks: Batches) -> Iterator[tuple[bytes, str]]:
        for node, node_rows in groupby(
            chain.from_iterable(map(_iter_rows, chunks)), itemgetter(0)
        ):
            digest = sha256(next(node_rows)[1].encode())
            for _, ids in node_rows:
                digest.update(f",{ids}".encode())
            yield node, digest.hexdigest()

    id_lists = trie.ends.repartition("node").sortWithinPartitions(
        "node", get("conv_ids", 0)
    )
    id_lists = id_lists.select(
        "node", array_join(col("conv_ids").cast("array<string>"), ",")
    )
    schema = "node binary, ends_sha256 string"
    column_names = ["node", "ends_sha256"]
    digests = map_partitions(
        id_lists,
        lambda chunks: _batch_rows(compute_digests(chunks), column_names),
        schema,
    )
    return trie.nodes.join(digests, "node", "left").fillna(
        sha256().hexdigest(), "ends_sha256"
    )


def number_turns(turns: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each turn's zero-based `position` and its conversation's n_turns. Scales to conversations of any length."""
    numbered = number_rows(turns, ["conv_id", *order_by], "position")
    conv_stats = numbered.groupBy("conv_id").agg(
        F.min("position").alias("first"), count("*").alias("n_turns")
    )
    joined = skew_join(numbered, materialize(conv_stats, "conversations"), "conv_id")
    return joined.withColumn("position", col("position") - col("first")).drop("first")


def _hash_turns(turns: DataFrame) -> DataFrame:
    """Compute each turn's digest and word count. Role and text are kept as a tie_break only for duplicate turn numbers."""
    turns = turns.withColumn("conv_id", col("conv_id").cast("bigint")).dropna(
        subset="conv_id"
    )
    turns = turns.fillna("", ["role", "text"]).withColumn(
        "place", xxhash64("conv_id", "turn")
    )
    duplicate_keys = materialize(
        turns.groupBy("place").count().filter("count > 1"), "tied-turns"
    )
    content = concat(octet_length("role"), lit(":"), "role", "text")
    return skew_join(turns, duplicate_keys, "place", "left").select(
        "conv_id",
        "turn",
        when(isnotnull("count"), struct("role", "text")).alias("tie_break"),
        # Exact duplicates are interchangeable. Salting with the partition id lets the sort spread them across tasks.
        spark_partition_id().alias("origin"),
        substring(unhex(sha2(content, 256)), 1, KEY_BYTES).alias("digest"),
        regexp_count("text", lit(WORD_PATTERN)).cast("bigint").alias("words"),
    )


def _build_segments(turns: DataFrame) -> DataFrame:
    """Build `TurnSegment` rows for all conversations with at least one turn."""
    hashed_turns = materialize_large_rows(_hash_turns(turns), "turn-digests")
    depth = col("position") - col("position") % STRETCH_TURNS
    segments = (
        number_turns(hashed_turns, ["turn", "tie_break", "origin"])
        .groupBy("conv_id", depth.alias("depth"), "n_turns")
        .agg(
            sort_array(collect_list(struct("position", "digest", "words"))).alias("own")
        )
        .selectExpr(
            "conv_id",
            "depth",
            "own.digest AS turns",
            "own.words",
            "depth + size(own) = n_turns AS is_last",
        )
    )
    segments = materialize_large_rows(segments, "stretches")
    release(hashed_turns)
    first_segments = segments.filter("depth = 0").withColumns(
        {"top": lit(ROOT_KEY), "words_before": lit(0)}
    )
    return first_segments.unionByName(
        segments.filter("depth > 0").join(
            _find_later_segment_starts(segments), ["conv_id", "depth"]
        )
    )


def _find_later_segment_starts(segments: DataFrame) -> DataFrame:
    """Find the start node and word offset of each segment after a conversation's first.

    Only one digest per segment is streamed through a task.
    """

    def iter_segment_starts(chunks: Batches) -> Iterator[tuple]:
        for conv_id, conv_rows in groupby(
            chain.from_iterable(map(_iter_rows, chunks)), itemgetter(0)
        ):
            start_key, words_before = ROOT_KEY, 0
            for _, next_depth, path_digest, n_words in conv_rows:
                start_key = descendant_key(start_key, path_digest)
                words_before = words_before + n_words
                yield conv_id, next_depth, start_key, words_before

    summaries = segments.filter("NOT is_last").selectExpr(
        "conv_id",
        "depth + size(turns) AS next_depth",
        "unhex(sha2(aggregate(turns, X'', (path, turn) -> concat(path, turn)), 256)) AS path_digest",
        "aggregate(words, 0L, (total, own) -> total + own) AS words",
    )
    sorted_summaries = summaries.repartition("conv_id").sortWithinPartitions(
        "conv_id", "next_depth"
    )
    schema = "conv_id bigint, depth bigint, top binary, words_before bigint"
    return map_partitions(
        sorted_summaries,
        lambda chunks: _batch_rows(iter_segment_starts(chunks), TurnSegment._fields),
        schema,
    )


def _build_empty_segments(conv_ids: DataFrame, segments: DataFrame) -> DataFrame:
    """Build an empty segment for each conversation id missing from `segments`."""
    ids = conv_ids.select(col("conv_id").cast("bigint")).dropna().distinct()
    defaults = {
        "depth": lit(0),
        "top": lit(ROOT_KEY),
        "words_before": lit(0),
        "is_last": lit(True),
    }
    missing_ids = ids.join(segments.filter("depth = 0"), "conv_id", "left_anti")
    return missing_ids.withColumns(defaults | {"turns": array(), "words": array()})


def _merge_shard_nodes(shard_nodes: DataFrame) -> DataFrame:
    """Merge per-shard rows into one materialized row per node, with its lowest member id, n_convs and n_children."""
    key_cols = ["node", "parent", "depth", "words_before"]
    nodes = shard_nodes.groupBy(key_cols).agg(
        F.min(get("members", 0)).alias("conv_id"), F.sum("n_convs").alias("n_convs")
    )
    child_counts = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    return materialize_large_rows(
        nodes.join(child_counts, "node", "left").fillna(0, "n_children"), "trie-nodes"
    )


def _aggregate_subtrees(shard_nodes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each node's n_leaves and saved_tokens by summing over its members rather than level by level.

    Each node is owned by its lowest member id. A conversation then saves all words before the first node
    it owns, and owns at most one leaf. Every node in a subtree is owned by a member of the subtree's root.
    """
    owned_nodes = nodes.selectExpr(
        "conv_id", "words_before AS saved", "bigint(n_children = 0) AS leaves"
    )
    conv_lengths = shard_nodes.selectExpr(
        "explode(ends) AS conv_id", "words_before + words AS saved", "0L AS leaves"
    )
    conv_stats = (
        owned_nodes.union(conv_lengths)
        .groupBy("conv_id")
        .agg(F.min("saved").alias("saved"), F.sum("leaves").alias("leaves"))
    )
    members = skew_join(
        shard_nodes.selectExpr("node", "words_before", "explode(members) AS conv_id"),
        conv_stats,
        "conv_id",
    )
    subtree_savings = greatest(col("saved") - col("words_before"), lit(0))
    return members.groupBy("node").agg(
        F.sum("leaves").alias("n_leaves"), F.sum(subtree_savings).alias("saved_tokens")
    )


def _iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def _rows_to_columns(rows: Sequence[tuple], column_names: Sequence[str]) -> Columns:
    return dict(zip(column_names, map(list, zip(*rows))))


def _batch_rows(
    rows: Iterator[tuple], column_names: Sequence[str]
) -> Iterator[Columns]:
    while batch := list(islice(rows, ROWS_PER_BATCH)):
        yield _rows_to_columns(batch, column_names)
