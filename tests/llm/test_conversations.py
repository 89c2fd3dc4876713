"""Test the prefix trie against an in-memory reference and its SQL definition. All chat turns are synthetic."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderflow.llm import conversations
from orderflow.llm.conversations import build_prefix_trie, with_end_digests
from orderflow.llm.definitions import CONVERSATION_PREFIXES_SQL
from orderflow.llm.queries import conversation_prefixes
from orderflow.llm.turn_bitmaps import ROOT_KEY, TurnSegment, walk_shard
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import to_multiset, query_duckdb, collect_sorted_tuples

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def table(rows):
    return pa.Table.from_pylist(
        [dict(zip(TURN_SCHEMA.names, row)) for row in rows], TURN_SCHEMA
    )


def flatten_dialogues(dialogues):
    return [
        (conv_id, 2 * n, *turn)
        for conv_id, turns in dialogues.items()
        for n, turn in enumerate(turns)
    ]


def reference_trie(dialogues):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(dialogues.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)

    def build_node_row(prefix):
        subtree = [path for path in ids_by_prefix if path[: len(prefix)] == prefix]
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids_by_prefix[prefix]
            if len(dialogues[conv_id]) == len(prefix)
        )
        return (
            ids_by_prefix[prefix][0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(ids_by_prefix[prefix]),
            child_counts[prefix],
            sum(not child_counts[path] for path in subtree),
            sum(
                (len(ids_by_prefix[path]) - 1) * len(path[-1][1].encode().split())
                for path in subtree
                if path
            ),
            sha256(terminal_ids.encode()).hexdigest(),
        )

    return Counter(map(build_node_row, ids_by_prefix))


def test_walk_shard_returns_node_counts_members_and_ends():
    paths = {3: b"a b", 4: b"a", 5: b"c b", 6: b"a b", 7: b""}
    shard = [
        TurnSegment(conv_id, 0, ROOT_KEY, 0, path.split(), [2] * len(path), True)
        for conv_id, path in paths.items()
    ]
    assert sorted(
        (node.depth, node.n_convs, node.members, node.ends)
        for node in walk_shard(shard)
    ) == [
        (0, 5, [3, 4, 5, 6, 7], [7]),
        (1, 1, [5], []),
        (1, 3, [3, 4, 6], [4]),
        (2, 1, [5], [5]),
        (2, 2, [3, 6], [3, 6]),
    ]


@pytest.mark.parametrize("stretch_turns, shard_bytes", [(1024, 2**20), (3, 1500)])
def test_trie_is_independent_of_sharding(
    spark, monkeypatch, like_a_cluster, stretch_turns, shard_bytes
):
    monkeypatch.setattr(conversations, "STRETCH_TURNS", stretch_turns)
    monkeypatch.setattr(conversations, "SHARD_BYTES", shard_bytes)
    rng = random.Random(1)
    turns = [("user", "hi"), ("assistant", "hi"), ("user", "how  are\tyou today\n")]
    long_dialogue = rng.choices(turns, k=31)
    dialogues = {
        7 * n - 300: rng.choices(turns, [4, 2, 1], k=rng.randint(0, 8))
        for n in range(200)
    }
    dialogues |= {7 * n + 2: long_dialogue[:6] for n in range(100)} | {
        2000 + n: long_dialogue[: 26 + n] for n in range(8)
    }
    dialogues |= {2100: [*long_dialogue[:20], ("user", "no"), *long_dialogue[21:]]}
    ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in [*dialogues, None]] * 2, "conv_id bigint"
    )
    trie = build_prefix_trie(
        spark.createDataFrame(table(flatten_dialogues(dialogues))).repartition(3),
        ids_df,
    )
    assert to_multiset(with_end_digests(trie).drop("node")) == reference_trie(dialogues)


def test_handles_skewed_conversation_sizes(spark):
    turns_df = spark.range(30_002).selectExpr(
        "id div 10000 % 2 AS conv_id", "0 AS turn", "'user' role", "'a b' text"
    )
    nodes_df = build_prefix_trie(turns_df).nodes
    assert collect_sorted_tuples(
        nodes_df.filter("depth IN (0, 10002, 10003, 20000)").drop("node")
    ) == [
        (0, 0, None, 2, 1, 1, 20_004),
        (0, 10_002, 0, 2, 1, 1, 2),
        (0, 10_003, 0, 1, 1, 1, 0),
        (0, 20_000, 0, 1, 0, 1, 0),
    ]


def test_query_matches_sql_definition_on_edge_case_rows(spark, tmp_path):
    long_text = generate_text(200_000, 1)
    rows = [
        (n, 0, role, text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
        for role in ("user", None)
    ]
    rows += [
        (20, 1, "b", "x"),
        (20, 1, "a", "y"),
        (20, None, "z", long_text),
        (20, 1, "a", "é"),
        (20, 1, "a", "é"),
    ]
    rows += [
        (21, 5, "z", long_text),
        (21, 6, "a", "y"),
        (21, 7, "a", "é"),
        (22, 0, "z", long_text + "!"),
        (None, 0, "z", "lost"),
    ]
    rows += [(23, 0, "ab", "c"), (24, 0, "a", "bc")]
    pq.write_table(table(rows), tmp_path / "conversations.parquet")
    expected = query_duckdb(tmp_path, CONVERSATION_PREFIXES_SQL)
    result_df = conversation_prefixes(spark, tmp_path)
    assert result_df.columns == expected.column_names and to_multiset(
        result_df
    ) == to_multiset(expected)

    conflicting_df = with_conflicting_columns(
        spark.createDataFrame(table(rows)),
        "position",
        "depth",
        "words",
        "count",
        "place",
    )
    assert to_multiset(
        build_prefix_trie(conflicting_df).nodes.drop("node")
    ) == to_multiset(expected.drop_columns("ends_sha256"))


def test_empty_input_returns_no_nodes(spark):
    assert with_end_digests(
        build_prefix_trie(spark.createDataFrame(table([])))
    ).isEmpty()
