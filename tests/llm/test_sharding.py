"""Tests for histogram-sort sharding: complete, balanced shards with contiguous slots, built in a single shuffle."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from orderflow.llm import sharding
from orderflow.llm.queries import document_shards
from orderflow.llm.sharding import find_splitters, shard_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_numbered_documents_df,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_dicts, read_rows


def get_validated_shard_sizes(rows):
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += row["size"]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def assert_balanced(rows, num_shards):
    sizes = get_validated_shard_sizes(rows)
    mean_shard_size = sizes.total() / num_shards
    max_doc_size = max(row["size"] for row in rows)
    assert set(sizes) <= set(range(num_shards))
    assert all(
        abs(sizes[shard] - mean_shard_size)
        <= max(max_doc_size, 0.001 * mean_shard_size) + 1
        for shard in range(num_shards)
    )


@pytest.mark.parametrize("shards", [1, 3, 16])
def test_only_large_duplicate_groups_are_split_across_shards(
    spark, monkeypatch, shards
):
    monkeypatch.setattr(sharding, "PROBES_PER_PASS", 64)
    rng = random.Random(1)
    texts = (
        [f"{n} {'é' * rng.randrange(100)}" for n in range(2000)] * 2
        + ["hot " * 40] * 2000
        + ["x" * 900]
    )
    sharded_df = shard_documents(create_numbered_documents_df(spark, texts), shards)
    rows = collect_dicts(sharded_df)
    sizes = [len(text.encode()) + 1 for text in texts]
    assert sorted((row["doc_id"], row["size"]) for row in rows) == list(
        enumerate(sizes)
    )
    assert_balanced(rows, shards)
    shard_count_by_text = Counter(
        text for text, _ in {(row["text"], row["shard"]) for row in rows}
    )
    assert {text for text, count in shard_count_by_text.items() if count > 1} == (
        {"hot " * 40} if shards > 1 else set()
    )
    if shards == 3:
        assert to_multiset(sharded_df) == to_multiset(
            shard_documents(
                create_numbered_documents_df(spark, texts, partitions=7), shards
            )
        )


def test_small_duplicate_groups_are_not_split_even_if_larger_than_any_document(spark):
    rows = collect_dicts(
        shard_documents(
            create_numbered_documents_df(spark, [f"{n:019}" for n in range(1001)] * 3),
            16,
        )
    )
    assert len({(row["text"], row["shard"]) for row in rows}) == 1001
    sizes = get_validated_shard_sizes(rows)
    assert all(
        abs(sizes[shard] - sizes.total() / 16) <= 3 * 20 + 1 for shard in range(16)
    )


def test_splitters_match_full_sort_within_tolerance(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PROBES_PER_PASS", 64)
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(0, 2**20, 20_000) ** 3)
    sizes = rng.integers(1, 50, 20_000)
    sizes = sizes[: len(keys)]
    table = pa.table({"text_key": keys, "id_key": np.zeros_like(keys), "size": sizes})
    splitters = find_splitters(
        spark.createDataFrame(table).repartition(3), 7, 1, tolerance=0.002
    )
    assert len(splitters) == 6
    for shard, ((key, _), rows_below) in enumerate(splitters, 1):
        assert rows_below == np.searchsorted(keys, key)
        assert (
            abs(sizes[:rows_below].sum() - shard * sizes.sum() / 7)
            <= 0.001 * sizes.sum() / 7 + 1
        )


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "no id"),
        *[(20, "again")] * 50,
        (21, "long " * 500_000),
    ]
    sharded_df = shard_documents(
        with_conflicting_columns(
            create_documents_df(spark, rows), "shard", "size", "cell", "text_key", "row"
        ),
        16,
    )
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "cell",
        "text_key",
        "row",
        "size",
        "shard",
        "slot",
    ]
    sharded_rows = collect_dicts(sharded_df)
    assert Counter((row["doc_id"], row["text"]) for row in sharded_rows) == Counter(
        rows
    )
    assert get_validated_shard_sizes(sharded_rows).total() == sum(
        len((text or "").encode()) + 1 for _, text in rows
    )
    assert shard_documents(create_numbered_documents_df(spark, []), 16).isEmpty()


def test_document_shards_query_uses_one_shuffle_and_no_python_udfs(
    spark, medium_shop, capsys
):
    sharded_df = document_shards(spark, medium_shop)
    sharded_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan

    rows = collect_dicts(sharded_df)
    assert_balanced(rows, 16)
    checksums = {
        row["doc_id"]: zlib.crc32(row["text"].encode())
        for row in read_rows(medium_shop, "documents")
    }
    assert sorted((row["doc_id"], row["text_crc32"]) for row in rows) == sorted(
        checksums.items()
    )
