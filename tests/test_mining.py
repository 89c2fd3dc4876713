"""Tests for graph and basket operators against brute-force reference implementations."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from orderflow.mining.baskets import frequent_baskets, item_copurchase_rank
from orderflow.mining.replacements import suggest_replacements
from orderflow.operators import components
from orderflow.operators.baskets import (
    Baskets,
    PairCountMatrix,
    group_support,
    weighted_degrees,
)
from orderflow.operators.components import connected_components, partition_edges
from orderflow.operators.cooccurrence import neighbour_counts, pair_counts
from orderflow.operators.joins import union_all
from orderflow.operators.pagerank import page_rank
from orderflow.session import session_settings
from tests.support import (
    LARGE_SCALE_CONF,
    to_multiset,
    collect_dicts,
    read_rows,
    write_export,
)


def baskets_to_order_lines(baskets):
    return [
        {"placed_order_id": order_id, "item_id": item}
        for order_id, basket in enumerate(baskets)
        for item in basket
    ]


def read_baskets(export_dir):
    baskets = defaultdict(set)
    for line in read_rows(export_dir, "order_item"):
        if line["quantity"] > 0:
            baskets[line["placed_order_id"]].add(line["item_id"])
    return list(baskets.values())


def test_partition_edges_bounds_partition_size_under_skew(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 2_000)
    edges_df = partition_edges(
        spark.range(60_000).selectExpr("0L AS source", "id AS target")
    )
    assert (
        edges_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1.3 * 2_000
    )


def test_connected_components_handles_chains_stars_and_self_loops(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 900)
    shuffled_nodes = random.Random(1).sample(range(3000), 3000)
    expected = [
        shuffled_nodes,
        list(range(10_000, 12_000)),
        list(range(-2000, 0)),
        [2**62, -(2**62)],
        [7777],
    ]
    star_edges = [(-1000, leaf) for leaf in expected[2]]
    edges = [
        *pairwise(expected[0]),
        *pairwise(expected[1]),
        *star_edges,
        tuple(expected[3]),
        (7777, 7777),
    ]
    sources, targets = zip(*edges, *edges[:50])
    nodes_by_root = defaultdict(list)
    for row in collect_dicts(
        connected_components(
            spark.createDataFrame(pa.table({"source": sources, "target": targets}))
        )
    ):
        nodes_by_root[row["root"]].append(row["node"])
    assert sorted(map(sorted, nodes_by_root.values())) == sorted(map(sorted, expected))
    assert all(root in nodes for root, nodes in nodes_by_root.items())


@pytest.fixture(scope="module")
def mixed_baskets(spark):
    rng = random.Random(2)
    baskets = [
        rng.sample(range(60), size)
        for size in [1, 2, 3, 5] * 20 + [7, 7, 9, 20, 45, 60]
    ] + [[99], [70, 71]]
    members = pa.Table.from_pylist(baskets_to_order_lines(baskets)).rename_columns(
        ["basket", "item"]
    )
    return baskets, spark.createDataFrame(members)


@pytest.mark.parametrize("min_count, bulk_size", [(1, 6), (3, 6), (3, 1), (3, 100)])
def test_pair_counts_are_exact_with_bulk_baskets(mixed_baskets, min_count, bulk_size):
    baskets, members_df = mixed_baskets
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = Counter(
        (*pair, count) for pair, count in counts.items() if count >= min_count
    )
    assert (
        to_multiset(pair_counts(Baskets(members_df, bulk_size), min_count)) == expected
    )


@pytest.mark.parametrize("bulk_size", [1, 6, 50, 100])
def test_neighbour_counts_are_exact_with_bulk_baskets(mixed_baskets, bulk_size):
    baskets, members_df = mixed_baskets
    baskets, members_df = baskets[:85] + baskets[86:], members_df.filter("basket <> 85")
    expected = Counter(
        item
        for item, _ in {pair for basket in baskets for pair in permutations(basket, 2)}
    )
    assert to_multiset(neighbour_counts(Baskets(members_df, bulk_size))) == Counter(
        expected.items()
    )


@pytest.mark.parametrize("bulk_size", [1, 12, 200])
def test_basket_aggregates_are_unaffected_by_duplicates_and_bulk_size(
    spark, mixed_baskets, bulk_size
):
    baskets, members_df = mixed_baskets
    spark_baskets = Baskets(members_df.union(members_df), bulk_size)
    assert spark_baskets.count() == len(baskets)
    assert to_multiset(spark_baskets.members()) == to_multiset(members_df)
    expected_product = {
        item: sum(sum(items) - item for items in baskets if item in items)
        for basket in baskets
        for item in basket
    }
    vector_df = spark.range(100).selectExpr("id AS item", "id AS value")
    for small_vectors in (False, True):
        assert to_multiset(
            PairCountMatrix(spark_baskets, small_vectors).times(vector_df)
        ) == Counter(expected_product.items())
    expected_degrees = {
        item: sum(len(items) - 1 for items in baskets if item in items)
        for item in expected_product
    }
    assert to_multiset(weighted_degrees(spark_baskets)) == Counter(
        expected_degrees.items()
    )
    expected_support = Counter(
        group
        for basket in baskets
        for group in {group_id for item in basket for group_id in divmod(item, 7)}
    )
    groups_df = spark.range(100).selectExpr(
        "id AS item", "array(id DIV 7, id % 7) AS groups"
    )
    assert to_multiset(group_support(spark_baskets, groups_df)) == Counter(
        expected_support.items()
    )


def test_large_basket_avoids_pair_explosion(spark):
    large_basket_df = spark.range(300_000).selectExpr("-1L AS basket", "id AS item")
    baskets = Baskets(
        large_basket_df.union(
            spark.range(4).selectExpr("id DIV 2 AS basket", "id % 2 AS item")
        )
    )
    assert to_multiset(pair_counts(baskets, 3)) == {(0, 1, 3): 1}
    assert to_multiset(neighbour_counts(baskets).select("neighbour_count")) == {
        (299_999,): 300_000
    }


def test_overlapping_large_baskets_avoid_pair_explosion(spark):
    item_ranges = [(0, 200_000), (0, 200_000), (100_000, 250_000), (240_000, 300_000)]
    large_basket_dfs = [
        spark.range(*bounds).selectExpr(f"{n}L AS basket", "id AS item")
        for n, bounds in enumerate(item_ranges)
    ]
    small_basket_df = spark.createDataFrame(
        [(9, 0), (9, 1), (9, 299_999)], "basket bigint, item bigint"
    )
    counts_df = (
        neighbour_counts(Baskets(union_all([*large_basket_dfs, small_basket_df])))
        .groupBy("neighbour_count")
        .count()
    )
    expected = {
        199_999: 99_998 + 10_000,
        200_000: 2,
        249_999: 100_000,
        149_999: 40_000,
        59_999: 49_999,
        60_001: 1,
    }
    assert dict(counts_df.collect()) == expected


def test_large_basket_counts_toward_frequent_itemsets(spark, tmp_path):
    baskets = [
        range(1500),
        *[range(start, start + 3) for start in range(0, 1500, 3) for _ in range(9)],
    ]
    itemsets_df = frequent_baskets(
        spark, write_export(tmp_path, {"order_item": baskets_to_order_lines(baskets)})
    )
    assert to_multiset(itemsets_df.select("set_size", "basket_count")) == {
        (1, 10): 1500,
        (2, 10): 1500,
        (3, 10): 500,
    }


def test_copurchase_rank_matches_exact_solution(
    spark, awkward_shop, medium_shop, tmp_path
):
    slow_mixing_baskets = [
        *pairwise(range(15)),
        *[(100, leaf) for leaf in range(101, 140)],
        (200,),
        (201,),
        (300, 301, 301),
    ]
    for shop in (
        awkward_shop,
        medium_shop,
        write_export(
            tmp_path, {"order_item": baskets_to_order_lines(slow_mixing_baskets)}
        ),
    ):
        baskets = read_baskets(shop)
        item_index = {item: i for i, item in enumerate(sorted(set().union(*baskets)))}
        weights = np.zeros((len(item_index), len(item_index)))
        for basket in baskets:
            for a, b in permutations(basket, 2):
                weights[item_index[a], item_index[b]] += 1
        transitions = weights + (weights.sum(axis=0) == 0)
        teleport_vector = np.full(len(item_index), 0.15 / len(item_index))
        expected_scores = np.linalg.solve(
            np.eye(len(item_index)) - 0.85 * transitions / transitions.sum(axis=0),
            teleport_vector,
        )

        rows = sorted(
            collect_dicts(item_copurchase_rank(spark, shop)),
            key=lambda row: row["item_id"],
        )
        assert [(row["item_id"], row["neighbour_count"]) for row in rows] == list(
            zip(item_index, (weights > 0).sum(axis=0))
        )
        assert [row["score"] for row in rows] == pytest.approx(
            expected_scores, rel=1e-4
        )


def test_replacements_prefer_same_product_at_similar_price(spark, tmp_path):
    items = [
        {"item_name": "Green tea Acme", "price": 4},
        {"item_name": "Black TEA Bolt", "price": 5},
        {"item_name": "White tea Crest", "price": 9},
        {"item_name": "Iced tea Dune", "price": 4, "unit_id": 2},
        {"item_name": "Unsold tea Echo", "price": 4},
        *[{"item_name": f"Filler{n} Acme", "price": 4} for n in range(20)],
    ]
    baskets = [[item] for item in range(1, len(items) + 1) if item != 5]
    shop = write_export(
        tmp_path, {"item": items, "order_item": baskets_to_order_lines(baskets)}
    )
    rows = collect_dicts(suggest_replacements(spark, shop, k=2))
    replacements = {
        (row["item_id"], row["replacement_rank"]): (
            row["replacement_id"],
            row["shared_word"],
        )
        for row in rows
    }
    assert [replacements[1, 1], replacements[1, 2], replacements[5, 1]] == [
        (2, "tea"),
        (3, "tea"),
        (1, "tea"),
    ]
    assert not [
        row for row in rows if row["replacement_id"] in (4, 5) or row["item_id"] == 4
    ]


def test_replacement_scores_match_brute_force_top_k(spark, medium_shop):
    items = {item["id"]: item for item in read_rows(medium_shop, "item")}
    baskets = read_baskets(medium_shop)
    tokens = {
        item_id: {"", *re.findall("(?:[^\\W_]|[̀-ͯ])+", item["item_name"].lower())}
        for item_id, item in items.items()
    }
    blocking_keys = {
        item_id: {(item["unit_id"], token) for token in tokens[item_id]}
        for item_id, item in items.items()
    }
    block_sizes = Counter(key for keys in blocking_keys.values() for key in keys)
    basket_keys = [
        [key for item in basket & set(items) for key in blocking_keys[item]]
        for basket in baskets
    ]
    purchase_counts, basket_counts = (
        Counter(key for keys in basket_keys for key in container(keys))
        for container in (list, set)
    )
    token_counts = Counter(
        token for item_tokens in tokens.values() for token in item_tokens
    )

    def compute_block_weight(key):
        idf = math.log1p(len(items) / block_sizes[key]) / math.log1p(len(items))
        return (
            idf
            * block_sizes[key]
            / token_counts[key[1]]
            * basket_counts[key]
            / purchase_counts[key]
        )

    def score_pair(a, b):
        low, high = sorted(float(items[item_id]["price"]) for item_id in (a, b))
        return max(map(compute_block_weight, blocking_keys[a] & blocking_keys[b])) * (
            1 - (high - low) / (high + low) / 4
        )

    actual_scores = defaultdict(list)
    for row in sorted(
        collect_dicts(suggest_replacements(spark, medium_shop)),
        key=lambda row: row["replacement_rank"],
    ):
        assert row["score"] == pytest.approx(
            score_pair(row["item_id"], row["replacement_id"]), abs=1e-5
        )
        actual_scores[row["item_id"]].append(row["score"])
    sold_ids = set().union(*baskets) & set(items)
    for a in items:
        expected_scores = sorted(
            (
                score_pair(a, b)
                for b in sold_ids - {a}
                if blocking_keys[a] & blocking_keys[b]
            ),
            reverse=True,
        )[:3]
        assert actual_scores[a] == pytest.approx(expected_scores, abs=1e-5)


def test_top_replacement_is_usually_same_product_from_another_brand(spark, large_shop):
    # Ground truth not given to the job: the first two words of each name are the product, the rest is the brand.
    items = read_rows(large_shop, "item")
    product_keys = {
        item["id"]: (item["unit_id"], *item["item_name"].lower().split()[:2])
        for item in items
    }
    sold_ids = set().union(*read_baskets(large_shop)) & set(product_keys)
    candidate_counts = Counter(product_keys[item] for item in sold_ids)
    top_replacements = collect_dicts(suggest_replacements(spark, large_shop, k=1))
    matchable_rows = [
        row
        for row in top_replacements
        if candidate_counts[product_keys[row["item_id"]]] > (row["item_id"] in sold_ids)
    ]
    assert sum(
        product_keys[row["item_id"]] == product_keys[row["replacement_id"]]
        for row in matchable_rows
    ) > 0.85 * len(matchable_rows)


@pytest.mark.parametrize("job", [item_copurchase_rank, suggest_replacements])
def test_empty_input_returns_no_rows(spark, empty_shop, job):
    assert job(spark, empty_shop).isEmpty()


def test_matrix_product_shuffles_members_once(
    spark, mixed_baskets, like_a_cluster, capsys
):
    _, members_df = mixed_baskets
    baskets = Baskets(members_df.union(members_df.selectExpr("basket", "98L AS item")))
    product_df = PairCountMatrix(baskets).times(
        spark.range(100).selectExpr("id AS item", "1D AS value")
    )
    product_df.explain()
    shuffles = re.findall(
        r"Exchange hashpartitioning\((\w+)#\d+L?, (_salt)?", capsys.readouterr().out
    )
    # Expect one shuffle each for the partial sums, the basket members and the vector.
    assert shuffles == [("item", ""), ("basket", ""), ("item", "_salt")]
    assert to_multiset(product_df) == to_multiset(weighted_degrees(baskets))


def test_matrix_product_with_small_vector_does_not_shuffle_members(
    spark, mixed_baskets, like_a_cluster, capsys
):
    matrix = PairCountMatrix(Baskets(mixed_baskets[1]), small_vectors=True)
    matrix.times(spark.range(100).selectExpr("id AS item", "1D AS value")).explain()
    assert re.findall(
        r"Exchange hashpartitioning\((\w+)#", capsys.readouterr().out
    ) == ["item"]


def test_page_rank_is_unchanged_when_catalog_is_too_large_to_broadcast(
    spark, mixed_baskets
):
    baskets = Baskets(mixed_baskets[1])
    expected = dict(page_rank(baskets).collect())
    with session_settings(spark, LARGE_SCALE_CONF):
        assert dict(page_rank(baskets).collect()) == pytest.approx(expected)


def test_page_rank_retains_only_final_checkpoint(spark, small_shop):
    def count_checkpoints(prefix):
        return len(
            list(Path(spark.conf.get("spark.checkpoint.dir")).glob(f"*/{prefix}-*"))
        )

    rank_checkpoints = count_checkpoints("page-rank")
    member_checkpoints = count_checkpoints("basket-members")
    assert item_copurchase_rank(spark, small_shop).count()
    assert (count_checkpoints("page-rank"), count_checkpoints("basket-members")) == (
        rank_checkpoints + 1,
        member_checkpoints,
    )
