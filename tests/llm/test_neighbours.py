"""Test approximate nearest neighbour search against brute force."""

import math
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from orderflow.llm import neighbours
from orderflow.llm.neighbours import (
    SearchMetrics,
    build_index,
    find_nearest_neighbours,
    search_vectors,
    prune_candidate_pairs,
)
from orderflow.llm.queries import embedding_neighbours
from orderflow.sources.scratch import materialize
from tests.llm.support import with_conflicting_columns
from tests.support import read_rows, collect_sorted_tuples

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def create_vectors_df(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(VECTOR_SCHEMA.names, row)) for row in rows], VECTOR_SCHEMA
        )
    )


def compute_recall(result_df, matrix, query_ids):
    """Validate ranks and scores, then return recall@10 against the exact nearest neighbours."""
    results_by_query, hits = defaultdict(list), 0
    for query_id, rank, vec_id, score in result_df.collect():
        results_by_query[query_id].append((score, vec_id, rank))
    assert sorted(results_by_query) == list(query_ids)
    for query_id, rows in results_by_query.items():
        scores, vec_ids, ranks = map(list, zip(*sorted(rows)))
        distances = np.linalg.norm(matrix.astype(float) - matrix[query_id], axis=1)
        distances[query_id] = math.inf
        assert ranks == list(range(1, 11)) and scores == pytest.approx(
            distances[vec_ids], rel=1e-14
        )
        hits += len(set(vec_ids) & set(np.argsort(distances, kind="stable")[:10]))
    return hits / 10 / len(results_by_query)


def test_prunes_distant_candidates_early_with_few_false_negatives():
    points = np.random.default_rng(1).normal(size=(2100, 70))
    queries, candidates = points[:100], points[100:]
    distances = np.linalg.norm(queries[:, None] - candidates, axis=2)
    radii = np.sort(distances, axis=1)[:, 9]
    blocks = np.split(candidates.astype(np.float32), range(16, 70, 16), axis=1)
    query_idx, candidate_idx = prune_candidate_pairs(queries, radii, blocks)
    assert (
        995
        <= (distances[query_idx, candidate_idx] <= radii[query_idx]).sum()
        <= len(query_idx)
        < 1010
    )

    # This candidate is pruned on its first block alone, even though its full distance is within the radius.
    skewed_blocks = [np.ones((1, 16), np.float32), np.zeros((1, 54), np.float32)]
    assert not len(
        prune_candidate_pairs(np.zeros((1, 70)), np.array([4.5]), skewed_blocks)[0]
    )


def test_sharded_search_handles_clustered_and_duplicate_vectors(
    spark, monkeypatch, like_a_cluster
):
    monkeypatch.setattr(neighbours, "SHARD_VALUES", 3000)
    rng = np.random.default_rng(1)
    matrix = (
        1000
        + 3 * rng.normal(size=(20, 40)).repeat(150, axis=0)
        + rng.normal(size=(3000, 40))
    ).astype("f4")
    matrix[::3] = matrix[0]
    vectors_df = create_vectors_df(spark, enumerate(matrix)).repartition(3)
    index = build_index(vectors_df)
    assert index.sizes.sum() == 3000 and index.probes < len(index.sizes) / 2
    assert index.shards.selectExpr("max(size(vec_ids))").first()[0] < 150
    assert (
        compute_recall(
            find_nearest_neighbours(index, vectors_df.filter("vec_id % 10 = 0")),
            matrix,
            range(0, 3000, 10),
        )
        >= 0.93
    )


def run_search(vectors_df, index, stride):
    """Query every `stride`-th vector; return the materialized result and mean pairs scanned and measured per query."""
    metrics = SearchMetrics(
        *(vectors_df.sparkSession.sparkContext.accumulator(0) for _ in range(2))
    )
    queries_df = vectors_df.filter(f"vec_id % {stride} = 0")
    result_df = materialize(
        find_nearest_neighbours(index, queries_df, work=metrics), "neighbours"
    )
    return (
        result_df,
        metrics.scanned.value / queries_df.count(),
        metrics.measured.value / queries_df.count(),
    )


def test_prunes_candidates_within_single_probed_list(spark):
    matrix = np.random.default_rng(1).normal(size=(2000, 48)).astype("f4")
    vectors_df = create_vectors_df(spark, enumerate(matrix))
    _, scanned, measured = run_search(
        vectors_df, replace(build_index(vectors_df), probes=1), 20
    )
    assert scanned < 2000 / 20 and measured < 0.75 * scanned


def test_list_count_scales_beyond_sample_and_query_cost_is_sublinear(spark):
    rng = np.random.default_rng(1)
    scanned_by_size = {}
    for size in (2_500, 40_000):
        matrix = (rng.uniform(size=(size, 3)) @ rng.normal(size=(3, 24))).astype("f4")
        vectors_df = create_vectors_df(spark, enumerate(matrix))
        index = build_index(vectors_df, sample_size=640)
        assert len(index.quantizer.regions) == 20 and len(index.sizes) == pytest.approx(
            math.sqrt(size), rel=0.15
        )
        result_df, scanned_by_size[size], _ = run_search(vectors_df, index, size // 100)
        assert (
            index.sizes.sum() == size
            and compute_recall(result_df, matrix, range(0, size, size // 100)) >= 0.9
        )
    assert scanned_by_size[40_000] < 6 * scanned_by_size[2_500]


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    rng = np.random.default_rng(1)
    vectors_4d = rng.normal(size=(100, 4)).astype("f4")
    vectors_8d = rng.normal(size=(150, 8)).astype("f4")
    vectors_df = create_vectors_df(spark, enumerate([*vectors_4d, *vectors_8d]))
    result_df = search_vectors(vectors_df, vectors_df.filter("vec_id % 50 = 0"))
    assert (
        compute_recall(result_df.filter("query_id < 100"), vectors_4d, [0, 50]) >= 0.9
    )
    assert result_df.filter("query_id >= 100 AND vec_id >= 100").count() == 30
    with pytest.raises(ValueError, match="of 4 and of 8 dimensions"):
        build_index(vectors_df)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 2, 3],
    ]
    valid_rows = [
        (1, [1, 1]),
        (4, [1, 0]),
        (3, [0, 1]),
        (3, [0, 1]),
        (2, [2.0**127, 1]),
    ]
    vectors_df = with_conflicting_columns(
        create_vectors_df(
            spark, [*valid_rows, (None, [1, 1]), *enumerate(invalid_vectors, 10)]
        ),
        "list",
        "score",
        "rank",
    )
    results = collect_sorted_tuples(
        search_vectors(
            vectors_df, vectors_df.filter("vec_id NOT IN (2, 4) OR vec_id IS NULL")
        )
    )
    assert [row[:3] for row in results] == [
        (1, 1, 3),
        (1, 2, 3),
        (1, 3, 4),
        (1, 4, 2),
        (3, 1, 1),
        (3, 2, 4),
        (3, 3, 2),
    ]
    assert [row[3] for row in results] == pytest.approx(
        [1, 1, 1, 2.0**127, 1, math.sqrt(2), 2.0**127]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_returns_empty_without_candidates(spark, rows):
    assert search_vectors(
        create_vectors_df(spark, rows), create_vectors_df(spark, rows)
    ).isEmpty()


def test_query_meets_recall_threshold(spark, large_shop):
    rows = sorted(read_rows(large_shop, "embeddings"), key=lambda row: row["vec_id"])
    matrix = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(
            embedding_neighbours(spark, large_shop), matrix, range(0, len(rows), 100)
        )
        >= 0.9
    )
