"""Tests that draws generated from pool rows behave like independent samples and need no Spark shuffle."""

from itertools import product

import numpy as np
import pytest

from orderflow.operators import dealing
from orderflow.operators.dealing import with_draw_counts, generate_draws, permute_column
from tests.support import (
    assert_frequencies,
    to_multiset,
    count_shuffled_rows,
    collect_sorted_tuples,
)

WIN_PROBABILITIES = {10: 0.6, 11: 0.25, 12: 0.1, 13: 0.04, 14: 0.01}


def create_pool_df(spark, probabilities):
    return spark.createDataFrame(
        list(probabilities.items()), "key bigint, win_probability double"
    )


@pytest.fixture
def small_cells(monkeypatch):
    monkeypatch.setattr(dealing, "CELL_ROWS", 2)


@pytest.mark.parametrize("size", [1, 2, 1000, 1025])
def test_permute_column_produces_uncorrelated_permutation(spark, size):
    permuted_ids = [
        row.id
        for row in permute_column(spark.range(size), "id", size, seed=1).collect()
    ]
    assert sorted(permuted_ids) == list(range(size))
    assert size < 3 or abs(np.corrcoef(permuted_ids, range(size))[0, 1]) < 0.15


def test_draws_match_probabilities_and_are_independent(spark, small_cells):
    draws = collect_sorted_tuples(
        generate_draws(
            create_pool_df(spark, WIN_PROBABILITIES | {15: 0.0}), "key", 60_000, 1, "n"
        ).select("n", "key")
    )
    draw_ids, sampled_keys = zip(*draws)
    assert draw_ids == tuple(range(1, 60_001))
    for subset in (sampled_keys, sampled_keys[:3000], sampled_keys[::64]):
        assert_frequencies(subset, WIN_PROBABILITIES)
    joint_probabilities = {
        (a, b): WIN_PROBABILITIES[a] * WIN_PROBABILITIES[b]
        for a, b in product(WIN_PROBABILITIES, WIN_PROBABILITIES)
    }
    assert_frequencies(zip(sampled_keys[::2], sampled_keys[1::2]), joint_probabilities)
    assert_frequencies(
        zip(sampled_keys[:30_000], sampled_keys[::-1]), joint_probabilities
    )


def test_draw_counts_have_multinomial_variance(spark, monkeypatch):
    monkeypatch.setattr(dealing, "CELL_ROWS", 100)
    counts_df = with_draw_counts(
        create_pool_df(spark, dict.fromkeys(range(4000), 1 / 4000)),
        "key",
        4 * 10**12,
        seed=1,
    )
    draw_counts, offsets = np.array(
        collect_sorted_tuples(counts_df.select("wins_before", "wins"))
    ).T[::-1]
    assert (
        draw_counts.sum() == 4 * 10**12
        and (offsets == draw_counts.cumsum() - draw_counts).all()
    )
    assert draw_counts.var() == pytest.approx(10**9, rel=0.12)


def test_draws_depend_only_on_seed_and_pool_contents(
    spark, small_cells, like_a_cluster
):
    def collect_draws(df, seed):
        return to_multiset(generate_draws(df, "key", 500, seed, "n"))

    pool_df = create_pool_df(spark, WIN_PROBABILITIES)
    reordered_df = create_pool_df(
        spark, dict(reversed(WIN_PROBABILITIES.items()))
    ).repartition(7)
    assert (
        collect_draws(pool_df, 1)
        == collect_draws(reordered_df, 1)
        != collect_draws(pool_df, 2)
    )


def test_draws_are_balanced_across_partitions_without_being_shuffled(
    spark, like_a_cluster
):
    draws_df = generate_draws(
        create_pool_df(spark, WIN_PROBABILITIES), "key", 2_000_000, 1, "n"
    ).selectExpr("spark_partition_id() AS task", "n")
    partition_counts_df = draws_df.groupBy("task").agg({"n": "count"})
    assert count_shuffled_rows(partition_counts_df) < 1_000
    assert (
        max(row_count for _, row_count in partition_counts_df.collect())
        < 2 * 2_000_000 / partition_counts_df.count()
    )


def test_empty_pool_or_zero_draws_returns_no_rows(spark):
    assert generate_draws(create_pool_df(spark, {}), "key", 5, 1, "n").isEmpty()
    assert generate_draws(
        create_pool_df(spark, WIN_PROBABILITIES), "key", 0, 1, "n"
    ).isEmpty()
    with pytest.raises(ValueError, match="-1 draws"):
        with_draw_counts(create_pool_df(spark, WIN_PROBABILITIES), "key", -1, 1)
