"""Check win probabilities against known values and brute force, and sample frequencies against those probabilities."""

import math

import numpy as np
import pyarrow as pa
import pytest

from orderflow.functions.randomness import KeyedRandom
from orderflow.generation.draws import (
    customer_win_probabilities,
    sample_cities_by_population,
    sample_customers_by_rate,
    sample_items_by_price,
)
from orderflow.operators.sampling import build_indexed_pool, sample_uniform
from tests.support import (
    assert_frequencies,
    assert_uniform,
    to_multiset,
    collect_dicts,
    read_rows,
    read_shuffled_tables,
    collect_sorted_tuples,
)


def create_pool_df(spark, values):
    return spark.createDataFrame(pa.table({"key": range(len(values)), "value": values}))


def integrate_win_probabilities(density, survival):
    """Return each candidate's probability of having the lowest score.

    The density and survival functions are evaluated on a fine grid, with one column per candidate.
    """
    weights = (density / survival * survival.prod(axis=1, keepdims=True)).sum(axis=0)
    return weights / weights.sum()


def midpoints(upper_bound, num_bins=100_000):
    return ((np.arange(num_bins) + 0.5) * upper_bound / num_bins)[:, None]


def test_uniform_sampling_weights_values_by_frequency(spark):
    pool = build_indexed_pool(create_pool_df(spark, ["a", "a", "b"]), ["key"])
    sampled_df = sample_uniform(
        spark.range(30_000), pool, KeyedRandom(1, "draw", "id").uniform("pick")
    )
    assert_frequencies(
        (row["value"] for row in collect_dicts(sampled_df)), {"a": 2 / 3, "b": 1 / 3}
    )


def test_customers_are_sampled_by_order_rate(spark, medium_shop):
    result_df = sample_customers_by_rate(spark, medium_shop)
    rows = collect_dicts(result_df)
    rates = np.array([row["placed_orders_rate"] for row in rows])
    assert len(rows) == len(read_rows(medium_shop, "customer"))
    assert_uniform(rates, 100, 900)
    sampled_indices = [
        index for index, row in enumerate(rows) for _ in range(row["wins"])
    ]
    assert len(sampled_indices) == len(read_rows(medium_shop, "placed_order"))
    assert_frequencies(
        sampled_indices,
        dict(
            enumerate(
                integrate_win_probabilities(1 / rates, 1 - midpoints(20, 2000) / rates)
            )
        ),
    )
    assert to_multiset(result_df) == to_multiset(
        sample_customers_by_rate(spark, read_shuffled_tables(spark, medium_shop))
    )


def test_customer_win_probabilities_match_sample_frequencies(
    spark, awkward_shop, empty_shop
):
    ids, rates, probabilities = zip(
        *collect_sorted_tuples(customer_win_probabilities(spark, awkward_shop, seed=3))
    )
    sampled_ids, sampled_rates, win_counts = zip(
        *collect_sorted_tuples(sample_customers_by_rate(spark, awkward_shop, seed=3))
    )
    assert (ids, rates) == (sampled_ids, sampled_rates)
    assert sum(probabilities) == pytest.approx(1, abs=1e-9)
    simulated_winners = (
        np.array(rates) * np.random.default_rng(4).random((200_000, len(rates)))
    ).argmin(axis=1)
    assert_frequencies(simulated_winners.tolist(), dict(enumerate(probabilities)))
    assert_frequencies(
        np.repeat(range(len(win_counts)), win_counts).tolist(),
        dict(enumerate(probabilities)),
    )
    assert customer_win_probabilities(spark, empty_shop).isEmpty()


@pytest.mark.parametrize(
    "job",
    [sample_cities_by_population, sample_customers_by_rate, sample_items_by_price],
)
def test_empty_input_returns_empty_sample(spark, empty_shop, job):
    assert job(spark, empty_shop).isEmpty()
