"""Tests that count-based quantiles of pairwise differences match a brute-force sort of all pairs."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from orderflow.operators import differences
from orderflow.operators.differences import difference_quantiles
from tests.support import collect_sorted_tuples

QUANTILES = {"least": 0, "low": 0.07, "median": 0.5, "high": 0.99, "greatest": 1}


def create_start_and_end_dfs(spark, key_specs):
    """Build the start and end DataFrames from one (group, starts, ends) tuple per key."""

    def create_df(index, column_name):
        sizes = [len(spec[index]) for spec in key_specs]
        values = np.concatenate([np.array(spec[index], np.int64) for spec in key_specs])
        keys = np.arange(len(key_specs)).repeat(sizes)
        groups = np.repeat([group for group, *_ in key_specs], sizes)
        return spark.createDataFrame(
            pa.table({"key": keys, "group": groups, column_name: values})
        )

    return create_df(1, "start").drop("group"), create_df(2, "end")


def test_small_blocks_ties_and_negative_differences(spark, monkeypatch, like_a_cluster):
    monkeypatch.setattr(differences, "BLOCK_VALUES", 40)
    random_ints = np.random.default_rng(1).integers
    sizes = [
        (1, 1),
        (0, 30),
        (30, 0),
        (16, 200),
        (200, 3),
        (17, 17),
        (150, 90),
        (41, 80),
    ]
    spans = [1, 5, 10**4, 10**9]
    key_specs = [
        (group, random_ints(0, span, m), random_ints(0, span, n))
        for group, span in enumerate(spans)
        for m, n in sizes
    ]
    key_specs += [(7, [5], [-3]), (8, [], [1])]

    expected = []
    for group in (*range(len(spans)), 7):
        diffs_per_key = [
            np.subtract.outer(ends, starts).ravel()
            for key_group, starts, ends in key_specs
            if key_group == group
        ]
        sorted_diffs = np.sort(np.concatenate(diffs_per_key))
        ranks = [
            max(math.ceil(Fraction(str(quantile)) * len(sorted_diffs)), 1)
            for quantile in QUANTILES.values()
        ]
        expected.append(
            (group, len(sorted_diffs), *(sorted_diffs[rank - 1] for rank in ranks))
        )
    assert (
        collect_sorted_tuples(
            difference_quantiles(*create_start_and_end_dfs(spark, key_specs), QUANTILES)
        )
        == expected
    )


def test_scales_to_ten_billion_pairs_without_materializing_them(spark):
    rng = np.random.default_rng(2)
    starts = rng.integers(0, 10**9, 10**5)
    ends = np.sort(rng.integers(0, 10**5, 10**5) ** 2)
    ((_, pair_count, median),) = collect_sorted_tuples(
        difference_quantiles(
            *create_start_and_end_dfs(spark, [(0, starts, ends)]), {"median": 0.5}
        )
    )
    count_below, count_at_or_below = (
        np.searchsorted(ends, starts + median, side).sum() for side in ("left", "right")
    )
    assert pair_count == 10**10 and count_below < pair_count // 2 <= count_at_or_below


def test_returns_no_rows_without_pairs_and_rejects_out_of_range_quantiles(spark):
    starts_df, ends_df = create_start_and_end_dfs(spark, [(0, [1], [])])
    assert difference_quantiles(starts_df, ends_df, QUANTILES).isEmpty()
    with pytest.raises(ValueError, match="between 0 and 1"):
        difference_quantiles(starts_df, ends_df, {"percent": 50})
