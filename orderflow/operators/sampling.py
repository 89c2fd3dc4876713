"""Sampling joins: each row of `draws` is joined to one row sampled from `pool`, with replacement.

`rand` is a uniform random column in [0, 1) over `draws`, usually from `KeyedRandom`. Each draw is one
equi-join lookup, so both tables may be of any size. An empty pool yields no rows unless stated otherwise.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, least, length, lit, rint

from orderflow.operators.chances import (
    CHANCE,
    penalized_chances,
    scaled_max_chances,
    scaled_min_chances,
)
from orderflow.operators.numbering import Ordering, number_rows, running_totals

# Takes the draws and their uniform random column.
WeightedSampler = Callable[[DataFrame, Column], DataFrame]

POSITION_COLUMN = "position"

# Probabilities are scaled to integer weights totalling 2^50. Lookup slots are at most 2^38 wide: 1/4,096 of the draws.
TICKET_BITS = 50
MAX_SLOT_BITS = 38


def build_indexed_pool(df: DataFrame, order_by: Ordering) -> DataFrame:
    """Index `df` for `sample_uniform`. Sampling is deterministic for a given seed if `order_by` has no ties."""
    return number_rows(df, order_by, POSITION_COLUMN)


def sample_uniform(
    draws: DataFrame, pool: DataFrame, rand: Column, pool_size: int | None = None
) -> DataFrame:
    """Sample uniformly from a `build_indexed_pool` result of `pool_size` rows, if known. An empty pool yields nulls."""
    indexed = draws.withColumn(
        POSITION_COLUMN,
        _random_index(rand, pool.count() if pool_size is None else pool_size) + 1,
    )
    return indexed.join(pool, POSITION_COLUMN, "left").drop(POSITION_COLUMN)


def sample_scaled_max(
    draws: DataFrame, pool: DataFrame, key: Ordering, weight_col: str, rand: Column
) -> DataFrame:
    """Sample as if by argmax of `weight_col` x U. More skewed than proportional: 2:1 weights give 3:1 odds."""
    return sample_weighted(draws, scaled_max_chances(pool, weight_col), key, rand)


def sample_scaled_min(
    draws: DataFrame, pool: DataFrame, key: Ordering, rate_col: str, rand: Column
) -> DataFrame:
    """Sample as if by argmin of `rate_col` x U, so rows with a low rate are selected more often."""
    return sample_weighted(draws, scaled_min_chances(pool, rate_col), key, rand)


def sample_penalized(
    draws: DataFrame,
    pool: DataFrame,
    key: Ordering,
    value_col: str,
    penalty: float,
    rand: Column,
) -> DataFrame:
    """Sample as if by argmin of U + `penalty` x `value_col`. The bias grows with the pool size."""
    return sample_weighted(
        draws, penalized_chances(pool, value_col, penalty), key, rand
    )


def sample_weighted(
    draws: DataFrame, pool: DataFrame, key: Ordering, rand: Column
) -> DataFrame:
    """Sample pool rows according to their `win_probability`. `key` must uniquely identify them."""
    return build_weighted_sampler(pool, key)(draws, rand)


def build_weighted_sampler(pool: DataFrame, key: Ordering) -> WeightedSampler:
    """Build the sampler used by `sample_weighted`, so the pool can be prepared before the draws are known.

    Each row gets an integer range proportional to its probability, and each draw samples a point. Both
    are binned into slots, which turns the range join into an equi-join (a guide table).

    Rows are sorted by the bit length of their integer weight, and slots are about as wide as the
    ranges they overlap. A slot therefore holds at most three rows, however many have a tiny
    probability, and the draws of a high-probability row are spread over many slots.
    """
    ranges = _build_cumulative_ranges(pool, key)
    slots = ranges.selectExpr(
        "*",
        "explode(sequence(shiftright(_start, _bits), shiftright(_end - 1, _bits))) AS _slot",
    )
    # Collects one row per slot width.
    weights_by_bits = sorted(ranges.groupBy("_bits").sum("_tickets").collect())
    return lambda draws, rand: (
        _with_sample_point(draws, weights_by_bits, rand)
        .join(slots, ["_bits", "_slot"])
        .filter("_start <= _ticket AND _ticket < _end")
        .drop("_bits", "_slot", "_ticket", "_tickets", "_start", "_end")
    )


def _build_cumulative_ranges(pool: DataFrame, key: Ordering) -> DataFrame:
    """Return rows with a positive weight (`_tickets`), their range [`_start`, `_end`) and log2 slot width (`_bits`)."""
    weighted = (
        pool.withColumn("_tickets", rint(col(CHANCE) * 2.0**TICKET_BITS).cast("bigint"))
        .filter("_tickets > 0")
        .withColumn("_bits", least(length(F.bin("_tickets")), lit(MAX_SLOT_BITS)))
        .drop(CHANCE)
    )
    ranges = running_totals(weighted, ["_bits", *key], {"_end": col("_tickets")})
    return ranges.withColumn("_start", col("_end") - col("_tickets"))


def _with_sample_point(
    draws: DataFrame, weights_by_bits: list[tuple[int, int]], rand: Column
) -> DataFrame:
    """Add each draw's sample point (`_ticket`) and its join keys, `_bits` and `_slot`."""
    total_weight, when_clauses = 0, []
    for bits, weight in weights_by_bits:
        total_weight += weight
        when_clauses.append(f"WHEN _ticket < {total_weight} THEN {bits}")
    return (
        draws.withColumn("_ticket", _random_index(rand, total_weight))
        .withColumn(
            "_bits",
            expr(f"CASE {' '.join(when_clauses)} ELSE 0 END" if when_clauses else "0"),
        )
        .withColumn("_slot", expr("shiftright(_ticket, _bits)"))
    )


def _random_index(rand: Column, size: int) -> Column:
    """Return an integer in [0, `size`). It is non-nullable so Spark does not re-evaluate it in a pre-join null filter."""
    return coalesce(floor(rand * size), lit(0))
