"""Weighted sampling with replacement that avoids shuffling the draws.

A sampling join shuffles every draw to the row it selects. When the draws are just the numbers 1 to n, it is
cheaper to generate them from the pool. Per-row draw counts are multinomial and can be sampled in two stages:
first across hash buckets of the pool, then across the rows in each bucket. Each row then generates its draws
locally. A random permutation assigns the draw numbers, which restores independence.
"""

import hashlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, pmod, rint, xxhash64

from orderflow.operators.chances import CHANCE
from orderflow.operators.numbering import task_count
from orderflow.operators.sampling import TICKET_BITS

# Target rows per hash bucket. The driver samples one total per bucket, and a single task samples its per-row counts.
CELL_ROWS = 100_000
# A heavily weighted row's draws are split into chunks of this size so they can be distributed across tasks.
DRAWS_PER_RUN = 2**12
# The permutation preserves the distance between two numbers with probability 2^-SWAP_ROUNDS.
SWAP_ROUNDS = 24


def with_draw_counts(pool: DataFrame, key: str, num_draws: int, seed: int) -> DataFrame:
    """Allocate `num_draws` by win_probability, adding each row's count (wins) and cumulative offset (wins_before).

    `key` must uniquely identify the rows. The result depends only on the seed and the pool's contents.
    """
    if num_draws < 0:
        raise ValueError(f"Cannot make {num_draws} draws")
    num_buckets = pool.count() // CELL_ROWS + 1
    weight = rint(col(CHANCE) * 2.0**TICKET_BITS).cast("bigint")
    weighted_df = pool.withColumns(
        {"_cell": pmod(xxhash64(key), lit(num_buckets)), "_tickets": weight}
    ).drop(CHANCE)
    bucket_weights = (
        dict(weighted_df.groupBy("_cell").sum("_tickets").collect())
        if num_buckets > 1
        else {0: 1}
    )
    entropy = _derive_entropy(seed, "wins")

    def sample_counts(total: int, weights: np.ndarray, stream: int) -> np.ndarray:
        # Exclude zero weights, because the last category absorbs any rounding remainder.
        counts = np.zeros(len(weights), np.int64)
        has_weight = weights > 0
        if has_weight.any():
            probabilities = weights[has_weight] / weights.sum()
            counts[has_weight] = np.random.RandomState([*entropy, stream]).multinomial(
                total, probabilities
            )
        return counts

    bucket_counts = sample_counts(
        num_draws,
        np.array([bucket_weights.get(i, 0) for i in range(num_buckets)]),
        num_buckets,
    ).tolist()
    bucket_offsets = list(accumulate(bucket_counts, initial=0))

    def sample_bucket(table: pa.Table) -> pa.Table:
        table, bucket = table.sort_by(key), table["_cell"][0].as_py()
        counts = sample_counts(
            bucket_counts[bucket], table["_tickets"].to_numpy(), bucket
        )
        table = table.drop_columns(["_cell", "_tickets"]).append_column(
            "wins", pa.array(counts)
        )
        return table.append_column(
            "wins_before", pa.array(bucket_offsets[bucket] + np.cumsum(counts) - counts)
        )

    schema = (
        weighted_df.drop("_cell", "_tickets")
        .schema.add("wins", "long")
        .add("wins_before", "long")
    )
    return weighted_df.groupBy("_cell").applyInArrow(sample_bucket, schema)


def generate_draws(
    pool: DataFrame, key: str, num_draws: int, seed: int, name: str
) -> DataFrame:
    """Return one sampled pool row per draw, numbered from 1 to `num_draws` in the column `name`.

    Only the pool is shuffled. An empty pool produces no rows.
    """
    chunks = (
        with_draw_counts(pool, key, num_draws, seed)
        .filter("wins > 0")
        .selectExpr(
            "*",
            f"explode(sequence(wins_before, wins_before + wins - 1, {DRAWS_PER_RUN})) AS _first",
        )
        .repartition(task_count(pool.sparkSession, num_draws), "_first")
    )
    indices = expr(
        f"sequence(_first, least(_first + {DRAWS_PER_RUN}, wins_before + wins) - 1)"
    )
    draws = permute_column(
        chunks.withColumn(name, explode(indices)).drop("wins", "wins_before", "_first"),
        name,
        num_draws,
        seed,
    )
    return draws.withColumn(name, col(name) + 1)


def permute_column(df: DataFrame, name: str, size: int, seed: int) -> DataFrame:
    """Apply a random permutation of the integers in [0, `size`) to the column `name`, row by row.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012). Each round pairs the numbers that
    sum to a random constant modulo `size`, and a hash of the pair decides whether they are swapped.
    """
    size = max(size, 1)
    round_keys = (
        np.random.RandomState(_derive_entropy(seed, "permutation"))
        .randint(2**62, size=SWAP_ROUNDS)
        .tolist()
    )
    for round_key in round_keys:
        partner = f"pmod({round_key % size}L - `{name}`, {size}L)"
        should_swap = f"xxhash64(greatest(`{name}`, {partner}), {round_key}L) < 0"
        df = df.withColumn(name, expr(f"if({should_swap}, {partner}, `{name}`)"))
    return df


def _derive_entropy(seed: int, purpose: str) -> list[int]:
    return np.frombuffer(
        hashlib.sha256(f"{seed}:{purpose}".encode()).digest(), "<u4"
    ).tolist()
