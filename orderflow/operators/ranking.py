"""Ranking operators: top k, top fraction, top k per group, and maximum with ties."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc_nulls_first

from orderflow.functions.numbers import fraction_to_count
from orderflow.operators.joins import natural_join
from orderflow.operators.numbering import Ordering, number_rows
from orderflow.sources.scratch import materialize

SKETCH_RANK_ERROR = 0.001


def highest_first(metric: str, tie_breaker: str) -> list[Column]:
    """Return a sort order of `metric` descending with nulls first, then `tie_breaker` ascending."""
    return [desc_nulls_first(metric), asc(tie_breaker)]


def top_k(df: DataFrame, order_by: Ordering, k: int) -> DataFrame:
    """Return the top `k` rows. Each task keeps a local top `k`, so this suits a small, fixed `k`."""
    return df.orderBy(*order_by).limit(k)


def top_fraction(
    df: DataFrame,
    metric: str,
    tie_breaker: str,
    fraction: float | Decimal,
    rank: str | None,
    base: Column | None = None,
) -> DataFrame:
    """Return the top `fraction` of rows with a non-null `metric`, with a 1-based rank in column `rank`.

    The row count is rounded half up. With `base`, the fraction applies to that column's sum over all
    rows instead. The result grows with the input, so a single-partition limit is avoided. Approximate
    quantiles give guaranteed bounds on the cutoff, and rows at or above the lower bound are ranked
    exactly. Without `rank`, only rows between the bounds are ranked. `df` is scanned several times,
    so it should be materialized.
    """
    non_null_count, base_size = df.agg(
        count(metric), count(metric) if base is None else F.sum(base)
    ).first()
    limit = fraction_to_count(base_size or 0, fraction)
    quantile = max(1 - limit / max(non_null_count, 1), 0.0)
    margin = 2 * SKETCH_RANK_ERROR
    bounds = df.approxQuantile(
        metric,
        [max(quantile - margin, 0.0), min(quantile + margin, 1.0)],
        SKETCH_RANK_ERROR,
    )
    lower, upper = bounds or (0.0, 0.0)
    value = col(metric).cast("double")
    order_by = highest_first(metric, tie_breaker)
    if rank:
        return number_rows(df.filter(value >= lower), order_by, rank).filter(
            col(rank) <= limit
        )

    above_upper = df.filter(value > upper)
    candidates = number_rows(
        df.filter(value.between(lower, upper)),
        order_by,
        "_rank",
        start=above_upper.count() + 1,
    )
    return above_upper.unionByName(
        candidates.filter(col("_rank") <= limit).drop("_rank")
    )


def top_per_group(
    df: DataFrame, group_col: str, order_by: Ordering, k: int, rank: str
) -> DataFrame:
    """Return the top `k` rows per group, with a 1-based rank in column `rank`.

    For a small `k`, Spark applies the limit before the shuffle, so no task receives all of a large group.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(col(rank) <= k)


def max_with_ties(df: DataFrame, metric: str) -> DataFrame:
    """Return all rows with the maximum `metric`, with that column first. Nulls are ignored."""
    df = materialize(df, "ranked")
    return natural_join(df, df.agg(F.max(metric).alias(metric)))
