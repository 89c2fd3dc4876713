"""Bounded samples for fitting models. Sampling is deterministic regardless of row order or partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from orderflow.sources.scratch import materialize, release

HASH_BITS = 53
SPARE_SHARE, SPARE_ROWS = 0.3, 50


def sample_rows(df: DataFrame, sample_size: int, per: str | None = None) -> DataFrame:
    """Sample up to `sample_size` distinct rows, overall or for each non-null value of the low-cardinality column `per`.

    Selects the rows with the lowest hashes (bottom-k), so duplicates do not raise a row's chance of selection.
    The cutoff is computed from the hashes alone and then used to filter the full rows.
    """
    normalized_hash = (
        shiftrightunsigned(xxhash64(*df.columns), 64 - HASH_BITS) / 2.0**HASH_BITS
    )
    stratum = lit("all") if per is None else col(per)
    hashed_rows = df.select(
        struct("*").alias("row"),
        normalized_hash.alias("draw"),
        stratum.alias("stratum"),
    )
    hashes = materialize(hashed_rows.drop("row").dropna(), "draws")

    def aggregate_by_stratum(table: DataFrame, aggregate: Column) -> Column:
        values = table.groupBy("stratum").agg(aggregate).collect()
        return coalesce(
            *[when(col("stratum") == name, value) for name, value in values], lit(-1)
        )

    distinct_count = aggregate_by_stratum(hashes, approx_count_distinct("draw"))
    candidates = hashes.filter(
        col("draw") * distinct_count < sample_size * (1 + SPARE_SHARE) + SPARE_ROWS
    )
    cutoff = aggregate_by_stratum(
        candidates, array_max(F.slice(sort_array(collect_set("draw")), 1, sample_size))
    )
    release(hashes)
    return (
        hashed_rows.filter(col("draw") <= cutoff)
        .dropDuplicates(["draw"])
        .select("row.*")
    )
