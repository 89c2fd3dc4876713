"""Lookup joins and surrogate key assignment."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, when

from orderflow.operators.joins import skew_join
from orderflow.operators.numbering import next_id, number_rows

MAX_INLINED_CODES = 100


class KeyResolution(NamedTuple):
    """The result of `get_or_create`."""

    rows: DataFrame
    created: DataFrame


def decode(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Inner join `df` to a two-column lookup table of unique codes (the join key) and their names.

    A small lookup table is inlined into the query plan instead, so the code filter is pushed down to the scan.
    """
    code_column, name_column = lookup_df.columns
    names_by_code = dict(lookup_df.take(MAX_INLINED_CODES + 1))
    if not 0 < len(names_by_code) <= MAX_INLINED_CODES:
        return skew_join(df, lookup_df, code_column)
    decoded = coalesce(
        *[when(col(code_column) == code, name) for code, name in names_by_code.items()]
    )
    return df.filter(col(code_column).isin(*names_by_code)).withColumn(
        name_column, decoded
    )


def lookup_first(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Add `match`, the lowest-id row of `lookup_df` with the same `key` (null if unmatched), and `match_count`."""
    first_matches = lookup_df.groupBy(key).agg(
        min_by(struct(lookup_df.columns), "id").alias("match"),
        count("*").alias("match_count"),
    )
    return skew_join(df, first_matches, key, "left").fillna(0, "match_count")


def get_or_create(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    id_column: str,
    creatable: Column | None = None,
    first_id: int | None = None,
) -> KeyResolution:
    """Resolve each row's `key` to its id in `lookup_df`, generating surrogate ids for unmatched keys.

    New ids start at `first_id` (by default, the table's maximum id plus one) and are assigned in order of
    each key's first occurrence by `order_by`. Rows that fail `creatable` do not generate ids. Returns
    the input rows with `id_column` and `is_new`, and the (id, key) rows to insert into the lookup table.
    """
    candidates = df if creatable is None else df.filter(creatable)
    first_seen = (
        candidates.dropna(subset=key)
        .groupBy(key)
        .agg(F.min(struct(*order_by)).alias("first_seen"))
    )
    first_new_id = next_id(lookup_df) if first_id is None else first_id
    new_keys = first_seen.join(lookup_df, key, "left_anti")
    created = number_rows(new_keys, ["first_seen"], "id", first_new_id).select(
        "id", key
    )
    resolved = lookup_first(df, lookup_df.select("id", key).unionByName(created), key)
    is_new = coalesce(col("match.id") >= first_new_id, lit(False))
    return KeyResolution(
        resolved.select(
            *df.columns, col("match.id").alias(id_column), is_new.alias("is_new")
        ),
        created,
    )
