"""Sets of bigint keys encoded as one bitmap per block of 64 values, so that nearby keys share a row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, collect_list, expr, get, sort_array, struct

from orderflow.operators.bloom import KeyBloomFilter
from orderflow.operators.joins import skew_join


def block_index(key: str) -> Column:
    """Return the index of the block containing the key."""
    return expr(f"coalesce(shiftright({key}, 6), 0)")


def bit_mask(key: str) -> Column:
    """Return the key's bit mask within its block, or 0 for a null key."""
    return expr(f"coalesce(shiftleft(1L, int({key} & 63)), 0)")


def pack_labels(
    labels: DataFrame, df: DataFrame, key: str, label_col: str
) -> DataFrame:
    """Pack the `labels` that `df` references by `key` into one row per block, with a bitmap per `label_col` value."""
    labels, df = (
        side.withColumn("_key_block", block_index(key)) for side in (labels, df)
    )
    candidates = KeyBloomFilter(df, "_key_block")(labels, "_key_block")
    bitmap = bit_or(bit_mask(key))
    lookup_masks = df.groupBy("_key_block").agg(bitmap.alias("wanted"))
    bitmaps = (
        candidates.groupBy("_key_block", label_col)
        .agg(bitmap.alias("bitmap"))
        .join(lookup_masks, "_key_block")
    )
    labels_desc = sort_array(collect_list(struct(label_col, "bitmap")), asc=False)
    return (
        bitmaps.filter("(bitmap & wanted) != 0")
        .groupBy("_key_block")
        .agg(labels_desc.alias("_labels"))
    )


def with_label(df: DataFrame, packed: DataFrame, key: str, label_col: str) -> DataFrame:
    """Add `label_col` with the maximum label for each row's `key` in a `pack_labels` result, or null if it has none."""
    joined = skew_join(
        df.withColumn("_key_block", block_index(key)), packed, "_key_block", "left"
    )
    matches = F.filter(
        "_labels", lambda entry: entry["bitmap"].bitwiseAND(bit_mask(key)) != 0
    )
    return joined.select(*df.columns, get(matches, 0)[label_col].alias(label_col))
