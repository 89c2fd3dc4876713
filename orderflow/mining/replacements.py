"""Replacement recommendations for out-of-stock items.

Items with the same unit and a common word in their names form a keyword group (the `shelf` column). Each
unit also forms a fallback group. A replacement is scored from 0 to 1 on the best group it shares with the item:

- rarity: the smaller the group, the more informative its keyword;
- specificity: a product name is concentrated in one unit, whereas a brand or an adjective spans many;
- exclusivity: substitutes are bought instead of each other, so a group whose items co-occur in the
  same baskets contains complements and is down-weighted;
- closeness: similar prices score higher, though the kind of item matters more.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    log1p,
    lower,
    nullif,
    regexp_extract_all,
    sequence,
    struct,
    try_divide,
)

from orderflow.operators.baskets import Baskets, group_support
from orderflow.operators.joins import skew_join
from orderflow.operators.numbering import running_totals
from orderflow.operators.ranking import highest_first, top_per_group
from orderflow.parallel import run_together
from orderflow.plans.orders import order_baskets, order_lines
from orderflow.sources.scratch import materialize
from orderflow.sources.shop import Source, open_shop

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
WILDCARD_WORD = ""
# Maximum score penalty for a price difference.
PRICE_WEIGHT = 0.25


def suggest_replacements(spark: SparkSession, source: Source, k: int = 3) -> DataFrame:
    """Recommend the top `k` replacements for each item, among previously purchased items with the same unit.

    Returns item_id, replacement_rank, replacement_id, shared_word (null if the two only share
    their unit), price_difference and score.
    """
    shop = open_shop(spark, source)
    baskets = order_baskets(order_lines(shop))
    keyword_index = _build_keyword_index(shop["item"], baskets)
    candidates, weights = run_together(
        spark,
        lambda: _find_price_neighbours(keyword_index, k),
        lambda: _compute_keyword_weights(keyword_index, baskets, shop["item"].count()),
    )
    score = F.round(col("weight") * col("closeness"), 6).alias("score")
    best_scores = (
        skew_join(candidates, weights, "shelf")
        .groupBy("item_id", "replacement_id", "price_difference")
        .agg(F.max(struct(score, "word")).alias("best"))
        .withColumns(
            {
                "score": col("best.score"),
                "shared_word": nullif(col("best.word"), lit(WILDCARD_WORD)),
            }
        )
    )
    ranked = top_per_group(
        best_scores,
        "item_id",
        highest_first("score", "replacement_id"),
        k,
        "replacement_rank",
    )
    return ranked.select(
        "item_id",
        "replacement_rank",
        "replacement_id",
        "shared_word",
        "price_difference",
        "score",
    )


def _build_keyword_index(items: DataFrame, baskets: Baskets) -> DataFrame:
    """Return one row per item and keyword group, with the keyword and the item's price and purchase count."""
    words = array_union(
        regexp_extract_all(lower("item_name"), lit(WORD_PATTERN), 0),
        lit([WILDCARD_WORD]),
    )
    return materialize(
        items.join(baskets.support(1).toDF("id", "purchases"), "id", "left")
        .fillna(0, "purchases")
        .withColumn("word", explode(words))
        .selectExpr(
            "id AS item",
            "xxhash64(unit_id, word) AS shelf",
            "word",
            "price",
            "purchases",
        ),
        "shelves",
    )


def _find_price_neighbours(keyword_index: DataFrame, k: int) -> DataFrame:
    """For each item and keyword group, return the `k` purchased items on either side by price, with their closeness.

    Only closeness varies within a group, so these candidates include its top `k` scores without an all-pairs join.
    """
    ranked = running_totals(
        keyword_index, ["shelf", "price", "item"], {"place": expr("int(purchases > 0)")}
    )
    purchased = ranked.filter("purchases > 0")
    candidates = purchased.selectExpr(
        "shelf", "place", "item AS replacement_id", "price AS other_price"
    )
    neighbour_positions = ranked.withColumn(
        "place", explode(sequence(col("place") - k, col("place") + k))
    )
    relative_diff = try_divide(
        F.abs("price_difference").cast("double"), F.abs("other_price") + F.abs("price")
    )
    return (
        neighbour_positions.join(candidates, ["shelf", "place"])
        .filter("item <> replacement_id")
        .withColumn("price_difference", expr("other_price - price"))
        .withColumn("closeness", 1 - PRICE_WEIGHT * coalesce(relative_diff, lit(0.0)))
        .selectExpr(
            "shelf",
            "word",
            "item AS item_id",
            "replacement_id",
            "price_difference",
            "closeness",
        )
    )


def _compute_keyword_weights(
    keyword_index: DataFrame, baskets: Baskets, catalog_size: int
) -> DataFrame:
    """Compute rarity * specificity * exclusivity for each keyword group with at least one purchase."""
    rarity = log1p(catalog_size / col("items")) / log1p(lit(catalog_size))
    specificity = col("items") / F.sum("items").over(Window.partitionBy("word"))
    group_stats = (
        keyword_index.groupBy("shelf", "word")
        .agg(count("*").alias("items"), F.sum("purchases").alias("purchases"))
        .withColumn("weight", rarity * specificity)
    )
    support = group_support(
        baskets,
        keyword_index.groupBy("item").agg(collect_list("shelf").alias("groups")),
    )
    weights = group_stats.join(support.toDF("shelf", "baskets"), "shelf")
    return materialize(
        weights.selectExpr("shelf", "weight * baskets / purchases AS weight"),
        "shelf-weights",
    )
