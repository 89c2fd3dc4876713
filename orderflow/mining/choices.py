"""Observed substitutions that packers made for out-of-stock items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from orderflow.operators.joins import skew_join, tiled_join
from orderflow.operators.numbering import number_rows
from orderflow.plans.orders import deliveries, order_lines
from orderflow.sources.scratch import materialize
from orderflow.sources.shop import Shop, Source, open_shop


def replacement_choices(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the replacements packers chose for each short-shipped item, as ground truth for `suggest_replacements`.

    Box contents do not link a replacement to an order line, so only deliveries with exactly one short-shipped
    item are used. Returns item_id, replacement_id, choice_count (deliveries with that substitution), its
    share and choice_rank among the item's substitutions, and price_difference (replacement price minus
    item price; null if either item is unknown).
    """
    shop = open_shop(spark, source)
    counts = (
        _extract_substitutions(shop)
        .groupBy("item_id", "replacement_id")
        .agg(count("*").alias("choice_count"))
    )
    ranked = number_rows(
        counts, ["item_id", desc("choice_count"), "replacement_id"], "place"
    )
    per_item = ranked.groupBy("item_id").agg(
        F.min("place").alias("first_place"), F.sum("choice_count").alias("total")
    )
    choices = skew_join(ranked, per_item, "item_id")
    for prefix in ("item", "replacement"):
        prices = shop["item"].selectExpr(
            f"id AS {prefix}_id", f"price AS {prefix}_price"
        )
        choices = skew_join(choices, prices, f"{prefix}_id", "left")
    return choices.selectExpr(
        "item_id",
        "replacement_id",
        "choice_count",
        "choice_count / total AS share",
        "CAST(place - first_place + 1 AS int) AS choice_rank",
        "replacement_price - item_price AS price_difference",
    )


def _extract_substitutions(shop: Shop) -> DataFrame:
    """For deliveries with exactly one short-shipped item, pair it with each other item flagged as a replacement."""
    contents = skew_join(
        shop["item_in_box"],
        shop["box"].selectExpr("id AS box_id", "delivery_id"),
        "box_id",
    )
    replacements = (
        contents.filter("is_replacement")
        .selectExpr("delivery_id", "item_id AS replacement_id")
        .distinct()
    )
    replacements = materialize(replacements, "replacements")

    # Few deliveries have a replacement, so compare only those against their orders.
    affected_ids = replacements.select("delivery_id").distinct()
    delivery_orders = (
        deliveries(shop)
        .select("delivery_id", "order_id")
        .join(affected_ids, "delivery_id", "left_semi")
    )
    ordered = tiled_join([delivery_orders, order_lines(shop).drop("price")], "order_id")
    packed = skew_join(contents, affected_ids, "delivery_id", "left_semi")
    short_shipped = (
        ordered.selectExpr(
            "delivery_id", "item_id", "quantity AS ordered", "0 AS packed"
        )
        .unionByName(
            packed.selectExpr(
                "delivery_id", "item_id", "NULL AS ordered", "quantity AS packed"
            )
        )
        .groupBy("delivery_id", "item_id")
        .agg((F.sum("ordered") > F.sum("packed")).alias("is_short"))
        .filter("is_short")
    )
    shortages = short_shipped.groupBy("delivery_id").agg(
        count("*").alias("short_items"), F.min("item_id").alias("item_id")
    )
    return skew_join(
        replacements, shortages.filter("short_items = 1"), "delivery_id"
    ).filter("item_id <> replacement_id")
