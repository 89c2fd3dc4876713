import random
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, lit

from orderflow.operators.integrity import (
    ConstraintError,
    count_violations,
    find_invalid_primary_keys,
    find_missing_parents,
    find_missing_values,
    find_orphans,
    enforce_constraints,
)
from orderflow.operators.joins import natural_join, skew_join
from orderflow.operators.lookup import decode, get_or_create, lookup_first
from orderflow.operators.numbering import (
    explode_numbered,
    number_rows,
    running_totals,
    with_next,
    with_previous,
)
from orderflow.operators.ranking import (
    highest_first,
    max_with_ties,
    top_fraction,
    top_k,
)
from orderflow.schema import ITEM, UNIT
from tests.support import create_arrow_table, to_multiset, collect_sorted_tuples


def test_row_numbers_are_consecutive_across_partitions(spark, like_a_cluster):
    df = spark.range(1000).selectExpr("id", "id % 3 AS kind").repartition(5)
    expected = sorted(range(1000), key=lambda n: (-(n % 3), n))
    numbered_df = number_rows(df, [desc("kind"), "id"], "number", start=2**31 - 10)
    assert collect_sorted_tuples(numbered_df.select("number", "id")) == list(
        enumerate(expected, 2**31 - 10)
    )


def test_running_totals_are_exact_across_partitions(spark, like_a_cluster):
    rng = random.Random(1)
    cents = [rng.randint(-(10**31), 10**31) for _ in range(200)]
    df = spark.createDataFrame(
        [(n, Decimal(c)) for n, c in enumerate(cents)], "id int, amount decimal(32,0)"
    )
    totals_df = running_totals(df, ["id"], {"total": col("amount"), "rank": lit(1)})
    assert collect_sorted_tuples(totals_df.select("rank", "total")) == list(
        enumerate(accumulate(cents), 1)
    )


def test_explode_numbered_assigns_consecutive_ids(spark, like_a_cluster):
    parents_df = spark.createDataFrame(
        [(3, ["d"]), (1, ["a", "b", "c"]), (2, [])],
        "parent int, children array<string>",
    )
    exploded_df = explode_numbered(
        parents_df, ["parent"], col("children"), "child", index="place"
    )
    children_df = exploded_df.select("id", "parent", "child", "place")
    assert collect_sorted_tuples(children_df) == [
        (1, 1, "a", 1),
        (2, 1, "b", 2),
        (3, 1, "c", 3),
        (4, 3, "d", 1),
    ]


def test_lag_and_lead_cross_block_boundaries(spark):
    df = with_previous(spark.range(1, 35_001), "id", "before", col("id"))
    df = with_next(df, "id", "after", col("id"))
    assert df.count() == 35_000
    assert collect_sorted_tuples(
        df.filter("NOT (before <=> id - 1 AND after <=> id + 1)")
    ) == [(1, None, 2), (35_000, 34_999, None)]


def test_ranking_puts_nulls_first_and_keeps_ties(spark):
    df = spark.createDataFrame(
        [(1, 5), (2, 9), (3, None), (4, 9), (5, 1)], "id int, metric int"
    )
    assert [
        row.id for row in top_k(df, highest_first("metric", "id"), 2).collect()
    ] == [3, 2]
    assert collect_sorted_tuples(max_with_ties(df, "metric")) == [(9, 2), (9, 4)]
    assert collect_sorted_tuples(
        top_fraction(df, "id", "id", 0.5, "rank").select("rank")
    ) == [(1,), (2,), (3,)]
    assert collect_sorted_tuples(
        top_fraction(df, "metric", "id", 0.1, "rank", base=col("metric"))
    ) == [(2, 9, 1), (4, 9, 2)]


@pytest.mark.parametrize("fraction", [0, 0.0001, 0.05, 0.999, 1])
def test_top_fraction_is_exact_with_ties_and_values_beyond_double_precision(
    spark, like_a_cluster, fraction
):
    df = spark.range(0, 60_000, 1, 7).withColumn(
        "metric", col("id") * 7919 % 20_011 + 2**60
    )
    expected = sorted(range(60_000), key=lambda n: -(n * 7919 % 20_011))[
        : round(60_000 * fraction)
    ]
    top_df = top_fraction(df, "metric", "id", fraction, "rank")
    assert collect_sorted_tuples(top_df.select("rank", "id")) == list(
        enumerate(expected, 1)
    )
    assert to_multiset(
        top_fraction(df, "metric", "id", fraction, rank=None)
    ) == to_multiset(top_df.drop("rank"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    left_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key bigint, name string"
    )
    right_df = spark.createDataFrame(
        [(1, 10), (1, 11), (3, 30), (None, 0)], "key int, value int"
    )
    assert to_multiset(skew_join(left_df, right_df, "key", how)) == to_multiset(
        left_df.join(right_df, "key", how)
    )


def test_natural_join_rejects_implicit_cross_join(spark):
    with pytest.raises(ValueError, match="share no column"):
        natural_join(spark.range(2), spark.range(2).toDF("other"))


@pytest.mark.parametrize("codes", [0, 3, 100, 101])
def test_decode_matches_inner_join_for_any_lookup_size(spark, codes):
    df = spark.range(-1, 120).selectExpr("nullif(id, 1) AS code")
    lookup_df = spark.range(codes).selectExpr(
        "id AS code", "concat('name ', id DIV 2) AS name"
    )
    assert to_multiset(decode(df, lookup_df)) == to_multiset(df.join(lookup_df, "code"))


def test_lookups_match_lowest_id_and_create_missing_rows_in_input_order(spark):
    lookup_df = spark.createDataFrame(
        [(7, "kg"), (4, "kg"), (5, "l")], "id bigint, name string"
    )
    df = spark.createDataFrame(
        [(1, "tin"), (2, "kg"), (3, "box"), (4, "tin"), (5, None)],
        "row int, name string",
    )
    matches_df = lookup_first(df, lookup_df, "name").filter("row <= 2")
    assert collect_sorted_tuples(
        matches_df.select("row", "match.id", "match_count")
    ) == [(1, None, 0), (2, 4, 2)]

    resolved_df, created_df = get_or_create(df, lookup_df, "name", ["row"], "unit_id")
    assert collect_sorted_tuples(created_df) == [(8, "tin"), (9, "box")]
    assert collect_sorted_tuples(resolved_df.drop("name")) == [
        (1, 8, True),
        (2, 4, False),
        (3, 9, True),
        (4, 8, True),
        (5, None, False),
    ]


def test_detects_duplicate_ids_at_block_boundaries(spark, like_a_cluster):
    duplicate_ids = [-(2**63), -65, -64, -1, 63, 64, 2**63 - 1]
    ids = [*range(-200, 200), -(2**63), 2**63 - 1, *duplicate_ids]
    shop = {
        "unit": spark.createDataFrame([(n,) for n in ids], "id bigint"),
        "item": spark.range(-200, 200),
    }
    assert collect_sorted_tuples(find_invalid_primary_keys(shop, [UNIT, ITEM])) == [
        ("unit", "id", n, 2) for n in duplicate_ids
    ]


def test_detects_all_constraint_violation_types(spark):
    units = [
        {"id": 1},
        {"id": 1, "unit_short": "123456789"},
        {"id": None},
        {"id": 2, "unit_name": ""},
    ]
    items = [
        {"unit_id": 2},
        {"unit_id": 3},
        {"unit_id": 3, "item_name": None},
        {"unit_id": None},
    ]
    shop = {
        name: spark.createDataFrame(create_arrow_table(name, rows))
        for name, rows in [("unit", units), ("item", items)]
    }

    assert collect_sorted_tuples(find_invalid_primary_keys(shop, [UNIT, ITEM])) == [
        ("unit", "id", 1, 2),
        ("unit", "id", None, 1),
    ]
    assert collect_sorted_tuples(find_missing_parents(shop, ITEM, ITEM["unit_id"])) == [
        ("item", "unit_id", 3, 2)
    ]
    assert collect_sorted_tuples(find_orphans(shop, [UNIT, ITEM])) == [
        ("item", "unit_id", 3, 2),
        ("item", "unit_id", 3, 3),
    ]
    nulls_df = find_missing_values(shop["item"], ["item_name", "unit_id"])
    assert collect_sorted_tuples(nulls_df.select("id", "column_name")) == [
        (3, "item_name"),
        (4, "unit_id"),
    ]
    assert collect_sorted_tuples(count_violations(shop, [UNIT, ITEM])) == [
        ("item", 4, 0, 2, 2, 0, False),
        ("unit", 4, 3, 1, 0, 1, False),
    ]
    with pytest.raises(ConstraintError, match="unit has 3 key_faults"):
        enforce_constraints(shop, [UNIT])
