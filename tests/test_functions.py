import random
import re
from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from orderflow.functions.labels import all_matching_labels, first_matching_label
from orderflow.functions.numbers import (
    multiset_fingerprint,
    deterministic_sum,
    rounded_mean,
    fraction_to_count,
    overflow_safe_sum,
)
from orderflow.functions.parsing import parse, type_error_reason
from orderflow.functions.randomness import KeyedRandom
from orderflow.functions.times import (
    as_interval,
    hour_start,
    interpolate_timestamp,
    micros_between,
    timestamp_literal,
    months_before,
)
from orderflow.schema import ORDER_ITEM, PLACED_ORDER, UNIT
from tests.support import assert_frequencies, assert_uniform, to_multiset, collect_dicts


def evaluate(spark, column):
    return collect_dicts(spark.range(1).select(column.alias("value")))[0]["value"]


def test_keyed_random_is_uniform_and_independent_across_labels_seeds_and_adjacent_keys(
    spark,
):
    random_columns = {
        "plain": KeyedRandom(1, "row", "id").uniform("a"),
        "other_label": KeyedRandom(1, "row", "id").uniform("b"),
        "other_seed": KeyedRandom(2, "row", "id").uniform("a"),
        "next_key": KeyedRandom(1, "row", col("id") + 1).uniform("a"),
    }
    rows = collect_dicts(spark.range(40_000).withColumns(random_columns))
    assert_uniform((row["plain"] for row in rows), 0, 1)
    joint_probabilities = dict.fromkeys(product(range(5), repeat=2), 1 / 25)
    for other_column in ("other_label", "other_seed", "next_key"):
        assert_frequencies(
            ((int(5 * row["plain"]), int(5 * row[other_column])) for row in rows),
            joint_probabilities,
        )


def test_keyed_random_generates_rounded_integers_flags_and_hex_tokens(spark):
    rng = KeyedRandom(1, "row", "id")
    random_columns = {
        "whole": rng.nearest_whole("a", 1, 4),
        "flag": rng.flag("b", 0.1),
        "token": rng.hex_token("c", 4),
    }
    rows = collect_dicts(spark.range(20_000).withColumns(random_columns))
    assert_frequencies(
        (row["whole"] for row in rows), {1: 1 / 6, 2: 1 / 3, 3: 1 / 3, 4: 1 / 6}
    )
    assert_frequencies((row["flag"] for row in rows), {True: 0.1, False: 0.9})
    assert all(re.fullmatch("[0-9a-f]{4}", row["token"]) for row in rows)
    assert_uniform((int(row["token"], 16) for row in rows), 0, 16**4)


def test_time_arithmetic_ignores_daylight_saving_time(spark):
    before, in_dst_gap, after = (
        datetime(2024, 3, 10, hour, 30, 0, hour) for hour in (1, 2, 3)
    )
    assert (
        evaluate(
            spark, micros_between(timestamp_literal(after), timestamp_literal(before))
        )
        == -7_200_000_002
    )
    assert (
        evaluate(
            spark,
            interpolate_timestamp(
                timestamp_literal(before), timestamp_literal(after), lit(0.5)
            ),
        )
        == in_dst_gap
    )
    assert evaluate(spark, hour_start(timestamp_literal(in_dst_gap))) == datetime(
        2024, 3, 10, 2
    )


def test_durations_support_full_datetime_range(spark):
    duration_us = micros_between(
        timestamp_literal(datetime.min), timestamp_literal(datetime.max)
    )
    assert evaluate(spark, as_interval(duration_us)) == datetime.max - datetime.min


def test_fractional_months_assume_thirty_day_month(spark):
    assert evaluate(
        spark, months_before(timestamp_literal(datetime(2024, 3, 31)), lit(1.5))
    ) == datetime(2024, 2, 14)


@pytest.mark.parametrize(
    "values, mean",
    [
        ([1, 2], 2),
        ([-1, -2], -2),
        ([2, 3], 3),
        ([1, 1, 2], 1),
        ([0, None], 0),
        ([None], None),
        ([2**63 - 1] * 3, 2**63 - 1),
    ],
)
def test_means_are_exact_and_round_half_away_from_zero(spark, values, mean):
    df = spark.range(1).select(
        explode(lit(values).cast("array<bigint>")).alias("value")
    )
    assert (
        df.agg(rounded_mean(overflow_safe_sum(col("value")), F.count("value"))).first()[
            0
        ]
        == mean
    )


def test_overflow_safe_sum_is_exact_over_full_bigint_range(spark):
    rng = random.Random(1)
    values = [
        -(2**63),
        -(2**63),
        2**63 - 1,
        -1,
        *(rng.randrange(-(2**63), 2**62) for _ in range(1000)),
    ]
    df = spark.createDataFrame([(value,) for value in values], "value bigint")
    assert df.agg(overflow_safe_sum(col("value"))).first()[0] == sum(values)


def test_deterministic_sum_does_not_depend_on_partitioning(spark):
    totals = {
        spark.range(1, 5000, 1, num_partitions)
        .agg(deterministic_sum(1 / col("id")))
        .first()[0]
        for num_partitions in (1, 3, 7)
    }
    assert list(totals) == [
        pytest.approx(sum(1 / n for n in range(1, 5000)), abs=1e-10)
    ]


def test_fingerprints_ignore_order_but_not_duplicates(spark):
    groups = {"a": [1, 2, 2], "b": [2, 1, 2], "c": [1], "d": [1, 2], "e": [1, 1, 2]}
    df = spark.createDataFrame(groups.items(), ["name", "value"]).withColumn(
        "value", explode("value")
    )
    fingerprints_df = df.groupBy("name").agg(
        multiset_fingerprint("value").alias("print")
    )
    assert sorted(
        to_multiset(fingerprints_df.groupBy("print").count().select("count")).elements()
    ) == [(1,), (1,), (1,), (2,)]


def test_fraction_to_count_rounds_half_up():
    assert [fraction_to_count(count, 0.05) for count in (0, 9, 10, 30, 50)] == [
        0,
        0,
        1,
        2,
        3,
    ]


@pytest.mark.parametrize(
    "field, text, value, fault",
    [
        (ORDER_ITEM["price"], " -2.345 ", Decimal("-2.35"), None),
        (ORDER_ITEM["price"], "99999999.995", None, "out_of_range"),
        (ORDER_ITEM["price"], "1e3", None, "bad_form"),
        (ORDER_ITEM["price"], None, None, None),
        (PLACED_ORDER["grade_customer"], "2147483648", None, "out_of_range"),
        (
            PLACED_ORDER["time_placed"],
            "2024-02-29 01:02:03",
            datetime(2024, 2, 29, 1, 2, 3),
            None,
        ),
        (PLACED_ORDER["time_placed"], "2023-02-29 01:02:03", None, "bad_form"),
        (PLACED_ORDER["details"], "x" * 1000, "x" * 1000, None),
        (UNIT["unit_short"], "123456789", "123456789", "too_long"),
    ],
    ids=range(9),
)
def test_parsing(spark, field, text, value, fault):
    column = lit(text).cast("string")
    assert evaluate(spark, parse(column, field)) == value
    assert evaluate(spark, type_error_reason(column, field)) == fault


def test_labels_treat_null_conditions_as_false(spark):
    conditions = {
        "unknown": lit(None).cast("boolean"),
        "first": lit(True),
        "no": lit(False),
        "last": lit(True),
    }
    assert evaluate(spark, first_matching_label(conditions)) == "first"
    assert evaluate(spark, all_matching_labels(conditions)) == ["first", "last"]
