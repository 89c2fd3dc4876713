"""Skew joins spread hot keys across tasks under any session configuration and return the same rows as a plain join."""

from functools import reduce
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id, struct, to_json

from orderflow.operators import joins
from orderflow.operators.joins import SALTABLE_JOINS, salted_join, skew_join, tiled_join
from orderflow.session import session_settings, can_split_skewed_joins
from tests.support import to_multiset

ADAPTIVE = "spark.sql.adaptive.enabled"
SKEW_JOIN = "spark.sql.adaptive.skewJoin.enabled"
PARTITIONS = "spark.sql.shuffle.partitions"
BLOCK_SIZES = "spark.shuffle.accurateBlockSkewedFactor"
SCALED_DOWN_SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
}


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
@pytest.mark.parametrize(
    "settings", [{PARTITIONS: "2500"}, {PARTITIONS: "64", ADAPTIVE: "false"}], ids=str
)
def test_skew_join_spreads_hot_key_across_tasks(spark, monkeypatch, settings, hot_key):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 30_000)
    left = spark.range(1_500_000, numPartitions=16).selectExpr(
        "id", f"IF(id % 3 = 0, {hot_key}, id % 50000) AS key"
    )
    with session_settings(spark, SCALED_DOWN_SKEW_CONF | settings):
        joined_df = skew_join(
            left,
            spark.range(50_000).selectExpr("id AS key", "-id AS match"),
            "key",
            "left",
        )
        by_task = joined_df.withColumn("task", spark_partition_id()).groupBy("task")
        row_counts = [
            row.size
            for row in by_task.agg(
                count("*").alias("size"), F.max("id"), F.max("match")
            ).collect()
        ]
    assert sum(row_counts) == 1_500_000 and max(row_counts) < sum(row_counts) / 8


@pytest.mark.parametrize("how", SALTABLE_JOINS)
@pytest.mark.parametrize(
    "key", ["number", "string(number)", "array(number)", "struct(number)"]
)
def test_salted_join_matches_plain_join(spark, like_a_cluster, monkeypatch, key, how):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    # Cover three hot keys (two matches, no match, null) and more moderately skewed keys than there are partitions.
    key_values = [1, 2, None] * 20 + list(range(10, 30)) * 3 + [3, 4]
    left = spark.createDataFrame(
        [(n, "copy") for n in key_values], "number int, text string"
    ).repartition(5)
    right = spark.createDataFrame(
        list(enumerate([1, 1, 3, 5, None, *range(10, 25)])), "match int, number int"
    )
    left = left.selectExpr("text", f"{key} AS key")
    right = right.selectExpr("match", f"{key} AS key")
    salted_df = salted_join(left, right, "key", how)
    expected_df = left.join(right, "key", how)
    assert salted_df.dtypes == expected_df.dtypes
    assert to_multiset(salted_df.select(to_json(struct("*")))) == to_multiset(
        expected_df.select(to_json(struct("*")))
    )


@pytest.mark.parametrize(
    "sizes", [(30_000, 20), (1_000, 600), (100, 2, 3_000)], ids=str
)
def test_tiled_join_spreads_hot_key_cross_product_across_tasks(
    spark, monkeypatch, sizes
):
    monkeypatch.setattr(joins, "ROWS_PER_TILE", 1_000)
    input_dfs = [
        spark.range(size + 50).selectExpr(
            f"IF(id < {size}, -1, id % 20) AS key", f"id AS id_{index}"
        )
        for index, size in enumerate(sizes)
    ]
    tiled_df = tiled_join(input_dfs, "key")
    expected_df = reduce(lambda left, right: left.join(right, "key"), input_dfs)
    agg_exprs = count("*").alias("rows"), F.sum(F.hash(*expected_df.columns)).alias(
        "checksum"
    )
    task_stats = tiled_df.groupBy(spark_partition_id()).agg(*agg_exprs).collect()
    row_count, checksum = expected_df.agg(*agg_exprs).first()
    assert (
        sum(task.rows for task in task_stats),
        sum(task.checksum for task in task_stats),
    ) == (row_count, checksum)
    assert max(task.rows for task in task_stats) < row_count / 5


def test_tiled_join_skips_counting_last_input_when_fanout_is_low(spark):
    low_fanout_df = spark.range(400).selectExpr("id % 100 AS key")
    unreadable_df = spark.range(10).selectExpr(
        "IF(id < 0, id, raise_error('The last side was read')) AS key"
    )
    assert tiled_join([low_fanout_df, low_fanout_df, unreadable_df], "key").columns == [
        "key"
    ]


def test_tiled_join_matches_plain_join_for_fanout_without_hot_keys(spark):
    left = spark.range(200).selectExpr("nullif(id % 4, 3) AS key", "id")
    right = spark.range(9).selectExpr("nullif(id % 3, 2) AS key", "id AS match")
    assert to_multiset(tiled_join([left, right], "key")) == to_multiset(
        left.join(right, "key")
    )


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="not full"):
        salted_join(spark.range(1), spark.range(1), "id", "full")


@pytest.mark.parametrize(
    "at_start, later, expected",
    [
        ({}, {PARTITIONS: "2000"}, True),
        ({}, {PARTITIONS: "2001"}, False),
        (
            {},
            {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "2001"},
            False,
        ),
        ({BLOCK_SIZES: "5"}, {PARTITIONS: "40000"}, True),
        ({}, {PARTITIONS: "40000", BLOCK_SIZES: "5"}, False),
        ({BLOCK_SIZES: "5"}, {SKEW_JOIN: "false"}, False),
    ],
)
def test_detects_aqe_skew_join_support_from_session_config(at_start, later, expected):
    session = Mock(
        conf={ADAPTIVE: "true", SKEW_JOIN: "true", PARTITIONS: "200"} | at_start | later
    )
    session.sparkContext.getConf.return_value = at_start
    assert can_split_skewed_joins(session) == expected
