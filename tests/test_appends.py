"""Tests that validation and id assignment scale with the batch size, not the size of the stored tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from orderflow.maintenance.inserts import append_rows
from orderflow.operators import bloom
from orderflow.operators.bloom import KeyBloomFilter
from orderflow.operators.integrity import (
    ConstraintError,
    get_id_extents,
    find_used_ids_above,
    find_missing_parents,
    next_free_ids,
    prefilter_parent_tables,
)
from orderflow.operators.numbering import next_id
from orderflow.quality import check_primary_keys
from orderflow.schema import EMPLOYEE, ITEM, ORDER_INTAKE, PLACED_ORDER, UNIT
from orderflow.sources.database import Database
from orderflow.sources.footers import with_aggregate_pushdown
from orderflow.sources.shop import open_shop
from tests.support import (
    to_multiset,
    collect_plan_metrics,
    count_shuffled_rows,
    table_path,
    collect_sorted_tuples,
    write_export,
)

STORED, SPACING = 2_000_000, 4_001


@pytest.fixture
def batch(spark):
    """Return 500 keys spread across the stored range and two outside it, so min/max filtering alone prunes nothing."""
    return spark.range(-SPACING, STORED + SPACING, SPACING, 1).toDF("key")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, like_a_cluster
):
    keys_df = spark.range(50_000).select(xxhash64("id").alias("key"))
    df = spark.range(550_000).select("id", xxhash64("id").alias("key"))
    filtered_df = KeyBloomFilter(
        keys_df.union(keys_df).union(spark.sql("SELECT NULL")), "key"
    )(df, "key")
    assert (
        filtered_df.columns == df.columns
        and filtered_df.filter("id < 50000").count() == 50_000
    )
    assert filtered_df.filter("id >= 50000").count() < 1_000


def test_bloom_filter_is_exact_for_tiny_and_empty_batches(spark, like_a_cluster):
    assert collect_sorted_tuples(
        KeyBloomFilter(spark.range(3, 9, 5), "id")(spark.range(20), "id")
    ) == [(3,), (8,)]
    assert KeyBloomFilter(spark.range(0), "id")(spark.range(20), "id").isEmpty()


@pytest.mark.parametrize("keys", [0, 300, 3000])
def test_union_of_retained_and_excluded_rows_equals_input(
    spark, monkeypatch, like_a_cluster, keys
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 2)
    bloom_filter = KeyBloomFilter(spark.range(0, 2 * keys, 2), "id")
    df = spark.range(-9, 9000).selectExpr("nullif(id, 5) AS id")
    assert to_multiset(bloom_filter(df, "id")) + to_multiset(
        bloom_filter.ruled_out(df, "id")
    ) == to_multiset(df)


def test_bloom_filter_skips_broadcastable_tables(spark):
    small_df = spark.range(20)
    assert KeyBloomFilter(spark.range(3), "id").ruled_out(small_df, "id").isEmpty()
    assert KeyBloomFilter(spark.range(3), "id")(small_df, "id") is small_df


@pytest.mark.parametrize("keys, blocks", [(300, 2), (3000, None)])
def test_bloom_filter_caps_broadcast_size_without_false_negatives(
    spark, monkeypatch, like_a_cluster, keys, blocks
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 2)
    bloom_filter = KeyBloomFilter(spark.range(0, 2 * keys, 2), "id")
    assert (bloom_filter.blocks and bloom_filter.blocks.count()) == blocks
    retained_ids = {
        row.id for row in bloom_filter(spark.range(-9, 9000), "id").collect()
    }
    assert set(range(0, 2 * keys, 2)) <= retained_ids <= set(range(2 * keys - 1))


def test_primary_key_check_is_exact_and_shuffle_scales_with_batch(
    spark, batch, like_a_cluster
):
    shop = {
        "order_intake": ORDER_INTAKE.conform(batch.toDF("line_id")),
        "order_item": spark.range(0, STORED, 2),
    }
    violations_df = check_primary_keys(spark, shop)
    assert count_shuffled_rows(violations_df) < 5_000
    assert collect_sorted_tuples(violations_df) == [
        (key, "taken", 1, 1) for key in range(0, STORED, 2 * SPACING)
    ]


def test_foreign_key_check_is_exact_and_shuffle_scales_with_batch(
    spark, batch, like_a_cluster
):
    tables = {"item": batch.toDF("unit_id"), "unit": spark.range(0, STORED, 2)}
    prefiltered_tables = prefilter_parent_tables(tables, ITEM, tables["item"])
    baseline_df, result_df = (
        find_missing_parents(input_tables, ITEM, ITEM["unit_id"])
        for input_tables in (tables, prefiltered_tables)
    )
    assert (
        collect_sorted_tuples(result_df) == collect_sorted_tuples(baseline_df)
        and result_df.count() == 252
    )
    assert (
        count_shuffled_rows(result_df) < 5_000
        and count_shuffled_rows(baseline_df) > 1_000_000
    )


def test_append_with_explicit_ids_rejects_key_conflicts(spark, tmp_path):
    def create_units_df(*ids):
        return spark.createDataFrame(
            [(n, "piece") for n in ids], "id bigint, unit_name string"
        )

    database = Database(spark, tmp_path)
    append_rows(database, UNIT, create_units_df(1, 9))
    database.replace(UNIT.archive_name, UNIT.conform(create_units_df(4)))
    for ids, error_pattern in [
        ((2, 9), "^unit already holds"),
        ((4,), "^archived_unit already"),
        ((3, 3), "2 key_faults"),
    ]:
        with pytest.raises(ConstraintError, match=error_pattern):
            append_rows(database, UNIT, create_units_df(*ids))
    append_rows(database, UNIT, create_units_df(5))
    assert collect_sorted_tuples(database["unit"].select("id")) == [(1,), (5,), (9,)]


def test_max_id_is_read_from_parquet_footers(spark, tmp_path):
    database = Database(spark, tmp_path)
    for ids_df in (
        spark.range(100_000, numPartitions=3),
        spark.range(0),
        spark.range(-7, -2, 1, 1),
    ):
        database.append("unit", UNIT.conform(ids_df))
    plan_nodes = collect_plan_metrics(
        with_aggregate_pushdown(database["unit"]).agg(F.max("id"))
    )
    ((scan, metrics),) = [node for node in plan_nodes if "Scan" in node[0]]
    assert "PushedAggregation: [MAX(id)]" in scan and metrics["numOutputRows"] <= 5
    assert next_id(database["unit"]) == 100_000 and get_id_extents(database, [UNIT])[
        UNIT
    ] == (100_005, 99_999)

    assert next_id(database["unit"].filter("id < 50")) == 50
    database.upsert(
        "unit", UNIT.conform(spark.range(99_990, 100_000)), ["id"], delete=lit(True)
    )
    assert next_id(database["unit"]) == 99_990


def test_next_id_falls_back_to_scan_without_statistics(spark, tmp_path):
    pq.write_table(
        pa.table({"id": [3, 8]}), table_path(tmp_path, "city"), write_statistics=False
    )
    assert next_id(open_shop(spark, str(tmp_path))["city"]) == 9


def test_next_free_ids_skips_orphaned_foreign_keys_and_prunes_row_groups(
    spark, tmp_path
):
    export_dir = write_export(
        tmp_path,
        {"placed_order": [{"id": 50}], "employee": [{"id": -4}], "delivery": [{}]},
    )
    foreign_keys = pa.table({"placed_order_id": [*(n % 50 for n in range(9_999)), 70]})
    pq.write_table(
        foreign_keys, table_path(export_dir, "order_item"), row_group_size=100
    )
    shop = open_shop(spark, export_dir)
    assert next_free_ids(shop, [PLACED_ORDER, EMPLOYEE, UNIT]) == {
        PLACED_ORDER: 71,
        EMPLOYEE: -3,
        UNIT: 1,
    }
    plan_nodes = collect_plan_metrics(
        find_used_ids_above(shop, get_id_extents(shop, [PLACED_ORDER]))
    )
    assert (
        sum(
            metrics["numOutputRows"]
            for description, metrics in plan_nodes
            if "Scan" in description
        )
        == 100
    )
