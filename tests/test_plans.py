"""Tests for the scans and shuffles in the physical plans of the standard reports."""

import re

import pytest

from orderflow.reports import slowest_cities, top_customers
from orderflow.sources.shop import open_shop
from tests.support import to_multiset


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_shop, plan_of):
    plan = plan_of(top_customers(spark, small_shop))
    assert re.search(r"PushedFilters: .*EqualTo\(status_catalog_id,2\)", plan)
    assert "ReadSchema: struct<placed_order_id:bigint,status_catalog_id:bigint>" in plan
    assert "ReadSchema: struct<placed_order_id:bigint,price:decimal(10,2)>" in plan
    assert "TakeOrderedAndProject" in plan


def test_bucketed_tables_avoid_shuffle_on_order_id(
    spark, small_shop, tmp_path, plan_of, like_a_cluster
):
    shop = dict(open_shop(spark, small_shop))
    bucket_keys = {
        "placed_order": "id",
        **dict.fromkeys(["order_item", "order_status", "delivery"], "placed_order_id"),
    }
    for name, key in bucket_keys.items():
        shop[name].write.bucketBy(4, key).saveAsTable(
            f"bucketed_{name}", path=str(tmp_path / name)
        )
        shop[name] = spark.table(f"bucketed_{name}")
    for report in (top_customers, slowest_cities):
        assert "hashpartitioning(order_id" in plan_of(report(spark, small_shop))
        assert "hashpartitioning(order_id" not in plan_of(report(spark, shop))
        assert to_multiset(report(spark, shop)) == to_multiset(
            report(spark, small_shop)
        )
