"""Tests for co-bucketed tables registered in the catalog."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from orderflow.maintenance import archive_closed_orders
from orderflow.plans.dispatch import item_dispatch, order_dispatch
from orderflow.plans.orders import order_spend
from orderflow.publishing import publish_named_tables, publish_new_orders
from orderflow.publishing.named import refresh_catalog_tables
from orderflow.reports import (
    customers_of_top_orders,
    slowest_cities,
    slowest_items,
    top_customers,
    top_items_per_city,
)
from orderflow.reports.statements import REPORT_QUERIES
from orderflow.schema import BUSINESS_TABLES
from orderflow.sources import buckets
from orderflow.sources.buckets import ORDER_KEYS, BucketedDatabase
from orderflow.sources.catalog import register_tables, create_session_for_database
from orderflow.sources.database import Database
from orderflow.sources.footers import with_aggregate_pushdown
from orderflow.sources.shop import is_colocated, open_shop, register_views
from tests.support import (
    STATUS_CATALOG_ROWS,
    assert_matches_definition,
    to_multiset,
    stopping_at_publish,
    write_export,
)

ORDER_SHUFFLE_PATTERN = re.compile(r"Exchange hashpartitioning\((placed_)?order_id")


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_colocated(df):
    scans = [
        line
        for line in get_executed_plan(df).splitlines()
        if re.search(r"Scan.*(order_id|customer_id|city_id)#", line)
    ]
    fact_scans = [scan for scan in scans if "first_name" not in scan]
    assert (
        fact_scans
        and all("Bucketed: true" in scan for scan in fact_scans)
        and not ORDER_SHUFFLE_PATTERN.search(get_executed_plan(df))
    )


@pytest.fixture(scope="module")
def published(spark, awkward_shop, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("named") / "Zoë's shop")
    publish_named_tables(spark, awkward_shop, target, name="awkward", buckets=5)
    return target


def test_catalog_tables_are_readable_from_another_session(
    spark, awkward_shop, published
):
    other_session = spark.newSession()
    shop = open_shop(spark, awkward_shop)
    for table in BUSINESS_TABLES:
        df = other_session.sql(f"SELECT * FROM awkward.{table.name}")
        assert df.schema == table.schema and to_multiset(df) == to_multiset(
            shop[table.name]
        )


@pytest.mark.parametrize(
    "report", [customers_of_top_orders, top_customers, slowest_cities, slowest_items]
)
def test_reports_return_same_rows_without_shuffling_on_order_id(
    spark, awkward_shop, published, like_a_cluster, report
):
    name = report.__name__
    sql_df = create_session_for_database(spark, "awkward").sql(REPORT_QUERIES[name])
    assert_colocated(sql_df)
    for df in (Database(spark, published)[name], sql_df, report(spark, published)):
        assert_matches_definition(name, df, awkward_shop)


def test_dataframe_jobs_use_bucketed_scans(
    spark, awkward_shop, published, like_a_cluster
):
    def build_order_queries(source):
        shop = open_shop(spark, source)
        return (
            order_spend(shop),
            item_dispatch(shop, order_dispatch(shop)),
            top_items_per_city(spark, shop),
        )

    assert all(
        ORDER_SHUFFLE_PATTERN.search(get_executed_plan(df))
        for df in build_order_queries(awkward_shop)
    )
    for df in (
        *build_order_queries(published),
        top_customers(spark, published),
        slowest_cities(spark, published),
    ):
        assert_colocated(df)


def test_top_orders_sql_breaks_ties_by_id(spark, tmp_path):
    ids = [n * 2**18 for n in range(-6, 24)]
    tables = {
        "status_catalog": STATUS_CATALOG_ROWS,
        "customer": [{"id": n} for n in ids],
        "placed_order": [{"id": n, "customer_id": n} for n in ids],
        "order_status": [
            {"placed_order_id": n, "status_catalog_id": 2} for n in ids[1:]
        ],
        "order_item": [
            {"placed_order_id": n, "price": 99999 + (n % 7 == 0) / 100} for n in ids * 7
        ],
    }
    session = spark.newSession()
    export_dir = write_export(tmp_path, tables)
    register_views(open_shop(session, export_dir))
    name = "customers_of_top_orders"
    assert_matches_definition(name, session.sql(REPORT_QUERIES[name]), export_dir)


def test_skewed_bucket_is_written_in_parallel_and_disables_colocated_reads(
    spark, awkward_shop, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "LOPSIDED_ROWS", 100)
    shop = open_shop(spark, awkward_shop)
    database = BucketedDatabase(spark, tmp_path)
    database.replace_all_in_buckets(
        {name: shop[name] for name in ORDER_KEYS}, buckets=16
    )
    files_per_bucket = Counter(
        re.search(r"_(\d+)\.c000", path)[1]
        for path in database["order_item"].inputFiles()
    )
    assert max(files_per_bucket.values()) >= 5 and min(files_per_bucket.values()) == 1
    assert database.buckets("order_item") == 16 and not is_colocated(database)
    assert to_multiset(database["order_item"]) == to_multiset(shop["order_item"])


def test_upsert_invalidates_bucketing(spark, published):
    database = open_shop(spark, published)
    initial_count = database["delivery"].count()
    assert is_colocated(database)
    database.upsert(
        "delivery",
        database["delivery"].limit(3).withColumn("id", col("id") + 10**12),
        ["id"],
    )
    assert (
        not is_colocated(database) and database["delivery"].count() == initial_count + 3
    )
    with pytest.raises(ValueError, match="delivery do not lie in plain folders"):
        register_tables(database, "awkward")
    assert database.restore_layout(ORDER_KEYS) == ["delivery"]
    assert is_colocated(database) and database["delivery"].count() == initial_count + 3


def test_appends_preserve_bucketing_until_fragmented_or_skewed(
    spark, published, monkeypatch
):
    database = open_shop(spark, published)
    initial_count = database["delivery"].count()
    sample_df = database["delivery"].limit(1)
    database.append("delivery", sample_df.limit(0))
    database.append(
        "delivery",
        sample_df.withColumn(
            "id", explode(sequence(lit(-(10**12)), lit(999 - 10**12)))
        ),
    )
    assert is_colocated(database) and database.restore_layout(ORDER_KEYS) == []
    assert "PushedAggregation: [MAX(id)]" in get_executed_plan(
        with_aggregate_pushdown(database["delivery"]).agg(F.max("id"))
    )
    with monkeypatch.context() as patch:
        patch.setattr(buckets, "ORDER_KEYS", {"delivery": "placed_order_id"})
        patch.setattr(buckets, "LOPSIDED_ROWS", 999)
        assert not is_colocated(database) and is_colocated(open_shop(spark, published))
    monkeypatch.setattr(buckets, "MAX_PARTS", 2)
    assert (
        database.restore_layout(ORDER_KEYS) == ["delivery"]
        and database["delivery"].count() == initial_count + 1000
    )


def test_new_orders_are_appended_to_bucketed_tables_exactly_once(
    spark, small_shop, tmp_path, like_a_cluster, monkeypatch
):
    target = str(tmp_path)
    with stopping_at_publish(monkeypatch, after=1):
        publish_new_orders(spark, small_shop, target, name="growing")
    initial_files = {
        name: set(df.inputFiles()) for name, df in Database(spark, target).items()
    }
    for _ in range(2):
        batch_df = publish_new_orders(spark, small_shop, target, name="growing")
        assert_matches_definition("publish_new_orders", batch_df, small_shop)
    unbucketed_db = Database(spark, target)
    assert unbucketed_db.version == 2 and all(
        files <= set(unbucketed_db[name].inputFiles())
        for name, files in initial_files.items()
    )

    assert_colocated(
        create_session_for_database(spark, "growing").sql(
            REPORT_QUERIES["top_customers"]
        )
    )
    spend_df = order_spend(open_shop(spark, target))
    assert_colocated(spend_df)
    assert to_multiset(spend_df) == to_multiset(order_spend(unbucketed_db))
    assert (
        unbucketed_db["order_item"].count()
        > open_shop(spark, small_shop)["order_item"].count()
    )

    archive_closed_orders(spark, target, target)
    assert refresh_catalog_tables(spark, target, "growing") == [] and is_colocated(
        open_shop(spark, target)
    )
    remaining_count = spark.newSession().table("growing.placed_order").count()
    assert (
        remaining_count
        == Database(spark, target)["placed_order"].count()
        < unbucketed_db["placed_order"].count()
    )


def test_catalog_refresh_registers_empty_and_unbucketed_tables(
    spark, awkward_shop, tmp_path
):
    database = Database(spark, tmp_path)
    orders_df = open_shop(spark, awkward_shop)["placed_order"]
    for table in BUSINESS_TABLES:
        database.recreate(table.name, table.schema)
    database.publish()
    assert len(refresh_catalog_tables(spark, tmp_path, "fresh")) == len(BUSINESS_TABLES)
    assert (
        create_session_for_database(spark, "fresh")
        .sql(REPORT_QUERIES["top_customers"])
        .isEmpty()
    )

    database = Database(spark, tmp_path)
    database.append("placed_order", orders_df)
    database.publish()
    assert not is_colocated(open_shop(spark, tmp_path))
    assert refresh_catalog_tables(spark, tmp_path, "fresh") == [
        "placed_order"
    ] and is_colocated(open_shop(spark, tmp_path))
    assert to_multiset(spark.newSession().table("fresh.placed_order")) == to_multiset(
        orders_df
    )


def test_interrupted_publish_leaves_catalog_unchanged_and_rerun_replaces_tables(
    spark, small_shop, awkward_shop, tmp_path, monkeypatch
):
    def count_orders():
        return spark.newSession().table("again.placed_order").count()

    publish_named_tables(spark, small_shop, tmp_path, name="again")
    initial_count = count_orders()
    snapshot_df = spark.newSession().table("again.placed_order")
    with stopping_at_publish(monkeypatch):
        publish_named_tables(spark, awkward_shop, tmp_path, name="again")
    assert count_orders() == initial_count
    publish_named_tables(spark, awkward_shop, tmp_path, name="again")
    assert (
        count_orders()
        == open_shop(spark, awkward_shop)["placed_order"].count()
        != initial_count
        == snapshot_df.count()
    )

    # Simulate an application restart without a persistent metastore.
    spark.sql("DROP DATABASE again CASCADE")
    register_tables(BucketedDatabase(spark, tmp_path), "again")
    assert_matches_definition(
        "top_customers", spark.newSession().table("again.top_customers"), awkward_shop
    )


def test_publish_rejects_managed_table_overwrite_and_invalid_database_name(
    spark, awkward_shop, tmp_path
):
    spark.sql("CREATE DATABASE occupied")
    spark.range(3).write.saveAsTable("occupied.city")
    for name, expected_error in [
        ("occupied", "would destroy"),
        ("a; b", "letters, digits"),
    ]:
        with pytest.raises(ValueError, match=expected_error):
            publish_named_tables(spark, awkward_shop, tmp_path, name=name)
    assert spark.table("occupied.city").count() == 3 and not list(
        Path(tmp_path).iterdir()
    )
