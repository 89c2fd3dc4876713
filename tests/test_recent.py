"""Reports on recent activity read only the monthly partitions they need."""

from datetime import datetime, timedelta

import pytest

from orderflow.defaults import NOW
from orderflow.publishing import publish_dated_facts
from orderflow.reports import recent_status_orders
from orderflow.schema import DELIVERED
from orderflow.sources.database import publish_table
from orderflow.sources.shop import open_shop
from tests.support import (
    STATUS_CATALOG_ROWS,
    assert_matches_definition,
    to_multiset,
    write_export,
)


def test_prunes_unneeded_month_partitions(spark, tmp_path, like_a_cluster):
    months = [datetime(2024, month, 3) for month in range(1, 7)]
    shipments = [
        *enumerate(months, 1),
        (2, NOW),
        (6, NOW + timedelta(days=40)),
        (4, NOW - timedelta(days=5)),
        (99, NOW),
    ]
    events = [
        {"placed_order_id": order_id, "status_catalog_id": 3, "status_time": time}
        for order_id, time in shipments
    ]
    child_rows = [{"placed_order_id": order_id} for order_id in range(1, 7)]
    tables = {
        "status_catalog": STATUS_CATALOG_ROWS,
        "placed_order": [{"time_placed": month} for month in months],
        "order_status": [
            *events,
            {"placed_order_id": 3, "status_catalog_id": 4, "status_time": NOW},
        ],
        "order_item": child_rows,
        "delivery": child_rows,
    }
    source = write_export(tmp_path / "source", tables)
    target = tmp_path / "dated"
    publish_dated_facts(spark, source, target)

    # Corrupt every file that should be pruned. Only the status events show that February is needed and March is not.
    for file in target.rglob("order_month=2024-*/**/*.parquet"):
        required_partitions = (
            "status_month=2024-06",
            "status_month=2024-07",
            "order_month=2024-02",
            "order_month=2024-06",
        )
        if not file.parent.name.startswith(required_partitions):
            file.write_bytes(b"not Parquet")
    report_df = recent_status_orders(spark, str(target))
    assert_matches_definition("recent_status_orders", report_df, source)
    assert {row.order_id for row in report_df.collect()} == {2, 6}


def test_date_partitioned_copy_matches_source(
    spark, small_shop, awkward_shop, tmp_path
):
    publish_dated_facts(spark, small_shop, tmp_path)
    assert_matches_definition(
        "publish_dated_facts",
        publish_dated_facts(spark, awkward_shop, tmp_path),
        awkward_shop,
    )
    for options in (
        {},
        {"status": DELIVERED, "age": timedelta(days=100)},
        {"status": "unheard of"},
    ):
        actual_df, expected_df = (
            recent_status_orders(spark, source, **options)
            for source in (str(tmp_path), awkward_shop)
        )
        assert to_multiset(actual_df) == to_multiset(expected_df)


def test_date_partitioned_copy_rejects_target_with_live_tables(
    spark, awkward_shop, tmp_path
):
    publish_table(open_shop(spark, awkward_shop)["delivery"], tmp_path, "delivery")
    with pytest.raises(ValueError, match="target of its own"):
        publish_dated_facts(spark, awkward_shop, tmp_path)
