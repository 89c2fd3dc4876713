"""Tests for the four standard reports, using a dataset small enough to verify by hand."""

from datetime import timedelta

import pytest

from orderflow.reports.dispatch import (
    item_dispatch_times,
    slowest_cities,
    slowest_items,
)
from orderflow.reports.publish import REPORT_NAMES, publish_reports
from orderflow.reports.spend import customers_of_top_orders, top_customers
from orderflow.sources.database import Database
from tests.support import (
    STATUS_CATALOG_ROWS,
    START,
    assert_matches_definition,
    stopping_at_publish,
    collect_sorted_tuples,
    write_export,
)

HOUR_US = 3_600_000_000
# Order 5 is never confirmed, and order 4 has not been delivered yet.
CUSTOMER_AND_CITY = {1: 1, 2: 1, 3: 2, 4: 3, 5: 4}
HOURS_TO_DELIVERY = {1: 24, 2: 48, 3: 72, 4: None}
# (placed_order_id, item_id, price)
ORDER_LINES = [(1, 1, 90), (2, 1, 50), (2, 1, 30), (3, 2, 20), (3, 3, 10), (4, 4, 50)]


def create_shop(directory, order_lines=ORDER_LINES, confirmed=(1, 2, 3, 4)):
    tables = {
        **dict.fromkeys(["city", "customer", "item"], [{}] * 4),
        "status_catalog": STATUS_CATALOG_ROWS,
        "placed_order": [
            {"customer_id": n, "delivery_city_id": n}
            for n in CUSTOMER_AND_CITY.values()
        ],
        "order_item": [
            dict(zip(["placed_order_id", "item_id", "price"], line))
            for line in order_lines
        ],
        "order_status": [
            {"placed_order_id": order_id, "status_catalog_id": 2}
            for order_id in confirmed
        ],
        "delivery": [
            {
                "placed_order_id": order_id,
                "delivery_time_actual": hours and START + timedelta(hours=hours),
            }
            for order_id, hours in HOURS_TO_DELIVERY.items()
        ],
    }
    return write_export(directory, tables)


def ids(report_df):
    return sorted(row.id for row in report_df.collect())


@pytest.mark.parametrize(
    "all_lines, customers",
    [(9, []), (30, [1, 1]), (50, [1, 1, 3]), (200, [1, 1, 2, 3])],
)
def test_top_order_limit_is_five_percent_of_total_line_count(
    spark, tmp_path, all_lines, customers
):
    unconfirmed_lines = [(5, 4, 50)] * (all_lines - len(ORDER_LINES))
    assert (
        ids(
            customers_of_top_orders(
                spark, create_shop(tmp_path, ORDER_LINES + unconfirmed_lines)
            )
        )
        == customers
    )


def test_top_customers_counts_only_confirmed_orders(spark, tmp_path):
    source = create_shop(tmp_path, [*ORDER_LINES, (5, 4, 999)])
    assert ids(top_customers(spark, source)) == [1, 2, 3]
    assert ids(top_customers(spark, source, k=2)) == [1, 3]


def test_duplicate_confirmation_counts_order_twice(spark, tmp_path):
    assert ids(
        top_customers(spark, create_shop(tmp_path, confirmed=[1, 2, 3, 3, 4]), k=2)
    ) == [1, 2]


def test_top_customers_breaks_ties_by_lowest_id(spark, tmp_path):
    assert ids(
        top_customers(spark, create_shop(tmp_path, [*ORDER_LINES, (4, 4, -20)]), k=2)
    ) == [1, 2]


def test_city_without_completed_deliveries_ranks_slowest(spark, tmp_path):
    ranking = [
        (row.id, row.dispatch_time_us)
        for row in slowest_cities(spark, create_shop(tmp_path)).collect()
    ]
    assert ranking == [(3, None), (2, 72 * HOUR_US), (1, 36 * HOUR_US)]


def test_slowest_items_includes_ties_and_excludes_undelivered_items(spark, tmp_path):
    slowest_df = slowest_items(spark, create_shop(tmp_path))
    assert collect_sorted_tuples(slowest_df.select(slowest_df.columns[:2])) == [
        (72 * HOUR_US, 2),
        (72 * HOUR_US, 3),
    ]


def test_item_dispatch_time_is_weighted_by_order_line_count(spark, tmp_path):
    means_df = (
        item_dispatch_times(spark, create_shop(tmp_path))
        .filter("item_id IN (1, 4)")
        .select("item_id", "dispatch_time_us")
    )
    assert collect_sorted_tuples(means_df) == [(1, 40 * HOUR_US), (4, None)]


def test_published_reports_are_replaced_atomically(
    spark, awkward_shop, tmp_path, monkeypatch
):
    def assert_published(source):
        for name in REPORT_NAMES:
            assert_matches_definition(name, Database(spark, target)[name], source)

    initial_source = create_shop(tmp_path / "export")
    target = tmp_path / "reports"
    publish_reports(spark, initial_source, target)
    with stopping_at_publish(monkeypatch):
        publish_reports(spark, awkward_shop, target)
    assert_published(initial_source)
    publish_reports(spark, awkward_shop, target)
    assert_published(awkward_shop)
