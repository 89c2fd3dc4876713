"""Tests comparing sketch-based approximate reports with exact results."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import numpy as np
import pytest

from orderflow.reports.estimates import (
    approx_active_customers,
    approx_dispatch_quantiles,
    approx_heavy_items,
    approx_top_order_cutoff,
)
from orderflow.schema import CONFIRMED, DELIVERY
from orderflow.sources.shop import open_shop, with_tables
from tests.support import (
    START,
    create_arrow_table,
    to_multiset,
    collect_dicts,
    query_duckdb,
    write_export,
)

CONFIRMATIONS_SQL = """(
    SELECT placed_order_id, status_time FROM order_status
    WHERE status_catalog_id IN (SELECT id FROM status_catalog WHERE status_name = 'order confirmed')
)"""


@pytest.fixture(params=["awkward_shop", "large_shop", "empty_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def assert_is_quantile(estimate, sorted_values, quantile, rank_error):
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = rank_error * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def table_to_mapping(table):
    return dict(zip(*table.to_pydict().values()))


def test_active_customers(spark, shop):
    query = """
        SELECT delivery_city_id, CAST(date_trunc('month', time_placed) AS DATE) AS month_start,
               count(*) AS orders, count(DISTINCT customer_id) AS customers
        FROM placed_order GROUP BY CUBE (1, 2) HAVING orders > 0
    """
    exact = {
        (row["delivery_city_id"], row["month_start"]): row
        for row in query_duckdb(shop, query).to_pylist()
    }
    for row in collect_dicts(approx_active_customers(spark, shop)):
        key = row["delivery_city_id"], row["month_start"]
        expected = exact.pop(key)
        grain = (
            "_".join(
                name for name, part in zip(("city", "month"), key) if part is not None
            )
            or "all"
        )
        assert row["grain"] == grain
        assert row["order_count"] == expected["orders"]
        assert row["customer_estimate"] == pytest.approx(
            expected["customers"], rel=0.03
        )
    assert not exact


def test_dispatch_quantiles(spark, shop):
    query = f"""
        SELECT city.id, list_sort(list(epoch_us(delivery_time_actual) - epoch_us(status_time)))
        FROM {CONFIRMATIONS_SQL} JOIN delivery USING (placed_order_id)
        JOIN placed_order o ON o.id = placed_order_id JOIN city ON city.id = delivery_city_id
        WHERE delivery_time_actual IS NOT NULL GROUP BY ALL
    """
    exact = table_to_mapping(query_duckdb(shop, query))
    for row in collect_dicts(approx_dispatch_quantiles(spark, shop)):
        durations = exact.pop(row["city_id"])
        assert row["finished_count"] == len(durations)
        for name, quantile in {"p50_us": 0.5, "p90_us": 0.9, "p99_us": 0.99}.items():
            assert_is_quantile(row[name], durations, quantile, 0.005)
    assert not exact


@pytest.mark.parametrize("confirmations, arrivals", [(3, 2_001), (20_011, 30_007)])
def test_dispatch_quantiles_with_skewed_order_key(
    spark, tmp_path, confirmations, arrivals
):
    rng = np.random.default_rng(1)
    starts = np.sort(rng.integers(0, 10**9, confirmations))
    ends = rng.integers(0, 10**5, arrivals) ** 2
    regular_durations = rng.integers(0, 10**9, 5_000)
    orders = [(starts, ends), *(([0], [end]) for end in regular_durations)]

    def make_event_rows(index, column):
        offsets = (
            (order_id, int(offset_us))
            for order_id, order in enumerate(orders, 1)
            for offset_us in order[index]
        )
        return [
            {
                "placed_order_id": order_id,
                column: START + timedelta(microseconds=offset_us),
            }
            for order_id, offset_us in offsets
        ]

    tables = {
        "city": [{}],
        "status_catalog": [{"status_name": CONFIRMED}],
        "placed_order": [{}] * len(orders),
        "order_status": make_event_rows(0, "status_time"),
        "delivery": make_event_rows(1, "delivery_time_actual"),
    }
    (row,) = collect_dicts(
        approx_dispatch_quantiles(spark, write_export(tmp_path, tables))
    )
    assert row["finished_count"] == confirmations * arrivals + len(regular_durations)
    for name, quantile in {"p50_us": 0.5, "p90_us": 0.9, "p99_us": 0.99}.items():
        assert row[name] in regular_durations or np.isin(ends - row[name], starts).any()
        rank = (confirmations - np.searchsorted(starts, ends - row[name])).sum() + (
            regular_durations <= row[name]
        ).sum()
        assert rank / row["finished_count"] == pytest.approx(quantile, abs=0.004)


def test_dispatch_quantiles_ignore_orphan_deliveries(spark, medium_shop):
    shop = open_shop(spark, medium_shop)
    orphan_deliveries = create_arrow_table(
        "delivery", [{"placed_order_id": -1, "delivery_time_actual": START}] * 501
    )
    shop_with_orphans = with_tables(
        shop,
        delivery=shop["delivery"].union(
            spark.createDataFrame(orphan_deliveries, DELIVERY.schema)
        ),
    )
    assert to_multiset(
        approx_dispatch_quantiles(spark, shop_with_orphans)
    ) == to_multiset(approx_dispatch_quantiles(spark, shop))


def test_top_order_cutoff(spark, shop):
    query = f"""
        SELECT CAST(date_trunc('month', time_placed) AS DATE), list(total ORDER BY total)
        FROM placed_order JOIN (SELECT placed_order_id AS id, sum(price) AS total FROM order_item GROUP BY 1) USING (id)
        WHERE id IN (SELECT placed_order_id FROM {CONFIRMATIONS_SQL}) GROUP BY ALL
    """
    exact = table_to_mapping(query_duckdb(shop, query))
    for row in collect_dicts(approx_top_order_cutoff(spark, shop)):
        totals = exact.pop(row["month_start"])
        assert (row["order_count"], row["max_total"]) == (len(totals), totals[-1])
        assert_is_quantile(row["cutoff_total"], totals, 0.95, 0.001)
    assert not exact


def test_heavy_items(spark, shop):
    exact = table_to_mapping(
        query_duckdb(shop, "SELECT item_id, count(*) FROM order_item GROUP BY 1")
    )
    total_lines = sum(exact.values())
    heavy_hitters = {
        row["item_id"]: row for row in collect_dicts(approx_heavy_items(spark, shop))
    }
    assert {
        item_id
        for item_id, line_count in exact.items()
        if line_count >= 0.005 * total_lines
    } <= set(heavy_hitters)
    for item_id, row in heavy_hitters.items():
        assert (
            row["total_lines"] == total_lines and exact[item_id] >= 0.004 * total_lines
        )
        assert abs(row["line_estimate"] - exact[item_id]) <= 0.001 * total_lines


def test_heavy_items_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    item_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 260 = 1 THEN -2 ELSE id END AS item_id"
    (row,) = collect_dicts(
        approx_heavy_items(
            spark, {"order_item": spark.range(0, 520_000, 1, 6).selectExpr(item_expr)}
        )
    )
    assert row["item_id"] == -1 and abs(row["line_estimate"] - 2600) <= 520
