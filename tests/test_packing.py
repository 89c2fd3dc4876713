"""Tests for jobs that read the box tables, using a dataset small enough to verify by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from orderflow.quality import audit_box_contents, audit_natural_keys, check_foreign_keys
from orderflow.reports import packer_workload
from tests.support import STATUS_CATALOG_ROWS, collect_sorted_tuples, write_export


def make_rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


@pytest.fixture(scope="module")
def packed_shop(tmp_path_factory):
    """Write an export that covers packing edge cases.

    Order 1 has two deliveries and was dispatched twice. Order 2 was never dispatched.
    Box 4 is empty, and box 5 references a missing delivery.
    """
    tables = {
        "status_catalog": STATUS_CATALOG_ROWS,
        "order_item": make_rows(
            "placed_order_id item_id quantity",
            (1, 10, 1),
            (1, 10, 2),
            (1, 11, 0.5),
            (2, 10, 1),
            (2, 12, 0),
        ),
        "order_status": make_rows(
            "placed_order_id status_catalog_id status_time",
            (1, 3, datetime(2024, 3, 11)),
            (1, 3, datetime(2024, 3, 10, 23, 59)),
            (2, 2, datetime(2024, 3, 1)),
        ),
        "delivery": make_rows("placed_order_id", (1,), (1,), (2,)),
        "box": make_rows(
            "box_code delivery_id employee_id",
            ("A", 1, 7),
            ("B", 1, 8),
            ("C", 2, 7),
            ("C", 3, 7),
            ("D", 99, 8),
        ),
        "item_in_box": make_rows(
            "box_id item_id quantity is_replacement",
            *[(1, 10, 1, False)] * 2,
            (2, 10, 1, True),
            (2, 11, 0.5, False),
            (3, 10, 4, True),
            (3, 11, 0.499, True),
            (3, 13, 1, False),
            (5, 10, -1, False),
            (99, 10, 1, True),
        ),
    }
    return write_export(tmp_path_factory.mktemp("packed"), tables)


def test_audit_classifies_all_mismatches_between_boxes_and_order_lines(
    spark, packed_shop, like_a_cluster
):
    assert collect_sorted_tuples(audit_box_contents(spark, packed_shop)) == [
        (2, 10, 1, 3, 4, "surplus"),
        (2, 11, 1, Decimal("0.5"), Decimal("0.499"), "short"),
        (2, 13, 1, None, 1, "not_ordered"),
        (3, 10, 2, 1, None, "missing"),
        (3, 12, 2, 0, None, "missing"),
    ]


def test_packer_workload_counts_boxes_by_first_dispatch_date(
    spark, packed_shop, like_a_cluster
):
    assert collect_sorted_tuples(packer_workload(spark, packed_shop)) == [
        (7, date(2024, 3, 10), 2, Decimal("7.499"), 2),
        (7, None, 1, 0, 0),
        (8, date(2024, 3, 10), 1, Decimal("1.5"), 1),
        (8, None, 1, -1, 0),
    ]


def test_natural_key_audit_detects_duplicate_box_codes(spark, packed_shop):
    assert collect_sorted_tuples(audit_natural_keys(spark, packed_shop)) == [
        ("box", "box_code", "C", 2, 3)
    ]


@pytest.mark.parametrize("job", [audit_box_contents, packer_workload])
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_export(tmp_path, {})).isEmpty()


def test_box_foreign_keys_are_checked_when_side_tables_enabled(spark, packed_shop):
    orphans_df = check_foreign_keys(spark, packed_shop, side_tables=True).filter(
        "missing_id = 99"
    )
    assert collect_sorted_tuples(orphans_df) == [
        ("box", "delivery_id", 5, 99),
        ("item_in_box", "box_id", 9, 99),
    ]
