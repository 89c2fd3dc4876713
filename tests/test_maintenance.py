"""Tests for the state persisted by maintenance jobs, including after interruptions and reruns."""

from datetime import datetime

import pytest

from orderflow.maintenance.archive import ARCHIVED_TABLES, archive_closed_orders
from orderflow.maintenance.deliveries import merge_delivery_times
from orderflow.maintenance.intake import QUARANTINE_TABLE, insert_checked_orders
from orderflow.maintenance.renumber import renumber_orders
from orderflow.maintenance.spend import refresh_customer_spend
from orderflow.schema import NOTES, ORDER_ITEM, ORDER_STATUS, PLACED_ORDER
from orderflow.sources.database import Database
from orderflow.sources.shop import open_shop, open_working_copy
from tests.support import (
    STATUS_CATALOG_ROWS,
    to_multiset,
    stopping_at_publish,
    collect_sorted_tuples,
    write_export,
)

MAY = datetime(2024, 5, 1)
JUNE = datetime(2024, 6, 1)


def make_intake_row(order_ref, line_id, **overrides):
    defaults = {"time_placed": "2024-06-01 00:00:00", "quantity": "1", "price": "2.005"}
    return {"order_ref": order_ref, "line_id": line_id} | defaults | overrides


def make_status_event(order_id, status_id, status_time):
    return {
        "placed_order_id": order_id,
        "status_catalog_id": status_id,
        "status_time": status_time,
    }


def test_order_insert_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    base_tables = {
        "city": [{}],
        "customer": [{}],
        "item": [{}],
        "placed_order": [{"id": 40}],
        "order_item": [{"id": 7}],
    }
    intake_rows = [
        make_intake_row("b", 12, delivery_address="second"),
        *[make_intake_row("b", 11, delivery_address="first")] * 2,
        make_intake_row("a", 13),
        make_intake_row("a", 7, price="free"),
    ]
    source = write_export(
        tmp_path / "monday", base_tables | {"order_intake": intake_rows}
    )
    target = tmp_path / "shop"
    with stopping_at_publish(monkeypatch, after=1):
        insert_checked_orders(spark, source, target)
    assert Database(spark, target)["order_item"].count() == 1

    assert to_multiset(insert_checked_orders(spark, source, target)) == to_multiset(
        insert_checked_orders(spark, source, target)
    )
    database = Database(spark, target)
    orders_df = database["placed_order"].select("id", "delivery_address", "details")
    assert collect_sorted_tuples(orders_df) == [(40, "x", None), (41, "first", None)]
    assert collect_sorted_tuples(
        database["order_item"].select("id", "placed_order_id")
    ) == [(7, 1), (11, 41), (12, 41)]
    assert collect_sorted_tuples(
        database[QUARANTINE_TABLE].select("line_id", "reasons")
    ) == [(7, ("type", "key")), (13, ("rest_of_order",))]

    next_source = write_export(
        tmp_path / "tuesday",
        base_tables
        | {"order_intake": [make_intake_row("c", 11), make_intake_row("d", 14)]},
    )
    assert collect_sorted_tuples(
        insert_checked_orders(spark, next_source, target).select(
            "id", "placed_order_id"
        )
    ) == [(14, 42)]


def test_delivery_time_merge_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    tables = {
        "status_catalog": STATUS_CATALOG_ROWS,
        "placed_order": [{}, {}],
        "order_status": [
            make_status_event(1, 4, JUNE),
            make_status_event(1, 4, MAY),
            make_status_event(2, 3, MAY),
            make_status_event(3, 3, MAY),
        ],
        "delivery": [{"notes": "first try"}, {"notes": "second try"}],
    }
    source = write_export(tmp_path / "export", tables)
    target = tmp_path / "shop"

    def read_deliveries():
        return collect_sorted_tuples(
            Database(spark, target)["delivery"].select(
                "id", "delivery_time_actual", "notes"
            )
        )

    with stopping_at_publish(monkeypatch, after=1):
        merge_delivery_times(spark, source, target)
    assert read_deliveries() == [(1, None, "first try"), (2, None, "second try")]
    for expected_actions in (["unchanged", "updated", "inserted"], ["unchanged"] * 3):
        assert collect_sorted_tuples(
            merge_delivery_times(spark, source, target).select("id", "action")
        ) == list(enumerate(expected_actions, 1))
        assert read_deliveries() == [
            (1, None, "first try"),
            (2, MAY, "second try"),
            (3, None, None),
        ]


def test_spend_refresh_counts_each_confirmation_exactly_once(
    spark, tmp_path, monkeypatch
):
    def run_refresh(*confirmations):
        tables = {
            "status_catalog": STATUS_CATALOG_ROWS,
            "placed_order": [{"customer_id": n} for n in (1, 2, 3)],
            "order_item": [{"placed_order_id": n, "price": 10 * n} for n in (1, 2, 3)],
            "order_status": [
                make_status_event(order_id, 2, status_time)
                for order_id, status_time in confirmations
            ],
        }
        return collect_sorted_tuples(
            refresh_customer_spend(
                spark, write_export(tmp_path / "export", tables), tmp_path / "shop"
            )
        )

    events = [(1, MAY), (2, MAY), (2, JUNE)]
    with stopping_at_publish(monkeypatch, after=1):
        run_refresh(*events)
    # A late-arriving confirmation with an old timestamp must count even after the initial totals are persisted.
    events.append((3, MAY))
    for _ in range(2):
        assert run_refresh(*events) == [
            (1, 10, 10, "unchanged"),
            (2, 20, 40, "updated"),
            (3, None, 30, "inserted"),
        ]
    assert run_refresh(*events, (1, MAY)) == [
        (1, 10, 20, "updated"),
        (2, 40, 40, "unchanged"),
        (3, 30, 30, "unchanged"),
    ]


def test_renumbering_preserves_other_columns(spark, tmp_path):
    tables = {
        "placed_order": [
            {"id": 5, "time_placed": JUNE, "details": "late"},
            {"id": 9, "time_placed": MAY},
        ],
        "order_item": [
            {"placed_order_id": order_id, "item_id": 100 + order_id}
            for order_id in (5, 6, 9)
        ],
    }
    target = str(tmp_path / "shop")
    renumber_orders(spark, write_export(tmp_path / "export", tables), target)
    database = Database(spark, target)
    assert collect_sorted_tuples(database["placed_order"].select("id", "details")) == [
        (1, None),
        (2, "late"),
    ]
    assert collect_sorted_tuples(
        database["order_item"].select("id", "placed_order_id", "item_id")
    ) == [(1, 1, 109), (2, 2, 105)]
    with pytest.raises(ValueError, match="in place"):
        renumber_orders(spark, target, target)


def test_renumbering_rejects_target_with_status_events(spark, small_shop, tmp_path):
    open_working_copy(
        spark, small_shop, tmp_path, PLACED_ORDER, ORDER_ITEM, ORDER_STATUS
    )
    for source in (small_shop, str(tmp_path)):
        with pytest.raises(ValueError, match="order_status would be detached"):
            renumber_orders(spark, source, tmp_path.as_uri())


def test_archive_stores_each_row_once_and_handles_late_arriving_rows(
    spark, awkward_shop, tmp_path, monkeypatch
):
    with stopping_at_publish(monkeypatch):
        archive_closed_orders(spark, awkward_shop, tmp_path)
    assert not Database(spark, tmp_path)
    summary = to_multiset(
        archive_closed_orders(spark, awkward_shop, tmp_path).filter(
            "table_name <> 'notes'"
        )
    )
    database = Database(spark, tmp_path)
    for table in ARCHIVED_TABLES:
        live_df, archived_df = database[table.name], database[table.archive_name]
        assert to_multiset(live_df) + to_multiset(
            archived_df.drop("order_month")
        ) == to_multiset(open_shop(spark, awkward_shop)[table.name])
        assert {path.split("/")[-2] for path in archived_df.inputFiles()} == {
            f"order_month={month}" for month in ("2023-11-01", "2024-03-01")
        }

    order_id, month = (
        database["archived_placed_order"].select("id", "order_month").first()
    )
    database.append(
        "notes",
        NOTES.conform(spark.sql(f"SELECT 5000 AS id, {order_id} AS placed_order_id")),
    )
    database.publish()
    assert (
        to_multiset(
            archive_closed_orders(spark, awkward_shop, tmp_path).filter(
                "table_name <> 'notes'"
            )
        )
        == summary
    )
    assert collect_sorted_tuples(
        Database(spark, tmp_path)["archived_notes"]
        .filter("id = 5000")
        .select("order_month")
    ) == [(month,)]


def test_archive_ingests_newer_export_rejects_stale_export_and_avoids_redundant_writes(
    spark, tmp_path
):
    def make_export(name, **overrides):
        tables = {
            "status_catalog": STATUS_CATALOG_ROWS,
            "placed_order": [{}, {}],
            "order_status": [delivered_event],
            "order_item": order_lines,
        }
        return write_export(tmp_path / name, tables | overrides)

    def archive_and_count(source):
        summary_df = archive_closed_orders(spark, source, target).filter(
            "order_month IS NOT NULL"
        )
        return dict(summary_df.select("table_name", "row_count").collect())

    target = tmp_path / "target"
    delivered_event = {"status_catalog_id": 4}
    order_lines = [{}, {"placed_order_id": 2}]
    first_export = make_export("first")
    expected_counts = {"placed_order": 1, "order_status": 1, "order_item": 1}
    assert archive_and_count(first_export) == expected_counts
    initial_files = set(target.rglob("*.parquet"))
    assert (
        archive_and_count(first_export)
        == archive_and_count(str(target))
        == expected_counts
        and set(target.rglob("*.parquet")) == initial_files
    )

    newer_export = make_export(
        "newer",
        order_status=[delivered_event, delivered_event | {"placed_order_id": 2}],
        notes=[{}],
    )
    assert archive_and_count(newer_export) == {
        "placed_order": 2,
        "order_status": 2,
        "order_item": 2,
        "notes": 1,
    }
    with pytest.raises(
        ValueError, match="did not take its order_status, notes from this source"
    ):
        archive_and_count(first_export)
