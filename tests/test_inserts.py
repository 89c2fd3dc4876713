"""Tests for constraint-checked inserts and the order notes job that uses them. All text is synthetic."""

from datetime import timedelta

import pytest

from orderflow.maintenance import collect_order_notes
from orderflow.maintenance.inserts import insert_rows
from orderflow.operators.integrity import ConstraintError
from orderflow.schema import ITEM, UNIT
from orderflow.sources.database import Database
from tests.support import (
    START,
    create_arrow_table,
    stopping_at_publish,
    collect_sorted_tuples,
    write_export,
)


@pytest.fixture
def database(spark, tmp_path):
    database = Database(spark, tmp_path)
    database.replace(
        "unit",
        spark.createDataFrame(
            create_arrow_table("unit", [{"id": 40, "unit_name": "piece"}])
        ),
    )
    return database


def test_new_ids_continue_from_max_id_and_are_usable_as_foreign_keys(spark, database):
    items_df = spark.createDataFrame(
        [("tin", "Tea", 2), ("keg", "Ale", 9)], ["unit_name", "item_name", "price"]
    )
    units_df = insert_rows(database, UNIT, items_df, ["unit_name"])
    insert_rows(database, ITEM, units_df.withColumnRenamed("id", "unit_id"), ["price"])
    assert collect_sorted_tuples(database["unit"]) == [
        (40, "piece", None),
        (41, "keg", None),
        (42, "tin", None),
    ]
    assert collect_sorted_tuples(database["item"]) == [
        (1, "Tea", 2, None, None, 42),
        (2, "Ale", 9, None, None, 41),
    ]


@pytest.mark.parametrize(
    "row, fault",
    [
        ((None, 1, 40), "null"),
        (("x" * 256, 1, 40), "length"),
        (("Tea", 1, 41), "reference"),
    ],
)
def test_rejects_entire_batch_when_one_row_is_invalid(spark, database, row, fault):
    batch_df = spark.createDataFrame(
        [("Fig", 2, 40), row], "item_name string, price int, unit_id int"
    )
    with pytest.raises(ConstraintError, match=f"^item has 1 {fault}_faults$"):
        insert_rows(database, ITEM, batch_df, ["price"])
    assert "item" not in database


def test_collect_order_notes_is_idempotent_across_interruptions_and_reruns(
    spark, tmp_path, monkeypatch
):
    planned_time = START - timedelta(days=1)
    target = tmp_path / "target"
    tables = {
        "customer": [{}],
        "employee": [{"id": 3}],
        "notes": [{"id": 5, "note_text": "by hand"}],
        "placed_order": [{"details": "no onions"}],
    }
    first_export = write_export(tmp_path / "first", tables)
    with stopping_at_publish(monkeypatch, after=1):
        collect_order_notes(spark, first_export, target)
    expected = [
        (5, 1, None, None, START, "by hand"),
        (6, 1, None, 1, START, "no onions"),
    ]
    assert (
        collect_sorted_tuples(collect_order_notes(spark, first_export, target))
        == expected
    )

    delivery = {
        "notes": "gate shut",
        "employee_id": 3,
        "delivery_time_planned": planned_time,
    }
    second_export = write_export(
        tmp_path / "second", tables | {"delivery": [delivery] * 2}
    )
    for _ in range(2):
        assert collect_sorted_tuples(
            collect_order_notes(spark, second_export, target)
        ) == [*expected, (7, 1, 3, None, planned_time, "gate shut")]
