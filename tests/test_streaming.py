"""Streams give the batch answer whatever the batches, their order and the restarts between them."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderflow.operators.ranking import top_k
from orderflow.sources import database as database_module
from orderflow.sources.database import Database, publish_table
from orderflow.sources.shop import register_views
from orderflow.streaming import leaders, runner
from orderflow.streaming.leaders import stream_slowest_cities, stream_top_customers
from orderflow.streaming.status import (
    stream_current_status,
    stream_hourly_status_counts,
    stream_overdue_orders,
)
from orderflow.streaming.warehouse import (
    ACCEPTED_ROWS_TABLE,
    stream_intake_validation,
    stream_pack_boxes,
)
from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    STATUS_CATALOG_ROWS,
    START,
    create_arrow_table,
    assert_matches_definition,
    to_multiset,
    table_path,
)

STREAMS = {
    stream_current_status: ["order_status"],
    stream_hourly_status_counts: ["order_status"],
    stream_overdue_orders: ["order_status"],
    stream_top_customers: ["order_status"],
    stream_slowest_cities: ["order_status", "delivery"],
    stream_pack_boxes: ["order_status"],
    stream_intake_validation: ["order_intake"],
}
# What readers of the target see.
STORED_RESULT_QUERIES = {
    stream_current_status: "TABLE current_status",
    stream_hourly_status_counts: "TABLE hourly_status_counts",
    stream_overdue_orders: "TABLE overdue_orders",
    stream_top_customers: "TABLE top_spenders",
    stream_slowest_cities: "TABLE slow_cities",
    stream_pack_boxes: "TABLE issued_boxes",
    stream_intake_validation: """
        SELECT order_ref, line_id, received_at, 'accepted' AS verdict FROM accepted_intake_rows
        UNION ALL SELECT order_ref, line_id, received_at, verdict FROM refused_intake_rows
    """,
}


def append_stream_file(folder, name, rows):
    files = table_path(folder, name)
    pq.write_table(rows, files / f"{len(list(files.iterdir()))}.parquet")


def create_streaming_export(folder, tables, streams):
    folder.mkdir()
    for name, rows in tables.items():
        if name not in streams:
            pq.write_table(create_arrow_table(name, rows), table_path(folder, name))
    for name in streams:
        table_path(folder, name).mkdir()
    return str(folder)


@pytest.mark.parametrize("job", STREAMS)
def test_shuffled_batches_and_crashes_change_nothing(spark, tmp_path, monkeypatch, job):
    tables = generate_edge_case_tables()
    target = tmp_path / "target"
    source = create_streaming_export(tmp_path / "source", tables, STREAMS[job])
    publish = Database.publish

    def deliver_part(part):
        for name in STREAMS[job]:
            order = random.Random(3).sample(range(len(tables[name])), len(tables[name]))
            append_stream_file(
                source,
                name,
                create_arrow_table(name, tables[name]).take(order[part::3]),
            )

    def run_until_crash(after_publishing):
        def crash(database):
            if after_publishing:
                publish(database)
            raise RuntimeError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Database, "publish", crash)
            job(spark, source, target)

    monkeypatch.setattr(runner, "BYTES_PER_BATCH", 1)
    assert job(spark, source, target).isEmpty()
    deliver_part(0)
    run_until_crash(after_publishing=True)
    deliver_part(1)
    run_until_crash(after_publishing=False)
    deliver_part(2)
    assert_matches_definition(job.__name__, job(spark, source, target), source)
    register_views(Database(spark, target))
    assert_matches_definition(
        job.__name__, spark.sql(STORED_RESULT_QUERIES[job]), source
    )


def test_alerts_are_raised_by_time_corrected_and_withdrawn(spark, tmp_path):
    source = create_streaming_export(
        tmp_path / "source", {"status_catalog": STATUS_CATALOG_ROWS}, ["order_status"]
    )

    def alerts_after(status_id, day, today):
        if status_id:
            event = {
                "status_catalog_id": status_id,
                "status_time": START.replace(day=day),
            }
            append_stream_file(
                source, "order_status", create_arrow_table("order_status", [event])
            )
        alerts = stream_overdue_orders(
            spark, source, tmp_path / "target", now=START.replace(day=today)
        )
        assert to_multiset(
            Database(spark, tmp_path / "target")["overdue_orders"]
        ) == to_multiset(alerts)
        return list(
            to_multiset(alerts.selectExpr("day(deadline)", "day(delivered_at)"))
        )

    assert alerts_after(2, day=1, today=6) == []
    assert alerts_after(None, day=None, today=7) == [(6, None)]
    assert alerts_after(4, day=9, today=10) == [(6, 9)]
    assert alerts_after(4, day=6, today=10) == []


def test_alerts_are_right_after_every_batch(spark, tmp_path, monkeypatch):
    source = create_streaming_export(
        tmp_path / "source", {"status_catalog": STATUS_CATALOG_ROWS}, ["order_status"]
    )
    seen = []
    for status_id, day in [(2, 2), (2, 1), (4, 9), (4, 3)]:
        event = {"status_catalog_id": status_id, "status_time": START.replace(day=day)}
        append_stream_file(
            source, "order_status", create_arrow_table("order_status", [event])
        )
    for minute, file in enumerate(sorted(table_path(source, "order_status").iterdir())):
        os.utime(file, (START.timestamp() + 60 * minute,) * 2)

    def publish_and_look(database, publish=Database.publish):
        publish(database)
        seen.append(
            list(
                to_multiset(
                    database["overdue_orders"].selectExpr(
                        "day(deadline)", "day(delivered_at)"
                    )
                )
            )
        )

    monkeypatch.setattr(runner, "BYTES_PER_BATCH", 1)
    monkeypatch.setattr(Database, "publish", publish_and_look)
    stream_overdue_orders(spark, source, tmp_path / "target")
    assert seen == [[(7, None)], [(6, None)], [(6, 9)], []]


def test_all_spenders_are_ranked_again_only_if_a_leader_falls_or_the_list_grows(
    spark, tmp_path, monkeypatch
):
    purchases = [(1, 50), (2, 40), (3, 30), (4, 20), (4, 25), (1, -45), (5, 1)]
    tables = {
        "status_catalog": STATUS_CATALOG_ROWS,
        "placed_order": [{"customer_id": customer} for customer, _ in purchases],
        "order_item": [
            {"placed_order_id": order, "price": price}
            for order, (_, price) in enumerate(purchases, 1)
        ],
    }
    source = create_streaming_export(tmp_path / "source", tables, ["order_status"])
    ranked = []

    def counting_top_k(rows, *arguments):
        ranked.append(rows.count())
        return top_k(rows, *arguments)

    def leaders_after(*orders, k=2):
        events = [
            {"placed_order_id": order, "status_catalog_id": 2} for order in orders
        ]
        append_stream_file(
            source, "order_status", create_arrow_table("order_status", events)
        )
        top = stream_top_customers(spark, source, tmp_path / "target", k)
        return [
            (row.customer_id, row.total_spend)
            for row in top.orderBy("spend_rank").collect()
        ]

    monkeypatch.setattr(leaders, "top_k", counting_top_k)
    assert leaders_after(1, 2, 3, 4) == [(1, 50), (2, 40)]
    assert leaders_after(5) == [(1, 50), (4, 45)]
    assert leaders_after(6) == [(4, 45), (2, 40)]
    assert leaders_after(7, k=3) == [(4, 45), (2, 40), (3, 30)]
    assert ranked == [4, 3, 4, 5]


def test_intake_rows_are_remembered_by_digests_that_tell_near_twins_apart(
    spark, tmp_path
):
    twins = [
        {},
        {"quantity": ""},
        {"price": ""},
        {"price": "null"},
        {"received_at": START.replace(microsecond=1)},
    ]
    source = create_streaming_export(
        tmp_path / "source", {"customer": [], "city": [], "item": []}, ["order_intake"]
    )
    for arrived in (3, 5):
        append_stream_file(
            source,
            "order_intake",
            create_arrow_table("order_intake", twins[:arrived] * 2),
        )
        assert (
            stream_intake_validation(spark, source, tmp_path / "target").count()
            == arrived
        )
    state = spark.read.format("statestore").load(
        Database(spark, tmp_path / "target").stream_folder(ACCEPTED_ROWS_TABLE)
    )
    assert to_multiset(state.select("key.*").toDF("key").selectExpr("length(key)")) == {
        (32,): len(twins)
    }


def test_a_stream_starts_over_in_an_emptied_database(spark, awkward_shop, tmp_path):
    stream_current_status(spark, awkward_shop, tmp_path)
    database = Database(spark, tmp_path)
    database.drop_all()
    database.publish()
    rebuilt = stream_current_status(spark, awkward_shop, tmp_path)
    assert_matches_definition("stream_current_status", rebuilt, awkward_shop)


def test_the_sums_per_order_stay_merged_however_many_batches_come(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "BYTES_PER_BATCH", 1)
    monkeypatch.setattr(database_module, "MAX_CHANGE_SETS", 3)
    tables = generate_edge_case_tables()
    streams = STREAMS[stream_slowest_cities]
    source = create_streaming_export(tmp_path / "source", tables, streams)
    for name in streams:
        for part in range(8):
            append_stream_file(
                source, name, create_arrow_table(name, tables[name])[part::8]
            )
    slowest = stream_slowest_cities(spark, source, tmp_path / "target")
    assert_matches_definition("stream_slowest_cities", slowest, source)

    database = Database(spark, tmp_path / "target")
    sums = database["order_dispatch_sums"]
    assert (
        database.version == 8
        and len({Path(path).parent for path in sums.inputFiles()}) <= 3
    )
    assert set(to_multiset(sums.select("order_id")).values()) == {1}


def test_a_database_cannot_be_streamed(spark, tmp_path):
    publish_table(spark.range(1), tmp_path, "order_status")
    with pytest.raises(ValueError, match="is a database"):
        stream_current_status(spark, tmp_path)
