"""Tests that generated datasets are consistent, reproducible and published atomically."""

from datetime import datetime, timedelta

import pytest

from orderflow.defaults import NOW
from orderflow.generation.dataset import (
    DatasetSizes,
    generate_and_report,
    generate_dataset,
)
from orderflow.generation.growth import ORDER_TABLES, extend_dataset
from orderflow.operators.integrity import ConstraintError, enforce_constraints
from orderflow.plans.orders import order_overview
from orderflow.quality import (
    audit_box_contents,
    audit_line_prices,
    audit_order_headers,
    audit_status_histories,
    reconcile_deliveries,
)
from orderflow.reports.publish import REPORT_NAMES
from orderflow.schema import BUSINESS_TABLES, ORDER_RATES, POOLS
from orderflow.sources.database import Database
from tests.awkward_shop import POOL_FILES
from tests.support import (
    STATUS_CATALOG_ROWS,
    EXPORTED_TABLES,
    assert_frequencies,
    assert_matches_definition,
    to_multiset,
    collect_dicts,
    read_shuffled_tables,
    collect_sorted_tuples,
    write_export,
)

AUDITS = [
    audit_box_contents,
    audit_line_prices,
    audit_order_headers,
    audit_status_histories,
    reconcile_deliveries,
]


@pytest.fixture(scope="module")
def generated(spark, medium_shop, tmp_path_factory):
    target = tmp_path_factory.mktemp("generated")
    return collect_dicts(
        generate_dataset(spark, medium_shop, target, customers=50, orders=3001)
    ), Database(spark, target)


def test_stored_tables_match_declared_schemas(generated):
    _, database = generated
    expected_schemas = {
        table.name: table.schema for table in (*BUSINESS_TABLES, ORDER_RATES)
    }
    assert {name: df.schema for name, df in database.items()} == expected_schemas
    expected_counts = {
        "customer": 50,
        "customer_personality": 50,
        "placed_order": 3001,
        "item": 499,
        "employee": 10,
        "notes": 0,
    }
    assert {name: database[name].count() for name in expected_counts} == expected_counts


def test_every_order_is_consistent(generated):
    orders, _ = generated
    assert sorted(order["order_id"] for order in orders) == list(range(1, 3002))
    assert sum(order["units"] for order in orders) == 5 * 3001
    sampled_event_counts = []
    for order in orders:
        assert (
            datetime(2023, 8, 15, 12)
            <= order["time_inserted"]
            <= order["time_placed"]
            <= NOW
        )
        assert 1 <= order["line_count"] <= order["units"] <= 9
        is_shipped = order["event_count"] >= 3
        assert (order["delivery_count"], order["box_count"]) == (
            (1, order["line_count"]) if is_shipped else (0, 0)
        )
        age_hours = (NOW - order["time_placed"]) / timedelta(hours=1)
        if 5 <= age_hours < 120:
            sampled_event_counts.append(order["event_count"])
        else:
            assert order["event_count"] == (
                1 if age_hours < 1 else 2 if age_hours < 5 else 4
            )
    assert_frequencies(sampled_event_counts, {3: 0.8, 4: 0.2})


@pytest.mark.parametrize("audit", AUDITS)
def test_generated_dataset_passes_audits(spark, generated, audit):
    assert audit(spark, generated[1].folder).isEmpty()


def test_same_seed_produces_same_tables_regardless_of_partitioning(
    spark, generated, medium_shop, tmp_path, like_a_cluster
):
    generate_dataset(
        spark,
        read_shuffled_tables(spark, medium_shop),
        tmp_path,
        customers=50,
        orders=3001,
    )
    for name, df in Database(spark, tmp_path).items():
        assert to_multiset(df) == to_multiset(generated[1][name]), name


def test_extend_dataset_preserves_rows_and_continues_id_sequences(
    spark, generated, tmp_path
):
    original_db = generated[1]
    new_orders = collect_dicts(
        extend_dataset(spark, original_db.folder, tmp_path, orders=500, mean_units=3)
    )
    assert sorted(order["order_id"] for order in new_orders) == list(range(3002, 3502))
    assert sum(order["units"] for order in new_orders) == 3 * 500

    extended_db = Database(spark, tmp_path)
    for table in ORDER_TABLES:
        original_rows, extended_rows = to_multiset(
            original_db[table.name]
        ), to_multiset(extended_db[table.name])
        assert original_rows < extended_rows
        assert sorted(row[0] for row in extended_rows.elements()) == list(
            range(1, extended_rows.total() + 1)
        )
    assert extended_db["box"].filter("box_code <> concat('BX', id - 1)").isEmpty()
    assert all(audit(spark, extended_db).isEmpty() for audit in AUDITS)


def test_extend_dataset_generates_valid_orders_despite_broken_foreign_keys(
    spark, tmp_path
):
    customers = [
        {"delivery_city_id": city_id, "delivery_address": "1 Row"}
        for city_id in (1, 2, None)
    ]
    orders = [{"id": 3 * n} for n in range(20)]
    tables = {
        "customer": customers,
        "status_catalog": STATUS_CATALOG_ROWS[::-1],
        "placed_order": orders,
    }
    source = write_export(
        tmp_path, tables | dict.fromkeys(["city", "item", "employee"], [{}])
    )
    assert collect_sorted_tuples(
        extend_dataset(spark, source).select("order_id", "customer_id")
    ) == [(n, 1) for n in range(58, 78)]


def test_extend_dataset_skips_ids_referenced_by_orphan_rows(spark, tmp_path):
    tables = {
        **dict.fromkeys(["city", "item", "employee", "placed_order"], [{}]),
        "customer": [{"delivery_city_id": 1, "delivery_address": "1 Row"}],
        "status_catalog": STATUS_CATALOG_ROWS,
        "order_item": [{"placed_order_id": 2}],
        "order_status": [{"placed_order_id": 3}],
        "delivery": [{"placed_order_id": 4}],
        "notes": [{"placed_order_id": 5}],
        "box": [{"delivery_id": 2}],
        "item_in_box": [{"box_id": 3}],
    }
    new_orders_df = extend_dataset(
        spark, write_export(tmp_path / "source", tables), tmp_path / "target", orders=20
    )
    database = Database(spark, tmp_path / "target")
    assert to_multiset(order_overview(database).filter("order_id > 1")) == to_multiset(
        new_orders_df
    )
    assert (
        collect_sorted_tuples(new_orders_df.selectExpr("min(order_id)")) == [(6,)]
        and database["box"].filter("id IN (2, 3)").isEmpty()
    )


def test_injected_defects_pass_constraints_but_fail_audits(spark, small_shop, tmp_path):
    generate_dataset(
        spark, small_shop, tmp_path, customers=2000, orders=4000, items=5, flawed=True
    )
    database = Database(spark, tmp_path)
    enforce_constraints(database, BUSINESS_TABLES)
    order_ages = {
        order["id"]: (NOW - order["time_placed"]) / timedelta(hours=1)
        for order in collect_dicts(database["placed_order"])
    }
    expected_violations = sorted(
        (order_id, "repeated")
        for order_id, age_hours in order_ages.items()
        if 1 <= age_hours < 5
    )
    assert (
        expected_violations
        and collect_sorted_tuples(audit_status_histories(spark, database))
        == expected_violations
    )
    assert database["employee"].filter("last_name = concat('EMP_C', id)").count() == 10
    assert collect_sorted_tuples(
        database["delivery"].select("employee_id").distinct()
    ) == [(None,)]


def test_dataset_with_constraint_violations_is_not_published(
    spark, awkward_shop, tmp_path
):
    with pytest.raises(ConstraintError, match="unit has 1 length_faults"):
        generate_dataset(
            spark, awkward_shop, tmp_path, customers=1, orders=0, items=200
        )
    assert not Database(spark, tmp_path)


@pytest.mark.parametrize("sizes", [(0, 1, 1), (1, 1, 0), (1, -1, 1), (1, 1, 1, 0)])
def test_rejects_invalid_dataset_sizes(sizes):
    with pytest.raises(ValueError, match="No consistent data set"):
        DatasetSizes(*sizes)


def test_end_to_end_from_csv_files_to_reports(spark, tmp_path):
    for pool in POOLS:
        folder = tmp_path / "files" / pool.name
        folder.mkdir(parents=True)
        (folder / "1.csv").write_text(
            "\n".join(["header", *POOL_FILES[f"{pool.name}/1.csv"][:2]]),
            encoding="utf-8",
        )
    result_df = generate_and_report(
        spark, str(tmp_path / "files"), tmp_path / "shop", customers=30
    )

    database = Database(spark, tmp_path / "shop")
    assert (database.version, len(database), database["placed_order"].count()) == (
        1,
        25,
        240,
    )
    export_path = write_export(
        tmp_path / "export",
        {
            name: collect_dicts(database[name])
            for name in EXPORTED_TABLES
            if name in database
        },
    )
    for name in REPORT_NAMES:
        assert_matches_definition(name, database[name], export_path)
        assert to_multiset(
            result_df.filter(result_df.report == name).select("entity_id")
        ) == to_multiset(database[name].select("id"))
    assert result_df.filter("entity_name IS NULL").isEmpty()
