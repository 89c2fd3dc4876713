"""Tests for loading text files into a database and importing an export with constraint validation."""

import gzip

import pytest

from orderflow.generation import generate_customers, generate_employees, generate_items
from orderflow.loading.checked import import_checked_shop
from orderflow.loading.dimensions import get_or_create_units
from orderflow.loading.install import DATABASE_TABLES, install_shop_database
from orderflow.loading.pools import (
    load_brand_files,
    load_pool_files,
    quarantine_pool_lines,
)
from orderflow.quality.constraints import audit_shop_constraints
from orderflow.schema import CITY_POOL, ORDER_LIFECYCLE, POOLS
from orderflow.session import session_settings
from orderflow.sources.database import Database, publish_table
from orderflow.sources.delimited import read_lines
from tests.support import (
    to_multiset,
    stopping_at_publish,
    collect_sorted_tuples,
    write_export,
)

# The names, and the malformed lines in the second city file, are synthetic test data.
FILES = {
    "city_aux/1.csv": 'any, header\n"Ash, Upper",10,007\nZoë,,""',
    "city_aux/2.csv": f'header\nFine,1,1\n"Open,1,1\n\nElm,many,1\nElm,1,{"9" * 17}\n,1,1\n',
    "city_aux/3.csv": "only a header\n",
    "first_name/1.csv": "name\r\nAna\r\n",
    "last_name/1.csv": "name,count\nRay,3\n",
    "brand_aux/1.csv": "brand\nFoo, Inc.\n",
    "other/1.csv": 'header\n"\n',
}


def write_files(directory, file_contents):
    for name, text in file_contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    return str(directory)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "city_aux/long.csv": ["" if n % 7 == 3 else f"línea {n}" for n in range(2000)],
        "city_aux/city_aux/a b+c%20é.csv": ["one", "", "three"],
        "brand_aux/packed.csv.gz": ["one", "two"],
    }
    source = write_files(
        tmp_path / "pool files",
        {name: "\n".join(lines) for name, lines in lines_by_file.items()},
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        actual = collect_sorted_tuples(read_lines(spark, source, POOLS))
    assert actual == sorted(
        (name, line_no, text)
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, 1)
    )


def test_raises_when_source_has_no_pool_directories(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="has none of the folders city_aux"):
        load_pool_files(spark, str(tmp_path))


def test_loads_columns_by_position_and_rejects_files_with_invalid_lines(
    spark, tmp_path
):
    source = write_files(tmp_path / "files", FILES)
    loaded_df = load_pool_files(spark, source, tmp_path / "shop")
    assert collect_sorted_tuples(
        Database(spark, tmp_path / "shop")[CITY_POOL.name]
    ) == [("Ash, Upper", 10, "007"), ("Zoë", None, "")]
    cities_df = loaded_df.filter("pool = 'city_aux'").select(
        "file_name", "line_no", "name", "population", "zips"
    )
    assert collect_sorted_tuples(cities_df) == [
        ("city_aux/1.csv", 2, "Ash, Upper", 10, "007"),
        ("city_aux/1.csv", 3, "Zoë", None, ""),
    ]

    reasons = ["quoting", "field_count", "not_integer", "too_long", "required"]
    quarantined_df = quarantine_pool_lines(spark, source).select(
        "file_name", "line_no", "reason"
    )
    assert collect_sorted_tuples(quarantined_df) == [
        ("city_aux/2.csv", line_no, reason) for line_no, reason in enumerate(reasons, 3)
    ]


def test_install_atomically_replaces_database_and_provides_generator_input(
    spark, tmp_path, monkeypatch
):
    source = write_files(tmp_path / "files", FILES)
    target = str(tmp_path / "shop")
    publish_table(spark.range(1), target, "leftover")
    with stopping_at_publish(monkeypatch):
        install_shop_database(spark, source, target)
    assert list(Database(spark, target)) == ["leftover"]

    summary = {
        name: tuple(counts)
        for name, *counts in collect_sorted_tuples(
            install_shop_database(spark, source, target)
        )
    }
    assert (summary["city_aux"], summary["city"], summary["street_aux"]) == (
        (2, 2, 1),
        (2, 0, 0),
        (0, 0, 0),
    )
    database = Database(spark, target)
    assert "leftover" not in database
    assert all(database[table.name].schema == table.schema for table in DATABASE_TABLES)
    assert collect_sorted_tuples(database["city"]) == [
        (1, "Ash, Upper", "007"),
        (2, "Zoë", ""),
    ]
    assert collect_sorted_tuples(database["status_catalog"]) == list(
        enumerate(ORDER_LIFECYCLE, 1)
    )
    assert collect_sorted_tuples(database["brand_aux"]) == [("Foo, Inc.",)]
    assert collect_sorted_tuples(
        generate_employees(spark, target, target, count=1)
    ) == [(1, "EMP_C1", "Ana", "Ray")]


def test_loaded_pools_yield_same_samples_as_source_files_until_reloaded(
    spark, small_shop, tmp_path, like_a_cluster
):
    target = str(tmp_path / "shop")
    load_pool_files(spark, small_shop, target)
    with pytest.raises(ValueError, match="brand_aux, which .* has not loaded"):
        generate_items(spark, target, count=1)
    load_brand_files(spark, small_shop, target)
    assert {name: df.schema for name, df in Database(spark, target).items()} == {
        t.name: t.schema for t in POOLS
    }
    for job in (generate_customers, generate_items):
        assert to_multiset(job(spark, target, count=300)) == to_multiset(
            job(spark, small_shop, count=300)
        )

    load_pool_files(spark, write_files(tmp_path / "files", FILES), target)
    assert collect_sorted_tuples(generate_employees(spark, target, count=1)) == [
        (1, "EMP_C1", "Ana", "Ray")
    ]
    with pytest.raises(ValueError, match="no pool files"):
        load_pool_files(spark, target)


def test_get_or_create_units_is_idempotent(spark, awkward_shop, tmp_path):
    first_run_df = get_or_create_units(spark, awkward_shop, tmp_path)
    units = to_multiset(Database(spark, tmp_path)["unit"])
    assert {(2, "piece", "123456789"), (9, "piece", None), (10, "Piece", None)} <= set(
        units
    )

    second_run_df = get_or_create_units(spark, awkward_shop, tmp_path)
    assert to_multiset(Database(spark, tmp_path)["unit"]) == units
    assert to_multiset(second_run_df.drop("is_new")) == to_multiset(
        first_run_df.drop("is_new")
    )
    assert second_run_df.filter("is_new").isEmpty()


def test_import_rejects_invalid_rows_and_cascades_to_dependent_rows(spark, tmp_path):
    tables = {
        "city": [
            {"id": 1},
            {"id": 2},
            {"id": 2},
            {"id": None, "postal_code": "0" * 17},
        ],
        "customer": [{"city_id": None}, {"city_id": 2}],
        "placed_order": [
            {"customer_id": 1},
            {"customer_id": 2},
            {"delivery_address": None},
        ],
        "delivery": [{"placed_order_id": order_id} for order_id in (1, 2, 3, 4)],
    }
    target = str(tmp_path / "shop")
    assert collect_sorted_tuples(
        import_checked_shop(spark, write_export(tmp_path / "export", tables), target)
    ) == [
        ("city", 2, "key: id"),
        ("city", 2, "key: id"),
        ("city", None, "length: postal_code"),
        ("city", None, "required: id"),
        *[("delivery", row_id, "reference: placed_order_id") for row_id in (2, 3, 4)],
        ("placed_order", 2, "reference: customer_id"),
        ("placed_order", 3, "required: delivery_address"),
        ("shop_customer", 2, "reference: city_id"),
    ]
    audit_df = (
        audit_shop_constraints(spark, target)
        .filter("row_count > 0")
        .select("table_name", "row_count", "passed")
    )
    assert collect_sorted_tuples(audit_df) == [
        (name, 1, True) for name in sorted(tables)
    ]
