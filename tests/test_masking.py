"""Tests that masking preserves the structure of the shop data and removes PII."""

import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import concat, isnull, lit, reverse

from orderflow.loading.pools import read_pool_records
from orderflow.publishing import mask_shop_copy
from orderflow.publishing.masking import ADDRESS_COLUMNS, FREE_TEXT_COLUMNS
from orderflow.reports import publish_reports
from orderflow.schema import BUSINESS_TABLES, FIRST_NAME_POOL, PHONE_POOL, STREET_POOL
from orderflow.sources.database import Database, publish_table
from orderflow.sources.shop import open_shop
from tests.support import (
    assert_frequencies,
    assert_matches_definition,
    to_multiset,
    collect_dicts,
    read_rows,
    read_shuffled_tables,
    relative_frequencies,
    stopping_at_publish,
)

PII_COLUMNS = "first_name last_name user_name password confirmation_code contact_email contact_phone employee_code".split()
MASKED_COLUMNS = {
    *PII_COLUMNS,
    *FREE_TEXT_COLUMNS.values(),
    *(column for _, column in ADDRESS_COLUMNS),
}


@pytest.fixture(scope="module")
def masked(spark, awkward_shop, tmp_path_factory):
    target = tmp_path_factory.mktemp("masked")
    mask_shop_copy(spark, awkward_shop, target)
    return Database(spark, target)


def test_preserves_ids_timestamps_amounts_and_nulls(spark, awkward_shop, masked):
    shop = open_shop(spark, awkward_shop)
    assert set(masked) == {table.name for table in BUSINESS_TABLES}
    for table in BUSINESS_TABLES:
        projection = [
            isnull(name) if name in MASKED_COLUMNS else name for name in table.columns
        ]
        assert masked[table.name].schema == table.schema
        assert to_multiset(masked[table.name].select(projection)) == to_multiset(
            shop[table.name].select(projection)
        )
    assert_matches_definition(
        "publish_reports", publish_reports(spark, masked), awkward_shop
    )


def test_replaces_pii_with_synthetic_values_and_clears_free_text(masked):
    for row in collect_dicts(masked["customer"]):
        full_name = row["first_name"] + row["last_name"]
        assert (row["user_name"], row["contact_email"]) == (
            f"{full_name}{row['id']}",
            f"{full_name}{row['id']}0@example.com",
        )
        assert re.fullmatch(
            "[0-9a-f]{8} [0-9a-f]{4}", f"{row['password']} {row['confirmation_code']}"
        )
    for row in collect_dicts(masked["employee"]):
        assert row["employee_code"] == f"EMP_C{row['id']}" and row["last_name"] != "x"
    for table, column in FREE_TEXT_COLUMNS.items():
        assert set(to_multiset(masked[table.name].select(column))) == {("",), (None,)}


def test_masks_addresses_consistently_and_samples_uniformly(
    spark, medium_shop, awkward_shop
):
    rows = collect_dicts(mask_shop_copy(spark, medium_shop, pools=awkward_shop))
    rows_by_key = {
        (row["table_name"].removeprefix("shop_"), row["id"]): row for row in rows
    }
    address_mapping = defaultdict(set)
    for table, column in ADDRESS_COLUMNS:
        for source_row in read_rows(medium_shop, table.name):
            address_mapping[source_row[column]].add(
                rows_by_key[table.name, source_row["id"]][column]
            )
    assert address_mapping.pop(None) == {None} and {
        len(masked_addresses) for masked_addresses in address_mapping.values()
    } == {1}

    samples_by_pool = {
        STREET_POOL: [
            re.fullmatch(r"(?s)(1\d\d|200) (.*)", address)[2]
            for (address,) in address_mapping.values()
        ],
        FIRST_NAME_POOL: [
            row["first_name"] for row in rows if row["table_name"] != "placed_order"
        ],
        PHONE_POOL: [
            row["contact_phone"] for row in rows if row["contact_phone"] is not None
        ],
    }
    for pool, samples in samples_by_pool.items():
        records = collect_dicts(read_pool_records(spark, awkward_shop, pool))
        assert_frequencies(
            samples, relative_frequencies(record[pool.columns[0]] for record in records)
        )


def test_masked_values_are_independent_of_source_values_and_row_order(
    spark, awkward_shop, masked, tmp_path, monkeypatch
):
    modified_tables = {
        name: df.withColumns(
            {
                column: concat(lit("?"), reverse(column))
                for column in MASKED_COLUMNS & {*df.columns}
            }
        )
        for name, df in read_shuffled_tables(spark, awkward_shop).items()
    }
    with stopping_at_publish(monkeypatch):
        mask_shop_copy(spark, modified_tables, tmp_path)
    assert not Database(spark, tmp_path)
    mask_shop_copy(spark, modified_tables, tmp_path)
    assert all(
        to_multiset(df) == to_multiset(masked[name])
        for name, df in Database(spark, tmp_path).items()
    )


def test_rejects_empty_pools_and_target_with_unmasked_data(
    spark, awkward_shop, empty_shop, tmp_path
):
    with pytest.raises(ValueError, match="Nothing to draw"):
        mask_shop_copy(spark, awkward_shop, pools=empty_shop)
    publish_table(open_shop(spark, awkward_shop)["customer"], tmp_path, "customer")
    with pytest.raises(ValueError, match="not masked"):
        mask_shop_copy(spark, awkward_shop, tmp_path)
