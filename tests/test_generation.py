"""Tests for the value constraints and distributions of the single-table generation jobs."""

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import pairwise
from operator import itemgetter

import pytest

from orderflow.defaults import NOW
from orderflow.generation import lines as lines_module
from orderflow.generation.catalog import generate_items
from orderflow.generation.lines import (
    OVERSIZED_LINES,
    allocate_order_units,
    generate_order_lines,
    with_quantities,
)
from orderflow.generation.master_data import extend_master_data
from orderflow.generation.orders import generate_orders, generate_status_history
from orderflow.generation.people import generate_customers, generate_employees
from orderflow.generation.shipping import (
    assign_missing_couriers,
    generate_deliveries,
    pack_boxes,
)
from orderflow.maintenance import insert_checked_orders
from orderflow.operators.integrity import ConstraintError
from orderflow.schema import (
    CONFIRMED,
    DELIVERED,
    IN_TRANSIT,
    ORDER_LIFECYCLE,
    PLACED,
    TABLES,
)
from orderflow.sources.database import Database
from tests.support import (
    STATUS_CATALOG_ROWS,
    assert_frequencies,
    assert_uniform,
    to_multiset,
    collect_dicts,
    make_pool_line_rows,
    query_duckdb,
    read_rows,
    read_shuffled_tables,
    relative_frequencies,
    stopping_at_publish,
    collect_sorted_tuples,
    write_export,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)
# The names and phone numbers are synthetic test data.
POOL_FILES = {
    "first_name/1.csv": ["Ana", "Ana", " Bo"],
    "first_name/2.csv": ["Refused", ""],
    "last_name/1.csv": ["Ray,1000", "Oz,1"],
    "street_aux/1.csv": ["High Row", "Low Row"],
    "phone_number_aux/1.csv": ["+999 1", "+999 2"],
    "city_aux/1.csv": ["Empty,0,1", "Twin,1,2"],
    "city_aux/2.csv": ["Unknown,,3", "Twin,2,4"],
    "item_aux/1.csv": ["Fig,kg,1", "Fig,KG,1", "Oil ,litre,1", "Rice,kg,1"],
    "brand_aux/1.csv": ["Foo, Inc.", "Bar"],
}


@pytest.fixture(scope="module")
def pools(tmp_path_factory):
    return write_export(
        tmp_path_factory.mktemp("pools"), {"pool_line": make_pool_line_rows(POOL_FILES)}
    )


def get_column_values(rows, column):
    return [row[column] for row in rows]


def assert_consecutive_from_one(values):
    assert sorted(values) == list(range(1, len(values) + 1))


def read_stored_rows(spark, target, table_name):
    df = Database(spark, target)[table_name]
    assert df.schema == TABLES[table_name].schema
    rows = collect_dicts(df)
    assert_consecutive_from_one(get_column_values(rows, "id"))
    return rows


def test_generate_customers(spark, pools, tmp_path):
    rows = collect_dicts(generate_customers(spark, pools, tmp_path, count=20_000))
    for table in ("customer", "customer_personality"):
        assert len(rows) == len(read_stored_rows(spark, tmp_path, table)) == 20_000
    for row in rows:
        name = row["first_name"] + row["last_name"]
        assert (row["user_name"], row["contact_email"]) == (
            f"{name}{row['id']}",
            f"{name}{row['id']}0@example.com",
        )
        assert re.fullmatch(
            "[0-9a-f]{8} [0-9a-f]{4}", f"{row['password']} {row['confirmation_code']}"
        )
        assert (row["delivery_city_id"], row["delivery_address"]) == (
            row["city_id"],
            row["address"],
        )
        assert datetime(2023, 8, 15, 12) <= row["time_inserted"] <= NOW

    name_probs = {"AnaRay": 1 / 3, "AnaOz": 1 / 3, " BoRay": 1 / 6, " BoOz": 1 / 6}
    assert_frequencies(
        (row["first_name"] + row["last_name"] for row in rows), name_probs
    )
    assert_frequencies(
        get_column_values(rows, "contact_phone"), {"+999 1": 0.5, "+999 2": 0.5}
    )
    assert_frequencies(get_column_values(rows, "city_id"), {2: 0.25, 4: 0.75})
    house_number_probs = {
        number: 0.01 if 100 < number < 200 else 0.005 for number in range(100, 201)
    }
    address_probs = {
        f"{n} {street} Row": prob / 2
        for n, prob in house_number_probs.items()
        for street in ("High", "Low")
    }
    assert_frequencies(get_column_values(rows, "address"), address_probs)
    assert_uniform(get_column_values(rows, "placed_orders_rate"), 100, 900)
    assert_uniform(
        ((row["time_confirmed"] - row["time_inserted"]) / HOUR for row in rows), 0, 1
    )
    assert_uniform(((NOW - row["time_inserted"]) / DAY for row in rows), 0, 304)


def test_generate_employees(spark, pools, tmp_path):
    rows = collect_dicts(generate_employees(spark, pools, tmp_path, count=3000))
    assert len(read_stored_rows(spark, tmp_path, "employee")) == 3000
    assert all(row["employee_code"] == f"EMP_C{row['id']}" for row in rows)
    assert_frequencies(
        get_column_values(rows, "first_name"), {"Ana": 2 / 3, " Bo": 1 / 3}
    )
    assert_frequencies(get_column_values(rows, "last_name"), {"Ray": 0.5, "Oz": 0.5})
    assert rows != collect_dicts(generate_employees(spark, pools, count=3000, seed=1))


def test_generate_items(spark, pools, tmp_path):
    rows = sorted(
        collect_dicts(generate_items(spark, pools, tmp_path, count=10_000)),
        key=lambda row: row["id"],
    )
    products = [("Fig", "kg"), ("Fig", "KG"), ("Oil ", "litre"), ("Rice", "kg")]
    item_probs = relative_frequencies(
        (f"{name} {brand}", unit)
        for name, unit in products
        for brand in ("Foo, Inc.", "Bar")
    )
    assert_frequencies(
        ((row["item_name"], row["unit_name"]) for row in rows), item_probs
    )
    assert_uniform(get_column_values(rows, "price"), Decimal("0.10"), Decimal("100.01"))

    expected_units = set(
        enumerate(dict.fromkeys(get_column_values(rows, "unit_name")), 1)
    )
    assert {(row["unit_id"], row["unit_name"]) for row in rows} == expected_units
    assert {
        (row["id"], row["unit_name"])
        for row in read_stored_rows(spark, tmp_path, "unit")
    } == expected_units
    assert len(read_stored_rows(spark, tmp_path, "item")) == 10_000

    generate_items(spark, pools, tmp_path, count=1)
    assert len(read_stored_rows(spark, tmp_path, "unit")) == 1


@pytest.mark.parametrize(
    "job, files",
    [
        (generate_employees, {"last_name/1.csv": []}),
        (generate_items, {"brand_aux/1.csv": ["a~b"]}),
        (generate_customers, {"city_aux/1.csv": ["Empty,0,1"], "city_aux/2.csv": []}),
    ],
)
def test_raises_when_pool_has_no_rows_to_sample(spark, tmp_path, job, files):
    with pytest.raises(ValueError, match="Nothing to draw"):
        job(
            spark,
            write_export(
                tmp_path, {"pool_line": make_pool_line_rows(POOL_FILES | files)}
            ),
            count=1,
        )


def test_orders_are_assigned_to_eligible_customers_by_order_rate(spark, tmp_path):
    base_customer = {"delivery_city_id": 5, "delivery_address": "1 Row"}
    customers = [
        base_customer,
        {"delivery_city_id": 6, "delivery_address": "", "time_inserted": NOW},
        base_customer | {"time_inserted": NOW + TICK},
        base_customer | {"delivery_address": None},
        base_customer | {"delivery_city_id": None},
    ]
    source = write_export(tmp_path / "source", {"customer": customers})
    rows = collect_dicts(
        generate_orders(spark, source, tmp_path / "target", count=20_000)
    )
    assert (
        len(rows)
        == len(read_stored_rows(spark, tmp_path / "target", "placed_order"))
        == 20_000
    )
    destinations = {
        (row["customer_id"], row["delivery_city_id"], row["delivery_address"])
        for row in rows
    }
    assert destinations == {(1, 5, "1 Row"), (2, 6, "")}

    (low, frequent_id), (high, infrequent_id) = sorted(
        {(row["placed_orders_rate"], row["customer_id"]) for row in rows}
    )
    assert_frequencies(
        get_column_values(rows, "customer_id"),
        {infrequent_id: low / high / 2, frequent_id: 1 - low / high / 2},
    )
    assert_uniform(
        (row["time_placed"] for row in rows if row["customer_id"] == 1),
        datetime(2024, 1, 1),
        NOW,
    )
    assert {row["time_placed"] for row in rows if row["customer_id"] == 2} == {NOW}

    assert generate_orders(
        spark, write_export(tmp_path / "nobody", {"customer": customers[2:]}), count=5
    ).isEmpty()


def test_status_history_depends_on_order_age(spark, tmp_path):
    shipped_probs = {3: 0.8, 4: 0.2}
    length_probs_by_age = {
        -DAY: {1: 1},
        HOUR - TICK: {1: 1},
        HOUR: {2: 1},
        5 * HOUR - TICK: {2: 1},
        5 * DAY: {4: 1},
    }
    length_probs_by_age |= {5 * HOUR: shipped_probs, 5 * DAY - TICK: shipped_probs}
    orders = [
        {"time_placed": NOW - age} for age in length_probs_by_age for _ in range(1500)
    ]
    catalog = [
        {"id": 9, "status_name": PLACED},
        {"id": 4, "status_name": PLACED},
        {"id": 5, "status_name": CONFIRMED},
    ]
    source = write_export(
        tmp_path / "source", {"placed_order": orders, "status_catalog": catalog}
    )
    rows = collect_dicts(generate_status_history(spark, source, tmp_path / "target"))
    assert len(read_stored_rows(spark, tmp_path / "target", "order_status")) == len(
        rows
    )
    status_ids = {(row["status_name"], row["status_catalog_id"]) for row in rows}
    assert status_ids == {
        (PLACED, 4),
        (CONFIRMED, 5),
        (IN_TRANSIT, None),
        (DELIVERED, None),
    }

    events = defaultdict(dict)
    for row in rows:
        events[row["placed_order_id"]][row["status_name"]] = row["status_time"]
    histories = [
        [times[status] for status in ORDER_LIFECYCLE[: len(times)]]
        for _, times in sorted(events.items())
    ]
    assert [times[0] for times in histories] == get_column_values(orders, "time_placed")
    for age, length_probs in length_probs_by_age.items():
        assert_frequencies(
            (len(times) for times in histories if times[0] == NOW - age), length_probs
        )
    delays_per_order = [
        [later - earlier for earlier, later in pairwise(times)] for times in histories
    ]
    for step, max_delay in enumerate([4 * HOUR, 2 * DAY, 3 * DAY]):
        assert_uniform(
            (
                delays[step] / max_delay
                for delays in delays_per_order
                if len(delays) > step
            ),
            0,
            1,
        )


@pytest.mark.parametrize("count, mean", [(4000, 5), (4001, 5), (1, 3), (6, 1)])
def test_allocated_units_match_requested_mean_exactly(spark, tmp_path, count, mean):
    source = write_export(
        tmp_path, {"placed_order": [{"id": 3 * n} for n in range(count, 0, -1)]}
    )
    rows = sorted(
        collect_dicts(allocate_order_units(spark, source, mean)),
        key=lambda row: row["order_id"],
    )
    assert sum(get_column_values(rows, "units")) == mean * count
    if count % 2:
        assert rows.pop(0) == {"order_id": 3, "pair_no": 0, "units": mean}
    for pair_no, (first, second) in enumerate(zip(rows[::2], rows[1::2]), 1):
        assert (
            first["pair_no"],
            second["pair_no"],
            first["units"] + second["units"],
        ) == (pair_no, pair_no, 2 * mean)
    if rows:
        assert_frequencies(
            get_column_values(rows[::2], "units"),
            relative_frequencies(range(1, mean + 1)),
        )


def test_line_quantities_sum_to_order_budget(spark, tmp_path):
    quantities = {
        1: [],
        2: [2, -2],
        3: [0.001],
        4: [9999999.999] * 300,
        **{n: [2, 1.5] for n in range(5, 6005)},
    }
    tables = {
        "placed_order": [{}] * len(quantities),
        "order_item": [
            {"placed_order_id": n, "quantity": q}
            for n, lines in (quantities | {0: [5]}).items()
            for q in lines
        ],
        "item": [{"price": 0}, {"price": 100}],
    }
    lines = collect_dicts(
        generate_order_lines(
            spark, write_export(tmp_path / "source", tables), tmp_path / "target"
        )
    )
    valid_lines = read_stored_rows(spark, tmp_path / "target", "order_item")
    oversized_lines = collect_dicts(
        Database(spark, tmp_path / "target")[OVERSIZED_LINES]
    )
    assert set(get_column_values(oversized_lines, "placed_order_id")) == {
        4
    } and 4 not in get_column_values(valid_lines, "placed_order_id")
    get_values = itemgetter("placed_order_id", "item_id", "quantity", "price")
    assert Counter(map(get_values, valid_lines + oversized_lines)) == Counter(
        map(get_values, lines)
    )

    lines_by_order = defaultdict(list)
    for line in lines:
        assert (
            line["quantity"] >= 1
            and line["price"] == line["quantity"] * (line["item_id"] - 1) * 100
        )
        lines_by_order[line["placed_order_id"], line["budget"]].append(line)
    assert dict(list(lines_by_order)) == {
        3: 1,
        4: 3_000_000_000,
        **dict.fromkeys(range(5, 6005), 4),
    }
    for (_, budget), order_lines in lines_by_order.items():
        assert sum(get_column_values(order_lines, "quantity")) == budget
        assert_consecutive_from_one(get_column_values(order_lines, "line_no"))
    first_quantities = (
        line["quantity"]
        for line in lines
        if (line["budget"], line["line_no"]) == (4, 1)
    )
    assert_frequencies(first_quantities, {1: 1 / 6, 2: 1 / 3, 3: 1 / 3, 4: 1 / 6})
    assert_frequencies(get_column_values(lines, "item_id"), {1: 0.755, 2: 0.245})


def test_quantities_are_independent_of_lines_per_pass(spark, monkeypatch):
    budgets_df = spark.range(300).selectExpr(
        "id AS placed_order_id", "id * id * id AS budget"
    )
    single_pass_rows = to_multiset(with_quantities(budgets_df, seed=1))
    monkeypatch.setattr(lines_module, "LINES_PER_PASS", 2)
    assert to_multiset(with_quantities(budgets_df, seed=1)) == single_pass_rows
    assert all(sum(quantities) == budget for _, budget, quantities in single_pass_rows)


def test_inserting_orders_appends_to_generated_lines(spark, small_shop, tmp_path):
    generated_count = generate_order_lines(spark, small_shop, tmp_path).count()
    inserted_count = insert_checked_orders(spark, small_shop, tmp_path).count()
    assert (
        inserted_count
        and Database(spark, tmp_path)["order_item"].count()
        == generated_count + inserted_count
    )


def test_pack_boxes_raises_without_employees(spark, awkward_shop, tmp_path):
    tables = read_shuffled_tables(spark, awkward_shop)
    with pytest.raises(ConstraintError, match="needs a packer"):
        pack_boxes(spark, tables | {"employee": tables["employee"].limit(0)}, tmp_path)
    assert not Database(spark, tmp_path)


def test_length_violations_are_logged_without_truncation(spark, awkward_shop, caplog):
    assert "u" * 65 in get_column_values(
        collect_dicts(generate_items(spark, awkward_shop, count=200)), "unit_name"
    )
    assert (
        "Table unit has 0 missing required values and 1 that are too long"
        in caplog.text
    )


def test_strict_mode_publishes_nothing_on_length_violation(
    spark, awkward_shop, tmp_path
):
    with pytest.raises(ConstraintError, match="1 that are too long"):
        generate_items(spark, awkward_shop, tmp_path, count=200, strict=True)
    assert not Database(spark, tmp_path)


def create_populated_shop(directory, pool_overrides):
    """Write a shop export with orphaned foreign keys to customer 70, item 40, employee 9 and unit 12."""
    tables = {
        "pool_line": make_pool_line_rows(
            POOL_FILES | {"city_aux/3.csv": ["Elsewhere,900,5"]} | pool_overrides
        ),
        "city": [
            {"id": 8, "city_name": "Twin"},
            {"id": 6, "city_name": "Twin"},
            {"id": 2, "city_name": "elsewhere"},
        ],
        "unit": [
            {"id": 5, "unit_name": "kg"},
            {"id": 3, "unit_name": "kg", "unit_short": "far too long"},
        ],
        "customer": [{"city_id": 99}] * 60,
        "item": [{"unit_id": 12}] * 30,
        "notes": [{"customer_id": 70}],
        "item_in_box": [{"item_id": 40}],
        "box": [{"employee_id": 9}],
    }
    return write_export(directory, tables)


def test_extend_master_data_is_atomic_idempotent_and_assigns_unused_ids(
    spark, tmp_path, monkeypatch
):
    source = create_populated_shop(tmp_path / "source", {})
    target = tmp_path / "target"
    with stopping_at_publish(monkeypatch):
        extend_master_data(spark, source, target)
    assert not Database(spark, target)
    result_df = extend_master_data(spark, source, target)
    assert to_multiset(extend_master_data(spark, source, target)) == to_multiset(
        result_df
    )

    new_rows = defaultdict(list)
    for row in collect_dicts(result_df.orderBy("id")):
        new_rows[row["table_name"]].append(row)
    assert [
        (row["id"], row["label"], row["city_id"]) for row in new_rows["shop_customer"]
    ] == [
        (70 + n, f"{row['first_name']}{row['last_name']}{n}", 6)
        for n, row in enumerate(new_rows["shop_customer"], 1)
    ]
    assert [(row["id"], row["label"]) for row in new_rows["employee"]] == [
        (9 + n, f"EMP_C{n}") for n in range(1, 11)
    ]
    assert get_column_values(new_rows["item"], "id") == list(range(41, 71))
    assert sorted(get_column_values(new_rows["item_unit"], "label")) == ["KG", "litre"]
    assert [
        unit
        for unit in dict.fromkeys(get_column_values(new_rows["item"], "unit_id"))
        if unit != 3
    ] == [13, 14]

    database = Database(spark, target)
    assert all(database[name].schema == TABLES[name].schema for name in database)
    assert collect_dicts(
        database["customer"].filter("id <= 70").orderBy("id")
    ) == read_rows(source, "customer")
    assert collect_sorted_tuples(database["customer_personality"].select("id")) == [
        (n,) for n in range(71, 131)
    ]


def test_extend_master_data_publishes_nothing_on_length_violation(spark, tmp_path):
    source = create_populated_shop(
        tmp_path / "source", {"item_aux/1.csv": [f"Log,{'u' * 65},1"]}
    )
    with pytest.raises(ConstraintError, match="^unit has 1 length_faults$"):
        extend_master_data(spark, source, tmp_path / "target")
    assert not Database(spark, tmp_path / "target")


def test_deliveries_match_status_history(spark, awkward_shop, medium_shop, tmp_path):
    expected_sql = """
        SELECT placed_order_id, min(status_time) FILTER (status_name = 'in transit') AS departure,
               min(status_time) FILTER (status_name = 'delivered') AS arrival
        FROM order_status JOIN status_catalog c ON c.id = status_catalog_id GROUP BY ALL HAVING departure IS NOT NULL
    """
    for shop in (awkward_shop, medium_shop):
        result_df = generate_deliveries(spark, shop, tmp_path)
        times_df = result_df.select(
            "placed_order_id", "transit_time", "delivery_time_actual"
        )
        assert to_multiset(times_df) == to_multiset(query_duckdb(shop, expected_sql))
        rows = collect_dicts(result_df)
        assert sorted(get_column_values(rows, "id")) == sorted(
            get_column_values(read_stored_rows(spark, tmp_path, "delivery"), "id")
        )
        assert_uniform(
            (
                (row["delivery_time_planned"] - row["transit_time"]) / HOUR
                for row in rows
            ),
            12,
            36,
        )
        assert_frequencies(
            get_column_values(rows, "employee_id"),
            relative_frequencies(get_column_values(read_rows(shop, "employee"), "id")),
        )


def test_pack_boxes_assigns_a_box_to_every_shipped_line(spark, awkward_shop, tmp_path):
    expected = """
        SELECT e.id AS event_id, d.id AS delivery_id, l.id AS line_id, item_id, quantity
        FROM order_status e JOIN delivery d USING (placed_order_id) JOIN order_item l USING (placed_order_id)
        WHERE placed_order_id IN (SELECT id FROM placed_order)
          AND status_catalog_id IN (SELECT id FROM status_catalog WHERE status_name = 'in transit')
    """
    result_df = pack_boxes(spark, awkward_shop, tmp_path)
    expected = query_duckdb(awkward_shop, expected)
    assert to_multiset(result_df.select(expected.column_names)) == to_multiset(expected)
    assert to_multiset(result_df) == to_multiset(
        pack_boxes(spark, read_shuffled_tables(spark, awkward_shop))
    )
    rows = collect_dicts(result_df)
    assert all(row["box_code"] == f"BX{row['box_id'] - 1}" for row in rows)
    assert_frequencies(
        get_column_values(rows, "employee_id"), relative_frequencies([1, 2, 3, 4])
    )
    assert_frequencies(
        get_column_values(rows, "is_replacement"), {True: 0.01, False: 0.99}
    )

    boxes = {box["id"]: box for box in read_stored_rows(spark, tmp_path, "box")}
    box_items = [
        boxes[item["box_id"]] | item
        for item in read_stored_rows(spark, tmp_path, "item_in_box")
    ]
    columns = [
        "box_id",
        "box_code",
        "delivery_id",
        "employee_id",
        "item_id",
        "quantity",
        "is_replacement",
    ]
    assert Counter(
        tuple(row[name] for name in columns) for row in box_items
    ) == to_multiset(result_df.select(columns))


def test_only_missing_couriers_are_assigned(spark, tmp_path):
    deliveries = [{"employee_id": 99}] * 5 + [{}] * 3000
    source = write_export(
        tmp_path / "staffed",
        {"delivery": deliveries, "employee": [{"id": 7}, {"id": -2}]},
    )
    rows = sorted(
        collect_dicts(assign_missing_couriers(spark, source)),
        key=lambda row: row["delivery_id"],
    )
    assignments = [(row["employee_id"], row["was_assigned"]) for row in rows]
    assert len(assignments) == 3005 and assignments[:5] == [(99, False)] * 5
    assert_frequencies(assignments[5:], {(7, True): 0.5, (-2, True): 0.5})

    unstaffed_df = assign_missing_couriers(
        spark, write_export(tmp_path / "unstaffed", {"delivery": deliveries})
    )
    assert to_multiset(unstaffed_df.select("employee_id", "was_assigned")) == {
        (99, False): 5,
        (None, False): 3000,
    }


@pytest.mark.parametrize(
    "job",
    [
        generate_orders,
        generate_status_history,
        generate_deliveries,
        allocate_order_units,
        generate_order_lines,
        pack_boxes,
    ],
)
def test_empty_shop_produces_empty_output(spark, tmp_path, job):
    assert job(
        spark, write_export(tmp_path, {"status_catalog": STATUS_CATALOG_ROWS})
    ).isEmpty()
