"""A small shop dataset covering the edge cases its schema allows. All data, including contact details, is synthetic.

Values are drawn from short lists, so ties, duplicates, orphaned rows and boundary values are common.
Keys are skewed: one order, one customer, one city and one item each account for about a third of the related rows.
"""

import random
from datetime import datetime, timedelta
from itertools import cycle

from orderflow.defaults import NOW
from orderflow.schema import CONFIRMED, IN_TRANSIT, ORDER_LIFECYCLE
from tests.support import make_pool_line_rows

# The first timestamp falls in New York's DST gap (skipped hour), the second in its DST overlap (repeated hour).
BASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 5, 1),
    datetime(2024, 6, 1),
]
BASE_TIMESTAMPS += [
    NOW - age
    for age in (timedelta(0), timedelta(hours=1), timedelta(hours=5), timedelta(days=5))
]
MICROSECOND = timedelta(microseconds=1)
TIME_OFFSETS = [
    timedelta(0),
    timedelta(0),
    MICROSECOND,
    -MICROSECOND,
    timedelta(minutes=2),
    timedelta(minutes=2) + MICROSECOND,
]
DELAYS = [
    timedelta(hours=hours) + micros * MICROSECOND
    for hours in (-30, 0, 1, 24, 48, 120, 121)
    for micros in (0, 0, 1)
]
NAMES = ["Alba", "alba", " Alba", "Alba ", "Zoë", "Zoë", "東", "～", "🍐", ""]
EMAILS = [" A@x.test ", "a@x.test", "É@x", "é@x", " ", "17"]
DETAILS = [None, "", None, "  ", "🍐", None, "～", "ring\ntwice", "\n"]

POOL_FILES = {
    "city_aux/1.csv": [
        "Alba,400,007",
        '"Alba"," +200 ","00,8"',
        "Zoë,,1",
        "alba,0,2",
        '東,-5,""',
        "Alba,400,007",
    ],
    "city_aux/10.csv": [
        "Nowhere,2147483647,3",
        f"{'🍐' * 128},-2147483648,{'9' * 16}",
        '"",0000000000100,4',
    ],
    "city_aux/2.csv": [
        "Alba,1,1",
        "A,2147483648,1",
        'A,"",1',
        "A,1.0,1",
        "A,\t1,1",
        "A,١,1",
        "A,1",
        ",x,",
        "A,1\n,1",
    ],
    "city_aux/empty.csv": [],
    "last_name/1.csv": ["O'Hara,3", '"Smith, ""Jr""",', "\\N,1", "#7,2", "NULL,0"],
    "last_name/2.csv": ["", "a,1,", f"{'y' * 51},x", f"{'y' * 51},1", ",1"],
    "first_name/1.csv": ["Ana", "Ana", " Bo ", '""', '""""', "~"],
    "first_name/deep/2.csv": ["Cy"],
    "first_name/3.csv": [
        '"',
        '"""',
        'a"b',
        '"a"b',
        ' "a"',
        '"a" ',
        'a""',
        "",
        "a,b",
        '"a","b',
    ],
    "street_aux/1.csv": ["High Row", '"Low, Row"', '"two\nlines"'],
    "phone_number_aux/1.csv": ["+999 1", "+999 2"],
    "item_aux/1.csv": [
        "Fig,piece,1",
        "Fig,Piece,1",
        "Oil,flask,1",
        "Tea,tin,1",
        "Rum,flask,1",
        'Air,"",1',
    ],
    "item_aux/～.csv": ["Ale,keg,1", f"Hay,{'u' * 64},1"],
    "item_aux/🍐.csv": ["Nut,sack,1", f"Log,{'u' * 65},1"],
    "item_aux/4.csv": ["Egg,tray,1", "Egg,tray,"],
    "brand_aux/1.csv": ["Foo, Inc.", '"A~B"', '""', "back\\slash"],
    "brand_aux/2.csv": ["fine", "A~B", "z" * 256, '"' + 'long ""text"" ' * 2000],
    "unknown/1.csv": ['"'],
    "city_aux": ['"'],
    "city_aux2/1.csv": ['"'],
}

EDGE_CASE_INTAKE_VALUES = {
    "line_id": [None, None, 3, 9001, 9001],
    "customer_id": [None, 999],
    "delivery_city_id": [None, 999],
    "item_id": [None, 999],
    "delivery_address": [None, "", "🍐" * 255, "a" * 255 + " "],
    "time_placed": [
        *(
            None,
            "",
            "2024-02-29 23:59:59",
            "2023-02-29 00:00:00",
            "0001-01-01 00:00:00",
            "0000-01-01 00:00:00",
        ),
        *(
            "2024-01-01 24:00:00",
            "2024-01-01 00:00:60",
            "2024-01-01",
            "2024-01-01T00:00:00",
            "2024-1-01 00:00:00",
        ),
        *(
            " 2024-01-01 00:00:00",
            "2024-01-01 00:00:00\n",
            "2024-03-10 02:30:00",
            "1582-10-10 00:00:00",
        ),
    ],
    "quantity": [
        *(
            None,
            "",
            " ",
            " +2 ",
            "-0.0005",
            "0.00049",
            "9999999.9994",
            "9999999.9995",
            "-10000000",
            "1e3",
            ".5",
            "5.",
        ),
        *("1\n", "\t1", "١", "0" * 45 + "1", "1." + "3" * 45, "9" * 45, "NaN", "+-1"),
    ],
    "price": [None, "$1", "1,5", "-2.345", "99999999.994", "99999999.995", "0"],
}


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)

    def skewed_choice(values):
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def maybe_null(value):
        return value if rng.random() < 0.7 else None

    city_ids = list(range(-1, 11))
    item_ids = list(range(0, 40, 2))
    customer_ids = list(range(1, 26))
    orders = [
        {
            "id": order_id,
            "customer_id": skewed_choice([*customer_ids, 998]),
            "time_placed": rng.choice(BASE_TIMESTAMPS) + rng.choice(TIME_OFFSETS),
            "delivery_city_id": skewed_choice([*city_ids[:-1], 998]),
            "delivery_address": skewed_choice(NAMES[:3]),
            "grade_customer": rng.choice([None, 0, 1, 5, 6]),
            "grade_employee": rng.choice([None, -1, 2, 3]),
        }
        for order_id in range(-3, 900, 3)
    ]
    order_times = {order["id"]: order["time_placed"] for order in orders} | {
        1: NOW,
        898: BASE_TIMESTAMPS[0],
        5000: BASE_TIMESTAMPS[1],
    }

    def sample_order_ids(row_counts, hot_key_rows):
        order_ids = [
            order_id for order_id in order_times for _ in range(rng.choice(row_counts))
        ] + [orders[5]["id"]] * hot_key_rows
        rng.shuffle(order_ids)
        return order_ids

    lines = [
        {
            "placed_order_id": order_id,
            "item_id": skewed_choice([*item_ids[:-2], 997]),
            "quantity": skewed_choice([1, 1, 1, 1, 2, 0.125, 0, -1]),
            "price": rng.choice([0, -20, 0.01, 10, 10, 20, 99999999.99]),
        }
        for order_id in sample_order_ids([0, 1, 1, 1, 2, 6], 280)
    ]
    events = [
        {
            "placed_order_id": order_id,
            "status_catalog_id": rng.choice([1, 2, 2, 3, 3, 4, 4, 5, 6, 7, 8, 99]),
            "status_time": order_times[order_id] + rng.choice(DELAYS),
        }
        for order_id in sample_order_ids([0, 1, 4, 6], 150)
    ]
    deliveries = [
        {
            "placed_order_id": order_id,
            "delivery_time_planned": order_times[order_id] + rng.choice(DELAYS),
            "delivery_time_actual": maybe_null(
                order_times[order_id] + rng.choice(DELAYS)
            ),
            "notes": maybe_null("ring\ntwice"),
            "employee_id": maybe_null(skewed_choice([1, 2, 3, 99])),
        }
        for order_id in sample_order_ids([0, 1, 1, 2], 2)
    ]
    customers = [
        {
            "id": customer_id,
            "time_inserted": rng.choice(BASE_TIMESTAMPS),
            "password": "p" * rng.choice([8, 64, 65]),
            "contact_email": rng.choice([f"{customer_id}@x.test", *EMAILS]),
            "contact_phone": rng.choice(
                [None, "", "n/a", "+999 000-000-0000", "1-7", f"({customer_id // 2})0"]
            ),
            "city_id": maybe_null(skewed_choice([*city_ids, 998])),
            "delivery_city_id": maybe_null(skewed_choice([*city_ids, 998])),
            "delivery_address": maybe_null(rng.choice(NAMES)),
        }
        for customer_id in customer_ids
    ]
    for row, details in zip([*orders, *events], cycle(DETAILS)):
        row["details"] = details
    prices = [0, -0.01, -5, 0.04, 4.99, 5, 10, 10, 99999999.99]
    return {
        "city": [
            {"id": n, "city_name": rng.choice(NAMES), "postal_code": f"0{n}" * 6}
            for n in reversed(city_ids)
        ],
        "unit": [
            {"id": 9, "unit_name": "piece"},
            {"id": 2, "unit_name": "piece", "unit_short": "123456789"},
        ],
        "status_catalog": [
            {"status_name": name}
            for name in (*ORDER_LIFECYCLE, CONFIRMED, IN_TRANSIT, "Delivered", "lost")
        ],
        "employee": [{"employee_code": "same"}] * 4,
        "item": [
            {
                "id": n,
                "item_name": skewed_choice(NAMES),
                "price": skewed_choice(prices),
                "unit_id": skewed_choice([2, 5]),
            }
            for n in item_ids
        ],
        "customer": customers,
        "placed_order": orders,
        "order_item": lines,
        "order_status": events,
        "delivery": deliveries,
        "order_intake": _generate_intake_rows(rng),
        "pool_line": rng.sample(
            make_pool_line_rows(POOL_FILES), len(make_pool_line_rows(POOL_FILES))
        ),
        **_generate_boxes(rng, deliveries, lines),
        "notes": [
            {
                "id": rng.randrange(150),
                "placed_order_id": maybe_null(skewed_choice(list(order_times))),
                "employee_id": maybe_null(skewed_choice([1, 99])),
                "customer_id": maybe_null(skewed_choice([*customer_ids, 998])),
                "note_time": maybe_null(rng.choice(BASE_TIMESTAMPS)),
                "note_text": rng.choice(DETAILS),
            }
            for _ in range(120)
        ],
    }


def _generate_boxes(rng, deliveries, lines):
    """Generate boxes containing a subset of their order's lines, often with wrong quantities or replacement items."""
    order_id_by_delivery = dict(
        enumerate((delivery["placed_order_id"] for delivery in deliveries), 1)
    )
    boxes = []
    box_items = [{"box_id": 99_999, "is_replacement": True}]
    for delivery_id in rng.choices([*order_id_by_delivery, 9999], k=500) + [9999]:
        employee_id = rng.choice([1, 2, 99, None])
        box_code = rng.choice([f"B{len(boxes)}", "B1", "B" * 33])
        boxes.append(
            {
                "delivery_id": delivery_id,
                "employee_id": employee_id,
                "box_code": box_code,
            }
        )
        ordered_item_ids = [
            line["item_id"]
            for line in lines
            if line["placed_order_id"] == order_id_by_delivery.get(delivery_id)
        ]
        for item_id in [*ordered_item_ids, rng.choice([0, 2, 4, 997])]:
            if rng.random() < 0.7:
                item_fields = {
                    "quantity": rng.choice([1, 1, 2, 0, -1]),
                    "is_replacement": rng.random() < 0.4,
                }
                box_items.append(
                    {"box_id": len(boxes), "item_id": item_id} | item_fields
                )
    return {"box": boxes, "item_in_box": box_items}


def _generate_intake_rows(rng):
    """Generate an order per edge-case value, with one row using it and one valid row. Every fifth row is duplicated."""
    edge_cases = [
        {column: value}
        for column, values in EDGE_CASE_INTAKE_VALUES.items()
        for value in values
    ]
    rows = []
    for index, edge_case in enumerate(
        [*edge_cases, {"price": None, "quantity": "x", "item_id": 999}, {}, {}]
    ):
        for overrides in (edge_case, {}):
            valid_row = {
                "line_id": 8000 - len(rows),
                "order_ref": f"{NAMES[index % len(NAMES)]}{index}",
                "customer_id": rng.choice([1, 2]),
                "time_placed": rng.choice(
                    ["2024-06-01 10:00:00", "2024-06-02 11:00:00"]
                ),
                "delivery_city_id": 1,
                "delivery_address": rng.choice(NAMES),
                "item_id": 2,
                "quantity": "1",
                "price": "2.50",
            }
            rows.append(valid_row | overrides)
    return rows + rows[::5]
