"""Tests for delimited files with multiline records. All data, including the malformed records, is synthetic."""

import random
from datetime import datetime

import pytest

from orderflow.loading import load_multiline_notes
from orderflow.loading.records import load_records
from orderflow.schema import BRAND_POOL, ITEM_IN_BOX, NOTES, ORDER_RATES, UNIT
from orderflow.session import session_settings
from orderflow.sources.database import Database
from orderflow.sources.records import RecordFiles, write_records
from orderflow.sources.shop import open_shop
from tests.support import create_arrow_table, to_multiset, collect_sorted_tuples

HEADER = ",".join(NOTES.columns)
EDGE_CASE_FRAGMENTS = [
    '"',
    '""',
    "\n",
    "\n\n",
    "\r",
    "\r\n",
    ",",
    '",',
    "\\",
    " ",
    "\x00",
    "﻿",
    "Zoë🍐",
    "NULL",
    '1,2,,,,"x"',
]
TIMES = [
    None,
    datetime(1, 1, 1),
    datetime(2024, 3, 10, 2, 30, 0, 1),
    datetime(9999, 12, 31, 23, 59, 59, 999_990),
]


def use_small_splits(spark, split_bytes, batch_rows=10_000):
    limits = {
        "files.maxPartitionBytes": split_bytes,
        "files.openCostInBytes": 0,
        "files.maxPartitionNum": 12,
    }
    limits["execution.arrow.maxRecordsPerBatch"] = batch_rows
    return session_settings(
        spark, {f"spark.sql.{name}": str(value) for name, value in limits.items()}
    )


def write_files(directory, contents_by_name):
    for name, content in contents_by_name.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(directory)


@pytest.mark.parametrize(
    "split_bytes, batch_rows", [(2**27, 10_000), (37, 10_000), (500, 3)]
)
def test_notes_round_trip_across_split_boundaries(
    spark, tmp_path, split_bytes, batch_rows
):
    rng = random.Random(split_bytes)
    texts = [
        "".join(
            rng.choices([*EDGE_CASE_FRAGMENTS, f"\n{HEADER}\n"], k=rng.randrange(12))
        )
        for _ in range(150)
    ]
    texts += [None, "", "line\n" * 400, "x" * 2000]
    rows = [
        {"id": n % 90, "note_text": text, "note_time": rng.choice(TIMES)}
        for n, text in enumerate(texts)
    ]
    rows += [*rows[:5], dict.fromkeys(NOTES.columns)]
    notes_df = spark.createDataFrame(
        create_arrow_table("notes", rows), NOTES.schema
    ).repartition(2)
    with use_small_splits(spark, split_bytes, batch_rows):
        loaded_df = load_multiline_notes(
            spark, {"notes": notes_df}, tmp_path / "target", tmp_path / "files"
        )
    assert loaded_df.schema == NOTES.schema and to_multiset(loaded_df) == to_multiset(
        notes_df
    )
    assert {
        file.read_bytes().split(b"\n")[0] for file in (tmp_path / "files").glob("part*")
    } == {HEADER.encode()}


def test_all_types_and_delimiters_round_trip(spark, awkward_shop, tmp_path):
    tables = {
        ITEM_IN_BOX: open_shop(spark, awkward_shop)["item_in_box"],
        ORDER_RATES: spark.createDataFrame(
            [(-(2**63), 1e-300), (2, 0.1 + 0.2), (3, None)], ORDER_RATES.schema
        ),
        BRAND_POOL: spark.createDataFrame(
            [("A~B",), (None,), ("",), (None,)], BRAND_POOL.schema
        ),
    }
    for table, df in tables.items():
        write_records(df, table, str(tmp_path / table.name))
        assert to_multiset(
            RecordFiles(spark, tmp_path / table.name, table).rows()
        ) == to_multiset(df)


@pytest.mark.parametrize("split_bytes", [2**27, 7])
def test_reports_malformed_files_and_loads_valid_files(
    spark, tmp_path, caplog, split_bytes
):
    valid_files = {
        "windows.csv": '﻿a,"b\r\nc",d\r\n1,"two\r\nlines",\r\n2,plain,""\r\n',
        "deep/no end+%.csv": 'header\n 3 ,back\\slash,"x"',
        "header only.csv": "header\n",
        "empty.csv": "",
    }
    malformed_files = {
        "unclosed.csv": ('h\n4,"a\nb",\n5,"open,\n6,b,\n', 4, "quoting"),
        "stray.csv": ('h\n4,a,\n5,a"b,\n6,c"d,\n', 3, "quoting"),
        "after quote+%.csv": ('h\n4,"a"b,\n', 2, "quoting"),
        "deep/short.csv": ('h\n4,"a\n\n",\n5,b\n', 5, "field_count"),
        "blank.csv": ("h\n4,a,\n\n", 3, "field_count"),
        "value.csv": ('h\n4,a,\n"",b,\n1e3,c,\n', 3, "bad_value"),
        "bytes.csv": (b"h\n4,\xff,\n", 2, "bad_value"),
    }
    input_dir = write_files(
        tmp_path / "files",
        valid_files | {name: text for name, (text, *_) in malformed_files.items()},
    )
    with use_small_splits(spark, split_bytes):
        loaded_df = load_records(spark, input_dir, UNIT, tmp_path / "target")
    assert collect_sorted_tuples(loaded_df) == [
        (1, "two\r\nlines", None),
        (2, "plain", ""),
        (3, "back\\slash", "x"),
    ]
    rejected_df = Database(spark, tmp_path / "target")["refused_unit_files"].drop(
        "bad_records"
    )
    assert collect_sorted_tuples(rejected_df) == sorted(
        (name, *error) for name, (_, *error) in malformed_files.items()
    )
    assert "Refused stray.csv for quoting on line 3" in caplog.text


def test_rejects_oversized_record_without_assembling_it(spark, tmp_path):
    lines = "2,b,\n" * 50
    input_dir = write_files(
        tmp_path, {"a.csv": f'h\n1,"{lines * 6}",\n', "b.csv": f'h\n7,"{lines}",\n'}
    )
    with use_small_splits(spark, 100):
        files = RecordFiles(spark, input_dir, UNIT, max_record_bytes=1000)
    assert collect_sorted_tuples(files.refusals) == [
        ("a.csv", 1, 2, "too_long")
    ] and collect_sorted_tuples(files.rows().select("id")) == [(7,)]
