"""Tests for the CSV parsing and validation expressions against a character-by-character reference parser."""

import re
from itertools import product

from orderflow.schema import LAST_NAME_POOL
from orderflow.sources.delimited import DelimitedFiles
from tests.support import create_arrow_table, make_pool_line_rows, collect_sorted_tuples


def split(line):
    """Split a CSV line into fields, or return None if its quoting is malformed."""
    fields, state = [None], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields.append(None)
            state = "start"
        elif character == '"' and state == "start":
            fields[-1], state = "", "quoted"
        elif character == '"' and state == "quoted":
            state = "closed"
        elif character == '"' and state == "closed":
            fields[-1], state = fields[-1] + '"', "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1], state = (fields[-1] or "") + character, (
                "quoted" if state == "quoted" else "plain"
            )
    return None if state == "quoted" else fields


def read(line):
    """Parse a line into a name and an optional count, or return the rejection reason if it is invalid."""
    fields = split(line)
    if fields is None:
        return "quoting"
    if len(fields) != 2:
        return "field_count"
    name, count = fields
    if count is not None and not re.fullmatch(" *-?1+ *", count):
        return "not_integer"
    return "required" if name is None else (name, count and int(count))


def test_parsing_matches_reference_parser_for_all_short_lines(spark):
    lines = [
        "".join(characters)
        for length in range(7)
        for characters in product('",1- \\', repeat=length)
    ]
    line_by_file = {f"last_name/{index}.csv": line for index, line in enumerate(lines)}
    arrow_table = create_arrow_table(
        "pool_line",
        make_pool_line_rows({name: [line] for name, line in line_by_file.items()}),
    )
    files = DelimitedFiles(spark.createDataFrame(arrow_table), [LAST_NAME_POOL])

    parsed = {
        file: (name, count)
        for file, _, name, count in collect_sorted_tuples(files.table(LAST_NAME_POOL))
    }
    rejected = dict(
        collect_sorted_tuples(files.bad_lines().select("file_name", "reason"))
    )
    assert not parsed.keys() & rejected.keys()
    assert parsed | rejected == {
        file: read(line) for file, line in line_by_file.items()
    }
