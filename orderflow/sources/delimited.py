"""Reader for delimited text files that maps fields to declared table schemas by position.

A file's top-level directory identifies its table. Line 1 is a header and is skipped without validation.
A double-quoted field may contain the delimiter, and `""` inside it is an escaped quote. An empty
unquoted field is null and an empty quoted field is the empty string. There are no other escapes.

Spark's CSV reader cannot be used for this: it skips blank lines, repairs stray quotes and does not
expose line numbers.
"""

import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    contains,
    count,
    explode,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    split,
    startswith,
    substring,
    url_decode,
    when,
)
from pyspark.sql.types import IntegralType, StringType

from orderflow.functions.labels import any_of, first_matching_label
from orderflow.functions.parsing import parse
from orderflow.schema import Table
from orderflow.sources import files
from orderflow.sources.scratch import materialize

QUOTE = '"'
HEADER_LINE = 1


def read_lines(spark: SparkSession, folder: str, tables: Sequence[Table]) -> DataFrame:
    """Read the tables' files as file_name (relative to `folder`), line_no (1-based) and line_text.

    Large files are read as blocks in parallel. A line number is the line's position within its
    block plus the line count of the preceding blocks.
    """
    table_dirs = set(files.list_names(spark, folder)) & {table.name for table in tables}
    if not table_dirs:
        raise FileNotFoundError(
            f"{folder} has none of the folders {', '.join(table.name for table in tables)}"
        )
    raw_df = spark.read.text(
        [f"{folder}/{name}" for name in sorted(table_dirs)], recursiveFileLookup=True
    )
    lines = materialize(
        raw_df.select(
            relative_path("_metadata.file_path", files.depth(spark, folder)).alias(
                "file_name"
            ),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        ),
        "text-lines",
    )
    blocks = lines.groupBy("file_name", "block").agg(
        F.min("serial").alias("first_serial"), count("*").alias("size")
    )
    lines_before = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - col("size")
    offsets = blocks.select(
        "file_name", "block", (lines_before - col("first_serial") + 1).alias("shift")
    )
    return lines.join(
        materialize(offsets, "text-blocks"), ["file_name", "block"]
    ).select("file_name", (col("serial") + col("shift")).alias("line_no"), "line_text")


class DelimitedFiles:
    """Parses and validates the files of `tables`, given as `lines` (file_name, line_no, line_text).

    Other files are ignored. Each line is validated independently, so no task needs a whole file.
    """

    def __init__(self, lines: DataFrame, tables: Sequence[Table]):
        table_filters = {table.name: _is_table_file(table) for table in tables}
        self.lines = lines.filter(any_of(table_filters.values()))
        lines = self.lines.withColumn("table_name", first_matching_label(table_filters))

        delimiters = {
            table.delimiter: [t.name for t in tables if t.delimiter == table.delimiter]
            for table in tables
        }
        filters = {
            delimiter: col("table_name").isin(names)
            for delimiter, names in delimiters.items()
        }
        fields = coalesce(
            *[
                when(condition, split_fields(delimiter))
                for delimiter, condition in filters.items()
            ]
        )
        # A generator blocks predicate pushdown, so every line is split once rather than once per check.
        lines = lines.withColumn("fields", explode(array(fields)))

        self._values = [
            f"field_{index}"
            for index in range(max(len(table.fields) for table in tables))
        ]
        lines = lines.withColumns(
            {
                name: unquote(get("fields", index))
                for index, name in enumerate(self._values)
            }
        )
        reason = coalesce(
            *[
                when(col("table_name") == table.name, _rejection_reason(table))
                for table in tables
            ]
        )
        self._judged = lines.withColumn(
            "reason", when(col("line_no") != HEADER_LINE, reason)
        )

    def bad_lines(self) -> DataFrame:
        """Return every line that causes its file to be rejected: file_name, line_no, line_text and reason."""
        return self._judged.filter(isnotnull("reason")).select(
            "file_name", "line_no", "line_text", "reason"
        )

    @cached_property
    def verdicts(self) -> DataFrame:
        """Validation result per file: table_name, file_name and refused (true if any line is invalid)."""
        per_file = self._judged.groupBy("table_name", "file_name").agg(
            (count("reason") > 0).alias("refused")
        )
        return materialize(per_file, "file-verdicts")

    def records(self) -> DataFrame:
        """Return the records of accepted files: table_name, file_name, line_no and the raw fields for `cast_fields`."""
        valid = self._judged.join(
            self.verdicts.filter("refused").select("file_name"),
            "file_name",
            "left_anti",
        )
        return valid.filter(col("line_no") != HEADER_LINE).select(
            "table_name", "file_name", "line_no", *self._values
        )

    def table(self, table: Table) -> DataFrame:
        """Return one table's records, cast to its schema with `cast_records`."""
        return cast_records(self.records(), table)


def cast_records(records: DataFrame, table: Table) -> DataFrame:
    """Filter `DelimitedFiles.records` to one table and return file_name, line_no and its typed columns."""
    table_records = records.filter(_is_table_file(table))
    return table_records.withColumns(cast_fields(table)).select(
        "file_name", "line_no", *table.columns
    )


def format_fields(table: Table) -> list[Column]:
    """Format the table's columns as positional string fields. The inverse of `cast_fields`."""
    return [
        col(name).cast("string").alias(f"field_{index}")
        for index, name in enumerate(table.columns)
    ]


def cast_fields(table: Table) -> dict[str, Column]:
    """Map each of the table's columns to an expression that casts its raw field in `DelimitedFiles.records`."""
    return {
        field.name: parse(col(f"field_{index}"), field)
        for index, field in enumerate(table.fields)
    }


def relative_path(path_col: str, depth: int) -> Column:
    """Decode a file URI and strip its scheme and first `depth` segments. In a path, "+" is not a space."""
    path = url_decode(replace(col(path_col), lit("+"), lit("%2B")))
    return regexp_replace(path, rf"\A[^/]*/+(?:[^/]+/){{{depth}}}", "")


def _is_table_file(table: Table) -> Column:
    return startswith("file_name", lit(f"{table.name}/"))


def split_fields(delimiter: str) -> Column:
    """Split line_text into fields, keeping their quotes. The result is null if the quoting is malformed."""
    separator = re.escape(delimiter)
    # Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
    field = rf'"(?:[^"]++|"")*+"|[^"{separator}]*+'
    is_well_formed = rlike(
        "line_text", lit(rf"\A(?:{field})(?:{separator}(?:{field}))*+\z")
    )
    fields = regexp_extract_all(
        concat("line_text", lit(delimiter)), lit(f"({field}){separator}")
    )
    return when(~contains("line_text", lit(QUOTE)), split("line_text", separator)).when(
        is_well_formed, fields
    )


def unquote(raw: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. An empty unquoted field becomes null."""
    unescaped = replace(substring(raw, 2, length(raw) - 2), lit(QUOTE * 2), lit(QUOTE))
    return when(startswith(raw, lit(QUOTE)), unescaped).when(raw != "", raw)


def _rejection_reason(table: Table) -> Column:
    """Return the first validation rule that a line fails, or null if it is valid."""
    field_checks = {"not_integer": [], "bad_form": [], "too_long": [], "required": []}
    for index, field in enumerate(table.fields):
        value = col(f"field_{index}")
        if not isinstance(field.type, StringType):
            rule = "not_integer" if isinstance(field.type, IntegralType) else "bad_form"
            field_checks[rule].append(isnotnull(value) & isnull(parse(value, field)))
        if field.max_length:
            field_checks["too_long"].append(length(value) > field.max_length)
        if field.required:
            field_checks["required"].append(isnull(value))
    line_checks = {
        "quoting": isnull("fields"),
        "field_count": array_size("fields") != len(table.fields),
    }
    return first_matching_label(
        line_checks
        | {rule: any_of(checks) for rule, checks in field_checks.items() if checks}
    )
