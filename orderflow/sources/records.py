"""Parallel reader and writer for delimited files with multiline quoted fields.

Quoting follows `delimited`, and a record ends at an LF or CRLF outside quotes. Each file begins with a
header, which is skipped without validation.

Spark's own reader treats such a file as unsplittable, because a task that starts in the middle cannot
tell whether it is inside quotes. But escaped quotes are doubled, so a position is inside quotes exactly
when an odd number of quotes precedes it. A first pass therefore counts the quotes in every file split, a
prefix sum over those counts gives each split's initial state, and a second pass parses the splits into
records. Only fragments of records that cross a split or batch boundary are shuffled.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    is_valid_utf8,
    isnotnull,
    isnull,
    lag,
    lead,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StringType

from orderflow.functions.labels import any_of, first_matching_label
from orderflow.functions.parsing import parse_stored
from orderflow.schema import Table
from orderflow.session import session_settings
from orderflow.sources import files
from orderflow.sources.delimited import (
    HEADER_LINE,
    QUOTE,
    relative_path,
    split_fields,
    unquote,
)
from orderflow.sources.scratch import materialize

# Two stray quotes can turn a whole file into one record. A larger record is not assembled and its file is rejected.
MAX_RECORD_BYTES = 2**28
# `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
ROWS_PER_PARTITION = 2**33
MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"
FRAGMENT_SCHEMA = "file_name string, record_line bigint, line_no bigint, is_whole boolean, line_text string"


def write_records(df: DataFrame, table: Table, folder: str) -> None:
    """Write the table's columns to UTF-8 files in a new directory, each with a header. All strings are quoted."""
    header = table.delimiter.join(table.columns)
    fields = [
        coalesce(_format_field(col(field.name), field.type), lit(""))
        for field in table.fields
    ]
    header_prefix = when(
        monotonically_increasing_id() % ROWS_PER_PARTITION == 0, header
    )
    text_df = table.conform(df).select(
        concat_ws("\n", header_prefix, concat_ws(table.delimiter, *fields))
    )
    if df.isEmpty():
        text_df = df.sparkSession.range(1, numPartitions=1).select(lit(header))
    text_df.write.option("maxRecordsPerFile", 0).text(folder, lineSep="\n")


class RecordFiles:
    """Parses the files under `folder` into a table's types by position. One invalid record rejects its whole file.

    Key, foreign key, length and not-null constraints are left to `operators.integrity`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: Table,
        max_record_bytes: int = MAX_RECORD_BYTES,
    ):
        self.table = table
        lines = spark.read.text(
            str(folder), lineSep="\n", recursiveFileLookup=True
        ).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            col("value").alias("line_text"),
            (
                (octet_length("value") - octet_length(replace("value", lit(QUOTE)))) % 2
                == 1
            ).alias("toggles"),
        )
        # Both passes must use the same file splits, even if executors are added or removed between them.
        min_partitions = spark.conf.get(MIN_PARTITION_NUM_KEY, None) or str(
            spark.sparkContext.defaultParallelism
        )
        with session_settings(spark, {MIN_PARTITION_NUM_KEY: min_partitions}):
            splits = materialize(_scan_splits(lines), "file-splits")
            parsed = materialize(
                self._judged(_build_record_fragments(lines, splits)), "records"
            )

        unclosed = splits.filter("is_last AND ends_inside").selectExpr(
            "file_name", "last_toggle AS record_line"
        )
        fragments = parsed.filter("NOT is_whole").join(
            unclosed, ["file_name", "record_line"], "left_anti"
        )
        merged = materialize(
            self._judged(_merge_fragments(fragments, max_record_bytes)),
            "joined-records",
        )
        records = parsed.filter("is_whole").unionByName(merged)
        records = records.unionByName(
            unclosed.withColumn("reason", lit("quoting")), allowMissingColumns=True
        )
        self._records = records.withColumn(
            "file_name", relative_path("file_name", files.depth(spark, folder))
        )

    @cached_property
    def refusals(self) -> DataFrame:
        """One row per rejected file: file_name, the bad_records count, and the first error's line_no and reason.

        The reasons are too_long, quoting, field_count and bad_value.
        """
        errors_by_file = self._records.filter(isnotnull("reason")).groupBy("file_name")
        first_error = F.min("record_line").alias("line_no"), min_by(
            "reason", "record_line"
        ).alias("reason")
        return materialize(
            errors_by_file.agg(count("*").alias("bad_records"), *first_error),
            "refused-files",
        )

    def rows(self) -> DataFrame:
        """Return the records of accepted files in the table's schema."""
        valid = self._records.filter(col("record_line") != HEADER_LINE)
        if not self.refusals.isEmpty():
            valid = valid.join(self.refusals, "file_name", "left_anti")
        return valid.select("values.*")

    def _judged(self, fragments: DataFrame) -> DataFrame:
        """Replace each complete record's text with its parsed `values`, plus a rejection `reason` if it is invalid."""
        text = col("line_text")
        stripped = when(
            col("is_whole") & text.endswith("\r"), left(text, length(text) - 1)
        ).otherwise(text)
        # A generator acts as an optimizer barrier, so each record is split and each value parsed only once.
        fields = when(
            col("is_whole"), transform(split_fields(self.table.delimiter), unquote)
        )
        tokenized = fragments.withColumn("line_text", stripped).withColumn(
            "fields", explode(array(fields))
        )
        raw_values = {
            field: get("fields", index) for index, field in enumerate(self.table.fields)
        }
        values = struct(
            [
                parse_stored(text, field).alias(field.name)
                for field, text in raw_values.items()
            ]
        )
        parse_errors = [
            isnotnull(text) & isnull(col("values")[field.name])
            for field, text in raw_values.items()
        ]
        checks = {
            "too_long": isnull("line_text"),
            "quoting": isnull("fields"),
            "field_count": array_size("fields") != len(raw_values),
            "bad_value": any_of(parse_errors) | ~is_valid_utf8("line_text"),
        }
        is_record = col("is_whole") & (col("record_line") != HEADER_LINE)
        return tokenized.withColumn("values", explode(array(values))).select(
            "file_name",
            "record_line",
            "line_no",
            "is_whole",
            when(~col("is_whole"), col("line_text")).alias("line_text"),
            "values",
            when(is_record, first_matching_label(checks)).alias("reason"),
        )


def _format_field(value: Column, data_type: DataType) -> Column:
    if not isinstance(data_type, StringType):
        return value.cast("string")
    return concat(lit(QUOTE), replace(value, lit(QUOTE), lit(QUOTE * 2)), lit(QUOTE))


def _scan_splits(lines: DataFrame) -> DataFrame:
    """Compute each split's line offset (lines_before) and the quote state at its start and end.

    open_record is the starting line of a record that continues into the split. A line with an odd
    number of quotes toggles the quote state, so an open record began on the last such line.
    """
    counts = (
        lines.withColumn("serial", monotonically_increasing_id())
        .groupBy("file_name", "split")
        .agg(
            count("*").alias("lines"),
            count_if("toggles").alias("toggles"),
            (F.max(when(col("toggles"), col("serial"))) - F.min("serial") + 1).alias(
                "own_toggle"
            ),
        )
    )
    window = Window.partitionBy("file_name").orderBy("split")
    states = counts.withColumn(
        "lines_before", F.sum("lines").over(window) - col("lines")
    ).withColumns(
        {
            "ends_inside": F.sum("toggles").over(window) % 2 == 1,
            "last_toggle": F.max(col("lines_before") + col("own_toggle")).over(window),
            "is_last": isnull(lead("split").over(window)),
        }
    )
    return states.withColumn(
        "open_record", lag(when(col("ends_inside"), col("last_toggle"))).over(window)
    )


def _build_record_fragments(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Group each Arrow batch's lines into records that start on record_line. is_whole is false for partial records.

    The initial states of all splits are broadcast. That is two numbers per split, far less than the
    metadata Spark keeps to schedule it.
    """
    start_states = (
        splits.select(xxhash64("file_name", "split"), "lines_before", "open_record")
        .fillna(0)
        .toArrow()
    )
    lookup = lines.sparkSession.sparkContext.broadcast(
        np.column_stack(start_states.columns)
    )

    def group_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split_key = lines_before = open_record = None
        for batch in batches:
            keys = batch["key"].to_numpy()
            split_bounds = [0, *np.flatnonzero(np.diff(keys)) + 1, len(keys)]
            for chunk in (
                batch[start:end] for start, end in zip(split_bounds, split_bounds[1:])
            ):
                if chunk["key"][0].as_py() != split_key:
                    ((split_key, lines_before, open_record),) = lookup.value[
                        lookup.value[:, 0] == chunk["key"][0].as_py()
                    ]
                # Whether each line starts inside quotes, plus one entry for the line following the chunk.
                in_quotes = (
                    np.cumsum(np.append(open_record > 0, chunk["toggles"])) % 2 == 1
                )
                offsets = np.append(
                    np.union1d(0, np.flatnonzero(~in_quotes[:-1])), len(chunk)
                )
                line_no = lines_before + offsets[:-1] + 1
                record_line = np.where(in_quotes[offsets[:-1]], open_record, line_no)
                grouped = pa.LargeListArray.from_arrays(offsets, chunk["line_text"])
                yield pa.record_batch(
                    {
                        "file_name": chunk["file_name"].take(offsets[:-1]),
                        "record_line": record_line,
                        "line_no": line_no,
                        "is_whole": ~in_quotes[offsets[:-1]] & ~in_quotes[offsets[1:]],
                        "line_text": pc.binary_join(
                            grouped, pa.scalar("\n", chunk["line_text"].type)
                        ),
                    }
                )
                lines_before = lines_before + len(chunk)
                open_record = record_line[-1] * in_quotes[-1]

    return (
        lines.withColumn("key", xxhash64("file_name", "split"))
        .drop("split")
        .mapInArrow(group_lines, FRAGMENT_SCHEMA)
    )


def _merge_fragments(fragments: DataFrame, max_bytes: int) -> DataFrame:
    """Reassemble records that span split or batch boundaries. Records over `max_bytes` get a null line_text."""
    record_key = ["file_name", "record_line"]
    sizes = fragments.groupBy(record_key).agg(
        F.sum(octet_length("line_text")).alias("size")
    )
    oversized = materialize(
        sizes.filter(col("size") > max_bytes).drop("size"), "long-records"
    )
    sorted_fragments = sort_array(collect_list(struct("line_no", "line_text")))
    within_limit = fragments.join(oversized, record_key, "left_anti").groupBy(
        record_key
    )
    merged = within_limit.agg(
        array_join(sorted_fragments["line_text"], "\n").alias("line_text")
    )
    metadata_cols = {"line_no": col("record_line"), "is_whole": lit(True)}
    return merged.unionByName(oversized, allowMissingColumns=True).withColumns(
        metadata_cols
    )
