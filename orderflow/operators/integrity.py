"""Table-level validation of declared keys, required columns and bounds.

Functions that check multiple `tables` take `dataframes`, which holds those tables and their parents by name.
Violations are rare, so keys are checked in two steps: an aggregation finds the invalid values, and only
then are the matching rows looked up. A valid table never needs a row-level shuffle.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
)

from orderflow.functions.labels import all_matching_labels, any_of, count_true
from orderflow.functions.parsing import type_error_reason
from orderflow.operators.bitmaps import bit_mask, block_index
from orderflow.operators.bloom import KeyBloomFilter
from orderflow.operators.joins import skew_join, repartition_for_fan_out, union_all
from orderflow.parallel import run_together
from orderflow.schema import Field, Table, get_foreign_keys_to, create_table_names_df
from orderflow.session import is_broadcastable
from orderflow.sources.footers import summarize
from orderflow.sources.scratch import materialize

VIOLATION_COUNT_COLUMNS = (
    "key_faults",
    "null_faults",
    "reference_faults",
    "length_faults",
)

log = logging.getLogger(__name__)


class ConstraintError(ValueError):
    """Raised when rows about to be published violate a declared constraint."""


class IdExtent(NamedTuple):
    """A table's row count and maximum id. `largest_id` is None for an empty table."""

    row_count: int = 0
    largest_id: int | None = None


def find_invalid_primary_keys(
    dataframes: Mapping[str, DataFrame], tables: Sequence[Table]
) -> DataFrame:
    """Return the null or duplicate ids in `tables` as table_name, column_name, value and row_count.

    Ids are aggregated into one bitmap per block of 64 values. Only a block with more rows than
    set bits can contain an invalid id.
    """
    ids = union_all(
        _select_key_values(dataframes, table, table["id"]) for table in tables
    ).withColumn("block", block_index("value"))
    distinct_count = bit_count(bit_or(bit_mask("value")))
    blocks = ids.groupBy("table_name", "block").agg(
        (count("*") > distinct_count).alias("is_suspect")
    )
    candidate_blocks = materialize(
        blocks.filter("is_suspect").select("block"), "suspect-ids"
    )
    grouped_ids = skew_join(ids, candidate_blocks, "block", "left_semi").groupBy(
        "table_name", "column_name", "value"
    )
    return grouped_ids.agg(count("*").alias("row_count")).filter(
        "value IS NULL OR row_count > 1"
    )


def with_key_exists(df: DataFrame, column: str, lookup_df: DataFrame) -> DataFrame:
    """Add a `taken` flag for whether `column` matches an id in `lookup_df`, whose ids are shuffled only as bitmaps.

    When checking a batch against a large table, prefilter the table with the batch's `KeyBloomFilter`.
    """
    bitmaps = lookup_df.groupBy(block_index("id").alias("_block")).agg(
        bit_or(bit_mask("id")).alias("_bitmap")
    )
    joined = skew_join(
        df.withColumn("_block", block_index(column)), bitmaps, "_block", "left"
    ).fillna(0, "_bitmap")
    return joined.select(
        *df.columns, (col("_bitmap").bitwiseAND(bit_mask(column)) != 0).alias("taken")
    )


def prefilter_parent_tables(
    dataframes: Mapping[str, DataFrame], table: Table, batch: DataFrame
) -> dict[str, DataFrame]:
    """Return `batch` under its table's name, plus the parent tables Bloom-filtered to roughly the referenced rows.

    Every check gives exactly the same result as it would against the full parent tables, but its
    shuffle size scales with the batch.
    """

    def prefilter_parent(parent: str) -> DataFrame:
        fk_columns = [
            field.name for field in table.foreign_keys if field.parent == parent
        ]
        return KeyBloomFilter(
            batch.select(explode(array(fk_columns)).alias("id")), "id"
        )(dataframes[parent], "id")

    parents = list(dict.fromkeys(field.parent for field in table.foreign_keys))
    filtered_parents = run_together(
        batch.sparkSession, *[partial(prefilter_parent, parent) for parent in parents]
    )
    return dict(zip(parents, filtered_parents)) | {table.name: batch}


def find_missing_parents(
    dataframes: Mapping[str, DataFrame], table: Table, field: Field
) -> DataFrame:
    """Return the foreign key values with no parent row as table_name, column_name, value and row_count.

    Nulls are ignored. Values are aggregated before the join, so a frequently referenced parent causes no skew.

    Id columns compress so well that Spark would give one task many millions of ids to count and sort. A parent
    that is too large to broadcast is therefore joined across all shuffle partitions, without coalescing.
    """
    counts = (
        dataframes[table.name]
        .filter(isnotnull(field.name))
        .groupBy(col(field.name).alias("id"))
        .count()
    )
    parent_ids = dataframes[field.parent].select("id")
    unmatched = counts.join(
        (
            parent_ids
            if is_broadcastable(parent_ids)
            else repartition_for_fan_out(parent_ids, "id")
        ),
        "id",
        "left_anti",
    )
    return unmatched.selectExpr(
        *_source_label_exprs(table, field), "id AS value", "count AS row_count"
    )


def find_orphans(
    dataframes: Mapping[str, DataFrame], tables: Sequence[Table]
) -> DataFrame:
    """Return table_name, column_name, value and row_id for each foreign key violation in each row of `tables`."""
    foreign_keys = [(table, field) for table in tables for field in table.foreign_keys]
    missing = materialize(
        union_all(find_missing_parents(dataframes, *fk) for fk in foreign_keys),
        "missing-ids",
    )
    orphans = [
        skew_join(
            _select_key_values(dataframes, *fk),
            _select_violating_values(missing, *fk),
            "value",
            "left_semi",
        )
        for fk in foreign_keys
    ]
    return union_all(orphans).select("table_name", "column_name", "value", "row_id")


def find_missing_values(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return each row once per null in its `required_columns`, with that column's name in column_name."""
    is_null = {name: isnull(name) for name in required_columns}
    return df.filter(any_of(is_null.values())).withColumn(
        "column_name", explode(all_matching_labels(is_null))
    )


def find_nonconforming_values(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return each row once per string that does not conform to its field, adding column_name, raw_value and fault."""
    checks = [
        struct(
            lit(field.name).alias("column_name"),
            col(field.name).alias("raw_value"),
            type_error_reason(col(field.name), field).alias("fault"),
        )
        for field in fields
    ]
    return df.select("*", inline(array(checks))).filter(isnotnull("fault"))


def find_key_violations(
    dataframes: Mapping[str, DataFrame], tables: Sequence[Table]
) -> DataFrame:
    """Materialize the combined results of `find_invalid_primary_keys` and `find_missing_parents` for `tables`."""
    missing = [
        find_missing_parents(dataframes, table, field)
        for table in tables
        for field in table.foreign_keys
    ]
    return materialize(
        union_all([find_invalid_primary_keys(dataframes, tables), *missing]),
        "faulty-ids",
    )


def with_violations(
    df: DataFrame,
    table: Table,
    key_violations: DataFrame,
    rejected: Mapping[str, DataFrame],
) -> DataFrame:
    """Add a `violations` array of '<rule>: <column>' labels, where the rule is key, reference, required or length.

    `key_violations` comes from `find_key_violations`. `rejected` holds each parent's rows to also treat as missing.
    """
    flagged_df, checks = df, {}
    for field in (table["id"], *table.foreign_keys):
        flag = f"_faulty_{field.name}"
        values = _select_violating_values(key_violations, table, field)
        if field.parent:
            values = values.union(rejected[field.parent].select("id").distinct())
        flagged_df = skew_join(
            flagged_df,
            values.selectExpr(f"value AS {field.name}", f"true AS {flag}"),
            field.name,
            "left",
        )
        checks[f"{'reference' if field.parent else 'key'}: {field.name}"] = col(flag)
    checks |= {
        f"required: {name}": condition
        for name, condition in _null_checks(table).items()
    }
    checks |= {
        f"length: {name}": condition
        for name, condition in _length_checks(table).items()
    }
    return flagged_df.select(
        *table.columns, all_matching_labels(checks).alias("violations")
    )


def count_violations(
    dataframes: Mapping[str, DataFrame], tables: Sequence[Table]
) -> DataFrame:
    """Return one row per table: table_name, row_count, `VIOLATION_COUNT_COLUMNS` and passed (no violations).

    key_faults counts rows with a null or duplicate id; the other violation columns count individual values.
    """
    value_violations = [
        _count_value_violations(dataframes[table.name], table) for table in tables
    ]
    pk_violations = find_invalid_primary_keys(dataframes, tables).selectExpr(
        "table_name", "row_count AS key_faults"
    )
    fk_violations = [
        find_missing_parents(dataframes, table, field).selectExpr(
            "table_name", "row_count AS reference_faults"
        )
        for table in tables
        for field in table.foreign_keys
    ]
    count_columns = ("row_count", *VIOLATION_COUNT_COLUMNS)
    zeros = create_table_names_df(pk_violations.sparkSession, tables).withColumns(
        dict.fromkeys(count_columns, lit(0))
    )
    totals = [F.sum(name).alias(name) for name in count_columns]
    summary = (
        union_all([zeros, *value_violations, pk_violations, *fk_violations])
        .groupBy("table_name")
        .agg(*totals)
    )
    return summary.withColumn("passed", greatest(*VIOLATION_COUNT_COLUMNS) == 0)


def enforce_constraints(
    dataframes: Mapping[str, DataFrame], tables: Sequence[Table]
) -> None:
    """Raise `ConstraintError` if `count_violations` reports a violation in any of `tables`."""
    failures = [
        f"{summary.table_name} has {summary[name]} {name}"
        for summary in count_violations(dataframes, tables).collect()
        for name in VIOLATION_COUNT_COLUMNS
        if summary[name]
    ]
    if failures:
        raise ConstraintError("; ".join(sorted(failures)))


def validate_values(
    dataframes: Mapping[str, DataFrame], tables: Sequence[Table], strict: bool
) -> None:
    """Log not-null and maximum length violations. If `strict`, raise `ConstraintError` instead."""
    violations = union_all(
        _count_value_violations(dataframes[table.name], table) for table in tables
    )
    for name, null_count, too_long_count in (
        violations.groupBy("table_name").sum("null_faults", "length_faults").collect()
    ):
        if null_count or too_long_count:
            message = f"Table {name} has {null_count} missing required values and {too_long_count} that are too long"
            if strict:
                raise ConstraintError(message)
            log.warning(message)


def next_free_ids(
    dataframes: Mapping[str, DataFrame], tables: Sequence[Table]
) -> dict[Table, int]:
    """Return each table's maximum stored or referenced id plus one, including archives, or 1 if there is none.

    A lower id might belong to a missing row, and reusing it would attach that row's orphans to the new row.
    """
    extents = get_id_extents(dataframes, tables)
    max_ids = {table.name: extent.largest_id or 0 for table, extent in extents.items()}
    if (higher_ids := find_used_ids_above(dataframes, extents)) is not None:
        max_ids |= dict(higher_ids.groupBy("table_name").max("id").collect())
    return {table: max_ids[table.name] + 1 for table in tables}


def get_id_extents(
    dataframes: Mapping[str, DataFrame], tables: Sequence[Table]
) -> dict[Table, IdExtent]:
    """Return each table's `IdExtent`, using file footers for stored tables. Missing tables are treated as empty."""
    existing = {
        table: dataframes[table.name] for table in tables if table.name in dataframes
    }
    tasks = [
        partial(summarize, df, count("*"), F.max("id")) for df in existing.values()
    ]
    summaries = (
        run_together(next(iter(existing.values())).sparkSession, *tasks)
        if existing
        else []
    )
    return dict.fromkeys(tables, IdExtent()) | {
        table: IdExtent(*row) for table, row in zip(existing, summaries)
    }


def find_used_ids_above(
    dataframes: Mapping[str, DataFrame], extents: Mapping[Table, IdExtent]
) -> DataFrame | None:
    """Return table_name and id for each referenced or archived id above its table's maximum, or None if none can exist.

    The predicate is pushed down to the scans, which skip row groups whose statistics rule out such ids.
    """
    used_ids = [
        dataframes[name]
        .filter(isnotnull(field.name) if max_id is None else col(field.name) > max_id)
        .select(lit(table.name).alias("table_name"), col(field.name).alias("id"))
        for table, (_, max_id) in extents.items()
        for source_table, field in [(table, table["id"]), *get_foreign_keys_to(table)]
        for name in (source_table.name, source_table.archive_name)
        if name in dataframes
    ]
    return union_all(used_ids) if used_ids else None


def _source_label_exprs(table: Table, field: Field) -> list[str]:
    return [f"'{table.name}' AS table_name", f"'{field.name}' AS column_name"]


def _select_key_values(
    dataframes: Mapping[str, DataFrame], table: Table, field: Field
) -> DataFrame:
    return dataframes[table.name].selectExpr(
        *_source_label_exprs(table, field), f"{field.name} AS value", "id AS row_id"
    )


def _select_violating_values(
    violations: DataFrame, table: Table, field: Field
) -> DataFrame:
    return violations.filter(
        f"table_name = '{table.name}' AND column_name = '{field.name}'"
    ).select("value")


def _null_checks(table: Table) -> dict[str, Column]:
    return {field.name: isnull(field.name) for field in table.fields if field.required}


def _length_checks(table: Table) -> dict[str, Column]:
    return {
        field.name: length(field.name) > field.max_length
        for field in table.fields
        if field.max_length
    }


def _count_value_violations(df: DataFrame, table: Table) -> DataFrame:
    """Count the not-null and maximum length violations in each row."""
    return df.select(
        lit(table.name).alias("table_name"),
        lit(1).alias("row_count"),
        count_true(_null_checks(table).values()).alias("null_faults"),
        count_true(_length_checks(table).values()).alias("length_faults"),
    )
