"""Constraint-checked inserts into any business table, with auto-increment ids as in a relational database.

The rows shuffled by validation scale with the batch size, not with the size of the stored tables.
"""

from pyspark.sql import DataFrame

from orderflow.operators.bloom import KeyBloomFilter
from orderflow.operators.integrity import (
    ConstraintError,
    next_free_ids,
    prefilter_parent_tables,
    enforce_constraints,
    with_key_exists,
)
from orderflow.operators.numbering import Ordering, number_rows
from orderflow.schema import Table
from orderflow.sources.database import Database
from orderflow.sources.scratch import materialize
from orderflow.sources.shop import Shop


def insert_rows(
    database: Database,
    table: Table,
    df: DataFrame,
    order_by: Ordering,
    parents: Shop | None = None,
) -> DataFrame:
    """Append `df` to the table without publishing, assigning the next free ids in `order_by` order.

    Missing columns are set to null. If any row violates a constraint, `ConstraintError` is raised and nothing
    is appended. Foreign keys are checked against `parents`, which defaults to the database itself. Returns
    `df`, including undeclared columns, with the new ids so that child rows can reference them.
    """
    numbered = number_rows(df, order_by, "id", next_free_ids(database, [table])[table])
    _validate_and_append(database, table, table.conform(numbered), parents)
    return numbered


def append_rows(
    database: Database, table: Table, df: DataFrame, parents: Shop | None = None
) -> DataFrame:
    """Like `insert_rows`, but for rows with explicit ids, which must not exist in the table or its archive.

    Returns the rows as stored.
    """
    batch = materialize(table.conform(df), "batch")
    id_filter = KeyBloomFilter(batch, "id")
    for name in (name for name in (table.name, table.archive_name) if name in database):
        if (
            conflict_count := with_key_exists(
                batch, "id", id_filter(database[name], "id")
            )
            .filter("taken")
            .count()
        ):
            raise ConstraintError(
                f"{name} already holds the ids of {conflict_count} rows"
            )
    return _validate_and_append(database, table, batch, parents)


def _validate_and_append(
    database: Database, table: Table, batch: DataFrame, parents: Shop | None
) -> DataFrame:
    enforce_constraints(
        prefilter_parent_tables(database if parents is None else parents, table, batch),
        [table],
    )
    return database.append(table.name, batch)
