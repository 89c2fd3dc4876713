"""Register a database's tables in the Spark catalog so that SQL can query them by name.

The tables are external: they point to immutable published folders, and dropping one deletes no data.
They are visible to all sessions of an application and, with a metastore, to all applications.
"""

import re
from collections.abc import Iterable

from pyspark.sql import SparkSession

from orderflow.session import clone_session
from orderflow.sources.buckets import BucketedDatabase, to_sql_path_literal

IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def require_replaceable(
    spark: SparkSession, db_name: str, tables: Iterable[str]
) -> None:
    """Raise `ValueError` if `db_name` is invalid or any of `tables` exists in it as a view or managed table."""
    if not IDENTIFIER_PATTERN.fullmatch(db_name):
        raise ValueError(
            f"A database's name consists of letters, digits and underscores, unlike {db_name!r}"
        )
    for qualified_name in (f"`{db_name}`.`{table}`" for table in tables):
        if (
            spark.catalog.tableExists(qualified_name)
            and spark.catalog.getTable(qualified_name).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{qualified_name} is a view or holds its own files, so replacing it would destroy it"
            )


def register_tables(
    database: BucketedDatabase, db_name: str, tables: Iterable[str] | None = None
) -> None:
    """Register the published `tables` (all by default) as `<db_name>.<table>`, replacing any earlier version.

    No files are read, so a new application without a metastore can also use this to re-register the tables.
    A session that has already read a table keeps its cached version until it runs `REFRESH TABLE`.
    """
    spark, tables = database.spark, list(database if tables is None else tables)
    if tables_without_location := [
        table for table in tables if not database.location(table)
    ]:
        raise ValueError(
            f"The tables {', '.join(tables_without_location)} do not lie in plain folders; restore their layout first"
        )
    require_replaceable(spark, db_name, tables)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{db_name}` LOCATION {to_sql_path_literal(spark, f'{database.folder}/_catalog')}"
    )
    for table in tables:
        spark.sql(f"DROP TABLE IF EXISTS `{db_name}`.`{table}`")
        database.declare(table, f"`{db_name}`.`{table}`")


def create_session_for_database(spark: SparkSession, db_name: str) -> SparkSession:
    """Create a session with `db_name` as its current database, so that SQL can use unqualified table names."""
    session = clone_session(spark)
    session.catalog.setCurrentDatabase(db_name)
    return session
