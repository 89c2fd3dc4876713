"""Create the shop database from its pool files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from orderflow.loading.dimensions import cities_from_pool
from orderflow.loading.pools import get_pool_files, write_pools
from orderflow.operators.joins import union_all
from orderflow.parallel import run_together
from orderflow.schema import (
    BUSINESS_TABLES,
    CITY,
    CITY_POOL,
    ORDER_LIFECYCLE,
    ORDER_RATES,
    POOLS,
    STATUS_CATALOG,
    create_table_names_df,
)
from orderflow.sources.database import Database
from orderflow.sources.delimited import DelimitedFiles, cast_records
from orderflow.sources.scratch import materialize
from orderflow.sources.shop import Source

DATABASE_TABLES = (*BUSINESS_TABLES, ORDER_RATES, *POOLS)


def status_catalog(spark: SparkSession) -> DataFrame:
    """Return the four order statuses, numbered from 1 in lifecycle order."""
    values_sql = ", ".join(
        f"({status_id}L, '{status}')"
        for status_id, status in enumerate(ORDER_LIFECYCLE, start=1)
    )
    return spark.sql(
        f"VALUES {values_sql} AS status_catalog (id, status_name)"
    ).coalesce(1)


def recreate_tables(database: Database) -> None:
    """Drop all tables, then create empty business and helper tables."""
    database.drop_all()
    for table in DATABASE_TABLES:
        database.recreate(table.name, table.schema)


def install_shop_database(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Set up a fresh database in `target` from the pool files in `source`. The job is idempotent.

    Returns each table's row count and, for the pools, the number of files loaded and rejected.
    """
    database = Database(spark, target)
    files = get_pool_files(spark, source)
    recreate_tables(database)
    records = materialize(files.records(), "pools")
    run_together(
        spark,
        lambda: database.replace(
            CITY.name, cities_from_pool(cast_records(records, CITY_POOL))
        ),
        lambda: database.replace(STATUS_CATALOG.name, status_catalog(spark)),
        lambda: write_pools(database, records, POOLS),
    )
    database.publish()
    return _build_load_summary(database, files)


def _build_load_summary(database: Database, files: DelimitedFiles) -> DataFrame:
    table_names = [table.name for table in DATABASE_TABLES]
    stored_rows = [
        database[name].selectExpr(f"'{name}' AS table_name", "true AS stored")
        for name in table_names
    ]
    return (
        union_all(
            [
                create_table_names_df(database.spark, DATABASE_TABLES),
                *stored_rows,
                files.verdicts,
            ]
        )
        .groupBy("table_name")
        .agg(
            count("stored").alias("row_count"),
            count_if(~col("refused")).alias("files_loaded"),
            count_if("refused").alias("files_refused"),
        )
    )
