"""Read and load the pools: delimited seed data of names, streets, phone numbers, cities, products and brands.

Lines are read from files in `<source>/<pool>/` or from the source's `pool_line` table. One invalid
line rejects the entire file. A pool consists of the records of its valid files, including
duplicates, ordered by file name and line number.

Each pool is loaded into a table with its declared columns, preserving that order. When the source is
a database, these tables are read instead, and lineage comes from their Parquet files and row indexes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, lpad, regexp_extract

from orderflow.operators.joins import union_all
from orderflow.operators.numbering import number_rows
from orderflow.operators.sampling import POSITION_COLUMN
from orderflow.schema import BRAND_POOL, POOL_LINE, POOLS, Table
from orderflow.sources.database import Database, publish_table
from orderflow.sources.delimited import (
    DelimitedFiles,
    read_lines,
    format_fields,
    cast_fields,
    cast_records,
)
from orderflow.sources.scratch import materialize
from orderflow.sources.shop import ParquetExport, Source, open_shop

LINEAGE_COLUMNS = ["file_name", "line_no"]


class Pools:
    """Selected pools of a source, indexed together for sampling. Raises `ValueError` if any pool is empty."""

    def __init__(
        self, spark: SparkSession, source: Source, tables: Sequence[Table] = POOLS
    ):
        self.records = number_rows(
            read_raw_records(spark, source, tables), LINEAGE_COLUMNS, "record_no"
        )
        # One row per pool. A pool's record numbers are contiguous because its file names share a prefix.
        extents = self.records.groupBy("table_name").agg(
            F.min("record_no"), F.max("record_no")
        )
        self._extents = {
            name: range(first, last + 1) for name, first, last in extents.collect()
        }
        if empty_pools := [
            table.name for table in tables if table.name not in self._extents
        ]:
            raise ValueError(f"Nothing to draw from the pools {', '.join(empty_pools)}")

    def size(self, table: Table) -> int:
        """Return the number of records in a pool."""
        return len(self._extents[table.name])

    def __getitem__(self, table: Table) -> DataFrame:
        """Return the pool's typed records with their 1-based position."""
        position = col("record_no") - (self._extents[table.name].start - 1)
        pool = self.records.filter(col("table_name") == table.name)
        return pool.withColumns(
            {POSITION_COLUMN: position, **cast_fields(table)}
        ).select(POSITION_COLUMN, *table.columns)


def get_pool_files(
    spark: SparkSession, source: Source, tables: Sequence[Table] = POOLS
) -> DelimitedFiles:
    """Return the source's delimited files for the given pools."""
    shop = open_shop(spark, source)
    if isinstance(shop, Database):
        raise ValueError(f"{shop.folder} is a database, and has no pool files to load")
    has_plain_files = isinstance(shop, ParquetExport) and POOL_LINE.name not in shop
    return DelimitedFiles(
        (
            read_lines(spark, shop.folder, tables)
            if has_plain_files
            else shop[POOL_LINE.name]
        ),
        tables,
    )


def read_raw_records(
    spark: SparkSession, source: Source, tables: Sequence[Table]
) -> DataFrame:
    """Read the given pools in `DelimitedFiles.records` format, from a database's loaded tables or from files."""
    shop = open_shop(spark, source)
    if not isinstance(shop, Database):
        return get_pool_files(spark, shop, tables).records()
    if missing_pools := [table.name for table in tables if table.name not in shop]:
        raise ValueError(
            f"Nothing to draw from the pools {', '.join(missing_pools)}, which {shop.folder} has not loaded"
        )
    return union_all(_table_to_raw_records(shop[table.name], table) for table in tables)


def read_pool_records(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read one pool's typed records with the file_name and line_no lineage columns."""
    return cast_records(read_raw_records(spark, source, [table]), table)


def write_pools(
    database: Database, records: DataFrame, tables: Sequence[Table]
) -> None:
    """Overwrite the given pool tables with materialized `read_raw_records` output, without publishing."""
    pools = {
        table.name: table.conform(cast_records(records, table).orderBy(LINEAGE_COLUMNS))
        for table in tables
    }
    database.replace_all(pools)


def load_pool_files(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load each comma-separated pool into a typed table of `target`, and return the union of their records.

    Each record has its file_name, line_no and pool, its first field as name, and nulls in the other pools'
    columns.
    """
    tables = [table for table in POOLS if table.delimiter == ","]
    raw_records = _load(spark, source, target, tables)
    records = union_all(
        cast_records(raw_records, table)
        .withColumnRenamed(table.columns[0], "name")
        .withColumn("pool", lit(table.name))
        for table in tables
    )
    return records.selectExpr(
        *LINEAGE_COLUMNS,
        "pool",
        "name",
        "population",
        "zips",
        "count AS name_count",
        "unit AS unit_name",
        "metric",
    )


def load_brand_files(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the brand pool into `target`. Its delimiter is `~` because brand names contain unquoted commas."""
    return cast_records(_load(spark, source, target, [BRAND_POOL]), BRAND_POOL)


def quarantine_pool_lines(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write and return every line that causes a pool file to be rejected, with the first rule it violates.

    All invalid lines of a file are listed so it can be fixed in one pass. The reasons, in order of precedence, are
    quoting, field_count, not_integer, too_long and required.
    """
    return publish_table(
        get_pool_files(spark, source).bad_lines(), target, "refused_pool_lines"
    )


def _load(
    spark: SparkSession, source: Source, target: str | None, tables: Sequence[Table]
) -> DataFrame:
    records = materialize(get_pool_files(spark, source, tables).records(), "pools")
    database = Database(spark, target)
    write_pools(database, records, tables)
    database.publish()
    return records


def _table_to_raw_records(df: DataFrame, table: Table) -> DataFrame:
    """Convert a pool table to raw records. Spark's part numbers follow sort order and are padded to sort as strings."""
    part_number = lpad(
        regexp_extract("_metadata.file_name", r"^part-(\d+)", 1), 10, "0"
    )
    return df.select(
        lit(table.name).alias("table_name"),
        concat(lit(f"{table.name}/"), part_number).alias("file_name"),
        (col("_metadata.row_index") + 1).alias("line_no"),
        *format_fields(table),
    )
