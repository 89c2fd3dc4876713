"""Access to a shop's tables by name, regardless of how they are stored."""

from collections import ChainMap
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from orderflow.schema import BUSINESS_TABLES, TABLES, Table
from orderflow.sources import files
from orderflow.sources.buckets import BucketedDatabase
from orderflow.sources.database import Database, is_database
from orderflow.sources.footers import read_parquet

Shop = Mapping[str, DataFrame]
Source = str | Shop

# Exports share their directory with other systems' tables, so two generic names are prefixed there.
EXPORT_NAMES = {"unit": "item_unit", "customer": "shop_customer"}


class ParquetExport(Shop):
    """An export with one Parquet file or directory per table, `<table>.parquet`, read with the declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Return a table. Its files are listed only once, so a job sees a consistent snapshot."""
        if name not in self._opened:
            if name not in self:
                raise KeyError(f"{self.folder} has no table {_export_file_name(name)}")
            self._opened[name] = read_parquet(
                self.spark,
                TABLES[name].schema,
                f"{self.folder}/{_export_file_name(name)}",
            )
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in TABLES and files.exists(
            self.spark, f"{self.folder}/{_export_file_name(name)}"
        )

    def __iter__(self) -> Iterator[str]:
        return (name for name in TABLES if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def stream(self, name: str, bytes_per_batch: int) -> DataFrame:
        """Return a streaming DataFrame over the table's existing and newly arriving files."""
        # A file stream needs a directory or a glob pattern; a glob also matches a single file.
        pattern = f"{self.folder}/{{{_export_file_name(name)}}}"
        reader = self.spark.readStream.schema(TABLES[name].schema)
        # The default maxFileAge ignores files more than a week older than the newest one.
        return reader.options(
            maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
        ).parquet(pattern)


def open_shop(spark: SparkSession, source: Source) -> Shop:
    """Open the tables of `source`: an export directory, a database directory, or DataFrames by table name."""
    if isinstance(source, Mapping):
        return source
    return (
        BucketedDatabase(spark, source)
        if is_database(spark, source)
        else ParquetExport(spark, source)
    )


def is_colocated(shop: Shop) -> bool:
    """Return whether the shop's order tables are co-bucketed, with no oversized buckets."""
    return isinstance(shop, BucketedDatabase) and shop.is_colocated


def with_tables(shop: Shop, **tables: DataFrame) -> Shop:
    """Return the shop with some tables overridden, for example by a stream or a single batch."""
    return ChainMap(tables, shop)


def open_working_copy(
    spark: SparkSession, source: Source, target: str | None, *tables: Table
) -> Database:
    """Open the `target` database, copying any missing `tables` from `source`.

    Jobs that modify a table write to this copy. To update a database in place, pass it as both source
    and target; bucketed order tables stay bucketed.
    """
    database = BucketedDatabase(spark, target)
    if copy_missing_tables(open_shop(spark, source), database, tables):
        database.publish()
    return database


def copy_missing_tables(
    shop: Shop, database: Database, tables: Iterable[Table]
) -> bool:
    """Copy the shop's `tables` that the database lacks, without publishing. Return whether any were copied."""
    missing_tables = {
        table.name: table.conform(shop[table.name])
        for table in tables
        if table.name not in database
    }
    database.replace_all(missing_tables)
    return bool(missing_tables)


def get_business_tables(shop: Shop) -> list[Table]:
    """Return the definitions of the business tables present in the shop, parent tables first."""
    return [table for table in BUSINESS_TABLES if table.name in shop]


def with_physical_table_names(findings: DataFrame, shop: Shop) -> DataFrame:
    """Map table_name to the physical name used in storage, so that findings can be traced to their source files."""
    return (
        findings.replace(EXPORT_NAMES, subset="table_name")
        if isinstance(shop, ParquetExport)
        else findings
    )


def register_views(shop: Shop) -> None:
    """Register the tables as temporary views for `spark.sql`."""
    for name, df in shop.items():
        df.createOrReplaceTempView(name)


def _export_file_name(name: str) -> str:
    return f"{EXPORT_NAMES.get(name, name)}.parquet"
