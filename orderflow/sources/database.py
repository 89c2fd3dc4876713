"""A versioned directory of Parquet tables with atomic multi-table commits.

Every write goes to a new directory, `<table>/<version>-<random>`, and nothing is overwritten or
deleted. `publish` then commits a small manifest, `_versions/<version>.json`, listing the directories
of each table. Readers use the latest manifest, so a job that fails before publishing has no visible effect.

A database supports only one writer at a time.
"""

import json
import logging
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct
from pyspark.sql.types import BooleanType, StructField, StructType

from orderflow.parallel import run_together
from orderflow.sources import files
from orderflow.sources.footers import read_parquet
from orderflow.sources.scratch import new_scratch_path

VERSIONS_DIR = "_versions"
VERSION_FILE_PATTERN = re.compile(r"(\d+)\.json")
DELETED_COLUMN = "_deleted"
EMPTIED_IN_KEY = "emptied in"
MAX_CHANGE_SETS = 16

log = logging.getLogger(__name__)


@dataclass
class StoredTable:
    """A table's manifest entry: `parts` lists base data paths, `changes` lists later upserts by `key`, oldest first."""

    schema: dict
    parts: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    partitioned_by: list[str] = field(default_factory=list)


class Database(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames for the latest published version in `folder`.

    If `folder` is omitted, a new scratch directory is used. An instance sees its own writes
    immediately; other readers see them after `publish`. `marks` holds job progress markers and is
    committed together with the tables.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder or new_scratch_path(spark, "database")).rstrip("/")
        matches = map(
            VERSION_FILE_PATTERN.fullmatch,
            files.list_names(spark, f"{self.folder}/{VERSIONS_DIR}"),
        )
        self.version = max((int(match[1]) for match in matches if match), default=0)
        manifest = (
            json.loads(files.read_text(spark, self._version_file(self.version)))
            if self.version
            else {}
        )
        self.marks: dict[str, int] = manifest.get("marks", {})
        self._tables = {
            name: StoredTable(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }
        self._scans: dict[tuple[str, ...], DataFrame] = {}

    @property
    def next_version(self) -> int:
        """The version that pending writes will be published under."""
        return self.version + 1

    def __getitem__(self, name: str) -> DataFrame:
        entry = self._tables[name]
        # Spark's partition discovery supports only one root path at a time.
        path_groups = (
            [[part] for part in entry.parts]
            if entry.partitioned_by and entry.parts
            else [entry.parts]
        )
        df = reduce(
            DataFrame.union,
            [
                self._read(StructType.fromJson(entry.schema), *paths)
                for paths in path_groups
            ],
        )
        return self._with_changes(df, entry) if entry.changes else df

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def added_in(self, version: int, name: str) -> DataFrame:
        """Return the rows that `version` added to an append-only table."""
        entry = self._tables[name]
        paths = [path for path in entry.parts if path.startswith(f"{name}/{version}-")]
        return self._read(StructType.fromJson(entry.schema), *paths)

    def recreate(
        self, name: str, schema: StructType, partitioned_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table, replacing any existing one. Partition columns must come last in `schema`."""
        self._tables[name] = StoredTable(
            schema.jsonValue(), partitioned_by=list(partitioned_by)
        )

    def drop(self, name: str) -> None:
        """Drop the table if it exists."""
        self._tables.pop(name, None)

    def drop_all(self) -> None:
        """Drop all tables and progress markers, and switch streams to fresh checkpoints."""
        self._tables, self.marks = {}, {EMPTIED_IN_KEY: self.next_version}

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the stored table."""
        self._tables[name] = StoredTable(df.schema.jsonValue(), [self._write(name, df)])
        return self[name]

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_together(
            self.spark,
            *[partial(self.replace, name, df) for name, df in tables.items()],
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` to a table, creating it if needed, and return only the new rows, read back from storage."""
        if self._matching_table(name, df).changes:
            # Compact first so that earlier change sets do not apply to the new rows.
            self.replace(name, self[name])
        path = self._write(name, df, self._tables[name].partitioned_by)
        self._tables[name].parts.append(path)
        return self._read(df.schema, path)

    def append_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Append to several tables concurrently and return the new rows by table name."""
        appends = [partial(self.append, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_together(self.spark, *appends)))

    def upsert(
        self, name: str, df: DataFrame, key: Sequence[str], delete: Column | None = None
    ) -> None:
        """Upsert `df` by `key`, which must be unique and non-null. Rows matching `delete` delete their key instead.

        Only the changes are written. At `MAX_CHANGE_SETS` change sets, the table is compacted and sorted by key.
        """
        entry = self._matching_table(name, df)
        delete = lit(False) if delete is None else coalesce(delete, lit(False))
        if not entry.parts:
            self.replace(name, df.filter(~delete))
            return
        entry.key = list(key)
        entry.changes.append(self._write(name, df.withColumn(DELETED_COLUMN, delete)))
        if len(entry.changes) >= MAX_CHANGE_SETS:
            self.replace(name, self[name].orderBy(*key))

    def publish(self) -> None:
        """Commit all pending writes. Raises `FileExistsError` if another writer published this version first."""
        manifest = {
            "tables": {name: asdict(entry) for name, entry in self._tables.items()},
            "marks": self.marks,
        }
        files.create_text_file(
            self.spark, self._version_file(self.next_version), json.dumps(manifest)
        )
        self.version += 1
        log.info("Published version %d of %s", self.version, self.folder)

    def stream_folder(self, name: str) -> str:
        """Return the checkpoint location for a stream that writes to this database."""
        return f"{self.folder}/_streams/{name}-{self.marks.get(EMPTIED_IN_KEY, 0)}"

    def unused_folders(self) -> list[str]:
        """List table directories orphaned by older versions or failed jobs. Safe to delete once no job is running."""
        referenced = {
            path
            for entry in self._tables.values()
            for path in entry.parts + entry.changes
        }
        paths = (
            f"{name}/{part}"
            for name in self
            for part in files.list_names(self.spark, f"{self.folder}/{name}")
        )
        return sorted(
            f"{self.folder}/{path}" for path in paths if path not in referenced
        )

    def _matching_table(self, name: str, df: DataFrame) -> StoredTable:
        entry = self._tables.setdefault(name, StoredTable(df.schema.jsonValue()))
        expected = StructType.fromJson(entry.schema).simpleString()
        actual = df.schema.simpleString()
        if actual != expected:
            raise ValueError(f"Table {name} holds {expected}, not {actual}")
        return entry

    def _with_changes(self, base_df: DataFrame, entry: StoredTable) -> DataFrame:
        """Merge the change sets into `base_df` on read, keeping the latest change per key and applying deletes."""
        schema = StructType(
            [*base_df.schema, StructField(DELETED_COLUMN, BooleanType())]
        )
        change_sets = [
            self._read(schema, path).withColumn("_set", lit(n))
            for n, path in enumerate(entry.changes)
        ]
        changes = reduce(DataFrame.unionByName, change_sets)
        latest = (
            changes.groupBy(entry.key)
            .agg(max_by(struct(schema.names), "_set").alias("row"))
            .select("row.*")
        )
        unchanged = base_df.join(changes, entry.key, "left_anti").select(
            base_df.columns
        )
        return unchanged.unionByName(
            latest.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN)
        )

    def _write(
        self, name: str, df: DataFrame, partitioned_by: Sequence[str] = ()
    ) -> str:
        path = self._new_part(name)
        df.write.partitionBy(*partitioned_by).parquet(f"{self.folder}/{path}")
        return path

    def _new_part(self, name: str) -> str:
        log.info("Writing table %s of %s", name, self.folder)
        return f"{name}/{self.next_version}-{uuid.uuid4().hex}"

    def _read(self, schema: StructType, *paths: str) -> DataFrame:
        """Read `paths`, reusing earlier scans. Data directories are immutable, so their files are listed only once."""
        if not paths:
            return (
                self.spark.range(0)
                .select([lit(None).cast(f.dataType).alias(f.name) for f in schema])
                .limit(0)
            )
        if paths not in self._scans:
            self._scans[paths] = read_parquet(
                self.spark, schema, *[f"{self.folder}/{path}" for path in paths]
            )
        return self._scans[paths]

    def _version_file(self, version: int) -> str:
        return f"{self.folder}/{VERSIONS_DIR}/{version:010d}.json"


def is_database(spark: SparkSession, folder: str) -> bool:
    """Return whether a database has been published in `folder`."""
    return files.exists(spark, f"{folder}/{VERSIONS_DIR}")


def publish_table(df: DataFrame, folder: str | None, name: str) -> DataFrame:
    """Overwrite one table of the database in `folder`, publish it, and return the stored table."""
    database = Database(df.sparkSession, folder)
    stored_df = database.replace(name, df)
    database.publish()
    return stored_df
