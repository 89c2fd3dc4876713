"""Bucket the order tables by order id so that they can be joined without a shuffle.

Bucket n of the headers, lines, events and deliveries contains the same orders. Per-order aggregations
and joins therefore run in one task per bucket, directly on the files. Each append is written to a new
folder with the same bucketing, which preserves the layout without rewriting existing data.
"""

import math
import uuid
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from orderflow.functions.numbers import array_literal
from orderflow.sources import files
from orderflow.sources.database import DELETED_COLUMN, Database
from orderflow.sources.footers import register_parquet_paths

# The order id column of each table, used as its bucket key.
ORDER_KEYS = {
    "placed_order": "id",
    **dict.fromkeys(["order_item", "order_status", "delivery"], "placed_order_id"),
}

MIN_BUCKET_ROWS = 50_000
MAX_BUCKET_ROWS = 16_000_000
# A bucket is skewed if its row count exceeds both LOPSIDED_ROWS and LOPSIDED_FACTOR times the mean.
LOPSIDED_ROWS, LOPSIDED_FACTOR = 1_000_000, 2
# Every append adds a file to each bucket. Above this many parts, a table is worth compacting.
MAX_PARTS = 32
BUCKETS = "order buckets"


class BucketedDatabase(Database):
    """A database that preserves the bucketing of its order tables across overwrites and appends.

    An upsert, or any write through a plain `Database`, leaves a table unbucketed until `restore_layout` is called.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._bucketed_scans: dict[str, DataFrame] = {}

    def replace_all_in_buckets(
        self, tables: Mapping[str, DataFrame], buckets: int | None = None
    ) -> None:
        """Run `replace_all` with the order tables bucketed. By default, `buckets` is sized for the largest of them."""
        if buckets is None:
            buckets = choose_bucket_count(
                self.spark,
                max((tables[n].count() for n in ORDER_KEYS if n in tables), default=0),
            )
        if buckets < 1:
            raise ValueError(f"A table cannot have {buckets} buckets")
        self.marks[BUCKETS] = buckets
        self.replace_all(tables)

    def restore_layout(
        self, names: Iterable[str], extra_tables: Mapping[str, DataFrame] | None = None
    ) -> list[str]:
        """Write the named tables and any `extra_tables` so that they have a `location` and matching buckets.

        A named table that already has both is skipped, unless appends have split it into more than
        `MAX_PARTS` folders. Returns the names of the tables written.
        """
        tables = {
            name: self[name] for name in names if not self._is_in_shape(name)
        } | dict(extra_tables or {})
        if tables.keys() & ORDER_KEYS:
            self.replace_all_in_buckets(tables, self.marks.get(BUCKETS))
        else:
            self.replace_all(tables)
        return list(tables)

    def location(self, name: str) -> str | None:
        """Return a path or glob for a table's folders, or None if it has none, has unmerged changes or is partitioned."""
        metadata = self._tables[name]
        if not metadata.parts or metadata.changes or metadata.partitioned_by:
            return None
        folders = ",".join(part.removeprefix(f"{name}/") for part in metadata.parts)
        return f"{self.folder}/{name}/{folders if len(metadata.parts) == 1 else '{' + folders + '}'}"

    def buckets(self, name: str) -> int | None:
        """Return the bucket count shared by all of a table's folders, or None if there is no common count."""
        bucket_counts = set(self._part_marks("buckets", name))
        return bucket_counts.pop() if len(bucket_counts) == 1 else None

    @property
    def is_colocated(self) -> bool:
        """Whether the order tables are read with bucketed scans.

        This requires matching bucket counts and no skew. One task reads an entire bucket, so when a single
        order dominates a table, a regular scan and a shuffle that can split the hot key are faster.
        """
        bucket_counts = {self.buckets(name) for name in ORDER_KEYS}
        return (
            len(bucket_counts) == 1
            and None not in bucket_counts
            and not any(map(self._is_lopsided, ORDER_KEYS))
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in ORDER_KEYS or not self.is_colocated:
            return super().__getitem__(name)
        location = self.location(name)
        if location not in self._bucketed_scans:
            # Bucketing metadata requires a catalog table. The DataFrame stays valid after that table is dropped.
            temp_table = _generate_unique_name()
            self.declare(name, temp_table)
            self._bucketed_scans[location] = register_parquet_paths(
                self.spark.table(temp_table), location
            )
            self.spark.sql(f"DROP TABLE {temp_table}")
        return self._bucketed_scans[location]

    def declare(self, name: str, catalog_table: str) -> None:
        """Register a table that has a `location` as the external table `catalog_table`. Dropping it keeps the files."""
        columns_ddl = StructType.fromJson(self._tables[name].schema).toDDL()
        bucket_clause = ""
        if name in ORDER_KEYS and self.is_colocated:
            key = ORDER_KEYS[name]
            bucket_clause = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets(name)} BUCKETS"
        location = to_sql_path_literal(self.spark, self.location(name))
        self.spark.sql(
            f"CREATE TABLE {catalog_table} ({columns_ddl}) USING parquet {bucket_clause} LOCATION {location}"
        )

    def _write(
        self, name: str, rows: DataFrame, partitioned_by: Sequence[str] = ()
    ) -> str:
        if (
            name not in ORDER_KEYS
            or BUCKETS not in self.marks
            or partitioned_by
            or DELETED_COLUMN in rows.columns
        ):
            return super()._write(name, rows, partitioned_by)
        part = self._new_part(name)
        bucket_sizes = write_bucketed(
            rows, f"{self.folder}/{part}", ORDER_KEYS[name], self.marks[BUCKETS]
        )
        self.marks |= {
            f"buckets {part}": len(bucket_sizes),
            f"rows {part}": sum(bucket_sizes),
            f"fullest {part}": max(bucket_sizes),
        }
        return part

    def _is_in_shape(self, name: str) -> bool:
        has_expected_buckets = name not in ORDER_KEYS or self.buckets(
            name
        ) == self.marks.get(BUCKETS, 0)
        return (
            has_expected_buckets
            and self.location(name) is not None
            and len(self._tables[name].parts) <= MAX_PARTS
        )

    def _is_lopsided(self, name: str) -> bool:
        """Check for bucket skew, assuming the worst case in which the same bucket is the largest in every folder."""
        largest_bucket_rows, total_rows = (
            sum(filter(None, self._part_marks(kind, name)))
            for kind in ("fullest", "rows")
        )
        return largest_bucket_rows > max(
            LOPSIDED_ROWS, LOPSIDED_FACTOR * total_rows / self.buckets(name)
        )

    def _part_marks(self, kind: str, name: str) -> list[int | None]:
        parts = self._tables[name].parts if name in self and self.location(name) else []
        return [self.marks.get(f"{kind} {part}") for part in parts]


def choose_bucket_count(spark: SparkSession, rows: int) -> int:
    """Choose one bucket per core, adjusted to avoid very small or large buckets and capped at Spark's maximum."""
    target_buckets = max(
        2,
        min(spark.sparkContext.defaultParallelism, rows // MIN_BUCKET_ROWS),
        rows // MAX_BUCKET_ROWS + 1,
    )
    return min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def write_bucketed(rows: DataFrame, folder: str, key: str, buckets: int) -> list[int]:
    """Write `rows` to a new folder, bucketed by `key`, and return the row count of each bucket.

    Bucket sizes are computed first. A typical bucket is written by one task as one sorted file; a skewed
    bucket is salted across multiple tasks in proportion to its size relative to the mean.
    """
    spark = rows.sparkSession
    bucket_id = pmod(F.hash(key), lit(buckets))
    row_counts = dict(rows.groupBy(bucket_id).count().collect())
    bucket_sizes = [row_counts.get(i, 0) for i in range(buckets)]
    mean_size = max(math.ceil(sum(bucket_sizes) / buckets), 1)
    tasks_per_bucket = [max(round(size / mean_size), 1) for size in bucket_sizes]
    partition_offset = get(
        array_literal(accumulate(tasks_per_bucket, initial=0), "int"), bucket_id
    )
    partition_id = partition_offset + pmod(
        xxhash64(*rows.columns), get(array_literal(tasks_per_bucket, "int"), bucket_id)
    ).cast("int")
    temp_table = _generate_unique_name()
    writer = rows.repartitionById(sum(tasks_per_bucket), partition_id).write.format(
        "parquet"
    )
    writer.bucketBy(buckets, key).sortBy(key).saveAsTable(
        temp_table, path=files.qualify_path(spark, folder)
    )
    spark.sql(f"DROP TABLE {temp_table}")
    return bucket_sizes


def to_sql_path_literal(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path` as a SQL string literal.

    The catalog would resolve a relative path against the warehouse directory.
    """
    return (
        "'"
        + files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        + "'"
    )


def _generate_unique_name() -> str:
    return f"orderflow_{uuid.uuid4().hex}"
