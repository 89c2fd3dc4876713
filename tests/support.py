"""Test helpers for building small shop datasets and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    LongType,
    StringType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from orderflow.schema import ORDER_LIFECYCLE, TABLES
from orderflow.sources.database import Database
from orderflow.sources.shop import EXPORT_NAMES, open_shop
from orderflow.sql_definitions import load_sql_definitions

EXPORTED_TABLES = (
    "city unit status_catalog employee item customer placed_order order_item order_status delivery "
    "box item_in_box notes order_intake pool_line"
).split()
START = datetime(2024, 1, 1)
DEFAULTS_BY_TYPE = {
    StringType: "x",
    LongType: 1,
    DecimalType: 1,
    TimestampNTZType: START,
    BooleanType: False,
}
STATUS_CATALOG_ROWS = [{"status_name": status} for status in ORDER_LIFECYCLE]

TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    # Test queries are too short to benefit from the JVM's optimising JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
    # Use a zone with daylight saving time to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
}
# Force large-table query plans by disabling partition coalescing and size-based broadcast joins.
LARGE_SCALE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def create_arrow_table(table_name, rows):
    """Build an Arrow table from dicts. Omitted ids count from 1, other required columns get defaults, and the rest are null."""
    table = TABLES[table_name]

    def resolve_value(row, row_number, field):
        default = (
            row_number
            if field.name == "id"
            else DEFAULTS_BY_TYPE[type(field.type)] if field.required else None
        )
        value = row.get(field.name, default)
        return (
            Decimal(str(value))
            if isinstance(field.type, DecimalType) and value is not None
            else value
        )

    complete_rows = [
        {field.name: resolve_value(row, row_number, field) for field in table.fields}
        for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(complete_rows, to_arrow_schema(table.schema))


def table_path(export_dir, table_name):
    return Path(export_dir) / f"{EXPORT_NAMES.get(table_name, table_name)}.parquet"


def write_export(export_dir, tables):
    """Write a Parquet export directory and return its path. Omitted tables are written empty."""
    Path(export_dir).mkdir(parents=True, exist_ok=True)
    for name in {*EXPORTED_TABLES, *tables}:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), table_path(export_dir, name)
        )
    return str(export_dir)


def read_rows(export_dir, table_name):
    return pq.read_table(table_path(export_dir, table_name)).to_pylist()


def make_pool_line_rows(lines_by_file):
    """Build pool_line rows from {file name: data lines}, prepending a header line to each file."""
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(["header", *lines], 1)
    ]


def read_shuffled_tables(spark, export_dir):
    """Read the shop tables, reordering their rows and repartitioning each into seven partitions."""
    return {
        name: df.repartition(7, xxhash64(*df.columns)).sortWithinPartitions(
            F.hash(*df.columns)
        )
        for name, df in open_shop(spark, export_dir).items()
    }


def query_duckdb(export_dir, query):
    """Run a SQL query in DuckDB against an export directory."""
    with duckdb.connect() as connection:
        for path in Path(export_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def collect_dicts(df):
    return df.toArrow().to_pylist()


def to_multiset(data):
    """Convert a DataFrame or Arrow table to a multiset of tuples, rounding doubles to 11 significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.11g}")
        return tuple(value) if isinstance(value, list) else value

    table = data if isinstance(data, pa.Table) else data.toArrow()
    return Counter(
        tuple(normalize(value) for value in row.values()) for row in table.to_pylist()
    )


def collect_sorted_tuples(df):
    """Collect the rows as sorted tuples, with nulls last."""
    return sorted(
        to_multiset(df).elements(),
        key=lambda row: [(value is None, value) for value in row],
    )


def collect_plan_metrics(df):
    """Execute a DataFrame and return (description, metrics by name) for each node of its final physical plan."""

    def walk_plan(plan):
        node_type = plan.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            yield from walk_plan(
                plan.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else plan.plan()
            )
            return
        metric_names = filter(None, plan.metrics().keys().mkString(",").split(","))
        yield plan.simpleString(100), {
            name: plan.metrics().apply(name).value() for name in metric_names
        }
        for child_idx in range(plan.children().size()):
            yield from walk_plan(plan.children().apply(child_idx))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def count_shuffled_rows(df):
    exchange_metrics = [
        metrics
        for description, metrics in collect_plan_metrics(df)
        if description.startswith("Exchange")
    ]
    return sum(metrics["shuffleRecordsWritten"] for metrics in exchange_metrics)


def assert_matches_definition(job_name, result_df, export_dir):
    expected = query_duckdb(export_dir, load_sql_definitions()[job_name])
    assert result_df.columns == expected.column_names
    assert to_multiset(result_df) == to_multiset(expected)


def assert_frequencies(outcomes, probabilities):
    """Assert that only listed outcomes occur, each within five standard deviations plus three of its expected count."""
    counts = Counter(outcomes)
    sample_size = counts.total()
    assert sample_size and set(counts) <= set(probabilities)
    for outcome, probability in probabilities.items():
        stddev = math.sqrt(sample_size * probability * max(1 - probability, 0))
        assert (
            abs(counts[outcome] - sample_size * probability) <= 5 * stddev + 3
        ), outcome


def assert_uniform(values, low, high):
    assert_frequencies(
        (int(10 * (value - low) / (high - low) // 1) for value in values),
        dict.fromkeys(range(10), 0.1),
    )


def relative_frequencies(values):
    counts = Counter(values)
    return {value: count / counts.total() for value, count in counts.items()}


@contextmanager
def stopping_at_publish(monkeypatch, after=0):
    """Inject a failure into `Database.publish` once `after` calls have succeeded, and expect the block to raise it."""
    original_publish = Database.publish
    call_counter = count()

    def publish_or_fail(database):
        if next(call_counter) == after:
            raise RuntimeError("power cut")
        original_publish(database)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(Database, "publish", publish_or_fail)
        yield
