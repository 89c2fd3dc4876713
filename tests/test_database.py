"""Tests for table publishing and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, isnull

from orderflow.parallel import in_background, run_together
from orderflow.schema import CITY
from orderflow.sources import database as database_module
from orderflow.sources import files
from orderflow.sources.database import Database
from orderflow.sources.scratch import (
    run_with_cleanup,
    materialize,
    release,
    scratch_scope,
    get_shared_folder,
)
from tests.support import collect_sorted_tuples


def test_publish_is_atomic(spark, tmp_path):
    writer = Database(spark, tmp_path)
    writer.replace_all({"a": spark.range(2), "b": spark.range(1)})
    writer.marks["progress"] = 7
    assert collect_sorted_tuples(writer["a"]) == [(0,), (1,)]
    assert not Database(spark, tmp_path)

    writer.publish()
    reader = Database(spark, tmp_path)
    assert (sorted(reader), reader.marks, reader.version) == (
        ["a", "b"],
        {"progress": 7},
        1,
    )


def test_reader_keeps_snapshot_when_table_is_replaced(spark, tmp_path):
    database = Database(spark, tmp_path)
    snapshot_df = database.replace("a", spark.range(1))
    database.publish()
    database.replace("a", snapshot_df.withColumn("id", col("id") + 5))
    database.publish()
    assert (
        collect_sorted_tuples(snapshot_df),
        collect_sorted_tuples(Database(spark, tmp_path)["a"]),
    ) == ([(0,)], [(5,)])
    assert [Path(folder).name[:2] for folder in database.unused_folders()] == ["1-"]


def test_write_conflict_rejects_second_publish(spark, tmp_path):
    first_writer = Database(spark, tmp_path)
    second_writer = Database(spark, tmp_path)
    first_writer.recreate("kept", CITY.schema)
    second_writer.recreate("lost", CITY.schema)
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()
    assert list(Database(spark, tmp_path)) == ["kept"]


def test_append_enforces_schema_and_conform_fills_missing_columns(spark, tmp_path):
    database = Database(spark, tmp_path)
    database.recreate("city", CITY.schema)
    assert database["city"].schema == CITY.schema
    with pytest.raises(ValueError, match="Table city holds"):
        database.append("city", spark.range(1))
    for city_id in (1, 2):
        database.append("city", CITY.conform(spark.range(city_id, city_id + 1)))
        database.publish()
    assert collect_sorted_tuples(database["city"]) == [(1, None, None), (2, None, None)]
    assert collect_sorted_tuples(database.added_in(2, "city")) == [(2, None, None)]


def test_upserts_match_dict_semantics_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(database_module, "MAX_CHANGE_SETS", 3)
    expected = {}
    for changes in [
        {1: "a", 2: "b", 9: None},
        {2: None, 3: "c"},
        {2: "d", 3: "e"},
        {1: None},
        {1: "f", 8: None},
    ]:
        database = Database(spark, tmp_path)
        changes_df = spark.createDataFrame(
            [(value, key) for key, value in changes.items()], "value string, key int"
        )
        database.upsert("t", changes_df, ["key"], delete=isnull("value"))
        database.publish()
        expected |= changes
        assert collect_sorted_tuples(Database(spark, tmp_path)["t"]) == sorted(
            (v, k) for k, v in expected.items() if v
        )

    database.append("t", spark.createDataFrame([("g", 8)], changes_df.schema))
    assert collect_sorted_tuples(database["t"]) == [
        ("d", 2),
        ("e", 3),
        ("f", 1),
        ("g", 8),
    ]


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def exists(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    outer_df = materialize(spark.range(1), "before")
    with scratch_scope(spark):
        (scoped_df,) = run_together(
            spark, lambda: materialize(spark.range(1), "inside")
        )
        assert exists(scoped_df)
    assert exists(outer_df) and not exists(scoped_df)
    assert spark.conf.get("spark.checkpoint.dir") in outer_df.inputFiles()[0]


def test_cleanup_removes_intermediates_and_keeps_result_until_released(spark):
    input_df, intermediate_dfs = spark.range(3), []

    def compute():
        intermediate_dfs.append(materialize(input_df, "helper"))
        return materialize(intermediate_dfs[0], "result")

    def input_files_exist(df):
        return all(files.exists(spark, path) for path in df.inputFiles())

    result_df = run_with_cleanup(spark, compute)
    assert result_df.count() == 3 and not input_files_exist(intermediate_dfs[0])
    release(result_df.select("id"), input_df)
    assert input_files_exist(result_df)
    release(result_df)
    assert not input_files_exist(result_df)


def test_checkpoint_dir_is_required_outside_local_mode(spark, monkeypatch):
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    stub_session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": warehouse_dir}, sparkContext=spark.sparkContext
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert get_shared_folder(stub_session).startswith(f"{warehouse_dir}/")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(stub_session)


def test_background_actions_can_await_earlier_futures_and_propagate_errors(spark):
    with pytest.raises(ZeroDivisionError), in_background(spark, 1) as submit:
        first_future = submit(lambda: spark.range(3).count())
        second_future = submit(lambda: first_future.result() + 1)
        submit(lambda: second_future.result() / 0)
    assert second_future.result() == 4
