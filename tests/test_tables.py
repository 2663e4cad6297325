"""Tests for atomic table publishing and the scratch directory."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from starmill.jobs.warehouse import unused_storage
from starmill.session import run_concurrently, materialize, new_scratch_path, tuned
from starmill.sources import tables
from tests.comparing import collect_rows
from tests.stopping import fail_before_commit


def test_table_can_be_overwritten_by_query_on_itself(spark, warehouse):
    original_df = warehouse.publish("t", spark.range(3))
    warehouse.publish("t", original_df.where("id > 0"))
    assert collect_rows(warehouse.table("t").read()) == [(1,), (2,)]
    assert original_df.count() == 3


def test_failed_write_preserves_previous_version(spark, warehouse):
    warehouse.publish("t", spark.range(2))
    with pytest.raises(PySparkException, match="bad row"):
        warehouse.publish(
            "t", spark.range(9).where("IF(id = 8, raise_error('bad row'), true)")
        )
    with fail_before_commit("t", 2):
        warehouse.publish("t", spark.range(9))
    assert collect_rows(warehouse.table("t").read()) == [(0,), (1,)]


def test_conflicting_write_is_rejected(spark, warehouse):
    first_writer = warehouse.table("t")
    second_writer = warehouse.table("t")
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(2))
    assert warehouse.table("t").read().count() == 1


def test_put_overwrites_existing_part(spark, warehouse):
    table = warehouse.table("t").put("a", spark.range(1), seen="a")
    table.put("b", spark.range(5, 7)).put("b", spark.range(5, 6))
    reopened = warehouse.table("t")
    assert collect_rows(reopened.read()) == [(0,), (5,)]
    assert reopened.marks == {"seen": "a"}
    assert len(reopened.unused_folders()) == 1


def test_append_bounds_part_count_and_last_append_is_idempotent(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PARTS", 4)
    for part_id in (*range(7), 6):
        df = spark.range(part_id, part_id + 1).selectExpr("id", "id % 2 AS half")
        table = warehouse.table("t").append(str(part_id), df, "half")
        assert len(table.parts) <= 4 and warehouse.table("t").version == table.version
    assert collect_rows(table.read()) == [
        (part_id, part_id % 2) for part_id in range(7)
    ]


def test_only_written_and_emptied_partitions_change(spark, warehouse):
    table = warehouse.table("t")
    table.replace_partitions(
        spark.range(3).selectExpr("id AS part", "'old' AS age"), "part"
    )
    table.replace_partitions(
        spark.sql("SELECT 1L AS part, 'new' AS age"), "part", emptied=[2]
    )
    assert collect_rows(table.read()) == [(0, "old"), (1, "new")]
    assert len(table.read_partitions("part", [1, 7]).inputFiles()) == 1
    assert [path[-6:] for path in table.unused_folders()] == ["part=1", "part=2"]


def test_unused_storage_is_listed_for_all_tables(spark, warehouse):
    for name in ("a", "a", "b", "failures/c", "failures/c"):
        warehouse.publish(name, spark.range(1))
    unused_df = unused_storage(spark, warehouse.path).where("bytes > 0")
    assert collect_rows(unused_df.select("table_name")) == [("a",), ("failures/c",)]


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError, match="no table has been published"):
        warehouse.table("t").read()


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}))


def test_tuning_preserves_user_session_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    session.conf.set(config_key, "256m")
    assert tuned(session).conf.get(config_key) == "256m"


def test_concurrent_actions_all_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(4).count())]
        )
    assert results == [4]
