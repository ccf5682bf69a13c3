"""Tests for warehouse table publishing and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from meterhouse.errors import ConcurrentWriteError, SettingsError
from meterhouse.sources.files import Location
from meterhouse.sources.scratch import (
    RollingCheckpoint,
    scratch_folder,
    scratch_scope,
    inline_or_materialize,
)
from meterhouse.sources.warehouse import Warehouse
from tests.compare import sorted_rows


def test_staged_rows_stay_invisible_until_published(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    staged = warehouse.stage("numbers", spark.range(5))
    assert Warehouse(spark, warehouse.root).read("numbers").count() == 2

    warehouse.publish(staged)
    assert Warehouse(spark, warehouse.root).read("numbers").count() == 5
    (superseded,) = warehouse.unused_builds()
    assert spark.read.parquet(superseded).count() == 2


def test_partition_overwrite_preserves_files_of_other_partitions(spark, warehouse):
    df = spark.range(6).selectExpr("id", "id div 2 AS day")
    warehouse.publish(warehouse.stage("days", df, "day"))
    files_before = set(warehouse.read("days").inputFiles())
    warehouse.publish(
        warehouse.stage_partitions("days", df.filter("id = 3"), "day", [1, 2])
    )

    assert sorted_rows(warehouse.read("days")) == [(0, 0), (1, 0), (3, 1)]
    (retained_file,) = files_before & set(warehouse.read("days").inputFiles())
    assert Path(retained_file).parent.name == "day=0"


def test_compaction_keeps_appended_rows(spark, warehouse):
    for start in range(3):
        warehouse.publish(warehouse.stage_append("log", spark.range(start, start + 1)))
    warehouse.compact("log")
    assert len(warehouse.read("log").inputFiles()) == 1
    assert sorted_rows(warehouse.read("log")) == [(0,), (1,), (2,)]


def test_empty_append_adds_no_folder(spark, warehouse):
    warehouse.publish(first_append := warehouse.stage_append("log", spark.range(1)))
    assert warehouse.stage_append("log", spark.range(0)).folders == first_append.folders


def test_deltas_apply_in_order_and_compaction_preserves_partitioning(spark, warehouse):
    def publish_delta(rows: str, deleted_keys: str | None = None) -> None:
        deletes = deleted_keys and spark.sql(f"VALUES {deleted_keys}").toDF("id", "day")
        upserts = spark.sql(f"VALUES {rows}").toDF("id", "state", "day")
        warehouse.publish(
            warehouse.stage_delta("days", upserts, ["id", "day"], deletes)
        )

    publish_delta("(1, 'old', 1), (2, 'old', 2), (3, 'old', 3), (4, 'old', 4)")
    publish_delta(
        "(1, 'second', 1), (2, 'moved', 5), (3, 'same key', 3)",
        deleted_keys="(2, 2), (3, 3)",
    )
    publish_delta("(1, 'latest', 1)")
    expected = [(1, "latest", 1), (2, "moved", 5), (3, "same key", 3), (4, "old", 4)]
    assert sorted_rows(warehouse.read("days")) == expected

    before = set(warehouse.tables["days"].folders)
    warehouse.compact("days")
    assert (
        sorted_rows(warehouse.read("days")) == expected
        and not warehouse.tables["days"].deltas
    )
    assert [name[-5:] for name in before & set(warehouse.tables["days"].folders)] == [
        "day=4"
    ]
    publish_delta("(4, 'new', 4)")
    assert warehouse.partitions("days") == {1, 3, 4, 5}
    assert sorted_rows(warehouse.read("days")) == [*expected[:3], (4, "new", 4)]


def test_rolling_checkpoint_keeps_only_latest_version(spark):
    checkpoint = RollingCheckpoint(spark.range(3))
    old_files = checkpoint.advance(lambda df: df.filter("id > 0")).inputFiles()
    assert sorted_rows(checkpoint.advance(lambda df: df.filter("id > 1"))) == [(2,)]
    assert old_files and not any(Location(spark, path).exists() for path in old_files)


def test_concurrent_writes_conflict_only_on_same_table(spark, warehouse):
    other_writer = Warehouse(spark, warehouse.root)
    other_writer.replace("theirs", spark.range(1))
    warehouse.replace("mine", spark.range(2))
    with pytest.raises(ConcurrentWriteError, match="mine"):
        other_writer.replace("mine", spark.range(3))

    latest = Warehouse(spark, warehouse.root)
    assert {name: latest.read(name).count() for name in latest.tables} == {
        "theirs": 1,
        "mine": 2,
    }


def test_reading_unpublished_table_raises_unless_schema_is_given(spark, warehouse):
    with pytest.raises(SettingsError):
        warehouse.read("nothing")
    assert warehouse.read("nothing", spark.range(0).schema).collect() == []


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_dir = scratch_folder(spark, "test")
    with scratch_scope():
        scoped_dir = scratch_folder(spark, "test")
        assert Location(spark, scoped_dir).exists()
    assert (
        Location(spark, unscoped_dir).exists()
        and not Location(spark, scoped_dir).exists()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=sc, conf={}), "test")


def test_inline_or_materialize_writes_files_only_above_row_limit(spark):
    assert inline_or_materialize(spark.range(5), max_inline_rows=5).inputFiles() == []
    materialized = inline_or_materialize(spark.range(50), max_inline_rows=5)
    assert materialized.inputFiles() and materialized.count() == 50
