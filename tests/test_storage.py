"""Tests for the warehouse storage backends: the store, a catalog and a relational database."""

import os
from types import SimpleNamespace
from uuid import uuid4

import pytest
from pyspark.sql.functions import col, raise_error

from tests.support import SimulatedCrash, rows, stopping_at, table
from tillhouse.schemas import DIM_CUSTOMER_SCHEMA
from tillhouse.session import run_in_parallel
from tillhouse.sources import catalog
from tillhouse.sources.datasets import read_staged_warehouse, read_stored_warehouse
from tillhouse.sources.files import SharedPath
from tillhouse.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    workspace,
)
from tillhouse.sources.store import ConcurrentWriteError, open_store


def create_numbers_df(spark, *values):
    return table(spark, "n int", [(value,) for value in values])


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(create_numbers_df(spark, 1))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_removes_only_its_own_folders(spark):
    path_before = create_scratch_folder(spark)
    with pytest.raises(SimulatedCrash), scratch_scope():
        scoped_paths = [
            create_scratch_folder(spark),
            *run_in_parallel(spark, lambda: create_scratch_folder(spark)),
        ]
        raise SimulatedCrash
    path_after = create_scratch_folder(spark)
    assert [
        SharedPath(spark, path).exists()
        for path in (path_before, *scoped_paths, path_after)
    ] == [True, False, False, True]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session)


def test_old_release_stays_readable_after_replace_and_append(spark, tmp_path):
    location = str(tmp_path / "a store [1]")
    first_release = open_store(spark, location).publish(
        replace={"a": create_numbers_df(spark, 1), "b": create_numbers_df(spark, 2)}
    )
    first_release.publish(
        replace={"a": create_numbers_df(spark, 3)},
        append={"b": create_numbers_df(spark, 4)},
    )
    latest_release = open_store(spark, location)
    assert [sorted(rows(latest_release.table(name))) for name in "ab"] == [
        [(3,)],
        [(2,), (4,)],
    ]
    assert [rows(first_release.table(name)) for name in "ab"] == [[(1,)], [(2,)]]
    assert latest_release.unused_folders() == list(first_release.tables["a"].folders)


def test_update_rewrites_only_affected_partitions_and_store_is_relocatable(
    spark, tmp_path
):
    release = open_store(spark, str(tmp_path / "here")).define(
        {"a": create_numbers_df(spark).schema}, split_by="n % 3"
    )
    release = release.publish(append={"a": create_numbers_df(spark, 1, 2)}).publish(
        append={"a": create_numbers_df(spark, 4, 5)}
    )
    for key, expected_rows in ((4, [(1,), (4,)]), (40, [(10,), (40,)]), (99, [])):
        pruned_release, affected_df = release.take_out(
            "a", release.parts_of("a", create_numbers_df(spark, key))
        )
        assert sorted(rows(affected_df)) == expected_rows
        release = pruned_release.publish(
            append={"a": affected_df.withColumn("n", col("n") * 10)}
        )
    moved_path = (tmp_path / "here").rename(tmp_path / "there")
    assert sorted(rows(open_store(spark, str(moved_path)).table("a"))) == [
        (2,),
        (5,),
        (100,),
        (400,),
    ]


def test_workspace_keeps_result_and_removes_intermediate_files(spark):
    with workspace(spark) as persist_result:
        intermediate_df = materialize(create_numbers_df(spark, 1, 1, 2))
        result_df = persist_result(intermediate_df.distinct())
    assert sorted(rows(result_df)) == [(1,), (2,)]
    assert not any(
        SharedPath(spark, path).exists() for path in intermediate_df.inputFiles()
    )


def test_failed_write_publishes_no_tables(spark, tmp_path):
    first_release = open_store(spark, str(tmp_path)).publish(
        replace={"a": create_numbers_df(spark, 1)}
    )
    failing_df = spark.range(1).select(
        raise_error("made-up failure").cast("int").alias("n")
    )
    with pytest.raises(Exception, match="made-up failure"):
        first_release.publish(
            replace={"a": create_numbers_df(spark, 2), "b": failing_df}
        )
    assert open_store(spark, str(tmp_path)) == first_release


def test_crash_before_rename_publishes_nothing(spark, tmp_path, monkeypatch):
    first_release = open_store(spark, str(tmp_path)).publish(
        replace={"a": create_numbers_df(spark, 1)}
    )
    with stopping_at(monkeypatch, SharedPath, "rename_to_new"), pytest.raises(
        SimulatedCrash
    ):
        first_release.publish(append={"a": create_numbers_df(spark, 2)})
    retried_release = open_store(spark, str(tmp_path)).publish(
        append={"a": create_numbers_df(spark, 2)}
    )
    assert sorted(rows(retried_release.table("a"))) == [(1,), (2,)]


def test_publish_from_stale_release_raises_concurrent_write_error(spark, tmp_path):
    base_release = open_store(spark, str(tmp_path))
    base_release.publish(replace={"a": create_numbers_df(spark, 1)})
    with pytest.raises(ConcurrentWriteError):
        base_release.publish(replace={"a": create_numbers_df(spark, 2)})
    assert rows(open_store(spark, str(tmp_path)).table("a")) == [(1,)]


def test_define_leaves_existing_table_unchanged(spark, tmp_path):
    release = open_store(spark, str(tmp_path)).publish(
        replace={"a": create_numbers_df(spark, 1)}
    )
    release = release.define({"a": DIM_CUSTOMER_SCHEMA, "b": DIM_CUSTOMER_SCHEMA})
    assert rows(release.table("a")) == [(1,)]
    assert (release.table("b").columns, rows(release.table("b"))) == (
        DIM_CUSTOMER_SCHEMA.names,
        [],
    )
    with pytest.raises(LookupError, match="no table c"):
        release.table("c")


@pytest.fixture
def database_name(spark, tmp_path):
    name = f"test_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}'")
    return name
