"""Tests for checkpointing intermediate results to shared storage and running jobs in parallel."""

from types import SimpleNamespace

import pytest

from rollbook.runtime import (
    CHECKPOINT_SETTING,
    checkpoint_folder,
    parallel_map,
    materialize,
    scratch_folder,
    materialize_as_parquet,
    workspace,
)
from rollbook.sources import files


def test_scratch_folders_are_unique_and_inside_checkpoint_folder(spark):
    first = scratch_folder(spark, "test")
    second = scratch_folder(spark, "test")
    assert first != second
    assert files.is_within(spark, first, spark.conf.get(CHECKPOINT_SETTING))


def test_materialize_writes_to_checkpoint_folder(spark):
    before = set(files.list_names(spark, checkpoint_folder(spark)))
    df = materialize(spark.range(5))
    assert set(files.list_names(spark, checkpoint_folder(spark))) - before
    assert df.count() == 5


def test_workspace_deletes_only_its_own_temporary_tables(spark):
    existing_df = materialize_as_parquet(spark.range(1), "test")
    with workspace(spark) as retain:
        temp_df = materialize_as_parquet(spark.range(2), "test")
        retained_df = retain(temp_df.union(existing_df), "test")
    assert not any(files.exists(spark, path) for path in temp_df.inputFiles())
    assert [
        df.count()
        for df in (
            existing_df,
            retained_df,
            materialize_as_parquet(retained_df, "test"),
        )
    ] == [1, 3, 3]


def test_checkpoint_folder_must_be_configured_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_is_within_rejects_sibling_path_with_same_prefix(spark):
    assert files.is_within(spark, "file:///data/raw/a", "/data/raw/")
    assert not files.is_within(spark, "/data/raw2", "/data/raw")


def test_parallel_map_preserves_order_and_inherits_job_group(spark):
    context = spark.sparkContext

    def run_job(size):
        return spark.range(size).count(), context.getLocalProperty("spark.jobGroup.id")

    context.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert parallel_map(spark, run_job, [3, 1, 2]) == [
            (size, "nightly") for size in (3, 1, 2)
        ]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)


def test_parallel_map_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        parallel_map(spark, lambda x: 1 / x, [1, 0, 2])
