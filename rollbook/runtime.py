"""Utilities for checkpointing intermediate results and running Spark jobs concurrently."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rollbook.sources import files
from rollbook.sources.parquet import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Item = TypeVar("Item")
Result = TypeVar("Result")

_checkpoint_lock = threading.Lock()
_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)


def checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    A local session without the setting gets a temporary folder. On a cluster that would be a
    different folder on each machine, so there the setting is required.
    """
    sc = spark.sparkContext
    with _checkpoint_lock:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if not (
                current_dir and files.is_within(spark, current_dir, configured_dir)
            ):
                sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder all executors share"
                )
            temp_dir = "file://" + tempfile.gettempdir()
            sc.setCheckpointDir(files.make_scratch_folder(spark, temp_dir, "rollbook"))
        return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage that lasts until the application ends."""
    return files.make_scratch_folder(spark, checkpoint_folder(spark), purpose)


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it survives executor loss."""
    checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_parquet(frame: DataFrame, purpose: str) -> DataFrame:
    """Like :func:`materialize`, but use Parquet for column pruning and planner size statistics."""
    return _write_scratch_table(_workspace.get(), frame, purpose)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Write this thread's scratch tables to a temporary folder that is deleted on exit.

    Yields a function like :func:`materialize_as_parquet` for results that must outlive the block.
    """
    materialize_in_outer_scope = partial(_write_scratch_table, _workspace.get())
    with files.temporary_folder(spark, checkpoint_folder(spark), "workspace") as folder:
        token = _workspace.set(folder)
        try:
            yield materialize_in_outer_scope
        finally:
            _workspace.reset(token)


def _write_scratch_table(
    parent: str | None, frame: DataFrame, purpose: str
) -> DataFrame:
    spark = frame.sparkSession
    folder = files.make_scratch_folder(
        spark, parent or checkpoint_folder(spark), purpose
    )
    return write_table(frame, folder, "rows")


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame that is cheap to recompute for the duration of a ``with`` block."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def parallel_map(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 9,
) -> list[Result]:
    """Run ``job`` for each item in a thread pool, so that small jobs share the cluster.

    Results are returned in input order. On failure, pending jobs are cancelled and the first
    exception is raised once the running jobs have finished.
    """
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        # Wrap each job separately so that it gets its own copy of the caller's job group.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run the given jobs concurrently and return their results in order."""
    return parallel_map(spark, lambda job: job(), jobs, at_once=len(jobs))
