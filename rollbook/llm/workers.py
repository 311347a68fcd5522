"""Helpers for running vectorised Python on Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import chain
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

import rollbook
from rollbook.runtime import scratch_folder
from rollbook.sources import files

Columns = Mapping[str, Any]

# Intermediate arrays are several times the size of their input, so batches are processed in slices.
_SLICE_BYTES = 4 * 2**20

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def map_batches(
    df: DataFrame, work: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``work`` to each batch slice. It must yield mappings of column name to array."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return chain.from_iterable(map(work, batches))

    return map_partitions(df, _copy_function_name(work, process_batches), schema)


def map_partitions(
    df: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like :func:`map_batches`, but ``work`` gets an iterator over all slices of a partition."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with _release_memory_on_exit():
            for columns in work(chain.from_iterable(map(_slices, batches))):
                yield pa.record_batch(dict(columns), schema=arrow_schema)

    return df.mapInArrow(_copy_function_name(work, process_partition), schema)


def make_batch_udf(
    spark: SparkSession, work: Callable[..., Any], returns: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``work``, which maps Arrow arrays to one value per row."""
    ship_library(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(returns))

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        with _release_memory_on_exit():
            for inputs in batches:
                columns = list(inputs) if isinstance(inputs, tuple) else [inputs]
                for batch_slice in _slices(
                    pa.record_batch(columns, names=[""] * len(columns))
                ):
                    yield pa.array(work(*batch_slice.columns), arrow_type)

    return F.arrow_udf(_copy_function_name(work, process_batches), returns)


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(rollbook.__file__).parent
        # A library imported from an archive was already distributed through --py-files.
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                for module in sorted(package_dir.rglob("*.py")):
                    name = module.relative_to(package_dir.parent).as_posix()
                    archive.writestr(name, module.read_bytes())
            path = files.join(scratch_folder(spark, "library"), "rollbook-modules.zip")
            files.write_bytes(spark, path, buffer.getvalue())
            sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


class MemoizedFunction:
    """A vectorised string function that caches its result for each distinct input.

    When broadcast, each Python worker keeps its own cache across tasks. When the cache is full,
    the newer half is evicted, since frequent words tend to appear early.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 24 * 2**20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._keys = pa.array([], pa.large_string())
        self._values = compute(self._keys)

    def __call__(self, strings: pa.Array) -> pa.Array:
        encoded = strings.dictionary_encode()
        distinct = encoded.dictionary
        distinct_idx = (
            pc.index_in(self._keys, value_set=distinct).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(distinct), -1)
        cache_idx[distinct_idx[distinct_idx >= 0]] = np.flatnonzero(distinct_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._keys) + np.arange(len(misses))

        keys = pa.concat_arrays([self._keys, distinct.take(misses)])
        values = pa.concat_arrays([self._values, self._compute(distinct.take(misses))])
        num_retained = (
            len(keys)
            if keys.nbytes + values.nbytes <= self._max_bytes
            else len(self._keys) // 2
        )
        self._keys, self._values = keys[:num_retained], values[:num_retained]
        return values.take(cache_idx[encoded.indices.to_numpy()])


@contextmanager
def _release_memory_on_exit() -> Iterator[None]:
    """Make Arrow share NumPy's allocator, and release unused memory before the worker goes idle."""
    pa.set_memory_pool(pa.system_memory_pool())
    yield
    pa.system_memory_pool().release_unused()


def _copy_function_name(work: Callable, wrapper: Callable) -> Callable:
    """Give ``wrapper`` the name of ``work``, so that query plans show the wrapped function."""
    wrapper.__name__ = getattr(work, "func", work).__name__
    return wrapper


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield slices in order, halving the batch until each fits ``_SLICE_BYTES`` or has one row."""
    if batch.num_rows > 1 and batch.nbytes > _SLICE_BYTES:
        yield from _slices(batch.slice(0, batch.num_rows // 2))
        yield from _slices(batch.slice(batch.num_rows // 2))
    elif batch.num_rows:
        yield batch
