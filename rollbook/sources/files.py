"""File utilities built on the Hadoop FileSystem API, so they work on HDFS and object stores."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

Path = str | os.PathLike[str]

# Write option that forces a _SUCCESS marker, even if the cluster configuration disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def join(folder: Path, *names: str) -> str:
    """Join ``folder`` and ``names`` into a path."""
    return "/".join((os.fspath(folder).rstrip("/"), *names))


def exists(spark: SparkSession, path: Path) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, path: Path) -> bool:
    """Return whether the output at the path has a ``_SUCCESS`` marker."""
    return exists(spark, join(path, "_SUCCESS"))


def is_within(spark: SparkSession, path: Path, folder: Path) -> bool:
    """Return whether the path is the folder itself or is inside it."""
    path_uri, folder_uri = (
        join(_resolve_path(spark, p)[1].toString(), "") for p in (path, folder)
    )
    return path_uri.startswith(folder_uri)


def require_distinct_folders(
    spark: SparkSession, input_folder: Path, output_folder: Path
) -> None:
    """Raise ``ValueError`` if the input and output folders resolve to the same path."""
    if _resolve_path(spark, input_folder)[1].equals(
        _resolve_path(spark, output_folder)[1]
    ):
        raise ValueError(
            f"the output folder must not be the input folder: {output_folder}"
        )


def list_names(spark: SparkSession, folder: Path) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def read_text(spark: SparkSession, path: Path) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: Path, text: str) -> None:
    """Write a small text file, overwriting any existing content."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: Path, content: bytes) -> None:
    """Write a small file, overwriting any existing content."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(content)


def make_scratch_folder(spark: SparkSession, parent: Path, purpose: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    folder = join(parent, f"{purpose}-{uuid.uuid4().hex}")
    file_system, hadoop_path = _resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: Path, purpose: str) -> Iterator[str]:
    """Yield a new scratch folder and delete it recursively when the ``with`` block exits."""
    folder = make_scratch_folder(spark, parent, purpose)
    try:
        yield folder
    finally:
        file_system, hadoop_path = _resolve_path(spark, folder)
        file_system.delete(hadoop_path, True)


def _resolve_path(spark: SparkSession, path: Path):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(os.fspath(path))
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)
