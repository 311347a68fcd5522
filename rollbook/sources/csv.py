"""Read and write UTF-8 CSV with a header row (RFC 4180), preserving field values exactly.

Spark's defaults would trim fields, convert empty strings to nulls, treat backslashes as escapes and
rewrite line breaks inside quotes. All of that is disabled here.
"""

from __future__ import annotations

import csv
import os
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rollbook.functions.text import blank_if_null
from rollbook.operators.frames import column, literal_frame
from rollbook.sources import files

_DIALECT = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
_READ_OPTIONS = {
    **_DIALECT,
    "mode": "FAILFAST",
    "header": "true",
    "enforceSchema": "false",
    # The parser miscounts quotes in pruned columns and fails to detect malformed records.
    "columnPruning": "false",
}
_WRITE_OPTIONS = {
    **_DIALECT,
    **files.SUCCESS_MARKER_OPTIONS,
    "header": "true",
    "lineSep": "\n",
    # Keep each part file small enough to be read by a single task.
    "maxRecordsPerFile": "1000000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
# Higher compression levels are much slower and save little extra space.
_GZIP = {"compression": "gzip", "zlib.compress.level": "FOUR"}
# Matches a line that ends inside a quoted field. Only a leading quote starts a quoted field.
_UNCLOSED_QUOTE_PATTERN = r'^(?:(?:"(?:[^"]++|"")*+")?+[^,]*+,)*?"(?:[^"]++|"")*+\z'


def csv_path(folder: files.Path, name: str) -> str:
    """Return the path ``<folder>/<name>.csv``."""
    return files.join(folder, f"{name}.csv")


def write_csv(df: DataFrame, folder: files.Path, name: str, gzip: bool = False) -> str:
    """Overwrite ``<folder>/<name>.csv`` as part files with headers. Nulls become empty fields.

    With ``gzip`` the parts are ``.csv.gz`` files, which are read back like uncompressed ones.
    """
    path = csv_path(folder, name)
    df.write.options(**_WRITE_OPTIONS, **(_GZIP if gzip else {})).csv(
        path, mode="overwrite"
    )
    return path


def read_csv(
    spark: SparkSession, path: files.Path, split_files: bool = False
) -> DataFrame:
    """Read a CSV file or folder of part files as non-null string columns named by the header.

    The line ending (LF or CRLF) is detected from the header. A record with too few or too many
    fields fails the job rather than being padded or truncated.

    Fields may contain line breaks, so each file is read by one task, and large tables should be
    supplied as part files. ``split_files`` splits a file across tasks instead, after an extra pass
    verifies that there are no multiline fields. It gives the same records or raises ``ValueError``.
    """
    return _read_records(spark, os.fspath(path), split_files).drop("_file", "_offset")


def read_numbered_csv(
    spark: SparkSession,
    path: files.Path,
    position_column: str,
    split_files: bool = False,
) -> DataFrame:
    """Read like :func:`read_csv`, prepending a bigint ``position_column`` with the record order.

    If the file already has that column, it is used. Otherwise records get increasing numbers, with
    gaps, and part files are ordered by name.
    """
    records = _read_records(spark, os.fspath(path), split_files)
    data_cols = [
        column(name)
        for name in records.columns
        if name not in (position_column, "_file", "_offset")
    ]
    if position_column in records.columns:
        position = F.col(position_column).try_cast("bigint")
        validated = F.coalesce(
            position, F.raise_error(f"{path}: a record has no valid {position_column}")
        )
        return records.select(validated.alias(position_column), *data_cols)

    file_names = sorted(
        (name.rpartition("/")[2] for name in records.inputFiles()), key=unquote
    )
    stride = 2**62 // len(file_names)
    start_offsets = [
        (name, index * stride + 1) for index, name in enumerate(file_names)
    ]
    numbered = records.join(
        literal_frame(spark, start_offsets, "_file string, _start bigint"), "_file"
    )
    return numbered.select(
        (F.col("_start") + F.col("_offset")).alias(position_column), *data_cols
    )


def _read_records(spark: SparkSession, path: str, split_files: bool) -> DataFrame:
    """Read records with their source ``_file`` and an ``_offset`` increasing within that file."""
    lines = spark.read.text(path, lineSep="\n")
    header = lines.first()
    if header is None:
        raise ValueError(f"{path} has no header")
    if (
        split_files
        and lines.filter(F.col("value").rlike(_UNCLOSED_QUOTE_PATTERN)).count()
    ):
        raise ValueError(f"{path} cannot be split: a line ends inside a quoted cell")

    column_names = next(csv.reader([header.value]))
    schema = StructType([StructField(name, StringType()) for name in column_names])
    line_sep = "\r\n" if header.value.endswith("\r") else "\n"
    reader = spark.read.options(
        **_READ_OPTIONS, lineSep=line_sep, multiLine=not split_files
    )
    return reader.csv(path, schema).select(
        F.col("_metadata.file_name").alias("_file"),
        _offset_in_file().alias("_offset"),
        *(blank_if_null(column(name)).alias(name) for name in column_names),
    )


def _offset_in_file() -> Column:
    """Return the byte offset of the record's input split plus its row index within the task."""
    # The low 33 bits of monotonically_increasing_id() are the task's row index, in read order.
    split_start = F.col("_metadata.file_block_start")
    row_index = F.monotonically_increasing_id() % 2**33
    split_end = split_start + F.col("_metadata.file_block_length")
    in_order = (split_start + row_index < split_end) | (
        split_end >= F.col("_metadata.file_size")
    )
    error_message = "too many splits in a task to keep their order; unset spark.sql.files.maxPartitionNum"
    return F.when(in_order, split_start + row_index).otherwise(
        F.raise_error(error_message)
    )
