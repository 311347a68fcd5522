"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.frames import literal_frame
from rollbook.runtime import materialize

# Composite key identifying a document within an operator. Sorting by it defines document order.
KEY = ["id", "version"]
NULL_ID = 2**63 - 1

# monotonically_increasing_id() stores the row number within a partition in its low bits.
_ROW_BITS = 33


def sanitize_text(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def sortable_id() -> Column:
    """Cast ``doc_id`` to a long, replacing nulls with a sentinel that sorts last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID))


def pack_row(documents: DataFrame) -> DataFrame:
    """Select each document's ``KEY`` and nest its original columns in the ``row`` struct."""
    return documents.select(
        sortable_id().alias("id"),
        F.xxhash64("text").alias("version"),
        F.struct("*").alias("row"),
    )


def unpack_row(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``new_columns``, replacing columns of the same name."""
    row_fields = {name: F.col("row")[name] for name in df.schema["row"].dataType.names}
    columns = {
        name.lower() if name.lower() in new_columns else name: row_fields[name]
        for name in row_fields
    }
    return df.select(
        *(value.alias(name) for name, value in (columns | new_columns).items())
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda reads it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a consecutive, zero-based row index ordered by ``order_by``, using one shuffle.

    Range partitioning samples its input first, so materialize an expensive DataFrame beforehand.
    Only one count per sorted partition is collected and broadcast.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn(index_col, F.monotonically_increasing_id())
    )
    with_partition_id = indexed_df.withColumn(
        "_slice", F.shiftright(index_col, _ROW_BITS)
    )
    partition_sizes = sorted(with_partition_id.groupBy("_slice").count().collect())
    offsets = accumulate((size for _, size in partition_sizes), initial=0)
    shifts = [
        (partition_id, offset - (partition_id << _ROW_BITS))
        for (partition_id, _), offset in zip(partition_sizes, offsets)
    ]
    shifts_df = literal_frame(df.sparkSession, shifts, "_slice long, _shift long")
    return (
        with_partition_id.join(F.broadcast(shifts_df), "_slice")
        .withColumn(index_col, F.col(index_col) + F.col("_shift"))
        .drop("_slice", "_shift")
    )
