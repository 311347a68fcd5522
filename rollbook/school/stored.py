"""A cleaned table maintained by incremental upserts instead of full rebuilds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.dedup import DISPLACED, find_upserts
from rollbook.school.cleaning import deduplicate_records, read_cells, require_positions
from rollbook.school.schema import POSITION, Table
from rollbook.sources import files
from rollbook.sources.keyed_table import BATCH_COLUMN, KeyedTable


class StoredTable:
    """The persisted cleaned rows of one table, each with its source record's position.

    A stored row is replaced only by a record with an earlier position in the source file. A full
    rebuild uses the same rule, so the result is independent of batching and arrival order.
    """

    def __init__(self, spark: SparkSession, folder: files.Path, table: Table) -> None:
        self.table = table
        column_types = {
            field.name: field.kind.data_type for field in table.cleaned_fields
        }
        column_types |= {POSITION: "bigint", "merge_action": "string"}
        self._columns = list(column_types)
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in column_types.items()
        )
        self._rows = KeyedTable(spark, folder, schema, [table.key])

    def merge(self, raw_df: DataFrame, delivery: int) -> None:
        """Clean and upsert the raw records. Rows are never deleted.

        ``delivery`` is an increasing batch id starting at 0. An exact replay of the latest batch
        is skipped, so an interrupted merge can be retried; different records with that id are
        rejected. Only stored keys and positions are read, and only changes are parsed and written.
        """
        key = self.table.key
        incoming_df = deduplicate_records(raw_df, self.table)
        existing_df = self._rows.candidates(
            read_cells(raw_df, self.table, [key])
        ).select(key, POSITION)
        changes_df = find_upserts(incoming_df, existing_df, key, POSITION).withColumn(
            "merge_action",
            F.when(F.isnull(DISPLACED), "inserted").otherwise("replaced"),
        )
        upserts_df = read_cells(changes_df, self.table, self._columns)
        self._rows.upsert(upserts_df, delivery, self._receipt(raw_df))

    def read(self) -> DataFrame:
        """Return the cleaned columns and source position of every current row."""
        return self._rows.read().drop("merge_action", BATCH_COLUMN)

    def read_with_actions(self) -> DataFrame:
        """Like :meth:`read`, with the latest batch's merge action: inserted, replaced or kept."""
        in_latest_batch = F.col(BATCH_COLUMN) == self._rows.last_batch()
        action = F.when(in_latest_batch, F.col("merge_action")).otherwise("kept")
        return self._rows.read().withColumn("merge_action", action).drop(BATCH_COLUMN)

    def _receipt(self, raw_df: DataFrame) -> str:
        """Return a batch fingerprint: the record count and an order-independent digest."""
        values = (
            F.coalesce(name, F.lit(""))
            for name in self.table.columns
            if name in raw_df.columns
        )
        digest_expr = F.sum(
            F.xxhash64(F.col(POSITION).cast("long"), *values).cast("decimal(38, 0)")
        )
        record_count, digest = (
            require_positions(raw_df, self.table).agg(F.count("*"), digest_expr).first()
        )
        return f"{record_count} records, digest {digest}"
