"""Streaming jobs that clean and validate incoming records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.contracts import failed_columns
from rollbook.operators.frames import literal_frame
from rollbook.operators.standardize import standardize
from rollbook.runtime import cached
from rollbook.school.cleaning import read_cells
from rollbook.school.schema import POSITION, Table
from rollbook.school.stored import StoredTable
from rollbook.sources import files
from rollbook.streaming.job import ArrivalJob


class CuratedStream(ArrivalJob):
    """Incrementally maintains a cleaned table that matches a full rebuild over all input so far."""

    def __init__(self, spark: SparkSession, folder: files.Path, table: Table) -> None:
        super().__init__(spark, folder, table)
        self._stored = StoredTable(spark, files.join(folder, table.name), table)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._stored.merge(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Return the cleaned table, including the source position of each row."""
        return self._stored.read()


class ValidatedStream(ArrivalJob):
    """Routes raw records to ``accepted`` or ``quarantine`` based on the table's data contract.

    Each record is validated independently and keeps its raw values, so it can be corrected and
    resubmitted. The job is stateless and needs no shuffle.
    """

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self._judged(batch_df)) as validated_df:
            has_failures = F.size("failed_columns") > 0
            outputs = {
                "accepted": validated_df.filter(~has_failures).drop("failed_columns"),
                "quarantine": validated_df.filter(has_failures),
            }
            for name, output_df in outputs.items():
                path = files.join(self.folder, name, f"batch={batch_id}")
                output_df.write.parquet(path, mode="overwrite")

    def accepted(self) -> DataFrame:
        """Return the raw records that passed validation."""
        return self._read("accepted", self.table.raw_schema)

    def quarantined(self) -> DataFrame:
        """Return the raw records that failed validation, with their ``failed_columns``."""
        return self._read(
            "quarantine", f"{self.table.raw_schema}, failed_columns array<string>"
        )

    def read(self) -> DataFrame:
        """Return the position, key and failed columns of each quarantined record."""
        columns = [POSITION, self.table.key, "failed_columns"]
        return read_cells(self.quarantined(), self.table, columns)

    def _judged(self, raw_df: DataFrame) -> DataFrame:
        kinds = {
            field.name: field.unbounded().kind
            for field in self.table.fields
            if field.rule
        }
        parsed_df = standardize(
            raw_df.select(F.struct("*").alias("record"), *kinds), kinds
        )
        failures = failed_columns(parsed_df, self.table.contract)
        return parsed_df.select("record.*", failures.alias("failed_columns"))

    def _read(self, name: str, schema: str) -> DataFrame:
        path = files.join(self.folder, name)
        if not files.exists(self.spark, path):
            return literal_frame(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(path).drop("batch")
