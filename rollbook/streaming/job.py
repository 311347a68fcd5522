"""Base class for streaming jobs, with shared file source, checkpoint and trigger setup."""

from __future__ import annotations

import os
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rollbook.school.cleaning import require_positions
from rollbook.school.schema import Table
from rollbook.sources import files


class ArrivalJob(ABC):
    """A streaming job that processes the raw files of one table.

    After a failure, Spark replays the last micro-batch with the same batch ID, so :meth:`apply`
    must be idempotent.
    """

    def __init__(self, spark: SparkSession, folder: files.Path, table: Table) -> None:
        self.spark = spark
        self.folder = folder
        self.table = table

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output with one micro-batch of raw records."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's currently stored output."""

    def start(
        self,
        input_path: files.Path,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Poll for files at ``interval`` (``"5 minutes"``), or process available files and stop."""
        reader = self.spark.readStream.schema(self.table.raw_schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            require_positions(reader.parquet(os.fspath(input_path)), self.table)
            .writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", files.join(self.folder, "checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(
        self, input_path: files.Path, files_per_batch: int | None = None
    ) -> None:
        """Process the files that have arrived since the last run, blocking until done."""
        self.start(input_path, files_per_batch=files_per_batch).awaitTermination()
