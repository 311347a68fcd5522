"""Upserts on plain Parquet, for clusters without a table format that supports ``MERGE``."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.dedup import keep_first
from rollbook.operators.frames import literal_frame
from rollbook.operators.joins import bloom_anti_join, bloom_semi_join
from rollbook.runtime import cached
from rollbook.sources import files

BATCH_COLUMN = "batch"

_BATCH_FOLDER_PATTERN = re.compile(r"batches-(\d+)-(\d+)")
# Every 8th batch is compacted with the previous 7, every 64th with the previous 63, and so on.
_COMPACTION_INTERVAL = 8


class BatchNumberError(ValueError):
    """Raised when a batch id is out of order or was already used for different input."""


class KeyedTable:
    """A merge-on-read table with one row per key, stored as the rows changed by each batch.

    An upsert writes only its own rows, and a read returns the latest row per key. Recent batches
    are compacted at exponentially growing intervals, so both the folders scanned per read and the
    rewrites per row grow logarithmically with the number of batches.

    Committed folders are immutable, and uncommitted ones are never read. An interrupted write
    therefore leaves the previous state intact and can be retried. Supports only a single writer.
    """

    def __init__(
        self, spark: SparkSession, folder: files.Path, schema: str, keys: Sequence[str]
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self._schema = f"{schema}, {BATCH_COLUMN} bigint"

    def last_batch(self) -> int:
        """Return the id of the latest committed batch, or -1 for a new table."""
        return max(self._live_folders(), default=-1)

    def read(self) -> DataFrame:
        """Return the current rows, each with the ``batch`` that wrote it.

        The oldest folder holds most rows; only those with a changed key are shuffled.
        """
        paths = [path for _, path in sorted(self._live_folders().items())]
        base = self._scan(*paths[:1])
        if len(paths) < 2:
            return base
        changes = self._scan(*paths[1:])
        merge_candidates = bloom_semi_join(base, changes, self.keys).unionByName(
            changes
        )
        return bloom_anti_join(base, changes, self.keys).unionByName(
            self._latest(merge_candidates)
        )

    def candidates(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the given keys, plus any Bloom filter false positives.

        Rows that do not pass the filter are never shuffled.
        """
        df = self._scan(*self._live_folders().values())
        return self._latest(bloom_semi_join(df, keys_df, self.keys))

    def last_changes(self) -> DataFrame:
        """Return the rows upserted by the latest committed batch."""
        latest = sorted(self._live_folders().items())[-1:]
        df = self._scan(*(path for _, path in latest))
        return df.filter(F.col(BATCH_COLUMN).isin([batch_id for batch_id, _ in latest]))

    def upsert(self, df: DataFrame, batch_id: int, fingerprint: str = "") -> None:
        """Insert or replace rows by key. Keys must be unique within ``df``.

        ``fingerprint`` identifies the input that produced the rows. A retry of the latest batch is
        a no-op if its fingerprint matches, and raises ``BatchNumberError`` otherwise.
        """
        folders = self._live_folders()
        latest_batch = max(folders, default=-1)
        fingerprint_path = files.join(self.folder, "receipts", f"{batch_id:08d}")
        if batch_id < max(latest_batch, 0):
            raise BatchNumberError(
                f"batch {batch_id} is out of order: {self.folder} is at {latest_batch}"
            )
        if batch_id == latest_batch:
            if files.read_text(self.spark, fingerprint_path) != fingerprint:
                raise BatchNumberError(
                    f"{self.folder} has had a batch {batch_id} with other records"
                )
            return
        files.write_text(self.spark, fingerprint_path, fingerprint)
        span = 1
        while (batch_id + 1) % (span * _COMPACTION_INTERVAL) == 0:
            span *= _COMPACTION_INTERVAL
        first_batch = batch_id + 1 - span

        paths_to_compact = [
            path for last_batch, path in folders.items() if last_batch >= first_batch
        ]
        existing_df = self._scan(*paths_to_compact)
        df = df.withColumn(BATCH_COLUMN, F.lit(batch_id)).to(existing_df.schema)
        if paths_to_compact:
            df = self._latest(df.union(existing_df))
        path = files.join(self.folder, f"batches-{first_batch:08d}-{batch_id:08d}")
        df.write.options(**files.SUCCESS_MARKER_OPTIONS).parquet(path, mode="overwrite")

    def add(self, increments: DataFrame, batch_id: int) -> None:
        """Add increments to a table of running totals, summing every non-key column."""
        sums = [
            F.sum(name).alias(name)
            for name in increments.columns
            if name not in self.keys
        ]
        with cached(increments.groupBy(*self.keys).agg(*sums)) as batch_totals:
            combined = batch_totals.withColumn(
                BATCH_COLUMN, F.lit(batch_id)
            ).unionByName(self.candidates(batch_totals))
            totals = combined.groupBy(*self.keys).agg(
                *sums, F.max(BATCH_COLUMN).alias(BATCH_COLUMN)
            )
            self.upsert(totals.filter(F.col(BATCH_COLUMN) == batch_id), batch_id)

    def superseded_folders(self) -> list[str]:
        """List folders superseded by compaction. Expire them once no reader can still use them."""
        live = self._live_folders()
        latest_batch = max(live, default=-1)
        return [
            path
            for last_batch, _, path in self._folders()
            if last_batch < latest_batch and last_batch not in live
        ]

    def _folders(self) -> list[tuple[int, int, str]]:
        """List (last batch, first batch, path) for every folder, committed or not, newest first."""
        matches = filter(
            None,
            map(
                _BATCH_FOLDER_PATTERN.fullmatch,
                files.list_names(self.spark, self.folder),
            ),
        )
        batch_ranges = [
            (int(match[2]), int(match[1]), files.join(self.folder, match[0]))
            for match in matches
        ]
        return sorted(batch_ranges, reverse=True)

    def _live_folders(self) -> dict[int, str]:
        """Return the committed folders that together cover every batch, keyed by last batch id."""
        live, covered_from = {}, None
        for last_batch, first_batch, path in self._folders():
            if (not live or last_batch < covered_from) and files.is_complete(
                self.spark, path
            ):
                live[last_batch], covered_from = path, first_batch
        return live

    def _scan(self, *paths: str) -> DataFrame:
        if not paths:
            return literal_frame(self.spark, [], self._schema)
        return self.spark.read.schema(self._schema).parquet(*paths)

    def _latest(self, df: DataFrame) -> DataFrame:
        return keep_first(df, self.keys, F.desc(BATCH_COLUMN))
