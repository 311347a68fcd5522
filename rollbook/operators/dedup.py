"""Deduplicate records and summarize duplicate keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import literal_match_key
from rollbook.operators.frames import column, literal_frame
from rollbook.operators.joins import bloom_anti_join, find_hot_keys, bloom_semi_join
from rollbook.operators.ordering import top_per_group
from rollbook.operators.standardize import MATCH_KEY, parse_column
from rollbook.runtime import cached, materialize_as_parquet

DISPLACED = "displaced"

_KEY_HASH = "_key_hash"
_KEYS_PER_TASK = 2**19


class KeyStats(NamedTuple):
    """A table's row count and a superset of its duplicate key hashes."""

    row_count: int
    repeated: DataFrame


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Column | str) -> DataFrame:
    """Deduplicate by key, keeping the first row according to ``order_by``.

    Each task emits one row per key, so a heavily skewed key (typically the blank one) is
    reduced before the shuffle.
    """
    return top_per_group(df, keys, [order_by], 1, "_rank").drop("_rank")


def keep_first_low_shuffle(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    keys_per_task: int = _KEYS_PER_TASK,
    census: KeyStats | None = None,
) -> DataFrame:
    """Deduplicate like :func:`keep_first`, optimized for wide stored tables with few duplicates.

    Key hashes are counted first, so only rows with potentially duplicate keys are sorted and
    shuffled. Those rows are compared by their actual keys, so hash collisions cannot drop data.
    The trade-off is that ``df`` is scanned three times, or twice if ``census`` provides the key
    statistics of ``df`` or of a table it was filtered from.
    """
    hashed_df = df.withColumn(_KEY_HASH, F.xxhash64(*keys))
    duplicate_hashes_df = (
        census or compute_key_stats(df, keys, keys_per_task)
    ).repeated
    deduped_df = keep_first(
        bloom_semi_join(hashed_df, duplicate_hashes_df, [_KEY_HASH]), keys, order_by
    )
    return (
        bloom_anti_join(hashed_df, duplicate_hashes_df, [_KEY_HASH])
        .union(deduped_df)
        .drop(_KEY_HASH)
    )


def compute_key_stats(
    df: DataFrame, keys: Sequence[str], keys_per_task: int = _KEYS_PER_TASK
) -> KeyStats:
    """Count rows and find the hashes of potentially duplicate keys in a single scan."""
    return _find_duplicate_hashes(
        df.select(F.xxhash64(*keys).alias(_KEY_HASH)), keys_per_task
    )


def _find_duplicate_hashes(hashes_df: DataFrame, keys_per_task: int) -> KeyStats:
    """Find duplicate hashes, treating hot hashes as duplicates without counting them."""
    with cached(hashes_df):
        row_count = hashes_df.count()
        num_partitions = max(math.ceil(row_count / keys_per_task), 1)
        hot_keys = find_hot_keys(hashes_df, _KEY_HASH) if num_partitions > 1 else {}
        hot_keys_df = literal_frame(
            hashes_df.sparkSession, zip(hot_keys), f"{_KEY_HASH} long"
        )
        # Map-side aggregation of nearly unique values would only waste task memory.
        repartitioned_df = hashes_df.join(
            F.broadcast(hot_keys_df), _KEY_HASH, "anti"
        ).repartition(num_partitions, _KEY_HASH)
        duplicates_df = (
            repartitioned_df.groupBy(_KEY_HASH).count().filter(F.col("count") > 1)
        )
        return KeyStats(
            row_count,
            materialize_as_parquet(
                duplicates_df.select(_KEY_HASH).union(hot_keys_df), "repeated-keys"
            ),
        )


def find_upserts(
    source_df: DataFrame, target_df: DataFrame, key: str, order_by: str
) -> DataFrame:
    """Return the source rows to upsert into a target deduplicated by :func:`keep_first`.

    A row qualifies if its key is new or it sorts before the existing target row, which is then
    returned in the ``DISPLACED`` struct column. Keys must be unique in both DataFrames.
    """
    existing_df = target_df.select(
        key, F.struct(*target_df.drop(key).columns).alias(DISPLACED)
    )
    should_upsert = F.isnull(DISPLACED) | (F.col(order_by) < F.col(DISPLACED)[order_by])
    return source_df.join(existing_df, key, "left").filter(should_upsert)


def is_marked(df: DataFrame, col_name: str, marker: str) -> Column:
    """Return whether ``col_name`` equals the marker text after normalization. Never null."""
    return parse_column(df, col_name, MATCH_KEY) == literal_match_key(marker)


def drop_marked(df: DataFrame, col_name: str, marker: str) -> DataFrame:
    """Drop rows where ``col_name`` equals the marker text after normalization."""
    return df.filter(~is_marked(df, col_name, marker))


def summarize_duplicate_keys(df: DataFrame, key: str, position_col: str) -> DataFrame:
    """Return duplicate keys with counts of ``records`` and ``versions``, and their position range.

    Rows are first grouped by key and content hash, one group per version. This distributes a hot
    key across tasks and avoids shuffling the payload columns.
    """
    # JSON array encoding ensures that different values never serialize to the same string.
    row_values = F.array(
        *(column(name).cast("string") for name in df.columns if name != position_col)
    )
    versions_df = df.groupBy(
        key, F.unhex(F.sha2(F.to_json(row_values), 256)).alias("_digest")
    ).agg(
        F.count("*").alias("_records"),
        F.min(position_col).alias("_first"),
        F.max(position_col).alias("_last"),
    )
    summary_df = versions_df.groupBy(key).agg(
        F.sum("_records").alias("records"),
        F.min("_first").alias(f"first_{position_col}"),
        F.max("_last").alias(f"last_{position_col}"),
        F.count("*").alias("versions"),
    )
    return summary_df.filter(F.col("records") > 1)
