"""Sharding by proportional stratified interleaving.

Rows are shuffled within each source by a seeded hash. Row ``r`` of a source with ``n`` rows gets
the fractional rank ``(r + 1/2) / n``, and a global sort on that rank interleaves the sources
evenly. The sorted rows are split into shards of equal row counts, so each shard, and each
contiguous range within it, has the source distribution of the whole corpus. Both sorts are
range-partitioned, so a large source is spread across multiple tasks.

A null source is its own stratum. Duplicate rows and rows with null ids or texts each get a slot.
Ties are broken by source, then by id and content. With fewer rows than shards, the last shards
are empty.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.frames import with_row_index, unpack_row
from rollbook.operators.frames import column
from rollbook.operators.joins import lookup_join
from rollbook.runtime import materialize, materialize_as_parquet
from rollbook.sources import files


def assign_shards(
    documents: DataFrame, num_shards: int, stratum_col: str = "source", seed: int = 0
) -> DataFrame:
    """Add ``shard`` and a zero-based ``slot`` within it. Shard sizes differ by at most one row.

    All columns are shuffled in both sorts, so drop the text first or use :func:`write_shards`.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    rows_df = materialize(
        documents.select(
            F.to_json(F.array(column(stratum_col).cast("string"))).alias("stratum"),
            F.xxhash64(F.lit(seed), "doc_id").alias("lot"),
            F.struct("*").alias("row"),
        )
    )
    sort_keys = ["stratum", "lot", "row.doc_id", _row_digest(F.col("row"))]
    shuffled_df = with_row_index(rows_df, sort_keys, "place")
    strata_df = shuffled_df.groupBy("stratum").agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    ranked_df = lookup_join(
        shuffled_df, materialize_as_parquet(strata_df, "strata"), "stratum", ["place"]
    ).select("row", "place", F.expr("(place - first + 0.5d) / n").alias("fraction"))
    interleaved_df = with_row_index(ranked_df, ["fraction", "place"], "position")

    # The first `remainder` shards each get one extra row.
    base_size, remainder = divmod(rows_df.count(), num_shards)
    shard = F.when(
        F.col("position") < remainder * (base_size + 1),
        F.expr(f"position div {base_size + 1}"),
    ).otherwise(F.expr(f"(position - {remainder}) div {max(base_size, 1)}"))
    slot = F.col("position") - shard * base_size - F.least(shard, F.lit(remainder))
    return unpack_row(interleaved_df, shard=shard.cast("int"), slot=slot)


def write_shards(
    documents: DataFrame,
    output_dir: files.Path,
    num_shards: int,
    stratum_col: str = "source",
    seed: int = 0,
) -> None:
    """Write Parquet partitions ``shard=N`` to a new directory, in slot order by file name and row."""
    rows_df = documents.select(F.struct("*").alias("row"))
    rows_df = rows_df.withColumn("content", _row_digest(F.col("row")))
    keys_df = rows_df.select(
        "content", "row.doc_id", F.col("row")[stratum_col].alias("source")
    )
    slots_df = assign_shards(keys_df, num_shards, seed=seed).select(
        "content", "shard", "slot"
    )
    assigned_df = slots_df.join(rows_df.dropDuplicates(["content"]), "content")
    (
        unpack_row(assigned_df, shard=F.col("shard"), slot=F.col("slot"))
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(os.fspath(output_dir))
    )


def _row_digest(row: Column) -> Column:
    """Return an MD5 digest of all fields in a row struct."""
    json_options = {
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    return F.unhex(F.md5(F.to_json(row, json_options)))
