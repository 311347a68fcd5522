"""The exact area under the ROC curve."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from rollbook.operators.ordering import SLICE, range_partition, sum_before

_INDEX = "index"
_BATCHES_PER_CHUNK = 20


def roc_auc(
    df: DataFrame, group_cols: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and ``auc`` per group for a 0/1 label.

    The AUC is the fraction of positive-negative pairs in which the positive scores higher, with
    ties counting half. It is null unless both labels occur. Rows with a null score are ignored.

    Pairs are never materialised. Counts per score are range-partitioned into slices. Pairs within a
    slice are counted locally, and pairs across slices are derived from the slice totals.
    """
    has_score = F.isnotnull(score_col)
    counts_df = df.groupBy(*group_cols, score_col).agg(
        F.count_if(has_score & (F.col(label_col) == 1)).alias("positives"),
        F.count_if(has_score & (F.col(label_col) == 0)).alias("negatives"),
    )
    # Pair counts overflow 64 bits at a few billion rows, so compute the products as doubles.
    positives = F.col("positives").cast("double")
    negatives = F.col("negatives")
    slice_window = Window.partitionBy(*group_cols, SLICE).orderBy(score_col)
    slice_totals_df = (
        range_partition(counts_df, [*group_cols, score_col])
        .withColumn(
            "_wins", positives * (sum_before(negatives, slice_window) + negatives / 2)
        )
        .groupBy(*group_cols, SLICE)
        .agg(*(F.sum(name).alias(name) for name in ("positives", "negatives", "_wins")))
    )
    return _add_wins_across_slices(slice_totals_df, group_cols)


def roc_auc_with_splits(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    label_col: str,
    cut_points: Sequence[float],
) -> DataFrame:
    """Compute :func:`roc_auc` for finite scores in one shuffle, using precomputed score quantiles.

    Scores between adjacent ``cut_points`` form a slice. Scores equal to a cut point, as very
    frequent ones will be, get their own slice and are only counted map-side. The result is exact
    for any choice of cut points.

    ``score_col`` may be an array column, which gives one result for each array ``index``.
    """
    if not isinstance(df.schema[score_col].dataType, ArrayType):
        array_df = df.withColumn(score_col, F.array(score_col))
        return roc_auc_with_splits(
            array_df, group_cols, score_col, label_col, cut_points
        ).drop(_INDEX)
    edges = sorted(
        {
            edge
            for cut in cut_points
            for edge in (cut + 0.0, math.nextafter(cut, math.inf))
        }
    )
    splits = [-math.inf, *(edges or [0.0]), math.inf]
    # Adding zero normalises -0.0 to 0.0; the bucket search would otherwise treat them as different.
    exploded_df = df.select(
        *group_cols, label_col, F.posexplode(score_col).alias(_INDEX, score_col)
    )
    normalized_df = exploded_df.withColumn(score_col, F.col(score_col) + 0.0)
    sliced_df = Bucketizer(
        splits=splits, inputCol=score_col, outputCol=SLICE
    ).transform(normalized_df)
    sliced_df = sliced_df.withColumn(SLICE, F.col(SLICE).cast("int"))
    is_cut_point = F.col(score_col).isin([cut + 0.0 for cut in cut_points])
    is_positive = F.col(label_col) == 1
    label_counts = [
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    ]
    positives = F.col("positives").cast("double")

    tie_totals_df = (
        sliced_df.filter(is_cut_point)
        .groupBy(_INDEX, *group_cols, SLICE)
        .agg(*label_counts)
    )
    range_totals_df = _count_wins_within_slices(
        df, group_cols, score_col, label_col, cut_points, splits[1:-1]
    )
    slice_totals_df = range_totals_df.union(
        tie_totals_df.withColumn("_wins", positives * F.col("negatives") / 2)
    )
    return _add_wins_across_slices(slice_totals_df, [_INDEX, *group_cols])


def _count_wins_within_slices(
    df: DataFrame,
    group_cols: Sequence[str],
    scores_col: str,
    label_col: str,
    cut_points: Sequence[float],
    edges: Sequence[float],
) -> DataFrame:
    """Count ``positives``, ``negatives`` and ``_wins`` per index, group and slice.

    Scores equal to a cut point are excluded. The rest are packed into arrays before the shuffle, so
    Spark does not have to shuffle or sort one row per score.
    """
    keys = [_INDEX, *group_cols, SLICE]
    key_fields = df.select(
        F.lit(0).alias(_INDEX), *group_cols, F.lit(0).alias(SLICE)
    ).schema

    def build_schema(value_ddl: str) -> StructType:
        return StructType([*key_fields.toNullable(), *StructType.fromDDL(value_ddl)])

    def assign_slices(batch: pa.RecordBatch) -> pa.Table:
        values = batch["_scores"].flatten().to_numpy(zero_copy_only=False)
        sizes = batch["_scores"].value_lengths().fill_null(0).to_numpy()
        valid_idx = np.flatnonzero(~np.isin(values, cut_points) & ~np.isnan(values))
        row_idx = np.repeat(np.arange(len(batch)), sizes)[valid_idx]
        columns = {
            name: batch[name].take(row_idx) for name in (*group_cols, "_positive")
        }
        columns[_INDEX] = (valid_idx - (sizes.cumsum() - sizes)[row_idx]).astype(
            np.int32
        )
        columns[SLICE] = np.searchsorted(edges, values[valid_idx], "right").astype(
            np.int32
        )
        return pa.table(columns | {"_score": values[valid_idx]})

    def pack_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            table = pa.concat_tables(map(assign_slices, chunk))
            grouped = table.group_by([*keys, "_positive"], use_threads=False)
            packed = grouped.aggregate([("_score", "list")])
            yield from packed.select([*keys, "_positive", "_score_list"]).to_batches()

    def count_wins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros((3, len(batch)), np.int64)
            for row_idx, score_lists in enumerate(
                zip(batch["positives"], batch["negatives"])
            ):
                positives, negatives = (
                    np.sort(scores.values.to_numpy()) for scores in score_lists
                )
                pair_counts = (
                    negatives.searchsorted(positives, side).sum()
                    for side in ("left", "right")
                )
                counts[:, row_idx] = len(positives), len(negatives), sum(pair_counts)
            totals = {
                "positives": counts[0],
                "negatives": counts[1],
                "_wins": counts[2] / 2,
            }
            yield pa.record_batch({key: batch[key] for key in keys} | totals)

    is_positive = (F.col(label_col) == 1).alias("_positive")
    scores_by_label = (
        F.flatten(
            F.collect_list(F.when(F.col("_positive") == label, F.col("_score_list")))
        )
        for label in (True, False)
    )
    return (
        df.select(
            *group_cols,
            is_positive,
            F.col(scores_col).cast("array<double>").alias("_scores"),
        )
        .mapInArrow(
            pack_scores, build_schema("_positive boolean, _score_list array<double>")
        )
        .repartition(*keys)
        .groupBy(*keys)
        .agg(*scores_by_label)
        .toDF(*keys, "positives", "negatives")
        .mapInArrow(
            count_wins, build_schema("positives long, negatives long, _wins double")
        )
    )


def _add_wins_across_slices(
    slice_totals_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add each slice's wins over negatives in lower slices to ``_wins``, then compute the AUC."""
    positives = F.col("positives").cast("double")
    negatives = F.col("negatives")
    negatives_below = sum_before(
        negatives, Window.partitionBy(*group_cols).orderBy(SLICE)
    )
    return (
        slice_totals_df.withColumn(
            "_wins", F.col("_wins") + positives * negatives_below
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            F.try_divide(F.sum("_wins"), F.sum(positives) * F.sum(negatives)).alias(
                "auc"
            ),
        )
    )
