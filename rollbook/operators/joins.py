"""Equi-joins that avoid row fan-out and handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.frames import literal_frame
from rollbook.runtime import get_shuffle_partitions

# Hot keys are salted so that each salt bucket holds at most this fraction of an average partition.
_TASK_FRACTION_PER_SALT = 0.25
# Sampling only determines which keys to salt. The join itself always processes every row.
_KEY_SAMPLE_FRACTION = 0.01
# Maximum number of 64-bit words in a Bloom filter, stored one per row.
_BLOOM_WORDS = 2**20


def flag_matches(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row has at least one match in ``other_df``.

    Intended for a DataFrame already aggregated by the join keys; otherwise see :func:`lookup_join`.
    """
    distinct_keys_df = (
        other_df.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    )
    return df.join(distinct_keys_df, list(keys), "left").withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join using null-safe equality, so null keys match each other."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(right_keys), condition).drop(
        *right_keys.values()
    )


def bloom_semi_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose keys may occur in ``other_df``, without shuffling ``df``.

    Use this to prefilter a large DataFrame before an exact join. The keys of ``other_df`` are
    broadcast as a fixed-size Bloom filter. False positives increase with tens of millions of
    keys, but there are no false negatives. Null keys match each other.
    """
    return _apply_bloom_filter(df, other_df, keys, keep_matches=True)


def bloom_anti_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the exact complement of :func:`bloom_semi_join`, without shuffling ``df``."""
    return _apply_bloom_filter(df, other_df, keys, keep_matches=False)


def _apply_bloom_filter(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], keep_matches: bool
) -> DataFrame:
    # Equal values only produce the same hash if their data types match.
    key_hash = F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys))
    bloom_cols = {
        "_word": F.pmod("_digest", F.lit(_BLOOM_WORDS)),
        "_bits": F.expr(
            "(1L << int(_digest >>> 58)) | (1L << int((_digest >>> 52) & 63))"
        ),
    }

    def add_bloom_columns(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn("_digest", key_hash).withColumns(bloom_cols)

    bloom_df = (
        add_bloom_columns(other_df.select(*keys))
        .groupBy("_word")
        .agg(F.bit_or("_bits").alias("_set"))
    )
    probed_df = add_bloom_columns(df).join(F.broadcast(bloom_df), "_word", "left")
    may_match = F.expr("(_set & _bits) <=> _bits")
    return probed_df.filter(may_match == keep_matches).drop(
        "_digest", "_set", *bloom_cols
    )


def with_group_aggregates(
    df: DataFrame, group_cols: Sequence[str], spread_by: str, *agg_exprs: Column
) -> DataFrame:
    """Add each group's named aggregates to all of its rows using a salted join.

    A window or a plain join would send an entire group to one task. Instead, rows are salted
    with a hash of ``spread_by``, and the aggregates are replicated for each salt value.
    """
    num_salts = get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("_piece", F.pmod(F.hash(spread_by), F.lit(num_salts)))
    replicated_aggs_df = (
        salted_df.groupBy(*group_cols)
        .agg(*agg_exprs, F.collect_set("_piece").alias("_piece"))
        .withColumn("_piece", F.explode("_piece"))
    )
    return join_null_safe(salted_df, replicated_aggs_df, [*group_cols, "_piece"]).drop(
        "_piece"
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Perform a many-to-one inner or left join to ``lookup_df``, which must have unique keys.

    A lookup table under Spark's broadcast threshold needs no shuffle. For larger ones, hot keys
    are salted with a hash of the ``spread_by`` columns, and the matching lookup row is replicated
    for each salt value. Adaptive query execution alone is not enough: it does not split a skewed
    join whose other side is already partitioned, for example after deduplication.

    ``key_source`` is a cheaper DataFrame with similar keys to ``df``, used to detect hot keys.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup is an inner or a left join, not {how!r}")
    keys_df = df if key_source is None else key_source
    salt_counts = {} if _fits_broadcast(lookup_df) else find_hot_keys(keys_df, key)
    if not salt_counts:
        return df.join(lookup_df, key, how)

    key_type = df.schema[key].dataType.simpleString()
    salt_counts_df = literal_frame(
        df.sparkSession, salt_counts.items(), f"{key} {key_type}, _pieces int"
    )
    num_salts = F.coalesce("_pieces", F.lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        return (
            input_df.join(F.broadcast(salt_counts_df), key, "left")
            .withColumn("_salt", salt)
            .drop("_pieces")
        )

    salted_df = add_salt(df, F.pmod(F.hash(*spread_by), num_salts))
    replicated_lookup_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup_df, [key, "_salt"], how).drop("_salt")


def find_hot_keys(df: DataFrame, key: str) -> dict[object, int]:
    """Detect hot keys from a sample and map each to the number of salt buckets it needs.

    Key frequencies sum to 1, so there are at most four hot keys per shuffle partition.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    counts_df = df.select(key).sample(_KEY_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    frequency = F.col("count") / counts_df.agg(F.sum("count")).scalar()
    salt_counts_df = counts_df.select(
        key,
        F.ceil(frequency * num_partitions / _TASK_FRACTION_PER_SALT).alias("_pieces"),
    )
    return dict(salt_counts_df.filter(F.col("_pieces") > 1).collect())


def _fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )
