"""Deterministic, size-limited sampling that is independent of partitioning."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_BUCKETS = 2**62


def bounded_sample(
    df: DataFrame,
    sample_size: int,
    keys: Sequence[str],
    seed: int = 0,
    total: int | None = None,
) -> DataFrame:
    """Return the first ``sample_size`` rows by seeded key hash, or all rows if there are fewer.

    Rows are prefiltered by hash within each partition, so little more than the sample is shuffled.
    Pass the row count as ``total``, if known, to avoid recounting.
    """
    total = df.count() if total is None else total
    if total <= sample_size:
        return df
    hash_bucket = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(_HASH_BUCKETS))
    fraction = min(1.0, (sample_size + 8 * math.sqrt(sample_size) + 64) / total)
    return (
        df.filter(hash_bucket < int(fraction * _HASH_BUCKETS))
        .orderBy(hash_bucket, *keys)
        .limit(sample_size)
    )
