"""Aggregation, rounding and binning helpers shared by the reports."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^15 registers: a sketch of at most 32 KiB with a standard error of about 0.6%.
_SKETCH_PRECISION = 15


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even by scaling, rounding and scaling back, matching NumPy.

    ``bround`` uses a double's decimal representation instead and differs on values like 0.545.
    """
    scale = 10.0**decimals
    return F.rint(value * scale) / scale


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as an unrounded percentage, or null if the denominator is null or zero."""
    return F.try_divide(F.try_multiply(F.lit(100.0), numerator), denominator)


def one_if(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def fraction_where(condition: Column) -> Column:
    """Aggregate: return the fraction of all rows that satisfy the condition."""
    return F.avg(one_if(condition))


def count_or_null(value: Column | str) -> Column:
    """Aggregate: count non-null values, returning null instead of 0."""
    return F.when(F.count(value) > 0, F.count(value))


def distinct_estimate(value: Column | str) -> Column:
    """Aggregate: return the approximate distinct count of a non-null column.

    Only fixed-size HyperLogLog sketches are shuffled. The estimate depends only on the set of
    values, not on their order or frequency.
    """
    # Hash the values first: sketches ignore empty strings, which must be counted here.
    sketch = F.hll_sketch_agg(F.xxhash64(value), _SKETCH_PRECISION)
    # Union the sketch with itself, because an unmerged sketch uses an order-dependent estimator.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


@dataclass(frozen=True)
class Bands:
    """Labelled bins ``(edges[i], edges[i + 1]]``. Out-of-range values map to null."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1 or list(self.edges) != sorted(
            set(self.edges)
        ):
            raise ValueError("bands need rising edges, one more than there are labels")

    def order(self, value: Column) -> Column:
        """Return the 1-based index of the value's bin."""
        return F.coalesce(
            *(
                F.when((value > low) & (value <= high), index)
                for index, (low, high) in enumerate(pairwise(self.edges), start=1)
            )
        )

    def label(self, value: Column) -> Column:
        """Return the label of the value's bin."""
        return F.try_element_at(F.lit(list(self.labels)), self.order(value))
