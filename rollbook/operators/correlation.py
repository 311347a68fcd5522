"""Point-biserial correlation between a boolean and a numeric column, with a significance test."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rollbook.operators.frames import literal_frame

_MIN_P_VALUE = 1e-300


def point_biserial(df: DataFrame, flag_col: str, value_col: str) -> DataFrame:
    """Return one row with ``rows``, the point-biserial ``r``, ``t_stat`` and ``p_value``.

    ``r`` is null if either column is constant, and the t-test needs at least three rows. A perfect
    correlation has a null t statistic and a p-value of 0. Spark aggregates the moments of the
    two groups, and the test is computed from them in closed form on the driver.
    """
    moments_df = (
        df.dropna(subset=[flag_col, value_col])
        .groupBy(F.col(flag_col).cast("boolean").alias("flag"))
        .agg(
            F.count("*").alias("size"),
            F.avg(value_col).alias("mean"),
            F.var_pop(value_col).alias("variance"),
            F.min(value_col).alias("least"),
            F.max(value_col).alias("greatest"),
        )
    )
    groups = sorted(moments_df.collect())
    test_result = (
        _correlation_t_test(*groups) if len(groups) == 2 else (None, None, None)
    )
    row = (sum(group.size for group in groups), *test_result)
    schema = "rows bigint, r double, t_stat double, p_value double"
    return literal_frame(df.sparkSession, [row], schema)


def two_sided_p_value(t_stat: float, dof: int) -> float:
    """Return the two-sided p-value for Student's t with ``dof`` degrees of freedom.

    Averages ``(1 + t^2 / (dof * sin(theta)^2)) ^ (-dof / 2)`` over ``[0, pi / 2]`` (Craig's
    formula), which retains precision in extreme tails and with billions of degrees of freedom.
    """
    # Substituting tan(theta) = e^u gives a smooth bell curve, so the trapezoid rule converges fast.
    step = 1 / 64
    u = np.arange(-40, 40, step)
    exponent = -dof / 2 * np.log1p(t_stat**2 / dof * (1 + np.exp(-2 * u)))
    p_value = float(np.sum(np.exp(exponent) / np.cosh(u))) * step / math.pi
    return min(p_value, 1.0) if p_value >= _MIN_P_VALUE else 0.0


def _correlation_t_test(
    false_group: Row, true_group: Row
) -> tuple[float | None, float | None, float | None]:
    n = false_group.size + true_group.size
    # Floating-point error can give a constant group nonzero variance, so compare min and max.
    nonconstant_groups = [
        group for group in (false_group, true_group) if group.least < group.greatest
    ]
    if not nonconstant_groups and false_group.least == true_group.least:
        return None, None, None
    within_sum_squares = sum(
        group.size * group.variance for group in nonconstant_groups
    )
    contrast = (true_group.mean - false_group.mean) * math.sqrt(
        false_group.size * true_group.size / n
    )
    r = contrast / math.hypot(contrast, math.sqrt(within_sum_squares))
    if n < 3:
        return r, None, None
    if not within_sum_squares:
        return r, None, 0.0
    t_stat = contrast / math.sqrt(within_sum_squares / (n - 2))
    return r, t_stat, two_sided_p_value(t_stat, n - 2)
