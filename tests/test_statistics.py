"""Tests that compare distributed statistics with NumPy and brute-force pair counts."""

import math

import numpy as np
import pytest

from rollbook.operators.auc import roc_auc, roc_auc_with_splits
from rollbook.operators.correlation import point_biserial, two_sided_p_value
from rollbook.operators.frames import literal_frame
from rollbook.operators.histogram import histogram
from rollbook.operators.quantiles import box_summary, median_summary, numeric_summary
from tests.support import assert_same_rows, physical_plan, rows, count_shuffled_rows

_RNG = np.random.default_rng(3)
SAMPLES = {
    "wide": _RNG.standard_t(2, 4001),
    "narrow": 1e6 + _RNG.random(1000),
    "mostly one value": np.where(
        _RNG.random(2000) < 0.6, 7.0, _RNG.integers(0, 12, 2000)
    ),
    None: np.array([1.0, 2.0, 3.0, 10.0]),
    "lopsided": np.array([0.0, 100.0, 100.0, 100.0]),
    "single": np.array([-4.0]),
}


@pytest.fixture
def values(spark, as_on_a_cluster):
    records = [
        (group, value) for group, sample in SAMPLES.items() for value in sample.tolist()
    ]
    records += [("wide", None), ("all null", None)]
    return literal_frame(spark, records, "team string, x double").repartition(5)


def test_medians_are_exact(values):
    expected = [
        (group, len(x) + (group == "wide"), len(x), x.mean(), np.median(x))
        for group, x in SAMPLES.items()
    ]
    summary_df = median_summary(values, ["team"], "x")
    assert_same_rows(summary_df, [*expected, ("all null", 1, 0, None, None)])
    assert "percentile" not in physical_plan(summary_df)


def test_numeric_summary(values):
    expected = [("all null", 0, *[None] * 7, 0)]
    for group, x in SAMPLES.items():
        stddev = x.std(ddof=1) if len(x) > 1 else None
        quantiles = np.quantile(x, [0, 0.25, 0.5, 0.75, 1])
        expected.append(
            (group, len(x), x.mean(), stddev, *quantiles, int((x > 3).sum()))
        )
    assert_same_rows(numeric_summary(values, ["team"], "x", threshold=3), expected)


def test_box_summary(values):
    expected = []
    for group, x in SAMPLES.items():
        q1, q2, q3 = np.quantile(x, [0.25, 0.5, 0.75])
        inliers = x[(x >= q1 - 1.5 * (q3 - q1)) & (x <= q3 + 1.5 * (q3 - q1))]
        whiskers = min(inliers.min(), q1), max(inliers.max(), q3)
        expected.append((group, len(x), q1, q2, q3, *whiskers, len(x) - len(inliers)))
    assert_same_rows(box_summary(values, ["team"], "x"), expected)


def test_histogram(values):
    expected = []
    for group, x in SAMPLES.items():
        counts, edges = np.histogram(x, 12)
        expected += [
            (group, n + 1, edges[n], edges[n + 1], int(counts[n])) for n in range(12)
        ]
    assert_same_rows(histogram(values, ["team"], "x", 12), expected)


@pytest.mark.parametrize("cuts", [[], [0.0, 0.0, 0.35, 1.0, 99.0]])
def test_auc_is_exact_for_any_split_points(spark, cuts):
    rng = np.random.default_rng(3)
    scores = [*rng.normal(size=300).round(1).tolist(), *[0.0, -0.0, 1.0] * 100]
    labels = [int(rng.random() < 0.4 + score / 4) for score in scores]
    records = zip([0, 1] * 300, scores, labels, strict=True)
    df = literal_frame(spark, records, "team int, x double, label int")
    auc_df = roc_auc_with_splits(df, ["team"], "x", "label", cuts)
    assert_same_rows(auc_df, roc_auc(df, ["team"], "x", "label"))


def test_auc_with_splits_does_not_shuffle_a_row_per_score(spark):
    df = spark.range(40_000, numPartitions=2).selectExpr(
        "0 AS team", "double(id) AS x", "int(id % 2) AS label"
    )
    auc_df = roc_auc_with_splits(df, ["team"], "x", "label", [10_000.0, 30_000.5])
    assert_same_rows(auc_df, [(0, 20_000, 20_000, 20_001 / 40_000)])
    assert count_shuffled_rows(auc_df) < 100


def test_auc_matches_pairwise_concordance(spark, as_on_a_cluster):
    rng = np.random.default_rng(4)
    records = [("wide", None, 1), ("unscored", None, 0)]
    expected = [("unscored", 0, 0, None)]
    for group, x in SAMPLES.items():
        labels = (x + rng.normal(0, 3, len(x)) > np.median(x)).astype(int)
        records += [
            (group, *pair) for pair in zip(x.tolist(), labels.tolist(), strict=True)
        ]
        pairs = np.sign(np.subtract.outer(x[labels == 1], x[labels == 0]))
        expected.append(
            (group, *pairs.shape, (pairs.mean() + 1) / 2 if pairs.size else None)
        )
    df = literal_frame(spark, records, "team string, x double, label int")
    assert_same_rows(roc_auc(df, ["team"], "x", "label"), expected)


def test_recomputed_results_are_unchanged_after_shuffle_output_loss(spark, values):
    labelled_df = values.selectExpr("*", "pmod(hash(x), 2) AS label")
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    for df in (
        box_summary(values, ["team"], "x"),
        roc_auc(labelled_df, ["team"], "x", "label"),
    ):
        expected = rows(df)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert_same_rows(df, expected)


def compute_point_biserial(spark, pairs):
    return rows(
        point_biserial(
            literal_frame(spark, pairs, "flag boolean, x double"), "flag", "x"
        )
    )


def test_point_biserial_matches_pearson(spark):
    rng = np.random.default_rng(5)
    flags = rng.random(500) < 0.3
    x = rng.normal(size=500) - 0.3 * flags
    r = np.corrcoef(flags, x)[0, 1]
    t = r * math.sqrt(498 / (1 - r**2))
    pairs = [*zip(flags.tolist(), x.tolist(), strict=True), (None, 1.0), (True, None)]
    assert_same_rows(
        compute_point_biserial(spark, pairs), [(500, r, t, two_sided_p_value(t, 498))]
    )


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([], (0, None, None, None)),
        ([(True, 0.1), (True, 0.9), (True, 0.5)], (3, None, None, None)),
        ([(True, 0.1)] * 7 + [(False, 0.1)] * 3, (10, None, None, None)),
        ([(True, 0.9), (False, 0.1)], (2, 1.0, None, None)),
        ([(True, 0.1)] * 7 + [(False, 1 / 3)] * 3, (10, -1.0, None, 0.0)),
    ],
)
def test_degenerate_correlations(spark, pairs, expected):
    assert compute_point_biserial(spark, pairs) == [expected]


@pytest.mark.parametrize("t", [0.0, 1e-9, 0.01, -0.7, 2.0, 30.0, 1e6])
def test_p_value_matches_the_closed_forms(t):
    root = math.sqrt(2 + t**2)
    assert two_sided_p_value(t, 1) == pytest.approx(
        math.atan2(1, abs(t)) * 2 / math.pi, rel=1e-12
    )
    assert two_sided_p_value(t, 2) == pytest.approx(
        2 / root / (root + abs(t)), rel=1e-12, abs=0
    )


def test_p_value_at_critical_values_and_in_the_normal_limit():
    assert two_sided_p_value(2.2281388519649385, 10) == pytest.approx(0.05, rel=1e-9)
    assert two_sided_p_value(2.7499956535670305, 30) == pytest.approx(0.01, rel=1e-9)
    for t in (0.2, 3.0, 35.0):
        normal_p_value = math.erfc(t / math.sqrt(2))
        assert two_sided_p_value(t, 10**15) == pytest.approx(
            normal_p_value, rel=1e-8, abs=0
        )
    assert two_sided_p_value(37.5, 10**9) == 0
