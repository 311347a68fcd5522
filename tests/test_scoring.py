"""Tests for preprocessing, stratified folds and models on synthetic data with a known signal."""

import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rollbook.operators.frames import literal_frame
from rollbook.runtime import materialize
from rollbook.scoring.categories import OneHot
from rollbook.scoring.importance import compute_auc_drops
from rollbook.scoring.labels import (
    balanced_weight,
    label_counts,
    assign_stratified_folds,
)
from rollbook.scoring.logistic import LogisticModel
from rollbook.scoring.preparation import FeatureSpec, Preparation
from rollbook.scoring.training import TrainingSets
from tests.plain_model import ReferenceModel, reference_auc
from tests.support import physical_plan, rows

FEATURES = FeatureSpec(
    "id", "y", ("signal", "bowl", "gappy", "constant", "absent"), ("kind",), "none"
)
SCHEMA = (
    "id string, y int, signal double, bowl double, gappy bigint, constant double, absent double, "
    "kind string"
)
UNSEEN_ROWS = [
    ("nulls", 0, None, None, None, None, None, None),
    ("unseen", 1, 0.5, -1.0, 3, 9.0, 2.0, "never seen"),
]


@pytest.fixture(scope="module")
def people(spark):
    """Generate training data whose log-odds are linear in ``signal`` and V-shaped in ``bowl``."""
    rng, size = np.random.default_rng(10), 1500
    signal, nonlinear = rng.normal(size=(2, size))
    labels = rng.random(size) < 1 / (1 + np.exp(3 - signal - 3 * np.abs(nonlinear)))
    nullable_ints = [
        None if rng.random() < 0.2 else int(n) for n in rng.integers(0, 9, size)
    ]
    categories = rng.choice(["a.b", "A.B", "`é`", None], size, p=[0.6, 0.3, 0.01, 0.09])
    records = [
        (
            f"p{n}",
            int(labels[n]),
            signal[n],
            nonlinear[n],
            nullable_ints[n],
            0.1,
            None,
            categories[n],
        )
        for n in range(size)
    ]
    return materialize(literal_frame(spark, records, SCHEMA).repartition(3))


@pytest.fixture(scope="module")
def model(people):
    return LogisticModel.fit(Preparation.fit(people, FEATURES))


@pytest.fixture(scope="module")
def plain(people):
    return ReferenceModel(people.toPandas(), FEATURES)


def test_fitted_preprocessor_transforms_unseen_rows(spark):
    train_rows = [
        ("a", 0, 1.0, 0.0, 1, 0.1, None, "x"),
        ("b", 1, 3.0, 0.0, None, 0.1, None, None),
    ]
    preprocessor = Preparation.fit(literal_frame(spark, train_rows, SCHEMA), FEATURES)
    assert list(preprocessor.fill.terms) == [
        *("signal", "bowl", "gappy", "constant"),
        *("missingindicator_gappy", "missingindicator_absent"),
    ]
    terms_df = preprocessor.one_hot.terms.select("term_index", "term")
    assert sorted(rows(terms_df)) == [(0, "kind_none"), (1, "kind_x")]
    vectors = preprocessor.with_vector(
        literal_frame(spark, UNSEEN_ROWS, SCHEMA), "id"
    ).collect()
    assert {row_id: vector.toArray().tolist() for row_id, vector in vectors} == {
        "nulls": [0, 0, 0, 0, 1, 0, 1, 0],
        "unseen": [-1.5, -1, 2, 8.9, -1, -1, 0, 0],
    }


def test_fit_each_matches_individual_fits(people):
    filters = [
        F.col("signal") > 0,
        F.isnotnull("gappy") & F.isnotnull("kind"),
        F.lit(False),
    ]
    preprocessors = Preparation.fit_each(TrainingSets(people, filters), FEATURES)
    for condition, actual in zip(filters, preprocessors, strict=True):
        expected = Preparation.fit(people.where(condition), FEATURES)
        assert (actual.label_counts, actual.fill) == (
            expected.label_counts,
            expected.fill,
        )
        moments = {
            term: pytest.approx(pair) for term, pair in expected.scaling.moments.items()
        }
        assert actual.scaling.moments == moments
        assert sorted(rows(actual.one_hot.terms)) == sorted(
            rows(expected.one_hot.terms)
        )


def test_high_cardinality_categorical_feature(spark, as_on_a_cluster):
    features = FeatureSpec("id", "y", ("x",), ("kind",), "none")
    train_df = spark.range(75_000).selectExpr(
        "string(id) AS id", "int(id % 2) AS y", "1d AS x", "string(id % 25000) AS kind"
    )
    records = [("a", 0, 1.0, "24999"), ("b", 0, 1.0, "unseen")]
    test_df = literal_frame(spark, records, train_df.schema.toDDL())
    [one_hot] = OneHot.fit_each(TrainingSets.whole(train_df), ["kind"], "none")
    encoded_df = one_hot.as_rows(test_df, "id")
    assert encoded_df.count() == 50_000
    index = sorted(map(str, range(25_000))).index("24999")
    assert rows(encoded_df.where("term_value = 1")) == [("a", "kind_24999", index, 1)]

    model = LogisticModel.fit(Preparation.fit(train_df, features))
    assert model.coefficients().count() == 25_001
    # Each category has three rows with the same label, so its optimum solves c = 3 / (1 + exp(c)).
    effects = dict(rows(model.effects(test_df, "id").select("id", "kind")))
    assert effects == pytest.approx({"a": 0.8797, "b": 0.0}, abs=1e-3)


@pytest.mark.parametrize(
    ("labels", "weights"), [([0, 0, 0, 1], [2 / 3] * 3 + [2]), ([1], [1])]
)
def test_balanced_weights(spark, labels, weights):
    df = literal_frame(spark, zip(labels), "y int")
    assert rows(df.select(balanced_weight("y", label_counts(df, "y")))) == list(
        zip(weights)
    )


def test_folds_are_stratified_shuffled_and_deterministic(people, configure):
    def collect_folds(df, **options):
        return sorted(
            rows(assign_stratified_folds(df.select("id", "y"), "id", "y", **options))
        )

    assignments = collect_folds(people)
    for labels in ({0}, {1}, {0, 1}):
        sizes = Counter(fold for _, label, fold in assignments if label in labels)
        assert (
            sorted(sizes) == [0, 1, 2, 3, 4]
            and max(sizes.values()) - min(sizes.values()) <= 1
        )
    steps = Counter(np.diff([fold for _, label, fold in assignments if label == 0]) % 5)
    assert max(steps.values()) < 0.3 * steps.total()
    assert collect_folds(people, seed=1) != assignments
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "13"}
    )
    assert (
        collect_folds(people.repartition(7).sortWithinPartitions(F.desc("id")))
        == assignments
    )


def test_logistic_coefficients_match_reference_model(model, plain):
    actual = dict(rows(model.coefficients()), intercept=model.intercept)
    assert actual == pytest.approx(plain.coefficients.to_dict(), abs=1e-3)


def test_rounding_error_in_constant_feature_does_not_affect_fit(people, model):
    # Floating-point means of identical values can differ in the last digit depending on the count.
    noisy = F.when(F.col("signal") > 0, 0.1).otherwise((0.1 + 0.1 + 0.1) / 3)
    refitted = LogisticModel.fit(
        Preparation.fit(people.withColumn("constant", noisy), FEATURES)
    )
    expected = dict(rows(model.coefficients()))
    assert dict(rows(refitted.coefficients())) == pytest.approx(expected, abs=1e-4)


def test_model_scores_rows_with_nulls_and_unseen_categories(spark, model, plain):
    unseen_df = literal_frame(spark, UNSEEN_ROWS, SCHEMA)
    scores = [score for (score,) in rows(model.score(unseen_df))]
    assert scores == pytest.approx(plain.score(unseen_df.toPandas()), abs=1e-4)


def test_permutation_importance_matches_reference(
    people, model, plain, as_on_a_cluster
):
    drops_df = compute_auc_drops(people, model, repeats=30)
    # One shuffle moves the scores between the split points; the other moves only counts of the rest.
    shuffle_keys = re.findall(
        r"Exchange \w+\(index#\d+, repeat#\d+, (\w+)#", physical_plan(drops_df)
    )
    assert shuffle_keys == ["_slice", "_slice"]
    drops_df = drops_df.toPandas()
    train_df = plain.training
    rng = np.random.default_rng(11)
    baseline = reference_auc(plain.score(train_df), train_df.y)
    assert drops_df.baseline_auc.unique() == pytest.approx([baseline], abs=1e-4)
    for name in (*FEATURES.numeric, *FEATURES.categorical):
        permuted = (
            train_df.assign(**{name: rng.permutation(train_df[name])})
            for _ in range(30)
        )
        expected = pd.Series(
            [baseline - reference_auc(plain.score(df), train_df.y) for df in permuted]
        )
        actual = drops_df[drops_df.feature == name]["drop"]
        assert len(actual) == 30
        assert actual.mean() == pytest.approx(
            expected.mean(), abs=expected.std() + 1e-9
        )
        assert actual.std() == pytest.approx(expected.std(), rel=0.6, abs=1e-9)
    assert set(drops_df[drops_df.feature.isin(["constant", "absent"])]["drop"]) == {0}
