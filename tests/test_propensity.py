"""Test the model reports on school data against an exact NumPy reference model."""

import numpy as np
import pandas as pd
import pytest

from rollbook.plans import forecast, propensity
from rollbook.plans.features import FEATURES, stratified_folds
from rollbook.school.tables import ADMISSIONS, ENROLMENTS
from tests.plain_model import ReferenceModel, reference_auc
from tests.support import data_folder, make_raw_school, rows, sql_rows


def band(score):
    return "Baixa" if score <= 0.33 else "Média" if score <= 0.66 else "Alta"


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.01")


@pytest.fixture(scope="module")
def students(spark, folder):
    """Return the SQL features with each student's fold and reference out-of-fold probability."""
    features_df = pd.DataFrame(sql_rows("student_features", folder))
    features_df = features_df.merge(
        stratified_folds(spark, folder).toPandas()
    ).set_index("aluno_id")
    for fold, holdout_df in features_df.groupby("fold"):
        model = ReferenceModel(features_df[features_df.fold != fold], FEATURES)
        features_df.loc[holdout_df.index, "exact"] = model.score(holdout_df)
    return features_df


def test_backtest_trains_only_on_prior_years(spark, folder, tmp_path):
    cases_df = pd.DataFrame(sql_rows("forecast_cases", folder))
    expected = []
    for year, test_df in cases_df[cases_df.ano > 2021].groupby("ano"):
        train_df = cases_df[cases_df.ano < year]
        labels = test_df.aprovado
        scores = ReferenceModel(train_df, FEATURES).score(test_df)
        metrics = (
            scores[labels == 1].mean(),
            scores[labels == 0].mean(),
            reference_auc(scores, labels),
        )
        counts = year, len(train_df), len(test_df), labels.sum()
        expected.append(pytest.approx((*counts, *metrics), abs=1e-3))
    assert len(expected) == 4
    assert rows(forecast.forecast_backtest(spark, folder, tmp_path)) == expected
    assert (
        len(pd.read_parquet(tmp_path / "backtest_cases.parquet"))
        == (cases_df.ano > 2021).sum()
    )


def test_new_cohort_is_scored_by_model_trained_on_other_students(spark, odd_folder):
    features_df = pd.DataFrame(sql_rows("student_features", odd_folder)).set_index(
        "aluno_id"
    )
    enrolments_df = pd.DataFrame(sql_rows("clean_enrolments", odd_folder))
    prior_ids = set(enrolments_df.aluno_id[enrolments_df.ano.between(2021, 2024)])
    cohort_ids = set(enrolments_df.aluno_id[enrolments_df.ano == 2025]) - prior_ids
    actual_df = propensity.score_new_cohort(spark, odd_folder).toPandas()
    assert cohort_ids and sorted(actual_df.aluno_id) == sorted(cohort_ids)
    expected = ReferenceModel(features_df.drop(index=cohort_ids), FEATURES).score(
        features_df.loc[actual_df.aluno_id]
    )
    assert actual_df.score.tolist() == pytest.approx(expected, rel=1e-3)
    assert actual_df.score.is_monotonic_increasing and actual_df.band.equals(
        actual_df.score.map(band)
    )


def test_four_positive_labels_allow_fit_but_not_five_fold_cross_validation(spark):
    enrolments = [{"matricula_id": str(n), "aluno_id": str(n)} for n in range(20)]
    admissions = [{"aprovacao_id": str(n), "aluno_id": str(n)} for n in range(4)]
    source = make_raw_school(spark, {ENROLMENTS: enrolments, ADMISSIONS: admissions})
    evaluation = propensity.ModelEvaluation(spark, source)
    for report in (
        evaluation.auc,
        evaluation.scores,
        evaluation.segments,
        evaluation.histogram,
    ):
        assert rows(report()) == []
    assert rows(evaluation.explanations()) == []
    # All students have identical features, so there is no signal to learn.
    assert all(
        abs(row.coefficient) < 1e-6 for row in evaluation.coefficients().collect()
    )
    assert {row[1:] for row in rows(evaluation.importance(repeats=2))} == {
        (0.5, 0.0, 0.0, False)
    }
