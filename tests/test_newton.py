"""Tests for batched fitting of logistic models, as used in hyperparameter search."""

import numpy as np
import pytest

from tests import brute_force
from tillwise.models.contract import FeatureContract
from tillwise.models.model import TrainingSet
from tillwise.models.settings import ModelSettings

CLASSIFICATION_CONTRACT = FeatureContract("y", ("a", "b"), identifier_columns=("id",))
SCHEMA = "id int, a double, b double, y int"


def test_batched_fit_converges_with_fewer_spark_jobs_than_candidates(spark, table):
    rng = np.random.default_rng(4)
    x = rng.lognormal(0, 1, (500, 2))
    y = (rng.random(500) < 1 / (1 + np.exp(2 - x[:, 0] + x[:, 1] / 2))).astype(int)
    training_set = TrainingSet(
        table(SCHEMA, zip(range(500), *x.T, y)), CLASSIFICATION_CONTRACT
    )
    weights = {"none": np.ones(500), "balanced": (250 / np.bincount(y))[y]}
    candidates = [
        ModelSettings("logistic", scheme, penalty=10.0**k)
        for scheme in weights
        for k in range(-5, 5)
    ]

    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    initial_job_count = scheduler.numTotalJobs()
    models = TrainingSet.fit_together(
        [(training_set, settings) for settings in candidates]
    )
    assert scheduler.numTotalJobs() - initial_job_count < len(candidates)

    design_matrix = brute_force.add_intercept((x - x.mean(axis=0)) / x.std(axis=0))
    for settings, model in zip(candidates, models):
        beta = np.array([model.estimator.intercept, *model.estimator.weights])
        residuals = weights[settings.class_weight] * (
            1 / (1 + np.exp(-design_matrix @ beta)) - y
        )
        assert residuals @ design_matrix + settings.penalty * beta * [
            0,
            1,
            1,
        ] == pytest.approx(0, abs=1e-6)


def test_unregularised_fit_handles_separable_classes_and_constant_feature(table):
    df = table(SCHEMA, [(k, float(k), 1.0, int(k > 6)) for k in range(10)])
    [model] = TrainingSet.fit_together(
        [
            (
                TrainingSet(df, CLASSIFICATION_CONTRACT),
                ModelSettings("logistic", penalty=0.0),
            )
        ]
    )
    assert model.predict(df).filter("abs(score - y) > 1e-6").isEmpty()
