from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import NAN, assert_rows_equal, run_sql
from tillwise.jobs.experiments import COVARIATES, score_uplift
from tillwise.operators.uplift import uplift_scores
from tillwise.plans.experiments import customer_uplift_scores
from tillwise.plans.experiments_sql import PRE_POST_OUTCOMES


def fit_reference_x_learner(
    features: pd.DataFrame, y: np.ndarray, is_treated: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    imputed = features.fillna(features.median()).fillna(0).to_numpy(float)
    x = brute_force.standardise(imputed, imputed)

    def fit_predict(mask: np.ndarray, target: np.ndarray) -> np.ndarray:
        return brute_force.add_intercept(x) @ brute_force.ridge(x[mask], target[mask])

    mu0 = fit_predict(~is_treated, y)
    mu1 = fit_predict(is_treated, y)
    propensity = is_treated.mean()
    return mu0, propensity * fit_predict(~is_treated, mu1 - y) + (
        1 - propensity
    ) * fit_predict(is_treated, y - mu0)


def test_two_arm_experiments_match_reference_x_learner(spark, data_root):
    data_dir, expected = f"{data_root}/sf0.01", []
    query = f"FROM ({PRE_POST_OUTCOMES}) NATURAL JOIN experiment_assignments"
    for _, group in run_sql(data_dir, query).df().groupby("experiment"):
        if group.treatment.nunique() == 2:
            outcome_and_treatment = (
                group.observed_post_outcome.to_numpy(),
                group.treatment.to_numpy() == 1,
            )
            scores = fit_reference_x_learner(
                group[["pre_outcome", *COVARIATES]], *outcome_and_treatment
            )
            expected += zip(
                group.customer_id, group.experiment, group.treatment, *scores
            )
    assert_rows_equal(customer_uplift_scores(spark, data_dir), expected, rel=1e-7)


@pytest.mark.usefixtures("any_group_size")
def test_recovers_known_effect_with_constant_and_all_nan_features(table):
    rows = [
        ("e", k % 2, float(k // 2), 0.1, NAN, 5.0 + k % 2 * 3 * (k // 2))
        for k in range(200)
    ]
    customers = table(
        "experiment string, treatment int, x double, flat double, empty double, y double",
        rows,
    )
    scores = uplift_scores(
        customers, ["x", "flat", "empty"], "y", ["experiment"], penalty=1e-6
    )
    assert_rows_equal(
        scores.select("x", "expected_without_treatment", "uplift"),
        [(r[2], 5, 3 * r[2]) for r in rows],
        1e-4,
    )


def test_single_arm_experiment_is_reported_as_unfitted_and_not_scored(
    spark, table, folder
):
    assignments = table(
        "customer_id long, experiment string, treatment int",
        [(1, "solo", 1), (2, "solo", 1)],
    )
    outcomes = table("customer_id long, event_date date, revenue double", [])
    version = score_uplift(
        spark,
        assignments,
        outcomes,
        folder,
        *[date(2026, 1, 1)] * 4,
        inputs=["pre_outcome"],
    )
    assert_rows_equal(version.read("scores"), [])
    assert_rows_equal(version.read("unfitted_experiments"), [("solo", 1)])
