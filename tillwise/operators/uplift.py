"""Per-customer treatment effects from a ridge regression X-learner (Künzel, Sekhon, Bickel and Yu, 2019).

An outcome model is fitted for each arm. Each customer's effect is imputed using the other arm's model,
and effect models are then fitted to the imputed values. Imputed effects are linear in the features and
the outcome, so all four models can be fitted from a single aggregation of per-arm moments.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    struct,
)

from tillwise.functions.columns import add_up, nan_to_null
from tillwise.functions.regression import Moments
from tillwise.operators.moments import compute_moments, read_moments
from tillwise.operators.ordering import Quantile, exact_quantiles
from tillwise.operators.quality import unpivot_numeric_columns
from tillwise.operators.skew import join_lookup


def uplift_scores(
    customers: DataFrame,
    features: Sequence[str],
    outcome: str,
    by: Sequence[str],
    penalty: float = 1.0,
) -> DataFrame:
    """Add `expected_without_treatment` and `uplift` columns, dropping experiments with a missing arm.

    The `by` columns identify an experiment. Missing features are imputed with the experiment's median,
    or 0 if all values are missing. The ridge `penalty` applies to the coefficients of features
    standardised within each experiment.
    """
    imputed = _impute_medians(customers, features, by)

    @arrow_udf("struct<control: array<double>, effect: array<double>>")
    def fit(arms: pa.Array) -> pa.Array:
        return pa.array(
            [
                _fit_x_learner(read_moments(pair.values, len(features) + 1), penalty)
                for pair in arms
            ]
        )

    models = (
        compute_moments(imputed, [*features, outcome], [*by, "treatment"])
        .groupBy(*by)
        .agg(
            expr(
                "sort_array(collect_list(struct(treatment, n, means, covariances))) AS arms"
            )
        )
        .filter("size(arms) = 2")
        .select(*by, fit("arms").alias("_fit"))
    )

    def predict(model_name: str) -> Column:
        weights = col("_fit")[model_name]
        return add_up(
            [
                weights[0],
                *(weights[k] * col(name) for k, name in enumerate(features, 1)),
            ]
        )

    scores = {
        "expected_without_treatment": predict("control"),
        "uplift": predict("effect"),
    }
    return join_lookup(imputed, models, by, "inner").withColumns(scores).drop("_fit")


def _impute_medians(
    customers: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    values = unpivot_numeric_columns(customers, features, "input", by)
    medians = (
        exact_quantiles(
            values, "value", {"median": Quantile.interpolated(0.5)}, [*by, "input"]
        )
        .groupBy(*by)
        .agg(
            map_from_entries(collect_list(struct("input", "median"))).alias("_medians")
        )
    )
    imputed_columns = {
        name: coalesce(nan_to_null(name), col("_medians")[name], lit(0.0))
        for name in features
    }
    return (
        join_lookup(customers, medians, by)
        .withColumns(imputed_columns)
        .drop("_medians")
    )


def _fit_x_learner(arm_moments: Moments, penalty: float) -> dict[str, np.ndarray]:
    """Fit the control outcome and treatment effect models from the control and treatment arms' moments.

    Coefficients are on the original feature scale, with the intercept first.
    """
    n, means, covariance = arm_moments
    arm_shares = n / n.sum()
    pooled_mean = arm_shares @ means[:, :-1]
    variance = arm_shares @ (
        covariance.diagonal(axis1=1, axis2=2)[:, :-1]
        + (means[:, :-1] - pooled_mean) ** 2
    )
    scale = np.sqrt(np.where(variance > 1e-24 * pooled_mean**2, variance, 1.0))

    def fit_ridge(arm: int, target_weights: np.ndarray) -> np.ndarray:
        """Fit a ridge model to a target given as a linear combination of 1, the features and the outcome."""
        scatter = n[arm] * covariance[arm, :-1] / scale[:, None]
        penalized_gram = scatter[:, :-1] / scale + penalty * np.eye(len(scale))
        slopes = np.linalg.solve(penalized_gram, scatter @ target_weights[1:]) / scale
        return np.append(
            target_weights[0]
            + means[arm] @ target_weights[1:]
            - means[arm, :-1] @ slopes,
            slopes,
        )

    outcome_weights = np.append(np.zeros(len(scale) + 1), 1.0)
    control_model = fit_ridge(0, outcome_weights)
    treated_model = fit_ridge(1, outcome_weights)
    control_effect = fit_ridge(0, np.append(treated_model, -1.0))
    treated_effect = fit_ridge(1, np.append(-control_model, 1.0))
    return {
        "control": control_model,
        "effect": arm_shares[1] * control_effect + arm_shares[0] * treated_effect,
    }
