"""Newton's method for fitting many logistic regression models on the same small feature set.

Each pass over the data aggregates the loss, gradient and Hessian of every model. Convergence takes
only a few passes, regardless of the number of models.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arrays import arrays_to_matrix
from tillwise.models.estimators import Linear
from tillwise.models.settings import ModelSettings

# The Hessian grows quadratically with the number of features.
_MAX_WIDTH = 32
_MAX_PASSES = 100
# Stop once a step's expected improvement falls below this fraction of the initial loss.
_TOLERANCE = 1e-10


def supports_newton_solver(settings: ModelSettings, num_features: int) -> bool:
    """Return whether this is a logistic model with few enough features and enough iterations to converge."""
    return (
        settings.type == "logistic"
        and num_features <= _MAX_WIDTH
        and settings.max_iterations >= _MAX_PASSES
    )


def fit_logistic_models(
    df: DataFrame,
    num_features: int,
    penalties: Sequence[float],
    class_weights: Sequence[tuple[float, float]],
) -> list[Linear]:
    """Fit a logistic regression of `label` on `inputs` for each penalty and its pair of class weights."""
    # The intercept is at index 0 and is not regularised.
    l2_penalties = np.outer(penalties, np.arange(num_features + 1) > 0)
    weights = np.array(class_weights)
    params = np.zeros(l2_penalties.shape)
    steps = np.zeros(l2_penalties.shape)
    best_objectives = np.full(len(params), np.inf)
    initial_losses = {}
    active = list(range(len(params)))
    for _ in range(_MAX_PASSES):
        for k, loss, gradient, hessian in zip(
            tuple(active),
            *_compute_loss_and_derivatives(df, params[active], weights[active]),
        ):
            objective = loss + l2_penalties[k] @ params[k] ** 2 / 2
            if objective > best_objectives[k] * (1 + 1e-12):
                # The step overshot, so backtrack by halving it.
                steps[k] /= 2
                params[k] -= steps[k]
                continue
            objective_grad = gradient + l2_penalties[k] * params[k]
            best_objectives[k], steps[k] = (
                objective,
                np.linalg.lstsq(
                    hessian + np.diag(l2_penalties[k]), -objective_grad, 1e-13
                )[0],
            )
            params[k] += steps[k]
            if -objective_grad @ steps[k] <= _TOLERANCE * initial_losses.setdefault(
                k, loss
            ):
                active.remove(k)
        if not active:
            return [
                Linear(tuple(coefficients), intercept)
                for intercept, *coefficients in params.tolist()
            ]
    raise RuntimeError(f"A logistic model did not converge within {_MAX_PASSES} passes")


def _compute_loss_and_derivatives(
    df: DataFrame, params: np.ndarray, class_weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute the weighted log loss, gradient and Hessian for each parameter vector in a single pass."""
    num_models, num_params = params.shape
    triu_rows, triu_cols = np.triu_indices(num_params)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((num_models, 1 + num_params + len(triu_rows)))
        for batch in filter(len, batches):
            x = np.vstack([np.ones(len(batch)), arrays_to_matrix(batch["inputs"])])
            labels = batch["label"].to_numpy()
            products = x[triu_rows] * x[triu_cols]
            for sums, model_params, (neg_weight, pos_weight) in zip(
                totals, params, class_weights
            ):
                logits = model_params @ x
                weights = neg_weight + (pos_weight - neg_weight) * labels
                softplus = np.maximum(logits, 0) + np.log1p(np.exp(-np.abs(logits)))
                probabilities = np.exp(logits - softplus)
                sums[0] += weights @ (softplus - labels * logits)
                sums[1 : 1 + num_params] += x @ (weights * (probabilities - labels))
                sums[1 + num_params :] += products @ (
                    weights * probabilities * (1 - probabilities)
                )
        yield pa.record_batch(
            {"cell": np.arange(totals.size), "amount": totals.ravel()}
        )

    partial_sums_df = df.select("inputs", "label").mapInArrow(
        aggregate_partition, "cell bigint, amount double"
    )
    cell_sums = (
        partial_sums_df.groupBy("cell")
        .agg(F.sum("amount").alias("amount"))
        .toArrow()
        .sort_by("cell")
    )
    totals = cell_sums["amount"].to_numpy().reshape(num_models, -1)
    hessians = np.empty((num_models, num_params, num_params))
    hessians[:, triu_rows, triu_cols] = hessians[:, triu_cols, triu_rows] = totals[
        :, 1 + num_params :
    ]
    return totals[:, 0], totals[:, 1 : 1 + num_params], hessians
