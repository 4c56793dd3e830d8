"""Regression solvers that use moments aggregated in Spark, vectorised across groups.

The last column of the moments is the target. Undefined results are NaN or infinite, so callers
suppress the corresponding NumPy warnings.
"""

import math
from typing import NamedTuple

import numpy as np

LEAST_SQUARES_MEASURES = (
    "coefficient",
    "std_error",
    "t_value",
    "p_value",
    "ci_low",
    "ci_high",
    "r_squared",
    "f_statistic",
)

# Lasso penalty grid: the number of log-spaced alphas, and the ratio alpha_min / alpha_max.
ALPHA_CANDIDATES = 100
ALPHA_RANGE = 1e-3

# Relative tolerance below which values are treated as floating-point error.
_NOISE = 1e-12


class Moments(NamedTuple):
    n: np.ndarray
    means: np.ndarray
    covariance: np.ndarray


def least_squares(moments: Moments) -> dict[str, np.ndarray]:
    """Return OLS estimates and classical test statistics, with the intercept first.

    All results are NaN for groups with collinear regressors.
    """
    n, means, covariance = moments
    k = means.shape[1] - 1
    inv_std = _inverse_deviations(moments)
    correlation = covariance * inv_std[:, :, None] * inv_std[:, None, :]
    is_full_rank = np.linalg.eigvalsh(correlation[:, :k, :k])[:, 0] > _NOISE
    inverse = np.linalg.inv(
        np.where(is_full_rank[:, None, None], correlation[:, :k, :k], np.eye(k))
    )
    inverse *= np.where(
        is_full_rank[:, None, None], inv_std[:, :k, None] * inv_std[:, None, :k], np.nan
    )

    target_cov = np.where(inv_std[:, k:] > 0, covariance[:, :, k], 0.0)
    slopes = np.matvec(inverse, target_cov[:, :k])
    total_var = target_cov[:, k]
    explained_var = np.vecdot(slopes, target_cov[:, :k])
    residual_var = np.where(
        total_var - explained_var <= _NOISE * total_var, 0.0, total_var - explained_var
    )
    dof = n - k - 1

    coefficients = np.column_stack(
        [means[:, k] - np.vecdot(slopes, means[:, :k]), slopes]
    )
    intercept_factor = 1 + np.vecdot(means[:, :k], np.matvec(inverse, means[:, :k]))
    variance_factors = np.column_stack(
        [intercept_factor, np.diagonal(inverse, axis1=1, axis2=2)]
    )
    std_errors = np.sqrt(variance_factors * (residual_var / dof)[:, None])
    t_values = coefficients / np.where(std_errors > 0, std_errors, np.nan)
    margin_of_error = std_errors * student_critical_value(0.05, dof)[:, None]
    return {
        "coefficient": coefficients,
        "std_error": std_errors,
        "t_value": t_values,
        "p_value": student_two_sided_p(t_values, dof[:, None]),
        "ci_low": coefficients - margin_of_error,
        "ci_high": coefficients + margin_of_error,
        "r_squared": (1 - residual_var / total_var)[:, None],
        "f_statistic": (explained_var / k * dof / residual_var)[:, None],
    }


def fit_lasso_cv(folds: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Cross-validate a lasso and return each group's best penalty and standardised coefficients.

    `folds` holds moments per group and fold. A regressor that is constant or perfectly correlated
    with an earlier one gets a coefficient of 0. Ties are broken in favour of the largest penalty.
    """
    n_groups, n_folds, n_columns = folds.means.shape
    k = n_columns - 1
    # Build one training set per held-out fold, plus a final one containing all folds.
    train = _pool_moments(folds, np.vstack([1 - np.eye(n_folds), np.ones(n_folds)]))
    overall = Moments(*(moment[:, -1] for moment in train))
    inv_std = _inverse_deviations(overall)
    correlation = (overall.covariance * inv_std[:, :, None] * inv_std[:, None, :])[
        :, :k, :k
    ]
    is_redundant = np.tril(np.abs(correlation) > 1 - _NOISE, -1).any(axis=2)
    scale = np.where(is_redundant | (inv_std[:, k:] == 0), 0.0, inv_std[:, :k])[
        :, None, :
    ]

    gram = train.covariance[..., :k, :k] * scale[..., :, None] * scale[..., None, :]
    target_cov = train.covariance[..., :k, k] * scale
    alpha_max = np.abs(target_cov[:, -1]).max(axis=1, keepdims=True)
    alphas = alpha_max * np.geomspace(1, ALPHA_RANGE, ALPHA_CANDIDATES)

    cv_error = np.zeros_like(alphas)
    for fold in range(n_folds):
        slopes = lasso_path(gram[:, fold], target_cov[:, fold], alphas) * scale
        residual_weights = np.concatenate(
            [-slopes, np.ones((*alphas.shape, 1))], axis=2
        )
        bias = np.matvec(residual_weights, folds.means[:, fold] - train.means[:, fold])
        cv_error += bias**2 + np.vecdot(
            residual_weights @ folds.covariance[:, fold], residual_weights
        )
    best_alpha = alphas[np.arange(n_groups), cv_error.argmin(axis=1)]
    return (
        best_alpha,
        lasso_path(gram[:, -1], target_cov[:, -1], best_alpha[:, None])[:, 0],
    )


def lasso_path(
    gram: np.ndarray, target_cov: np.ndarray, alphas: np.ndarray
) -> np.ndarray:
    """Return exact lasso coefficients at each penalty, with shape (groups, penalties, regressors).

    The solution is linear in the penalty between knots, where a regressor enters or leaves the active
    set, so the path is computed knot by knot (LARS; Efron, Hastie, Johnstone and Tibshirani, 2004).
    """
    n_groups, k = target_cov.shape
    group_idx = np.arange(n_groups)
    signs = np.zeros((n_groups, k))
    alpha_upper = np.full((n_groups, 1), np.inf)
    path = np.zeros((*alphas.shape, k))
    for _ in range(100 * k):
        active = signs != 0
        active_gram = np.where(active[:, :, None] & active[:, None, :], gram, np.eye(k))
        solution = np.linalg.solve(
            active_gram, np.stack([target_cov * active, signs], axis=2)
        )
        unpenalised = solution[..., 0]
        shrinkage = solution[..., 1]
        segment = unpenalised[:, None, :] - alphas[:, :, None] * shrinkage[:, None, :]
        path = np.where(
            (alphas < alpha_upper)[:, :, None],
            np.where(active[:, None], segment, 0.0),
            path,
        )

        residual_cov = target_cov - np.matvec(gram, unpenalised)
        gap_slope = 1 - np.sign(residual_cov) * np.matvec(gram, shrinkage)
        entry_alphas = np.where(
            ~active & (gap_slope > 1e-9), np.abs(residual_cov) / gap_slope, 0.0
        )
        knots = np.where(signs * shrinkage < 0, unpenalised / shrinkage, entry_alphas)
        regressor_idx = knots.argmax(axis=1)
        alpha_upper = np.minimum(alpha_upper, knots.max(axis=1, keepdims=True))
        unfinished = alpha_upper[:, 0] > alphas.min(axis=1)
        if not unfinished.any():
            return path
        new_signs = np.where(
            active[group_idx, regressor_idx],
            0.0,
            np.sign(residual_cov[group_idx, regressor_idx]),
        )
        signs[group_idx[unfinished], regressor_idx[unfinished]] = new_signs[unfinished]
    raise ArithmeticError("The lasso path did not reach its smallest penalty")


def student_two_sided_p(t: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Return the two-sided p-value of `t` under Student's t-distribution with `dof` degrees of freedom.

    Evaluates the regularised incomplete beta function I_x(dof / 2, 1 / 2) as a hypergeometric series,
    either directly or through its complement, whichever converges faster.
    """
    half_dof = np.asarray(dof, float) / 2
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    log_beta = log_gamma(half_dof) + math.lgamma(0.5) - log_gamma(half_dof + 0.5)
    x_tail = dof / (dof + t * t)
    x_centre = t * t / (dof + t * t)
    prefactor = np.exp(half_dof * np.log(x_tail) + 0.5 * np.log(x_centre) - log_beta)
    use_tail = (x_tail < 0.5) | (np.abs(t) > 8)
    x = np.where(use_tail, x_tail, x_centre)
    a = np.where(use_tail, half_dof, 0.5)
    total = term = prefactor / a
    step = 0
    while (term > 1e-17 * np.maximum(total, 1e-3)).any():
        term = term * x * (half_dof + 0.5 + step) / (a + 1 + step)
        total, step = total + term, step + 1
    return np.clip(np.where(use_tail, total, 1 - total), 0.0, 1.0)


def student_critical_value(significance: float, dof: np.ndarray) -> np.ndarray:
    """Find the two-sided critical t-value at the given significance level by bisection on arctan(t)."""
    unique_dof, inverse_indices = np.unique(dof, return_inverse=True)
    low = np.zeros_like(unique_dof)
    high = np.full_like(unique_dof, math.pi / 2)
    for _ in range(50):
        middle = (low + high) / 2
        too_small = student_two_sided_p(np.tan(middle), unique_dof) > significance
        low = np.where(too_small, middle, low)
        high = np.where(too_small, high, middle)
    return np.tan(high)[inverse_indices]


def _inverse_deviations(moments: Moments) -> np.ndarray:
    """Return the reciprocal of each column's standard deviation, or 0 for a constant column."""
    std = np.sqrt(np.abs(np.diagonal(moments.covariance, axis1=-2, axis2=-1)))
    has_variance = std > _NOISE * np.abs(moments.means)
    return has_variance / np.where(has_variance, std, 1.0)


def _pool_moments(folds: Moments, fold_masks: np.ndarray) -> Moments:
    """Pool moments across folds. Each row of `fold_masks` selects one set of folds to combine."""
    counts = folds.n[:, None, :] * fold_masks
    n = counts.sum(axis=2)
    weights = counts / n[:, :, None]
    means = weights @ folds.means
    offsets = folds.means[:, None] - means[:, :, None]
    within_cov = np.einsum("guf,gfij->guij", weights, folds.covariance)
    return Moments(
        n,
        means,
        within_cov + np.einsum("guf,gufi,gufj->guij", weights, offsets, offsets),
    )
