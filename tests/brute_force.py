"""Brute-force reference implementations of the statistics, sharing no code or optimisations with the library."""

import itertools
import math
from collections import Counter
from collections.abc import Sequence

import numpy as np

_QUADRATURE = np.polynomial.legendre.leggauss(400)


def roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return float((differences > 0).mean() + (differences == 0).mean() / 2)


def average_precision(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def find_best_threshold(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)

    def f1(percent: int) -> float:
        predicted_positive = scores >= percent / 100
        return (
            2
            * labels[predicted_positive].sum()
            / max(predicted_positive.sum() + labels.sum(), 1)
        )

    return max(range(5, 96), key=f1) / 100


def standardise(train: np.ndarray, rows: np.ndarray) -> np.ndarray:
    medians = np.nanmedian(train, axis=0)
    train, rows = (np.where(np.isnan(x), medians, x) for x in (train, rows))
    return (rows - train.mean(axis=0)) / np.where(
        np.ptp(train, axis=0) > 0, train.std(axis=0), 1
    )


def add_intercept(x: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(x)), x])


def logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit logistic regression with a unit L2 penalty by Newton's method; return the intercept and coefficients."""
    x, penalty = add_intercept(x), np.diag([0] + [1] * x.shape[1])
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = x.T * (weights * p * (1 - p)) @ x + penalty
        beta -= np.linalg.solve(hessian, x.T @ (weights * (p - y)) + penalty @ beta)
    return beta


def ridge(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    x, penalty = add_intercept(x), np.diag([0] + [1] * x.shape[1])
    return np.linalg.solve(x.T @ x + penalty, x.T @ y)


def fit_robust_least_squares(
    x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return OLS coefficients and HC3 standard errors from the sandwich estimator."""
    x = add_intercept(x)
    xtx_inv = np.linalg.inv(x.T @ x)
    beta = xtx_inv @ x.T @ y
    adjusted_residuals = (y - x @ beta) / (1 - np.diag(x @ xtx_inv @ x.T))
    return beta, np.sqrt(np.diag(xtx_inv @ (x.T * adjusted_residuals**2) @ x @ xtx_inv))


def fit_lasso_path(x: np.ndarray, y: np.ndarray, alphas: np.ndarray) -> np.ndarray:
    """Return lasso coefficients per alpha, choosing the lowest-loss stationary point over all sign patterns."""
    x, y = x - x.mean(axis=0), y - y.mean()
    best_beta = np.zeros((len(alphas), x.shape[1]))
    best_loss = np.full(len(alphas), (y**2).mean() / 2)
    for signs in map(np.array, itertools.product([0, 1, -1], repeat=x.shape[1])):
        x_active = x[:, signs != 0]
        if not signs.any() or np.linalg.matrix_rank(x_active, 1e-8) < x_active.shape[1]:
            continue
        beta = np.zeros_like(best_beta)
        rhs = (x_active.T @ y)[:, None] - len(y) * np.outer(signs[signs != 0], alphas)
        beta[:, signs != 0] = np.linalg.solve(x_active.T @ x_active, rhs).T
        loss = ((y - beta @ x.T) ** 2).mean(axis=1) / 2 + alphas * np.abs(beta).sum(
            axis=1
        )
        improved = loss < best_loss * (1 - 1e-13)
        best_beta[improved], best_loss[improved] = beta[improved], loss[improved]
    return best_beta


def fit_lasso_cv(x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    feature_mask = [
        np.ptp(column) > 0
        and not any((column == prev_column).all() for prev_column in x.T[:i])
        for i, column in enumerate(x.T)
    ]
    x = standardise(x, x) * feature_mask
    alphas = np.abs(x.T @ (y - y.mean())).max() / len(y) * np.logspace(0, -3, 100)
    errors = np.zeros(100)
    for held_out in np.array_split(np.arange(len(y)), 5):
        x_train = np.delete(x, held_out, axis=0)
        y_train = np.delete(y, held_out)
        predicted = (
            y_train.mean()
            + fit_lasso_path(x_train, y_train, alphas)
            @ (x[held_out] - x_train.mean(axis=0)).T
        )
        errors += ((y[held_out] - predicted) ** 2).mean(axis=1)
    return alphas[errors.argmin()], fit_lasso_path(x, y, alphas)[errors.argmin()]


def student_two_sided_p(t: float, dof: int) -> float:
    """Return the two-sided p-value by integrating the Student's t density over the angle atan(t / sqrt(dof))."""
    nodes, weights = _QUADRATURE

    def integrate_density(upper: float) -> float:
        return upper * (weights * np.cos((nodes + 1) * upper / 2) ** (dof - 1)).sum()

    return 1 - integrate_density(
        math.atan(abs(t) / math.sqrt(dof))
    ) / integrate_density(math.pi / 2)


def count_transitions(journeys: Sequence[tuple[Sequence | None, bool]]) -> Counter:
    counts = Counter()
    for path, converted in journeys:
        channels = [channel for channel in path or [] if channel is not None]
        counts.update(
            itertools.pairwise(["Start", *channels, "Conv" if converted else "Null"])
        )
    return counts


def build_count_matrix(counts: Counter) -> tuple[list, np.ndarray]:
    channels = sorted(
        {state for transition in counts for state in transition}
        - {"Start", "Conv", "Null"}
    )
    states = ["Start", *channels, "Conv", "Null"]
    return channels, np.array(
        [[counts[a, b] for b in states] for a in states[:-2]], float
    )


def compute_absorption_probabilities(chain: np.ndarray) -> np.ndarray:
    """Return the probability of reaching Conv from each transient state."""
    n_states = chain.shape[-2]
    return np.linalg.solve(
        np.eye(n_states) - chain[..., :n_states], chain[..., [n_states]]
    )[..., 0]


def removal_effects(chain: np.ndarray) -> np.ndarray:
    """Zero each channel's incoming transitions and re-solve the chain; channels are on the last axis."""
    effects = []
    for channel in range(1, chain.shape[-2]):
        ablated = chain.copy()
        ablated[..., channel] = 0
        effects.append(
            1
            - compute_absorption_probabilities(ablated)[..., 0]
            / compute_absorption_probabilities(chain)[..., 0]
        )
    return np.stack(effects, axis=-1)


def sample_posterior_effects(counts: np.ndarray, draws: int = 40_000) -> np.ndarray:
    rng = np.random.default_rng(0)
    return removal_effects(
        np.stack([rng.dirichlet(row + 1, draws) for row in counts], axis=1)
    )


def is_close_to_percentile(
    estimate: float, sample: np.ndarray, percentile: int
) -> bool:
    """Check whether an estimate from 4,000 draws is within sampling tolerance of the percentile."""
    tolerance = 4 if percentile == 50 else 1.5
    low, high = np.percentile(sample, [percentile - tolerance, percentile + tolerance])
    return low <= estimate <= high


def compute_tree_shap(
    trees, background: np.ndarray, row: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the base value and SHAP values, averaging contributions over all feature permutations."""

    def expected_value(node, coalition, node_rows: np.ndarray) -> float:
        if not isinstance(node, tuple):
            return node
        feature, threshold, left, right = node
        left_mask = node_rows[:, feature] <= threshold
        left_weight = left_mask.mean() if len(node_rows) else 0.5
        left_weight = (
            float(row[feature] <= threshold) if feature in coalition else left_weight
        )
        left_value = expected_value(left, coalition, node_rows[left_mask])
        right_value = expected_value(right, coalition, node_rows[~left_mask])
        return left_weight * left_value + (1 - left_weight) * right_value

    features = range(len(row))
    coalition_values = {
        frozenset(coalition): sum(
            expected_value(tree, coalition, background) for tree in trees
        )
        for size in range(len(row) + 1)
        for coalition in itertools.combinations(features, size)
    }
    total = np.zeros(len(row))
    for order in itertools.permutations(features):
        for step, feature in enumerate(order):
            total[feature] += (
                coalition_values[frozenset(order[: step + 1])]
                - coalition_values[frozenset(order[:step])]
            )
    return coalition_values[frozenset()], total / math.factorial(len(row))
