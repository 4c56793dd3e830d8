"""Exact per-row Shapley (SHAP) values, expressed in log-odds for classifiers."""

from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    concat,
    desc,
    expr,
    get,
    lit,
    posexplode,
    row_number,
    transform,
)

from tillwise.functions.arrays import arrays_to_matrix, matrix_to_arrays
from tillwise.functions.columns import array_literal, quoted
from tillwise.models.estimators import Boosted, PretrainedTrees, Linear
from tillwise.models.model import Model
from tillwise.models.preprocessing import Preprocessor
from tillwise.models.trees import Split, Tree, splits
from tillwise.sources.tables import require_columns

# One split on a root-to-leaf path: (split index within the tree, feature, branch taken, probability).
# The probability is the fraction of background rows reaching the split that take this branch.
Step = tuple[int, int, bool, float]

# Target number of feature values per batch. Most of the per-tree cost is independent of the row count.
_BATCH_VALUES = 1 << 20
# Number of split outcomes that can be packed into one integer key alongside a pattern ID.
_TESTS_PER_KEY = 32


def shapley_values(
    model: Model, df: DataFrame, background: DataFrame | None = None
) -> DataFrame:
    """Add `base_value` and per-feature `contributions`, which together sum to each row's raw score.

    Features outside a coalition are marginalized over `background`, which defaults to `df`. For trees
    this is done per split, using the fraction of background rows that take each branch (Lundberg,
    Erion and Lee, 2018).
    """
    require_columns(df, model.features)
    background = df if background is None else background
    preprocessor = model.preprocessor
    estimator = model.estimator
    if isinstance(estimator, Linear):
        base_value, contributions = _explain_linear(estimator, preprocessor, background)
    elif isinstance(estimator, Boosted | PretrainedTrees):
        base_value, contributions = _explain_trees(
            estimator.trees, preprocessor.array(), background
        )
    else:
        raise TypeError(
            f"Only linear and tree models can be explained, not {estimator}"
        )
    shap_columns = {
        "base_value": lit(float(base_value)),
        "contributions": contributions,
    }
    return preprocessor.using(
        df, lambda prepared_df: prepared_df.withColumns(shap_columns)
    )


def build_contribution_table(
    shap_df: DataFrame, model: Model, keep_columns: Sequence[str]
) -> DataFrame:
    """Expand the output of `shapley_values` into one named contribution column per feature."""
    names = model.preprocessor.names()
    columns = (f"contributions[{i}] AS {quoted(name)}" for i, name in enumerate(names))
    return shap_df.selectExpr(*map(quoted, keep_columns), "base_value", *columns)


def shapley_importance(
    shap_df: DataFrame, model: Model, by: Sequence[str] = ()
) -> DataFrame:
    """Rank features by mean absolute contribution in the output of `shapley_values`."""
    names = array_literal(model.preprocessor.names(), "string")
    rank_window = Window.partitionBy(*by).orderBy(
        desc("mean_abs_contribution"), "feature"
    )
    return (
        shap_df.select(
            *by, posexplode("contributions").alias("position", "contribution")
        )
        .groupBy(*by, "position")
        .agg(expr("avg(abs(contribution)) AS mean_abs_contribution"))
        .select(*by, get(names, "position").alias("feature"), "mean_abs_contribution")
        .withColumn("rank", row_number().over(rank_window))
    )


def _explain_linear(
    linear: Linear, inputs: Preprocessor, background: DataFrame
) -> tuple[float, Column]:
    means = inputs.means(background)
    base_value = linear.intercept + float(np.dot(linear.weights, means))
    num_numeric = inputs.plain_width
    numeric = array(
        *((inputs.column(i) - means[i]) * linear.weights[i] for i in range(num_numeric))
    )
    if not inputs.categorical:
        return base_value, numeric
    freqs, weights = (
        array_literal(values[num_numeric:], "double")
        for values in (means, linear.weights)
    )
    indicators = concat(*(feature.indicators() for feature in inputs.categorical))
    return base_value, concat(
        numeric, transform(indicators, lambda x, i: (x - freqs[i]) * weights[i])
    )


def _explain_trees(
    trees: Sequence[Tree], inputs: Column, background: DataFrame
) -> tuple[float, Column]:
    branch_probs = _compute_branch_probabilities(trees, inputs, background)
    leaves = [
        list(_iter_leaf_paths(tree, enumerate(probs)))
        for tree, probs in zip(trees, branch_probs)
    ]
    base_value = sum(
        value * np.prod([step[3] for step in path])
        for tree in leaves
        for value, path in tree
    )

    @arrow_udf("array<double>")
    def compute_contributions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for matrix in _rebatch_inputs(batches):
            contributions = np.zeros_like(matrix)
            for tree, tree_leaves in zip(trees, leaves):
                if isinstance(tree, Split):
                    pattern_contributions, pattern_ids = _tree_contributions(
                        tree, tree_leaves, matrix
                    )
                    for feature in {split.feature for split in splits(tree)}:
                        contributions[feature] += pattern_contributions[feature].take(
                            pattern_ids
                        )
            yield matrix_to_arrays(contributions)

    return base_value, compute_contributions(inputs)


def _rebatch_inputs(batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
    """Combine batches into (features, rows) matrices of about `_BATCH_VALUES` values, preserving order."""
    buffer = []
    for batch in batches:
        buffer.append(arrays_to_matrix(batch))
        if sum(matrix.size for matrix in buffer) >= _BATCH_VALUES:
            yield np.hstack(buffer)
            buffer = []
    if buffer:
        yield np.hstack(buffer)


def _compute_branch_probabilities(
    trees: Sequence[Tree], inputs: Column, background: DataFrame
) -> list[list[float]]:
    """Return the fraction of rows at each split that take the yes branch, or 0.5 if no rows reach it."""

    def to_bitset(flags: np.ndarray) -> int:
        return int.from_bytes(np.packbits(flags).tobytes())

    def evaluate_split(matrix: np.ndarray, feature: int, threshold: float) -> int:
        return to_bitset(matrix[feature] <= threshold)

    def count_rows(
        tree: Tree, evaluate: Callable[[int, float], int], node_mask: int
    ) -> Iterator[tuple[int, int]]:
        if isinstance(tree, Split):
            yes_mask = node_mask & evaluate(tree.feature, tree.threshold)
            yield yes_mask.bit_count(), node_mask.bit_count()
            yield from count_rows(tree.yes, evaluate, yes_mask)
            yield from count_rows(tree.no, evaluate, node_mask ^ yes_mask)

    def aggregate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((sum(splits_per_tree), 2), np.int64)
        for batch in batches:
            # Cache the results because boosted trees often repeat the same split conditions.
            evaluate = cache(partial(evaluate_split, arrays_to_matrix(batch[0])))
            root_mask = to_bitset(np.ones(len(batch), bool))
            counts = [
                pair for tree in trees for pair in count_rows(tree, evaluate, root_mask)
            ]
            totals += np.array(counts, np.int64).reshape(totals.shape)
        yield pa.record_batch(
            [np.arange(len(totals)), *totals.T], ["split", "yes", "reaching"]
        )

    splits_per_tree = [sum(1 for _ in splits(tree)) for tree in trees]
    probs = dict(
        background.select(inputs.alias("inputs"))
        .mapInArrow(aggregate_counts, "split bigint, yes bigint, reaching bigint")
        .filter("reaching > 0")
        .groupBy("split")
        .agg(F.sum("yes") / F.sum("reaching"))
        .collect()
    )
    split_ids = iter(range(sum(splits_per_tree)))
    return [
        [probs.get(next(split_ids), 0.5) for _ in range(num_splits)]
        for num_splits in splits_per_tree
    ]


def _iter_leaf_paths(
    tree: Tree, indexed_probs: Iterator[tuple[int, float]], path: tuple[Step, ...] = ()
) -> Iterator[tuple[float, tuple[Step, ...]]]:
    if not isinstance(tree, Split):
        yield tree, path
        return
    split_idx, prob = next(indexed_probs)
    yield from _iter_leaf_paths(
        tree.yes, indexed_probs, (*path, (split_idx, tree.feature, True, prob))
    )
    yield from _iter_leaf_paths(
        tree.no, indexed_probs, (*path, (split_idx, tree.feature, False, 1 - prob))
    )


def _tree_contributions(
    tree: Split, leaves: Sequence[tuple[float, Sequence[Step]]], matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one tree's contributions, with shape (features, patterns), and each row's pattern ID.

    A leaf's weight is a product with one factor per feature: the background probability of following the
    path if the feature is outside the coalition, and 0 or 1 if it is inside. The Shapley value of such a
    game is the integral of a polynomial (Owen, 1972), which Gaussian quadrature evaluates exactly. Rows
    with identical split outcomes are deduplicated, so each pattern is computed once.
    """
    outcomes = np.array(
        [matrix[split.feature] <= split.threshold for split in splits(tree)]
    )
    unique_indices, pattern_ids = _find_unique_split_patterns(outcomes)
    outcomes = outcomes[:, unique_indices]

    points, weights = np.polynomial.legendre.leggauss(
        max(len(path) for _, path in leaves) // 2 + 1
    )
    points = (points[:, None, None] + 1) / 2
    weights = weights[:, None, None] / 2
    contributions = np.zeros((len(matrix), len(unique_indices)))
    for value, path in leaves:
        features = list({feature for _, feature, _, _ in path})
        path_probs = np.ones((len(features), 1))
        on_path = np.ones((len(features), len(unique_indices)))
        for split_idx, feature, branch, prob in path:
            path_probs[features.index(feature)] *= prob
            on_path[features.index(feature)] *= outcomes[split_idx] == branch
        delta = on_path - path_probs
        factors = path_probs + points * delta
        leave_one_out_products = factors.prod(axis=1, keepdims=True) / np.where(
            factors > 0, factors, 1.0
        )
        contributions[features] += (
            value * delta * (weights * leave_one_out_products).sum(axis=0)
        )
    return contributions, pattern_ids


def _find_unique_split_patterns(outcomes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative row index per distinct pattern of split outcomes, and each row's pattern ID."""
    pattern_ids = np.zeros(outcomes.shape[1], np.int64)
    for start in range(0, len(outcomes), _TESTS_PER_KEY):
        bits = np.zeros(len(pattern_ids), np.uint32)
        for outcome in outcomes[start : start + _TESTS_PER_KEY]:
            bits += bits
            bits += outcome
        encoded = pa.array(pattern_ids << _TESTS_PER_KEY | bits).dictionary_encode()
        pattern_ids = encoded.indices.to_numpy().astype(np.int64)
    unique_indices = np.empty(pattern_ids.max() + 1, np.int64)
    unique_indices[pattern_ids] = np.arange(len(pattern_ids))
    return unique_indices, pattern_ids
