import tracemalloc

import numpy as np
import pytest

from tillwise.models import explain
from tillwise.models.model import Model
from tillwise.models.trees import Split, Tree, tree_values
from tillwise.session import session_settings


def generate_tree(rng: np.random.Generator, depth: int) -> Tree:
    if not depth:
        return rng.normal()
    children = (generate_tree(rng, depth - 1) for _ in range(2))
    return Split(int(rng.integers(4)), float(rng.integers(-2, 3)), *children)


def predict_row(tree: Tree, row: np.ndarray) -> float:
    while isinstance(tree, Split):
        tree = tree.yes if row[tree.feature] <= tree.threshold else tree.no
    return tree


@pytest.mark.parametrize("depth", [0, 1, 4, 8, 9])
def test_leaf_values_match_row_by_row_traversal(depth):
    rng = np.random.default_rng(depth)
    tree = generate_tree(rng, depth)
    inputs = rng.choice([*range(-3, 4), np.nan, np.inf, -np.inf], (4, 2_000))
    assert np.all(
        tree_values(tree, inputs)
        == np.array([predict_row(tree, row) for row in inputs.T])
    )


def test_scoring_does_not_allocate_value_arrays_for_internal_nodes():
    rng = np.random.default_rng(1)
    tree = generate_tree(rng, 6)
    inputs = rng.normal(size=(4, 100_000))
    tracemalloc.start()
    try:
        values = tree_values(tree, inputs)
        assert tracemalloc.get_traced_memory()[1] < 3 * values.nbytes
    finally:
        tracemalloc.stop()


def test_shapley_values_merge_small_batches_and_preserve_row_alignment(
    spark, table, monkeypatch
):
    rng = np.random.default_rng(2)
    call_count = spark.sparkContext.accumulator(0)
    trees = [generate_tree(rng, depth) for depth in (2, 6)]
    inputs = rng.normal(0, 2, (300, 4))
    df = table("a double, b double, c double, d double", inputs.tolist())
    original_fn = explain._tree_contributions
    monkeypatch.setattr(
        explain,
        "_tree_contributions",
        lambda *args: call_count.add(1) or original_fn(*args),
    )
    monkeypatch.setattr(explain, "_BATCH_VALUES", 4 * 120)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        actual = explain.shapley_values(
            Model.of_trees("abcd", trees), df.repartition(1)
        ).collect()
    assert len(actual) == 300 and call_count.value == len(trees) * 3
    for row in actual:
        assert row.base_value + sum(row.contributions) == pytest.approx(
            sum(predict_row(tree, row) for tree in trees)
        )


@pytest.mark.parametrize("tests", [1, 32, 33, 70])
def test_rows_share_pattern_iff_all_split_outcomes_match(tests):
    split_outcomes = np.random.default_rng(tests).random((tests, 5_000)) < 0.02
    unique_indices, inverse_indices = explain._find_unique_split_patterns(
        split_outcomes
    )
    assert np.array_equal(
        split_outcomes[:, unique_indices[inverse_indices]], split_outcomes
    )
    assert len(unique_indices) == np.unique(split_outcomes, axis=1).shape[1]
