"""Decision trees as plain data structures, so that any ensemble can be scored and explained."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


class Split(NamedTuple):
    """An internal node. Rows take the `yes` branch if the input at index `feature` is <= `threshold`."""

    feature: int
    threshold: float
    yes: Tree
    no: Tree


# A leaf is represented by its value.
Tree = Split | float


class Node(NamedTuple):
    """A fitted tree node, with statistics summed over its training rows. `feature` is None for a leaf.

    The root has ID 1. Node k routes rows whose input is <= `threshold` to 2k, and the rest to 2k + 1.
    """

    node: int
    feature: int | None
    threshold: float | None
    row_count: int
    gradient: float
    hessian: float
    value: float


def tree_from_nodes(nodes: Iterable[Node]) -> Tree:
    subtrees: dict[int, Tree] = {}
    for node_id, feature, threshold, *_, value in sorted(nodes, reverse=True):
        children = (subtrees[child_id] for child_id in (2 * node_id, 2 * node_id + 1))
        subtrees[node_id] = (
            value if feature is None else Split(feature, threshold, *children)
        )
    return subtrees[1]


def tree_from_json(node: list | float) -> Tree:
    if not isinstance(node, list):
        return float(node)
    feature, threshold, yes, no = node
    return Split(feature, threshold, tree_from_json(yes), tree_from_json(no))


def splits(tree: Tree) -> Iterator[Split]:
    """Yield the tree's splits in pre-order, visiting the `yes` branch before the `no` branch."""
    if isinstance(tree, Split):
        yield tree
        yield from splits(tree.yes)
        yield from splits(tree.no)


def tree_column(tree: Tree, get_input_col: Callable[[int], Column]) -> Column:
    if not isinstance(tree, Split):
        return lit(float(tree))
    condition = get_input_col(tree.feature) <= tree.threshold
    return when(condition, tree_column(tree.yes, get_input_col)).otherwise(
        tree_column(tree.no, get_input_col)
    )


def tree_values(tree: Tree, inputs: np.ndarray) -> np.ndarray | float:
    """Return the leaf value for each row in a batch. `inputs` has shape (features, rows)."""
    leaf_values: list[float] = []
    leaf_indices = _assign_leaf_indices(
        tree, inputs, leaf_values, np.min_scalar_type(sum(1 for _ in splits(tree))).type
    )
    return np.take(leaf_values, leaf_indices)


def _assign_leaf_indices(
    tree: Tree, inputs: np.ndarray, leaf_values: list[float], dtype: type
) -> np.ndarray:
    """Append the tree's leaves to `leaf_values` and return each row's index into that list.

    Selecting between byte-sized indices is cheaper than selecting between the values themselves.
    """
    if not isinstance(tree, Split):
        leaf_values.append(tree)
        return dtype(len(leaf_values) - 1)
    yes_idx = _assign_leaf_indices(tree.yes, inputs, leaf_values, dtype)
    no_idx = _assign_leaf_indices(tree.no, inputs, leaf_values, dtype)
    return no_idx ^ (
        (inputs[tree.feature] <= tree.threshold).view(np.uint8) * (yes_idx ^ no_idx)
    )
