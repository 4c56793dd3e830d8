"""Histogram-based, leaf-wise (best-first) growth of a single boosted tree using second-order gains.

A histogram has shape (3, features, bins) and holds a node's row counts, gradient sums and hessian sums.
Histograms of disjoint row sets are additive, which lets Spark aggregate them.
"""

import heapq
from collections.abc import Callable, Mapping

import numpy as np

from tillwise.models.settings import ModelSettings

# A tree is an array of nodes. The root has ID 1, and node k has children 2k and 2k + 1, stored at indices
# `yes` (left) and `yes + 1` (right). Rows in `bin` or below go left. A leaf points to itself.
NODE_DTYPE = np.dtype(
    [(name, np.int64) for name in ("node", "input", "bin", "yes")]
    + [(name, np.float64) for name in ("rows", "gradient", "hessian", "value")]
)
LEAF = -1
_ANY_BIN = np.iinfo(np.int64).max

# Node IDs in deeper trees would overflow int64.
_MAX_DEPTH = 62
# Gains below this fraction of the parent node's score are floating-point noise.
_MIN_GAIN = 1e-10

SplitHistogramFn = Callable[[int, int, int], np.ndarray | None]
# Routes rows to groups: a (feature, bin, left, right) split or a group ID. Group 0 gets no histogram.
Route = tuple | int
# A route and the value each group adds to a row's raw score. Uses plain values so it can be broadcast.
TreeLayout = tuple[Route, np.ndarray]
# The (feature, bin, side) conditions leading to a node. A path selects the same rows in every tree.
NodePath = frozenset[tuple[int, int, int]]
# Maps the path of each internal node to (feature, bin, side with more rows).
Splits = Mapping[NodePath, tuple[int, int, int]]
_ROOT: NodePath = frozenset()


def grow_tree(
    root_histogram: np.ndarray,
    divide: SplitHistogramFn,
    settings: ModelSettings,
    usable: np.ndarray,
    best: dict | None = None,
) -> tuple[np.ndarray, bool]:
    """Grow a tree on the features in the `usable` mask. Return the tree and whether it is complete.

    `divide(node_id, feature, bin)` returns both child histograms, or None if they have not been computed.
    In that case the tree is incomplete if a child could be split: compute its leaf histograms and call
    this function again. `best` caches each node's best split across these calls.
    """
    nodes, candidates, is_complete = [], [], True
    best = {} if best is None else best
    max_depth = (
        min(settings.max_depth, _MAX_DEPTH) if settings.max_depth > 0 else _MAX_DEPTH
    )
    max_nodes = 2 * settings.leaves - 1 if settings.leaves > 0 else np.inf

    def add_leaves(first_id: int, totals: list[list[float]]) -> bool:
        for node_id, (count, gradient, hessian) in enumerate(totals, first_id):
            value = (
                -settings.learning_rate * gradient / (hessian + settings.leaf_penalty)
                if count
                else 0.0
            )
            nodes.append(
                [node_id, LEAF, _ANY_BIN, len(nodes), count, gradient, hessian, value]
            )
        has_enough_rows = (
            max(count for count, *_ in totals) >= 2 * settings.min_leaf_rows
        )
        return (
            has_enough_rows
            and first_id.bit_length() <= max_depth
            and len(nodes) < max_nodes
        )

    def enqueue_splits(first_id: int, histograms: np.ndarray) -> None:
        if first_id not in best:
            best[first_id] = _best_splits(histograms, settings, usable)
        for idx, (gain, *split) in enumerate(
            best[first_id], len(nodes) - len(histograms)
        ):
            if gain > 0:
                heapq.heappush(candidates, (-gain, nodes[idx][0], idx, *split))

    if add_leaves(1, [root_histogram[:, 0].sum(axis=1).tolist()]):
        enqueue_splits(1, root_histogram[None])
    while candidates and len(nodes) < max_nodes:
        _, node_id, idx, feature, split_bin, left_totals, right_totals = heapq.heappop(
            candidates
        )
        nodes[idx][1:4] = feature, split_bin, len(nodes)
        if add_leaves(2 * node_id, [left_totals, right_totals]):
            child_histograms = divide(node_id, feature, split_bin)
            if child_histograms is None:
                is_complete = False
            else:
                enqueue_splits(2 * node_id, child_histograms)
    return np.array(list(map(tuple, nodes)), NODE_DTYPE), is_complete


class IncrementalTreeBuilder:
    """Grow a tree in rounds: `survey` plans the row groups, and `extend` consumes their histograms.

    Each node is aggregated at most once, and only one child per split is aggregated because its sibling
    is derived by histogram subtraction. Below the pending nodes, `survey` follows `speculative_splits`.
    Each correct speculation saves a round.
    """

    def __init__(
        self, settings: ModelSettings, usable: np.ndarray, speculative_splits: Splits
    ):
        self.splits: Splits = {}
        self._settings = settings
        self._usable = usable
        self._guesses = speculative_splits
        self._known: dict[NodePath, np.ndarray] = {}
        self._best: dict[int, list[tuple]] = {}
        self._groups: list[NodePath] = []
        self._families: list[tuple[NodePath, NodePath, NodePath]] = []

    def survey(self) -> TreeLayout:
        def build_route(path: NodePath, is_derived: bool) -> Route:
            is_cached = path in self._known
            split = (self.splits if is_cached else self._guesses).get(path)
            if split is None:
                if is_cached or is_derived:
                    return 0
                self._groups.append(path)
                return len(self._groups)
            feature, split_bin, larger_side = split
            children = _child_paths(path, feature, split_bin)
            self._families.append((path, *children))
            child_routes = [
                build_route(child, (is_cached or is_derived) and k == larger_side)
                for k, child in enumerate(children)
            ]
            return (feature, split_bin, *child_routes) if any(child_routes) else 0

        self._groups, self._families = [], []
        return build_route(_ROOT, False), np.zeros(len(self._groups) + 1)

    def extend(self, group_histograms: np.ndarray) -> tuple[np.ndarray, bool]:
        """Cache the histograms requested by `survey`, then return the updated result of `grow_tree`."""
        cached = self._known
        paths = {1: _ROOT}
        previous_splits = self.splits
        splits = {}
        cached.update(zip(self._groups, group_histograms))
        for parent, left, right in reversed(self._families):
            if parent not in cached and left in cached and right in cached:
                cached[parent] = cached[left] + cached[right]
        for parent, left, right in self._families:
            for child, sibling in ((left, right), (right, left)):
                if child not in cached:
                    cached[child] = cached[parent] - cached[sibling]

        def split_node(node_id: int, feature: int, split_bin: int) -> np.ndarray | None:
            path = paths[node_id]
            if path in previous_splits:
                splits[path] = previous_splits[path]
            else:
                counts = cached[path][0, feature]
                splits[path] = (
                    feature,
                    split_bin,
                    int(2 * counts[: split_bin + 1].sum() < counts.sum()),
                )
            left, right = paths[2 * node_id], paths[2 * node_id + 1] = _child_paths(
                path, feature, split_bin
            )
            return (
                np.array([cached[left], cached[right]])
                if left in cached and right in cached
                else None
            )

        self.splits = splits
        return grow_tree(
            cached[_ROOT], split_node, self._settings, self._usable, self._best
        )


def make_splitter_from_leaves(
    tree: np.ndarray, histograms: np.ndarray
) -> tuple[np.ndarray, SplitHistogramFn]:
    """Build the root histogram and split callback for `grow_tree` from a tree's leaf histograms.

    The callback returns None for splits that are not already in `tree`.
    """
    is_leaf = tree["input"] == LEAF
    node_histograms = np.empty((len(tree), *histograms.shape[1:]))
    node_histograms[is_leaf] = histograms
    child_histograms = {}
    for idx in np.flatnonzero(~is_leaf)[::-1]:
        *split, left_idx = tree[idx].item()[:4]
        child_histograms[*split] = node_histograms[left_idx : left_idx + 2]
        node_histograms[idx] = node_histograms[left_idx] + node_histograms[left_idx + 1]
    return node_histograms[0], lambda *split: child_histograms.get(split)


def make_splitter_from_rows(
    bins: np.ndarray, row_stats: np.ndarray, num_bins: int
) -> tuple[np.ndarray, SplitHistogramFn]:
    """Build the root histogram and split callback for `grow_tree` from in-memory rows.

    Only the smaller child is aggregated; its sibling is derived by histogram subtraction.
    """

    def build_histogram(rows: np.ndarray) -> np.ndarray:
        return compute_histograms(
            bins.take(rows, axis=1), row_stats.take(rows, axis=1), num_bins
        )[0]

    def split_node(node_id: int, feature: int, split_bin: int) -> np.ndarray:
        rows, parent_histogram = leaves.pop(node_id)
        left_mask = bins[feature].take(rows) <= split_bin
        left = rows.compress(left_mask)
        right = rows.compress(~left_mask)
        left_histogram = (
            build_histogram(left)
            if len(left) <= len(right)
            else parent_histogram - build_histogram(right)
        )
        histograms = np.array([left_histogram, parent_histogram - left_histogram])
        leaves.update(
            {
                2 * node_id: (left, histograms[0]),
                2 * node_id + 1: (right, histograms[1]),
            }
        )
        return histograms

    leaves = {
        1: (np.arange(bins.shape[1]), compute_histograms(bins, row_stats, num_bins)[0])
    }
    return leaves[1][1], split_node


def compute_histograms(
    bins: np.ndarray,
    row_stats: np.ndarray,
    num_bins: int,
    groups: np.ndarray | int = 1,
    count: int = 1,
) -> np.ndarray:
    """Compute a histogram for each group from 1 to `count`.

    `bins` has shape (features, rows) and `row_stats` has shape (3, rows). For large inputs, features are
    aggregated in pairs, and each feature's histogram is a marginal of the joint histogram.
    """
    joint_size = count * num_bins**2
    offsets = (np.asarray(groups, np.min_scalar_type(joint_size)) - 1) * num_bins

    def sum_by_cell(cells: np.ndarray, size: int) -> np.ndarray:
        cells = cells.astype(np.intp)
        return np.array([np.bincount(cells, stat, size) for stat in row_stats])

    sums = np.empty((len(bins), 3, count, num_bins))
    num_paired = len(bins) // 2 * 2 if bins.shape[1] > 2 * joint_size else 0
    for feature in range(0, num_paired, 2):
        cells = (offsets + bins[feature]) * num_bins + bins[feature + 1]
        joint = sum_by_cell(cells, joint_size).reshape(3, count, num_bins, num_bins)
        sums[feature], sums[feature + 1] = np.einsum("agij->agi", joint), np.einsum(
            "agij->agj", joint
        )
    for feature in range(num_paired, len(bins)):
        sums[feature] = sum_by_cell(offsets + bins[feature], count * num_bins).reshape(
            3, count, num_bins
        )
    return sums.swapaxes(0, 2)


def outline(tree: np.ndarray) -> TreeLayout:
    """Convert a tree to a `TreeLayout` with one group per leaf, in array order."""
    is_leaf = tree["input"] == LEAF
    routes = np.cumsum(is_leaf).tolist()
    for idx in np.flatnonzero(~is_leaf)[::-1]:
        _, feature, split_bin, left_idx = tree[idx].item()[:4]
        routes[idx] = feature, split_bin, routes[left_idx], routes[left_idx + 1]
    return routes[0], np.append(0.0, tree["value"][is_leaf])


def assign_groups(layout: TreeLayout, bins: np.ndarray) -> np.ndarray:
    """Return each row's group ID.

    Vectorized comparisons on byte columns are much faster than traversing the tree row by row.
    """
    route, values = layout
    return np.broadcast_to(
        _follow(route, bins, np.min_scalar_type(len(values)).type), bins.shape[1]
    )


def _follow(route: Route, bins: np.ndarray, kind: type) -> np.ndarray:
    if isinstance(route, int):
        return kind(route)
    feature, split_bin, *child_routes = route
    left, right = (_follow(child, bins, kind) for child in child_routes)
    return left ^ ((bins[feature] > split_bin).view(np.uint8) * (left ^ right))


def _child_paths(
    path: NodePath, feature: int, split_bin: int
) -> tuple[NodePath, NodePath]:
    return path | {(feature, split_bin, 0)}, path | {(feature, split_bin, 1)}


def _best_splits(
    histograms: np.ndarray, settings: ModelSettings, usable: np.ndarray
) -> list[tuple]:
    """Return each histogram's highest-gain valid split as (gain, feature, bin, left totals, right totals)."""
    child_totals = np.empty((2, *histograms.shape))
    np.cumsum(histograms, axis=-1, out=child_totals[0])
    np.subtract(child_totals[0, ..., -1:], child_totals[0], out=child_totals[1])
    counts = child_totals[:, :, 0]
    gradients = child_totals[:, :, 1]
    hessians = child_totals[:, :, 2]
    scores = gradients**2 / np.maximum(hessians + settings.leaf_penalty, 1e-100)
    is_valid = (counts >= max(settings.min_leaf_rows, 1)) & (
        hessians >= settings.min_leaf_hessian
    )
    parent_score = scores[0, ..., -1:]
    gains = scores[0] + scores[1] - parent_score
    gains *= (
        is_valid[0] & is_valid[1] & usable[:, None] & (gains > _MIN_GAIN * parent_score)
    )
    best = []
    for node, cell in enumerate(gains.reshape(len(gains), -1).argmax(axis=1).tolist()):
        split = divmod(cell, gains.shape[-1])
        best.append(
            (
                float(gains[node, *split]),
                *split,
                *child_totals[:, node, :, split[0], split[1]].tolist(),
            )
        )
    return best
