"""Train multiple gradient-boosted models at once, sharing passes over the training data.

Rows are binned once, and the resulting duplicates are collapsed into one row with a count. Executors cache
the rows in blocks, along with each model's current outputs. A pass is one shuffle-free stage that aggregates
the histograms each model's current tree still needs, growing that tree by at least one level. A
cross-validated hyperparameter search therefore takes only as many passes as its slowest fit.

Two kinds of speculation save passes (optimistic construction; Gehrke et al., 1999). Up to a row limit, whole
trees are proposed for as long as a verification pass confirms them. Otherwise, a node is predicted to split
the way the same rows did in an earlier tree. Every split and leaf value is computed from sums over all rows,
so speculation never changes the resulting trees.

Trees have many levels, and launching a job takes longer than computing one level's histograms. Where the
cluster supports it, all passes after the proposals therefore run as all-reduce rounds of a single barrier
stage, with each task keeping its partition in memory.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, posexplode

from tillwise.functions.arrays import arrays_to_matrix
from tillwise.models import growth, lockstep
from tillwise.models.estimators import Boosted
from tillwise.models.growth import TreeLayout, assign_groups, compute_histograms
from tillwise.models.settings import ModelSettings
from tillwise.models.trees import Node
from tillwise.session import run_concurrently
from tillwise.sources.scratch import cached
from tillwise.sources.tables import union_by_name

PROPOSAL_ROWS = "spark.tillwise.proposalRows"

# Approximate sample size for the quantiles used as candidate split thresholds.
_THRESHOLD_ROWS = 200_000
# Maximum number of feature values (rows x features) for which trees are proposed.
_PROPOSAL_VALUES = 1 << 23
# Histogram cells per model per pass. Limits how many trees are proposed at once.
_CELLS_PER_PASS = 1 << 19
# Tasks apply new trees to the cached outputs on the fly. The cache is rebuilt after this many trees.
_TREES_BETWEEN_STORES = 8
# Deeper nodes rarely recur in other trees, so their splits are not cached for speculation.
_MAX_PROPOSAL_DEPTH = 4
# Feature values per block, and per task once the data is too large for one task per core.
_BLOCK_VALUES = 1 << 19
_TASK_VALUES = 1 << 26
# Per-task memory budget for data kept between rounds. Larger inputs are streamed block by block on each pass.
_HELD_BYTES = 1 << 29
# Maximum number of partial histograms that one task merges.
_FAN_IN = 256
# Derivatives are rounded to multiples of this so that their sums do not depend on summation order.
_QUANTIZATION_STEP = 2.0**-32

_BINNED_SCHEMA = "bins binary, label double, lot bigint"
_BLOCK_SCHEMA = "source bigint, bins binary, labels binary, counts binary, lots binary"


@dataclass(frozen=True)
class Examples:
    """Training data: `size` rows with `width` features in `inputs`, a `label`, and a sampling hash in `lot`."""

    rows: DataFrame
    size: int
    width: int


@dataclass(frozen=True)
class Objective:
    """Log loss weighted by `class_weights` (negative, positive), or squared error if no weights are given.

    `start` is the initial model output. `scale` is the order of magnitude of the residuals.
    """

    class_weights: tuple[float, float] | None = None
    start: float = 0.0
    scale: float = 1.0

    def derivatives(
        self, labels: np.ndarray, outputs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the quantized gradient and hessian of the loss for each row."""
        if self.class_weights is None:
            gradients = outputs - labels
            hessians = np.ones(len(labels))
        else:
            probs = (1 + np.tanh(outputs / 2)) / 2
            weights = np.take(self.class_weights, labels != 0)
            gradients = weights * (probs - labels)
            hessians = weights * probs * (1 - probs)
        step = math.ldexp(_QUANTIZATION_STEP, math.frexp(self.scale)[1])
        return (
            np.rint(gradients / step) * step,
            np.maximum(np.rint(hessians / _QUANTIZATION_STEP), 1) * _QUANTIZATION_STEP,
        )


def boost(
    requests: Sequence[tuple[Examples, Objective, ModelSettings]],
) -> list[Boosted]:
    """Fit one model per request. Requests with the same examples, binning and sampling mode share blocks.

    Trees are proposed for datasets of up to `spark.tillwise.proposalRows` rows. Setting it to 0 disables
    speculation, so every tree level takes one pass.
    """
    spark = requests[0][0].rows.sparkSession
    row_limit = int(spark.conf.get(PROPOSAL_ROWS, "100000"))
    request_sources = [
        _BlockSource(examples, s.bins, s.row_fraction < 1)
        for examples, _, s in requests
    ]
    sources = list(dict.fromkeys(request_sources))
    threshold_jobs = {
        (src.examples, src.bins): partial(_thresholds, src.examples, src.bins)
        for src in sources
    }
    cuts = dict(zip(threshold_jobs, run_concurrently(spark, threshold_jobs.values())))
    thresholds = [cuts[src.examples, src.bins] for src in sources]
    models = [
        _TrainingState(
            _FitSpec(
                model_id, sources.index(source), examples.width, objective, settings
            ),
            row_limit > 0,
        )
        for model_id, (source, (examples, objective, settings)) in enumerate(
            zip(request_sources, requests)
        )
    ]
    # A proposal is accepted only if its sums match the full dataset's, so proposing from a subset is wasted work.
    is_small = [
        src.examples.size <= min(row_limit, _PROPOSAL_VALUES // src.examples.width)
        for src in sources
    ]

    with cached(
        _build_blocks(sources, [src.examples.rows for src in sources], thresholds)
    ) as blocks:
        while active := [
            model for model in models if model.wanted and is_small[model.fit.source]
        ]:
            with _with_outputs(blocks, active) as scored:
                _verify_proposals(
                    scored,
                    active,
                    _propose(scored, [(model.fit, model.wanted) for model in active]),
                )
        if row_limit > 0 and (active := [model for model in models if model.remaining]):
            _grow_in_lockstep(spark, blocks, active)
        while active := [model for model in models if model.remaining]:
            with _with_outputs(blocks, active) as scored:
                while (
                    active
                    and max(len(model.fit.recent) for model in active)
                    < _TREES_BETWEEN_STORES
                ):
                    _grow_from_all_rows(scored, active)
                    active = [model for model in active if model.remaining]
    return [_model(model, thresholds[model.fit.source]) for model in models]


class _BlockSource(NamedTuple):
    """A dataset to bin. Subsampled (`drawn`) rows keep their hashes, so duplicates merge only within a block."""

    examples: Examples
    bins: int
    drawn: bool


@dataclass(frozen=True)
class _FitSpec:
    """Model state sent to tasks. The cached blocks hold the output of the first `stored` trees."""

    number: int
    source: int
    width: int
    objective: Objective
    settings: ModelSettings
    stored: int = 0
    recent: tuple[TreeLayout, ...] = ()

    def outputs(self, block: dict) -> np.ndarray:
        """Return the combined output of all finished trees for each row in the block."""
        return _add_tree_outputs(
            block["outputs"][self.number], self.recent, block["bins"]
        )

    def drawn(self, block: dict, ahead: int) -> np.ndarray:
        """Return each row's subsampled count for the tree at offset `ahead` (0 is the next tree)."""
        counts = block["counts"]
        if self.settings.row_fraction >= 1:
            return counts
        multiplier = self._generator(ahead, 0).integers(
            1 << 64, dtype=np.uint64
        ) | np.uint64(1)
        is_sampled = block["lots"] * multiplier < np.uint64(
            self.settings.row_fraction * 2.0**64
        )
        return np.diff(
            np.cumsum(is_sampled).take(np.cumsum(counts, dtype=np.intp) - 1), prepend=0
        )

    def usable(self, ahead: int) -> np.ndarray:
        """Return a mask of the features that the tree at offset `ahead` may split on."""
        num_features = max(1, round(self.settings.feature_fraction * self.width))
        return self._generator(ahead, 1).permutation(self.width) < num_features

    def evidence(self, block: dict, outputs: np.ndarray, drawn: np.ndarray) -> tuple:
        """Return the sampled rows' bins, their counts, gradients and hessians, and the number of bins."""
        bins, labels = block["bins"], block["labels"]
        if not drawn.all():
            indices = np.flatnonzero(drawn > 0)
            bins, labels, outputs, drawn = (
                array.take(indices, axis=-1) for array in (bins, labels, outputs, drawn)
            )
        counts = drawn.astype(float)
        gradients, hessians = self.objective.derivatives(labels, outputs)
        return (
            bins,
            np.array([counts, counts * gradients, counts * hessians]),
            self.settings.bins,
        )

    def measure(
        self, block: dict, layouts: Sequence[TreeLayout]
    ) -> Iterator[np.ndarray]:
        """Yield the group histograms of each layout, treating the layouts as the next trees in order."""
        outputs = self.outputs(block)
        for ahead, (route, values) in enumerate(layouts):
            groups = assign_groups((route, values), block["bins"])
            sampled_counts = self.drawn(block, ahead) * (groups > 0)
            histogram_inputs = self.evidence(block, outputs, sampled_counts)
            yield compute_histograms(
                *histogram_inputs, groups.compress(sampled_counts > 0), len(values) - 1
            )
            if ahead + 1 < len(layouts):
                outputs += values.take(groups)

    def _generator(self, ahead: int, stream_id: int) -> np.random.Generator:
        tree_index = self.stored + len(self.recent) + ahead
        return np.random.default_rng(
            [self.settings.seed % 2**64, tree_index, stream_id]
        )


class _TrainingState:
    """Tracks a model's finished trees, its in-progress tree (`growing`), and how many to propose at once."""

    def __init__(self, fit: _FitSpec, is_speculative: bool):
        self.fit, self.stride = fit, int(is_speculative)
        self.trees: list[np.ndarray] = []
        self.outlines: list[TreeLayout] = []
        self._is_guessing = is_speculative
        self._guesses = {}
        self.growing = self._sapling()

    @property
    def remaining(self) -> int:
        return self.fit.settings.trees - len(self.trees)

    @property
    def wanted(self) -> int:
        settings = self.fit.settings
        max_proposals = max(
            1,
            _CELLS_PER_PASS // (settings.most_leaves * self.fit.width * settings.bins),
        )
        return min(self.stride, self.remaining, max_proposals)

    def accept(self, trees: Sequence[np.ndarray]) -> None:
        self.trees += trees
        self.outlines += map(growth.outline, trees)
        self.fit = replace(self.fit, recent=tuple(self.outlines[self.fit.stored :]))
        self.growing = self._sapling()

    def extend(self, histograms: np.ndarray) -> None:
        """Extend the in-progress tree using the histograms it requested."""
        tree, finished = self.growing.extend(histograms)
        if self._is_guessing:
            splits = self.growing.splits
            self._guesses.update(
                (path, splits[path])
                for path in splits
                if len(path) <= _MAX_PROPOSAL_DEPTH
            )
        if finished:
            self.accept([tree])

    def _sapling(self) -> growth.IncrementalTreeBuilder:
        return growth.IncrementalTreeBuilder(
            self.fit.settings, self.fit.usable(0), self._guesses
        )


def _model(state: _TrainingState, thresholds: Sequence[np.ndarray]) -> Boosted:
    def to_node(
        node_id: int,
        feature_index: int,
        last_bin: int,
        _: int,
        rows: float,
        *sums: float,
    ) -> Node:
        if feature_index == growth.LEAF:
            return Node(node_id, None, None, round(rows), *sums)
        return Node(
            node_id,
            feature_index,
            float(thresholds[feature_index][last_bin]),
            round(rows),
            *sums,
        )

    nodes = tuple(
        tuple(to_node(*node) for node in tree.tolist()) for tree in state.trees
    )
    return Boosted(
        nodes, state.fit.objective.start, state.fit.objective.class_weights is not None
    )


def _sample(examples: Examples, size: int) -> DataFrame:
    """Return a deterministic sample of about `size` rows, independent of partitioning."""
    return examples.rows.filter(pmod("lot", lit(examples.size)) < size)


def _thresholds(examples: Examples, bins: int) -> list[np.ndarray]:
    """Compute each feature's thresholds for at most `bins` bins, as midpoints between observed values."""

    def compute_cuts(feature: pa.Table) -> pa.Table:
        values, counts = np.unique(feature["col"].to_numpy(), return_counts=True)
        lower = np.arange(len(values))
        if len(values) > bins:
            lower = np.unique(
                np.cumsum(counts).searchsorted(np.arange(1, bins) * counts.sum() / bins)
            )
        lower = (
            np.unique(np.minimum(lower, len(values) - 2))
            if len(values) > 1
            else lower[:0]
        )
        return pa.table(
            {
                "pos": feature["pos"][:1],
                "cuts": [values[lower] / 2 + values[lower + 1] / 2],
            }
        )

    values = _sample(examples, _THRESHOLD_ROWS).select(posexplode("inputs"))
    finite = values.filter(F.abs("col") < math.inf)
    cuts_by_feature = dict(
        finite.groupBy("pos")
        .applyInArrow(compute_cuts, "pos int, cuts array<double>")
        .collect()
    )
    return [
        np.array(cuts_by_feature.get(feature_index, []), float)
        for feature_index in range(examples.width)
    ]


def _bin_rows(
    rows: DataFrame, source: _BlockSource, cuts: Sequence[np.ndarray]
) -> DataFrame:
    """Bin each row's features. Keep `lot` if rows are subsampled; otherwise collapse duplicates into a `count`."""
    dtype = np.min_scalar_type(source.bins - 1)

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bins = np.array(
                list(map(np.searchsorted, cuts, arrays_to_matrix(batch["inputs"]))),
                dtype,
            ).T
            buffers = [None, pa.py_buffer(bins.tobytes())]
            keys = pa.Array.from_buffers(
                pa.binary(bins[0].nbytes), len(batch), buffers
            ).cast(pa.binary())
            yield pa.record_batch(
                {"bins": keys, "label": batch["label"], "lot": batch["lot"]}
            )

    binned = rows.mapInArrow(bin_batches, _BINNED_SCHEMA)
    if source.drawn:
        return binned.withColumn("count", expr("1L"))
    return (
        binned.groupBy("bins", "label").count().withColumn("lot", expr("bigint(NULL)"))
    )


def _build_blocks(
    sources: Sequence[_BlockSource],
    tables: Sequence[DataFrame],
    cuts: Sequence[Sequence],
) -> RDD:
    """Bin each source's table into array blocks. Tasks run in one wave unless that would make them too large.

    Returns an RDD because a fit takes hundreds of passes, and query planning would cost more than each pass.
    """
    bin_formats = [
        (src.examples.width, np.min_scalar_type(src.bins - 1)) for src in sources
    ]

    def serialize_block(
        source: int, batches: Sequence[pa.RecordBatch]
    ) -> pa.RecordBatch:
        rows = pa.concat_batches(batches)
        bins = pc.binary_join(
            pa.ListArray.from_arrays([0, len(rows)], rows["bins"].cast(pa.binary())),
            b"",
        )
        numeric_cols = (
            [rows[name].drop_null().to_numpy().tobytes()]
            for name in ("label", "count", "lot")
        )
        return pa.record_batch(
            [[source], bins, *numeric_cols],
            ["source", "bins", "labels", "counts", "lots"],
        )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered: dict[int, list[pa.RecordBatch]] = {}
        for batch in batches:
            for source in batch["source"].unique().to_pylist():
                buffered.setdefault(source, []).append(
                    batch.filter(pc.equal(batch["source"], source))
                )
                if (
                    sum(map(len, buffered[source])) * bin_formats[source][0]
                    >= _BLOCK_VALUES
                ):
                    yield serialize_block(source, buffered.pop(source))
        yield from map(serialize_block, buffered, buffered.values())

    def deserialize_block(row: Row) -> dict:
        width, dtype = bin_formats[row.source]
        bins = np.frombuffer(row.bins, dtype).reshape(-1, width)
        labels = np.frombuffer(row.labels)
        is_new_run = (bins[1:] != bins[:-1]).any(axis=1) | (labels[1:] != labels[:-1])
        run_starts = np.flatnonzero(np.append(True, is_new_run))
        labels = labels[run_starts]
        counts = np.add.reduceat(np.frombuffer(row.counts, np.int64), run_starts)
        return {
            "source": row.source,
            "bins": np.ascontiguousarray(bins[run_starts].T),
            "labels": (
                labels.astype(np.uint8) if np.isin(labels, (0, 1)).all() else labels
            ),
            "counts": counts.astype(np.min_scalar_type(counts.max())),
            "lots": np.frombuffer(row.lots, np.uint64),
        }

    num_cores = tables[0].sparkSession.sparkContext.defaultParallelism
    num_partitions = sum(src.examples.rows.rdd.getNumPartitions() for src in sources)
    num_values = sum(src.examples.size * src.examples.width for src in sources)
    num_tasks = max(
        min(num_cores, num_partitions), math.ceil(num_values / _TASK_VALUES)
    )
    binned = map(_bin_rows, tables, sources, cuts)
    rows = union_by_name(
        table.withColumn("source", lit(source_id))
        for source_id, table in enumerate(binned)
    )
    # Assign each source to a few adjacent partitions so that it produces few partial histograms.
    partition_id = expr(
        f"int((source * {num_tasks} + pmod(xxhash64(bins, label, lot), {num_tasks})) div {len(sources)})"
    )
    partitioned = rows.repartitionById(num_tasks, partition_id)
    if any(src.drawn for src in sources):
        partitioned = partitioned.sortWithinPartitions("bins", "label")
    return partitioned.mapInArrow(pack_blocks, _BLOCK_SCHEMA).rdd.map(deserialize_block)


def _add_tree_outputs(
    outputs: np.ndarray, trees: Iterable[TreeLayout], bins: np.ndarray
) -> np.ndarray:
    total = outputs.copy()
    for route, values in trees:
        total += values.take(assign_groups((route, values), bins))
    return total


@contextmanager
def _with_outputs(blocks: RDD, models: Sequence[_TrainingState]) -> Iterator[RDD]:
    """Yield cached blocks with the `outputs` of all finished trees, and mark those trees as stored.

    Outputs are recomputed from the base blocks, so no checkpoint is written and recovering from executor
    loss takes a single step.
    """
    for model in models:
        model.fit = replace(model.fit, stored=len(model.trees), recent=())
    broadcast_models = blocks.context.broadcast(
        [
            (
                model.fit.number,
                model.fit.source,
                float(model.fit.objective.start),
                model.outlines,
            )
            for model in models
        ]
    )

    def score_block(block: dict) -> dict:
        outputs = {
            model_id: _add_tree_outputs(
                np.full(len(block["labels"]), base_score), trees, block["bins"]
            )
            for model_id, source, base_score, trees in broadcast_models.value
            if source == block["source"]
        }
        return block | {"outputs": outputs}

    try:
        with cached(blocks.map(score_block)) as scored:
            yield scored
    finally:
        broadcast_models.destroy()


def _propose(
    sample: RDD, requests: Sequence[tuple[_FitSpec, int]]
) -> list[list[np.ndarray]]:
    """Propose the requested number of next trees for each fit, treating `sample` as the full dataset."""

    def key_by_request(block: dict) -> Iterator[tuple[int, dict]]:
        for request_id, (fit, _) in enumerate(requests):
            if fit.source == block["source"]:
                yield request_id, block | {"outputs": fit.outputs(block)}

    def propose_trees(
        request_id: int, blocks: Iterable[dict]
    ) -> tuple[int, list[np.ndarray]]:
        (fit, num_trees), trees = requests[request_id], []
        fields = "bins", "labels", "counts", "lots", "outputs"
        rows = {
            name: np.concatenate([block[name] for block in blocks], axis=-1)
            for name in fields
        }
        outputs = rows["outputs"]
        for ahead in range(num_trees):
            histogram_inputs = fit.evidence(rows, outputs, fit.drawn(rows, ahead))
            tree, _ = growth.grow_tree(
                *growth.make_splitter_from_rows(*histogram_inputs),
                fit.settings,
                fit.usable(ahead),
            )
            outputs = _add_tree_outputs(outputs, [growth.outline(tree)], rows["bins"])
            trees.append(tree)
        return request_id, trees

    proposals = (
        sample.flatMap(key_by_request)
        .groupByKey(len(requests))
        .map(lambda entry: propose_trees(*entry))
        .collectAsMap()
    )
    return [proposals.get(request_id, []) for request_id in range(len(requests))]


def _verify_proposals(
    blocks: RDD,
    models: Sequence[_TrainingState],
    proposals: Sequence[Sequence[np.ndarray]],
) -> None:
    """Rebuild the proposed trees in one pass and accept each model's trees up to the first mismatch."""
    proposals_by_model = {
        model.fit.number: (model.fit, trees) for model, trees in zip(models, proposals)
    }

    def is_mismatch(entry: tuple[tuple[int, int], np.ndarray]) -> bool:
        (model_id, ahead), histograms = entry
        fit, trees = proposals_by_model[model_id]
        root, split_fn = growth.make_splitter_from_leaves(trees[ahead], histograms)
        tree, finished = growth.grow_tree(
            root, split_fn, fit.settings, fit.usable(ahead)
        )
        return not (finished and np.array_equal(tree, trees[ahead]))

    requests = [
        (fit, list(map(growth.outline, trees)))
        for fit, trees in proposals_by_model.values()
    ]
    num_tasks = min(blocks.context.defaultParallelism, sum(map(len, proposals))) or 1
    mismatches = (
        _compute_partial_histograms(blocks, requests)
        .reduceByKey(np.add, num_tasks)
        .filter(is_mismatch)
        .keys()
        .collect()
    )
    for model, trees in zip(models, proposals):
        num_valid = min(
            (ahead for model_id, ahead in mismatches if model_id == model.fit.number),
            default=len(trees),
        )
        model.stride = 8 * num_valid if num_valid == len(trees) else 0
        model.accept(trees[:num_valid])


def _grow_in_lockstep(
    spark: SparkSession, blocks: RDD, models: Sequence[_TrainingState]
) -> None:
    """Grow all remaining trees in one barrier stage, or several if the sources do not fit in memory together.

    Models whose source alone exceeds the memory budget are skipped.
    """

    def estimate_bytes(block: dict) -> int:
        """Estimate memory for the block plus each model's sampled bins, counts, gradients, hessians and outputs."""
        num_models = sum(model.fit.source == block["source"] for model in models)
        return block["lots"].nbytes + (num_models + 1) * (
            block["bins"].nbytes + 32 * len(block["labels"])
        )

    def train_partition(
        partition: Iterator[dict], all_reduce: lockstep.AllReduceFn
    ) -> list[tuple[int, list[np.ndarray]]]:
        local_data: dict[_TrainingState, list[tuple[dict, np.ndarray]]] = {}
        for block in partition:
            for model in models:
                if model.fit.source == block["source"]:
                    base_scores = np.full(
                        len(block["labels"]), float(model.fit.objective.start)
                    )
                    local_data.setdefault(model, []).append(
                        (
                            block,
                            _add_tree_outputs(
                                base_scores, model.outlines, block["bins"]
                            ),
                        )
                    )
        while _add_trees(local_data, all_reduce):
            pass
        return [(model.fit.number, model.trees) for model in local_data]

    num_tasks = min(blocks.getNumPartitions(), lockstep.slots(spark))
    if not 0 < num_tasks <= _FAN_IN:
        return
    sizes = Counter()
    counts = Counter()
    trees_by_model = {}
    for source, size in blocks.map(
        lambda block: (block["source"], estimate_bytes(block))
    ).collect():
        sizes[source] += size
        counts[source] += 1
    for sources in _group_sources_by_size(sizes, num_tasks * _HELD_BYTES):
        is_partitioned = (
            len(sources) == len(sizes) and num_tasks == blocks.getNumPartitions()
        )
        stage_blocks = (
            blocks
            if is_partitioned
            else _distribute_blocks(
                blocks, {source: counts[source] for source in sources}, num_tasks
            )
        )
        trees_by_model |= lockstep.run(spark, stage_blocks, train_partition)
    for model in models:
        model.accept(trees_by_model.get(model.fit.number, [])[len(model.trees) :])


def _group_sources_by_size(sizes: Mapping[int, int], max_bytes: int) -> list[list[int]]:
    """Pack sources into groups of at most `max_bytes`, skipping any source that exceeds the limit."""
    groups, free_bytes = [], 0
    for source, size in sorted(sizes.items()):
        if size <= free_bytes:
            groups[-1].append(source)
            free_bytes -= size
        elif size <= max_bytes:
            groups.append([source])
            free_bytes = max_bytes - size
    return groups


def _distribute_blocks(blocks: RDD, counts: Mapping[int, int], num_tasks: int) -> RDD:
    """Repartition the blocks of the sources in `counts` (blocks per source) into even, contiguous ranges."""
    total = sum(counts.values())
    indexed = blocks.filter(lambda block: block["source"] in counts).zipWithIndex()
    return (
        indexed.map(lambda entry: entry[::-1])
        .partitionBy(num_tasks, lambda i: i * num_tasks // total)
        .values()
    )


def _add_trees(
    local_data: dict[_TrainingState, list[tuple[dict, np.ndarray]]],
    all_reduce: lockstep.AllReduceFn,
) -> int:
    """Grow each model's next tree from this task's blocks and outputs, and return the number of rounds.

    All tasks with rows for a model receive the same aggregated histograms, so they grow identical trees.
    """

    def prepare_inputs(fit: _FitSpec, block: dict, outputs: np.ndarray) -> tuple:
        return fit.evidence(block, outputs, fit.drawn(block, 0))

    def compute_local_histograms(model: _TrainingState) -> np.ndarray:
        layout, total = model.growing.survey(), 0
        for bins, stats, bin_count in active_inputs[model]:
            groups = assign_groups(layout, bins)
            if not groups.all():
                indices = np.flatnonzero(groups > 0)
                bins = bins.take(indices, axis=1)
                stats = stats.take(indices, axis=1)
                groups = groups.take(indices)
            total += compute_histograms(
                bins, stats, bin_count, groups, len(layout[1]) - 1
            )
        return total

    active_inputs = {
        model: [prepare_inputs(model.fit, *entry) for entry in local_data[model]]
        for model in local_data
        if model.remaining
    }
    num_rounds = 0
    while histograms := all_reduce(
        {model.fit.number: compute_local_histograms(model) for model in active_inputs}
    ):
        num_rounds += 1
        for model in list(active_inputs):
            tree, finished = model.growing.extend(histograms[model.fit.number])
            if finished:
                del active_inputs[model]
                model.accept([tree])
                for block, outputs in local_data[model]:
                    outputs[:] = _add_tree_outputs(
                        outputs, model.outlines[-1:], block["bins"]
                    )
    return num_rounds


def _grow_from_all_rows(blocks: RDD, models: Sequence[_TrainingState]) -> None:
    """Run one pass over the data, growing each model's in-progress tree by at least one level."""
    requests = [(model.fit, [model.growing.survey()]) for model in models]
    histograms = _compute_partial_histograms(blocks, requests).reduceByKeyLocally(
        np.add
    )
    for model in models:
        model.extend(histograms[model.fit.number, 0])


def _compute_partial_histograms(
    blocks: RDD, requests: Sequence[tuple[_FitSpec, Sequence[TreeLayout]]]
) -> RDD:
    """Return group histograms keyed by (model id, layout index), with at most `_FAN_IN` partials per key."""

    def aggregate_partition(
        partition_id: int, partition: Iterator[dict]
    ) -> Iterable[tuple[tuple, np.ndarray]]:
        sums = {}
        for block in partition:
            for fit, layouts in requests:
                if fit.source == block["source"]:
                    for ahead, histograms in enumerate(fit.measure(block, layouts)):
                        sums[fit.number, ahead, partition_id] = (
                            sums.get((fit.number, ahead, partition_id), 0) + histograms
                        )
        return sums.items()

    def assign_bucket(
        num_buckets: int, entry: tuple[tuple, np.ndarray]
    ) -> tuple[tuple, np.ndarray]:
        (*key, bucket), histograms = entry
        return (*key, bucket % num_buckets), histograms

    num_buckets, partials = blocks.getNumPartitions(), blocks.mapPartitionsWithIndex(
        aggregate_partition
    )
    while (num_buckets := math.ceil(num_buckets / _FAN_IN)) > 1:
        partials = partials.map(partial(assign_bucket, num_buckets)).reduceByKey(np.add)
    return partials.map(lambda entry: (entry[0][:2], entry[1]))
