"""Logistic and ridge regression with one coefficient per category, for high-cardinality features.

The coefficients stay distributed in Spark. Each iteration aggregates gradients and curvatures per
coefficient and sends the resulting search direction back to the rows. It then takes a Newton step in the
subspace spanned by that direction and the previous step, which makes this a preconditioned
conjugate-gradient method. Only the aggregates needed to compute the step are collected to the driver.

Rows and coefficients are partitioned into shards once. Each row is co-located with its coefficient for
the highest-cardinality feature. An iteration shuffles only a few values for each coefficient that a
shard references but does not own.

Every training row has exactly one indicator per feature, and the intercept is not regularized, so each
feature's coefficients sum to 0 at the optimum. Enforcing this constraint halves the iteration count.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, expr, lit, pmod, when, xxhash64

from tillwise.functions.arrays import arrays_to_matrix
from tillwise.models.estimators import Linear
from tillwise.models.preprocessing import Preprocessor
from tillwise.models.settings import ModelSettings
from tillwise.sources.scratch import cached, materialize

log = logging.getLogger(__name__)

# The fit has converged when no coefficient's last or proposed update exceeds this times the target's scale.
TOLERANCE = 3e-4

# Target (min, max) rows per shard. Shards grow towards the max when there are too few cores for more shards.
_SHARD_ROWS = 50_000, 1_000_000
# Number of shard updates between checkpoints, which truncate the RDD lineage.
_CHANGES_PER_CHECKPOINT = 20
# The intercept and the numeric features use positions -1, -2, ..., and each forms its own block.
_INTERCEPT = -1


def fit_wide_linear(
    examples: DataFrame,
    inputs: Preprocessor,
    settings: ModelSettings,
    scale: float = 1.0,
) -> tuple[Preprocessor, Linear]:
    """Fit a linear model on a DataFrame with the feature columns, `_label` and `_weight`.

    The coefficients are joined to the vocabulary table. The returned estimator treats each categorical
    feature as a single input with weight 1, whose value is the coefficient of the row's category.
    """
    spark = examples.sparkSession
    vocabulary = inputs.vocabulary
    size = examples.count()
    is_classifier = settings.type == "logistic"
    dense = len(inputs.numeric) + 1
    max_shards, min_shards = (
        math.ceil(size / shard_rows) for shard_rows in _SHARD_ROWS
    )
    count = max(min(spark.sparkContext.defaultParallelism, max_shards), min_shards)
    with ExitStack() as caches:
        shards = _Shards(
            spark.sparkContext.parallelize([(k, {}) for k in range(count)], 1),
            count,
            caches,
        )
        row_messages = _distribute_rows(examples, inputs, size, count)
        shards.update(
            row_messages, partial(_init_shard, count, dense, vocabulary.sizes)
        )
        best_objective, backtrack_factor, move = (
            np.inf,
            -0.5,
            partial(_apply_step, {}, (0.0, 0.0)),
        )
        for _ in range(max(settings.max_iterations, 1)):
            prepare = partial(_with_derivatives, is_classifier, move)
            shards.exchange(
                prepare,
                _compute_partial_derivatives,
                partial(_with_directions, settings.penalty),
            )
            blocks = _compute_block_sums(shards.collect("sums"), dense)
            objective = sum(block.objective for block in blocks.values())
            if objective > best_objective * (1 + 1e-12):
                # The objective increased: backtrack by halving what remains of the step.
                move, backtrack_factor = (
                    partial(_apply_step, {}, (0.0, backtrack_factor)),
                    0.5,
                )
                continue
            best_objective, backtrack_factor, move = (
                objective,
                -0.5,
                partial(_apply_step, {}, (0.0, 0.0)),
            )
            if max(block.movement for block in blocks.values()) <= TOLERANCE * scale:
                break
            shards.exchange(dict, _get_requested_directions, _with_output_directions)
            step_sizes = _newton_step(
                blocks, sum(shards.collect("plane")), settings.penalty
            )
            move = partial(_apply_step, _compute_centring_shifts(blocks), step_sizes)
        else:
            log.warning(
                "The model has not converged within %d iterations",
                settings.max_iterations,
            )

        shard_coefs = shards.latest.mapValues(
            lambda shard: move(shard)["value"].tolist()
        )
        coefs = (
            spark.createDataFrame(
                shard_coefs, "shard bigint, held array<double>", verifySchema=False
            )
            .selectExpr("shard", "posexplode(held)")
            .selectExpr(
                f"bigint(pos) * {count} + shard - {dense} AS position",
                "col AS coefficient",
            )
        )
        table = materialize(vocabulary.table.join(coefs, "position"))
        intercept, *weights = (
            value for _, value in sorted(coefs.filter("position < 0").collect())[::-1]
        )
    model = Linear(
        (*weights, *(1.0 for _ in vocabulary.features)), intercept, is_classifier
    )
    return replace(inputs, vocabulary=replace(vocabulary, table=table)), model


class _Shards:
    """A cached RDD of (shard ID, dict of arrays) pairs, updated by passing messages between shards."""

    def __init__(self, first: RDD, count: int, caches: ExitStack):
        self.latest = first
        self._count = count
        self._changes = 0
        self._older, self._newest = (
            caches.enter_context(ExitStack()) for _ in range(2)
        )

    def update(self, messages: RDD, receive: Callable[[int, dict, dict], dict]) -> None:
        """Deliver messages of the form (recipient, (sender, payload)).

        Each shard is replaced by `receive(shard_id, shard, inbox)`, where `inbox` maps sender to payload.
        """

        def update_partition(records: Iterator[tuple]) -> Iterator[tuple[int, dict]]:
            shards, inboxes = {}, defaultdict(dict)
            for key, value in records:
                if isinstance(value, dict):
                    shards[key] = value
                else:
                    inboxes[key].update([value])
            return (
                (key, receive(key, shard, inboxes[key]))
                for key, shard in shards.items()
            )

        # Both RDDs use the same partitioner, so only the messages are shuffled.
        combined = self.latest.partitionBy(self._count).union(
            messages.partitionBy(self._count)
        )
        updated = combined.partitionBy(self._count).mapPartitions(
            update_partition, preservesPartitioning=True
        )
        self._older.push(self._newest.pop_all())
        self.latest, self._changes = (
            self._newest.enter_context(cached(updated)),
            self._changes + 1,
        )
        if self._changes % _CHANGES_PER_CHECKPOINT == 0:
            self.latest.checkpoint()

    def exchange(
        self, prepare: Callable, send: Callable[[dict], dict], receive: Callable
    ) -> None:
        """Run one round of message passing.

        `prepare` transforms each shard, `send` returns its payloads keyed by recipient, and
        `receive(shard, inbox)` returns its new state.
        """

        def build_messages(record: tuple[int, dict]) -> list[tuple]:
            src, shard = record
            return [
                (dst, (src, payload))
                for dst, payload in send(prepare(shard)).items()
                if dst != src
            ]

        def apply_messages(number: int, shard: dict, inbox: dict) -> dict:
            shard = prepare(shard)
            local_messages = {
                dst: payload for dst, payload in send(shard).items() if dst == number
            }
            return receive(shard, dict(sorted((inbox | local_messages).items())))

        self.update(self.latest.flatMap(build_messages), apply_messages)

    def collect(self, name: str) -> list[np.ndarray]:
        """Collect the small array `name` from each shard, computing the RDD and unpersisting older ones."""
        arrays = self.latest.map(lambda record: record[1][name]).collect()
        self._older.close()
        return arrays


def _distribute_rows(
    examples: DataFrame, inputs: Preprocessor, size: int, count: int
) -> RDD:
    """Merge duplicate rows by summing their weights, and pack the result into one message per shard."""

    def serialize_rows(rows: pa.Table) -> pa.Table:
        matrices = (
            arrays_to_matrix(rows[name].combine_chunks())
            for name in ("numbers", "positions")
        )
        arrays = [*matrices, rows["label"].to_numpy(), rows["weight"].to_numpy()]
        return pa.table(
            {
                "shard": rows["shard"][:1],
                "arrays": [[array.tobytes() for array in arrays]],
            }
        )

    vocabulary = inputs.vocabulary
    dense = len(inputs.numeric) + 1
    shard_feature = int(np.argmax(vocabulary.sizes))
    # Spread hot keys across all shards to avoid skew. The fill value is always treated as hot, because
    # its `rows` count excludes the nulls it replaces.
    hot_keys = vocabulary.table.filter(
        col("feature") == vocabulary.features[shard_feature]
    ).filter(
        (col("rows") > size / count / 20)
        | (col("value") == vocabulary.fills[shard_feature])
    )
    position = col("positions")[shard_feature]
    use_row_hash = position.isNull() | position.isin(
        [row.position for row in hot_keys.collect()]
    )
    shard_key = when(use_row_hash, xxhash64("numbers", "positions")).otherwise(
        position + dense
    )
    dense_values = F.array(lit(1.0), *map(inputs.column, range(len(inputs.numeric))))
    serialized = (
        vocabulary.look_up(examples, "position", "_positions")
        .groupBy(
            dense_values.alias("numbers"),
            expr("_positions AS positions"),
            expr("_label AS label"),
        )
        .agg(F.sum("_weight").alias("weight"))
        .withColumns(
            {
                "shard": pmod(shard_key, lit(count)),
                "positions": array_compact("positions"),
            }
        )
        .groupBy("shard")
        .applyInArrow(serialize_rows, "shard bigint, arrays array<binary>")
    )
    return serialized.rdd.map(lambda row: (row.shard, (row.shard, row.arrays)))


def _init_shard(
    count: int, dense: int, sizes: tuple[int, ...], number: int, _: dict, inbox: dict
) -> dict:
    """Build a shard from its rows. It owns every `count`-th coefficient from `number` on, initially 0."""
    dense_values, positions, labels, weights = inbox.get(number, [b""] * 4)
    labels = np.frombuffer(labels)
    # Coefficient IDs are 0-based here: dense coefficients in reverse order, then the categorical ones.
    coef_ids = np.frombuffer(positions, np.int64) + dense
    unique_ids, local_indices = np.unique(
        np.append(np.arange(dense), coef_ids), return_inverse=True
    )
    owner_order = np.argsort(unique_ids % count, kind="stable").astype(np.int32)
    owners, owner_offsets = np.unique(
        unique_ids[owner_order] % count, return_index=True
    )
    owned_positions = np.arange(number, dense + sum(sizes), count) - dense
    blocks = np.where(
        owned_positions < 0,
        owned_positions,
        np.cumsum(sizes).searchsorted(owned_positions, "right"),
    )
    return {
        "numbers": np.frombuffer(dense_values).reshape(dense, len(labels))[::-1],
        "uses": local_indices[dense:]
        .astype(np.int32)
        .reshape(np.count_nonzero(sizes), len(labels)),
        "labels": labels,
        "weights": np.frombuffer(weights),
        "slots": (unique_ids // count).astype(np.int32),
        "holders": dict(zip(owners.tolist(), np.split(owner_order, owner_offsets[1:]))),
        "bounds": blocks.searchsorted(np.arange(-dense, len(sizes) + 1)),
        **{
            name: np.zeros(len(labels))
            for name in ("output", "output_step", "output_direction")
        },
        **{
            name: np.zeros(len(owned_positions))
            for name in ("value", "step", "direction")
        },
    }


def _apply_step(
    shifts: dict[int, float], sizes: tuple[float, float], shard: dict
) -> dict:
    """Return the shard with its coefficients and outputs advanced by one step.

    `sizes` holds the step sizes along the search direction (plus per-block `shifts`) and the previous step.
    """
    block_sizes = np.diff(shard["bounds"])
    dense = len(shard["numbers"])
    shift = np.repeat(
        [shifts.get(k - dense, 0.0) for k in range(len(block_sizes))], block_sizes
    )
    step = sizes[0] * (shard["direction"] + shift) + sizes[1] * shard["step"]
    output_step = sizes[0] * shard["output_direction"] + sizes[1] * shard["output_step"]
    updates = {"value": shard["value"] + step, "output": shard["output"] + output_step}
    return shard | updates | {"step": step, "output_step": output_step}


def _with_derivatives(
    is_classifier: bool, move: Callable[[dict], dict], shard: dict
) -> dict:
    """Apply `move`, then add the shard's `loss` and its per-row derivatives, `slope` and `curvature`."""
    shard = move(shard)
    outputs = shard["output"]
    labels = shard["labels"]
    weights = shard["weights"]
    if is_classifier:
        softplus = np.log1p(np.exp(-np.abs(outputs))) + np.maximum(outputs, 0)
        losses = softplus - labels * outputs
        slopes = np.exp(outputs - softplus) - labels
        curvatures = np.exp(outputs - 2 * softplus)
    else:
        losses = (outputs - labels) ** 2 / 2
        slopes = outputs - labels
        curvatures = 1.0
    derivatives = {"slope": weights * slopes, "curvature": weights * curvatures}
    return shard | derivatives | {"loss": (weights * losses).sum()}


def _compute_partial_derivatives(shard: dict) -> dict[int, tuple]:
    """Sum the shard's gradients and curvatures per coefficient. Return (slots, sums) by owning shard."""
    sums = np.zeros((2, len(shard["slots"])))
    for total, derivatives, power in zip(
        sums, (shard["slope"], shard["curvature"]), (1, 2)
    ):
        total[: len(shard["numbers"])] = shard["numbers"] ** power @ derivatives
        for local_indices in shard["uses"]:
            total += np.bincount(local_indices, derivatives, len(total))
    return {
        owner: (shard["slots"][indices], sums[:, indices])
        for owner, indices in shard["holders"].items()
    }


def _with_directions(penalty: float, shard: dict, inbox: dict) -> dict:
    """Add each coefficient's diagonal Newton `direction`, and the partial `sums` for `_compute_block_sums`."""
    coefs = shard["value"]
    step = shard["step"]
    bounds = shard["bounds"]
    dense = len(shard["numbers"])
    penalties = np.full(len(coefs), float(penalty))
    penalties[bounds[dense + _INTERCEPT] : bounds[dense]] = 0
    gradient, curvature = totals = np.array([penalties * coefs, penalties])
    for slots, sums in inbox.values():
        totals[:, slots] += sums
    direction = np.divide(
        -gradient, curvature, out=np.zeros(len(coefs)), where=curvature != 0
    )

    def summarize_block(
        v: np.ndarray, p: np.ndarray, g: np.ndarray, d: np.ndarray, s: np.ndarray
    ) -> list[float]:
        max_update = np.abs([d, s]).max(initial=0)
        return [
            max_update,
            p @ v**2 / 2,
            len(v),
            d.sum(),
            g.sum(),
            g @ d,
            g @ s,
            d @ d,
            d @ s,
            s @ s,
        ]

    by_block = (
        np.split(array, bounds[1:-1])
        for array in (coefs, penalties, gradient, direction, step)
    )
    sums = np.array(list(map(summarize_block, *by_block)))
    sums[dense + _INTERCEPT, 1] += shard["loss"]
    requested_slots = {sender: slots for sender, (slots, _) in inbox.items()}
    return shard | {
        "direction": direction,
        "sums": sums,
        "asked": requested_slots,
        "slope": None,
    }


def _compute_block_sums(partials: list[np.ndarray], dense: int) -> dict[int, Row]:
    """Merge the shards' partial aggregates into one Row per block (a feature or the intercept)."""
    blocks = {}
    max_updates = np.max(partials, axis=0)[:, 0]
    for k, (_, objective, count, total, gradient, *sums) in enumerate(
        np.sum(partials, axis=0).tolist()
    ):
        if count:
            blocks[k - dense] = Row(
                objective=objective,
                movement=max_updates[k],
                mean=total / count,
                gradient=gradient,
                slopes=sums[:2],
                products=[max(sums[2] - total**2 / count, 0.0), *sums[3:]],
            )
    return blocks


def _compute_centring_shifts(blocks: dict[int, Row]) -> dict[int, float]:
    """Return shifts that mean-centre each categorical feature's search direction.

    The intercept absorbs the means, so the model's outputs are unchanged.
    """
    means = {
        block_id: block.mean for block_id, block in blocks.items() if block_id >= 0
    }
    return {block_id: -mean for block_id, mean in means.items()} | {
        _INTERCEPT: sum(means.values())
    }


def _get_requested_directions(shard: dict) -> dict[int, np.ndarray]:
    return {
        sender: shard["direction"][slots] for sender, slots in shard["asked"].items()
    }


def _with_output_directions(shard: dict, inbox: dict) -> dict:
    """Add each row's `output_direction`, and the loss Hessian (`plane`) along it and the previous step."""
    coef_directions = np.empty(len(shard["slots"]))
    dense = len(shard["numbers"])
    for owner, indices in shard["holders"].items():
        coef_directions[indices] = inbox[owner]
    direction = coef_directions[:dense] @ shard["numbers"] + coef_directions[
        shard["uses"]
    ].sum(axis=0)
    step = shard["output_step"]
    hessian_terms = (
        np.array([direction * direction, direction * step, step * step])
        @ shard["curvature"]
    )
    return shard | {
        "output_direction": direction,
        "plane": hessian_terms,
        "curvature": None,
    }


def _newton_step(
    blocks: dict[int, Row], curvature: np.ndarray, penalty: float
) -> tuple[float, float]:
    """Solve the 2x2 Newton system for the step sizes along the search direction and the previous step."""
    slopes = np.sum([block.slopes for block in blocks.values()], axis=0)
    hessian_terms = curvature.copy()
    for block_id, block in blocks.items():
        if block_id >= 0:
            slopes[0] += block.mean * (blocks[_INTERCEPT].gradient - block.gradient)
            hessian_terms += penalty * np.array(block.products)
        elif block_id != _INTERCEPT:
            hessian_terms += penalty * np.array([block.mean**2, *block.products[1:]])
    norms = np.sqrt(np.where(hessian_terms[[0, 2]] > 0, hessian_terms[[0, 2]], 1.0))
    hessian = hessian_terms[[[0, 1], [1, 2]]] / np.outer(norms, norms)
    return tuple(
        (np.linalg.lstsq(hessian, -slopes / norms, rcond=1e-10)[0] / norms).tolist()
    )
