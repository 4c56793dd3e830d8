"""Markov attribution: credit each channel by the drop in conversion probability when it is removed.

A channel's removal effect is 1 - q / p, where p is the probability of reaching Conv from Start and q is
the probability of doing so without visiting the channel. Its share is its effect over the sum of all effects.

Spark aggregates journeys into edge counts, whose size depends on the number of channels, not on traffic.
Graphs of up to 2,000 states are solved in a single task and larger ones in `tiled_chains`, with the same
results. Posterior draws are distributed across tasks in blocks that shrink as the graph grows. Larger
graphs are sampled tile by tile from the same distribution. For graphs whose state count grows with the
data, see `item_attribution`.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    to_json,
    try_divide,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.functions.randomness import shuffle_key
from tillwise.operators.journeys import (
    CONV,
    NULL,
    START,
    channel_traffic,
    journey_totals,
    transition_counts,
)
from tillwise.operators.ordering import with_rank
from tillwise.operators.skew import join_lookup
from tillwise.operators.tiled_chains import absorb_in_tiles, draw_in_tiles
from tillwise.session import rows_per_task
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import union_by_name

# Effects below this threshold are numerical noise and are treated as 0.
NEGLIGIBLE_EFFECT = 1e-12

_DRAWS_PER_TASK = 1_000
# Approximate budget of multiplications per task, where each draw costs states**3.
_WORK_PER_TASK = 1e10
# Graphs with more states than this use the tiled solver.
_DENSE_STATES = 2_000
_MATRIX_CELLS_IN_MEMORY = 4_000_000
# Number of hash buckets for a tiled graph's channels. Every pair of buckets is compared.
_CHANNEL_GROUPS = 32


@dataclass(frozen=True)
class Posterior:
    """Settings for sampling each non-terminal state's transition probabilities from Dirichlet(counts + prior).

    The prior covers all states, including Start and unobserved transitions. Draws are reproducible by seed.
    """

    draws: int = 4_000
    prior: float = 1.0
    seed: int = 42


def removal_effects(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each channel's `p_conversion`, `p_without`, removal effect and share from observed counts."""

    def solve(graph: pa.Table) -> dict:
        transitions = _TransitionGraph.of(graph)
        p_conversion, p_through = _solve_absorption_probabilities(transitions.matrix())
        p_attributed = np.minimum(p_through, p_conversion)[
            p_through >= NEGLIGIBLE_EFFECT * p_conversion
        ]
        return {
            "channel": transitions.channels,
            "touches": np.rint(transitions.leaving[1:]),
            "p_through": p_through,
            "p_conversion": np.full(len(p_through), p_conversion),
            "all_through": np.full(len(p_through), p_attributed.sum()),
        }

    schema = "channel string, touches bigint, p_through double, p_conversion double, all_through double"
    small_graphs, tiled = _route_graphs_by_size(edges, by)
    solved = _apply_per_graph(small_graphs, by, solve, schema)
    p_attributed = f"IF(p_through < {NEGLIGIBLE_EFFECT}D * p_conversion, 0D, least(p_through, p_conversion))"
    if tiled is not None:
        channels = join_lookup(
            tiled.where(col("channel") != START),
            _select_conversion_probability(tiled, by),
            by,
        )
        totals = channels.groupBy(*by).agg(expr(f"sum({p_attributed}) AS all_through"))
        solved = union_by_name([solved, join_lookup(channels, totals, by)])
    return solved.select(
        *by,
        "channel",
        "touches",
        "p_conversion",
        expr("greatest(p_conversion - p_through, 0D) AS p_without"),
        expr(f"try_divide({p_attributed}, p_conversion) AS removal_effect"),
        expr(f"try_divide({p_attributed}, all_through) AS share"),
    )


def conversion_probability(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the probability of reaching Conv from Start under the observed transition frequencies."""

    def solve(graph: pa.Table) -> dict:
        p_conversion, _ = _solve_absorption_probabilities(
            _TransitionGraph.of(graph).matrix()
        )
        return {"p_conversion": [float(p_conversion)]}

    small_graphs, tiled = _route_graphs_by_size(edges, by)
    solved = _apply_per_graph(small_graphs, by, solve, "p_conversion double")
    return (
        solved
        if tiled is None
        else union_by_name([solved, _select_conversion_probability(tiled, by)])
    )


def sample_posterior(
    edges: DataFrame, posterior: Posterior = Posterior(), by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per `draw` and channel, with its `effect`, its `share` and the draw's `p_conversion`.

    An edge with a count of 0 adds its states to the graph without adding evidence.
    """

    def solve(graph: pa.Table) -> dict:
        channels, draw_ids, p_conversion, effects = _sample_posterior_block(
            graph, posterior
        )
        channel_indices = np.tile(np.arange(len(channels)), len(draw_ids))
        return {
            "draw": np.repeat(draw_ids, len(channels)),
            "channel": pa.array(channels, pa.string()).take(channel_indices),
            "p_conversion": np.repeat(p_conversion, len(channels)),
            "effect": effects.ravel(),
            "share": (effects / effects.sum(axis=1, keepdims=True)).ravel(),
        }

    schema = (
        "draw int, channel string, p_conversion double, effect double, share double"
    )
    small_graphs, tiled = _route_graphs_by_size(
        edges, by, partial(draw_in_tiles, **asdict(posterior))
    )
    draws = _apply_per_graph(
        _replicate_per_draw_block(small_graphs, by, posterior),
        by,
        solve,
        schema,
        "first",
    )
    if tiled is None:
        return draws
    effects = _compute_tiled_draw_effects(tiled, by)
    keys = [*by, "draw"]
    totals = effects.groupBy(*keys).agg(F.sum("effect").alias("total"))
    shares = join_lookup(effects, totals, keys).withColumn(
        "share", try_divide("effect", "total")
    )
    return union_by_name([draws, shares.select(draws.columns)])


def channel_dominance(
    edges: DataFrame, posterior: Posterior = Posterior(), by: Sequence[str] = ()
) -> DataFrame:
    """Compute the fraction of draws in which `channel_a` has a strictly larger share than `channel_b`.

    Wins are pre-aggregated within each block of draws, so only the counts are shuffled.
    """

    def solve(graph: pa.Table) -> dict:
        channels, *_, effects = _sample_posterior_block(graph, posterior)
        wins = np.zeros((len(channels), len(channels)), np.int64)
        for i in range(len(channels)):
            wins[i] = (effects[:, [i]] > effects).sum(axis=0)
        a, b = np.nonzero(~np.eye(len(channels), dtype=bool))
        names = pa.array(channels, pa.string())
        return {
            "channel_a": names.take(a),
            "channel_b": names.take(b),
            "wins": wins[a, b],
        }

    schema = "channel_a string, channel_b string, wins bigint"
    small_graphs, tiled = _route_graphs_by_size(
        edges, by, partial(draw_in_tiles, **asdict(posterior))
    )
    win_counts = _apply_per_graph(
        _replicate_per_draw_block(small_graphs, by, posterior),
        by,
        solve,
        schema,
        "first",
    )
    if tiled is not None:
        win_counts = union_by_name(
            [
                win_counts,
                _count_pairwise_wins(_compute_tiled_draw_effects(tiled, by), by),
            ]
        )
    probability = (F.sum("wins") / posterior.draws).alias("probability")
    return win_counts.groupBy(*by, "channel_a", "channel_b").agg(probability)


def share_intervals(draws: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each channel's median share, its 94% credible interval and the median removal effect."""
    return (
        draws.groupBy(*by, "channel")
        .agg(_sorted_draws("share"), _sorted_draws("effect"))
        .select(
            *by,
            "channel",
            _percentile("share", 50).alias("post_median"),
            _percentile("share", 3).alias("ci94_lo"),
            _percentile("share", 97).alias("ci94_hi"),
            _percentile("effect", 50).alias("removal_effect_med"),
        )
    )


def effect_intervals(draws: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each channel's median removal effect and its 94% credible interval."""
    return (
        draws.groupBy(*by, "channel")
        .agg(_sorted_draws("effect"))
        .select(
            *by,
            "channel",
            _percentile("effect", 50).alias("removal_effect_med"),
            _percentile("effect", 3).alias("ci94_lo"),
            _percentile("effect", 97).alias("ci94_hi"),
        )
    )


def attribution_report(
    edges: DataFrame, draws: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compare last-touch, maximum-likelihood Markov and posterior attribution, with one row per channel."""
    markov = removal_effects(edges, by).select(
        *by, "channel", col("share").alias("markov_mle")
    )
    return combine_channel_tables(
        [channel_traffic(edges, by), markov, share_intervals(draws, by)], by
    ).select(
        *by,
        "channel",
        try_divide("credited", "conversions").alias("last_touch"),
        "markov_mle",
        "post_median",
        "ci94_lo",
        "ci94_hi",
        "removal_effect_med",
        expr("post_median * conversions AS conv_credit_med"),
    )


def combine_channel_tables(
    tables: Sequence[DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Merge the columns of several per-channel tables using a single shuffle."""
    keys = [*by, "channel"]
    combined = union_by_name(tables)
    return combined.groupBy(*keys).agg(
        *(F.max(c).alias(c) for c in combined.columns if c not in keys)
    )


def interval_by_volume(
    journeys: DataFrame,
    order: Sequence[str],
    sizes: Sequence[int] = (2_000,),
    posterior: Posterior = Posterior(),
) -> DataFrame:
    """Compute share intervals in percent for each sample size in `sizes` and for the full table.

    A sample is the first N journeys sorted by `order`. Every sample includes all of the table's channels
    as states, so the intervals are comparable.
    """

    def take_first_journeys(size: int) -> DataFrame:
        if size <= rows_per_task(journeys.sparkSession):
            return journeys.orderBy(*order).limit(size)
        return with_rank(journeys, order).where(col("rank") <= size)

    labels = [f"first_{size}" for size in sizes]
    all_edges = (
        transition_counts(journeys)
        .withColumn("volume", explode(lit([*labels, "all"])))
        .withColumn("n", expr("IF(volume = 'all', n, 0)"))
    )
    sample_edges = (
        transition_counts(take_first_journeys(size)).withColumn("volume", lit(label))
        for size, label in zip(sizes, labels)
    )
    edges = materialize(union_by_name([all_edges, *sample_edges]))
    return (
        share_intervals(sample_posterior(edges, posterior, ["volume"]), ["volume"])
        .join(journey_totals(edges, ["volume"]), "volume")
        .selectExpr(
            "volume",
            "channel",
            "journeys",
            "conversions",
            "100 * post_median AS median_pct",
            "100 * ci94_lo AS lo_pct",
            "100 * ci94_hi AS hi_pct",
            "100 * ci94_hi - 100 * ci94_lo AS width_pct",
        )
    )


def _sorted_draws(metric_col: str) -> Column:
    """Aggregate a channel's values into a sorted array. The array has one element per draw."""
    return sort_array(collect_list(metric_col)).alias(metric_col)


def _percentile(array_col: str, percent: int) -> Column:
    position = f"(size({array_col}) - 1) * {percent} / 100D"
    lower = f"{array_col}[int(floor({position}))]"
    upper = f"{array_col}[int(ceil({position}))]"
    return expr(f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))")


def _graph_sizes(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    return edges.groupBy(*by).agg(count_distinct("src").alias("states"))


def _route_graphs_by_size(
    edges: DataFrame,
    by: Sequence[str],
    tiled_solver: Callable[[DataFrame], DataFrame] = absorb_in_tiles,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the edges of graphs that fit in one task, and `tiled_solver` results for the rest (or None)."""
    observation = Observation()
    edges = materialize(
        edges.select(*by, "src", "dst", "n").observe(
            observation, count("*").alias("rows")
        )
    )
    large_graphs = _graph_sizes(edges, by).where(col("states") > _DENSE_STATES)
    if observation.get["rows"] <= _DENSE_STATES or large_graphs.isEmpty():
        return edges, None
    graph_ids = materialize(
        large_graphs.select(*by, to_json(struct(*by, "states")).alias("graph"))
    )
    tagged_edges = join_lookup(edges, graph_ids, by)
    solved = tiled_solver(tagged_edges.where("graph IS NOT NULL").drop(*by))
    solved = join_lookup(
        solved.withColumnRenamed("state", "channel"), graph_ids, ["graph"]
    )
    return tagged_edges.where("graph IS NULL").drop("graph"), materialize(
        solved.drop("graph")
    )


def _select_conversion_probability(solved: DataFrame, by: Sequence[str]) -> DataFrame:
    return solved.where(col("channel") == START).select(
        *by, col("p_through").alias("p_conversion")
    )


def _compute_tiled_draw_effects(solved: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each channel's removal `effect` per draw from the tiled solver's output."""
    keys = [*by, "draw"]
    channels = join_lookup(
        solved.where(col("channel") != START),
        _select_conversion_probability(solved, keys),
        keys,
    )
    effect = expr(
        "try_divide(least(greatest(p_through, 0D), p_conversion), p_conversion)"
    )
    return channels.withColumn("effect", effect)


def _count_pairwise_wins(effects: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the draws in which `channel_a` has a larger effect than `channel_b`."""
    effects_by_draw = expr(
        "sort_array(collect_list(struct(draw, effect))).effect AS effects"
    )
    bucketed = materialize(
        effects.groupBy(*by, "channel").agg(effects_by_draw)
    ).selectExpr(
        "*",
        f"int(pmod(xxhash64(channel), {_CHANNEL_GROUPS})) AS own",
        f"explode(sequence(0, {_CHANNEL_GROUPS - 1})) AS other",
    )

    def build_side(name: str, i: str, j: str) -> DataFrame:
        join_key = struct(*by, col(i).alias("i"), col(j).alias("j"))
        return bucketed.select(join_key, "channel", "effects").toDF(
            "meeting", f"channel_{name}", name
        )

    wins = expr(
        "bigint(size(array_remove(zip_with(a, b, (x, y) -> (x > y) IS TRUE), false))) AS wins"
    )
    pairs = build_side("a", "own", "other").join(
        build_side("b", "other", "own").hint("shuffle_hash"), "meeting"
    )
    keys = [col("meeting")[key].alias(key) for key in by]
    return pairs.where("channel_a <> channel_b").select(
        *keys, "channel_a", "channel_b", wins
    )


def _replicate_per_draw_block(
    edges: DataFrame, by: Sequence[str], posterior: Posterior
) -> DataFrame:
    """Replicate each group's edges per block of draws, adding its `first` draw, size (`step`) and `seed`."""
    block_size = expr(
        f"int(least(ceil({_WORK_PER_TASK} / pow(greatest(states, 1), 3)), {_DRAWS_PER_TASK}))"
    )
    blocks = join_lookup(
        edges, _graph_sizes(edges, by).select(*by, block_size.alias("step")), by
    )
    # These partitions are small but compute-heavy, so fix their count to stop AQE from coalescing them.
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism
    return (
        blocks.withColumn(
            "first", expr(f"explode(sequence(0, {posterior.draws - 1}, step))")
        )
        .repartition(num_partitions, *by, "first")
        .withColumn("seed", shuffle_key(posterior.seed, *by, "first"))
    )


def _apply_per_graph(
    edges: DataFrame,
    by: Sequence[str],
    solve: Callable[[pa.Table], dict],
    schema: str,
    *block: str,
) -> DataFrame:
    """Apply `solve` to the edges, grouped by `by` and any `block` columns."""
    solver_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(solver_schema)

    def solve_group(graph: pa.Table) -> pa.Table:
        result = pa.table(solve(graph)).cast(arrow_schema)
        keys = [graph[key].take(np.zeros(len(result), np.int64)) for key in by]
        return pa.table(keys + result.columns, [*by, *result.column_names])

    output_schema = StructType(
        [edges.schema[key] for key in by] + solver_schema.fields
    ).toNullable()
    return edges.groupBy(*by, *block).applyInArrow(solve_group, output_schema)


@dataclass(frozen=True)
class _TransitionGraph:
    """A graph's edge list, with states indexed in the order Start, channels, Conv, Null."""

    channels: list[str]
    sources: np.ndarray
    targets: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, graph: pa.Table) -> Self:
        sources = graph["src"].to_pylist()
        targets = graph["dst"].to_pylist()
        channels = sorted({*sources, *targets} - {START, CONV, NULL})
        state_index = {
            state: i for i, state in enumerate([START, *channels, CONV, NULL])
        }
        indices = (
            np.array([state_index[state] for state in states])
            for states in (sources, targets)
        )
        return cls(channels, *indices, graph["n"].to_numpy().astype(float))

    @property
    def leaving(self) -> np.ndarray:
        return np.bincount(self.sources, self.counts, len(self.channels) + 1)

    def matrix(self) -> np.ndarray:
        """Return the transition count matrix: a row for Start and each channel, and a column per state."""
        counts = np.zeros((len(self.channels) + 1, len(self.channels) + 3))
        np.add.at(counts, (self.sources, self.targets), self.counts)
        return counts


def _solve_absorption_probabilities(
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the conversion probability and, per channel, the probability of visiting it and converting.

    The latter is the probability of ever reaching the channel times that of converting from it. Both
    follow from the fundamental matrix, so one inversion replaces a solve per removed channel.
    """
    row_sums = weights.sum(axis=-1, keepdims=True)
    transition_probs = weights / np.where(row_sums > 0, row_sums, 1.0)
    num_states = weights.shape[-2]
    fundamental = np.linalg.inv(np.eye(num_states) - transition_probs[..., :num_states])
    p_convert_from = np.einsum(
        "...ij,...j->...i", fundamental, transition_probs[..., num_states]
    )
    p_reach = fundamental[..., 0, :] / np.diagonal(fundamental, axis1=-2, axis2=-1)
    return p_convert_from[..., 0], (p_reach * p_convert_from)[..., 1:]


def _sample_posterior_block(
    graph: pa.Table, posterior: Posterior
) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Sample one block of draws. Return the channels, draw IDs, conversion probabilities and effects."""
    transitions = _TransitionGraph.of(graph)
    start = graph["first"][0].as_py()
    block_size = graph["step"][0].as_py()
    counts = transitions.matrix()
    draw_ids = np.arange(start, min(start + block_size, posterior.draws))
    rng = np.random.default_rng(graph["seed"][0].as_py() % 2**64)

    def sample_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        batch_size = max(1, _MATRIX_CELLS_IN_MEMORY // counts.size)
        for offset in range(0, len(draw_ids), batch_size):
            shape = (min(batch_size, len(draw_ids) - offset), *counts.shape)
            yield _solve_absorption_probabilities(
                rng.standard_gamma(counts + posterior.prior, shape)
            )

    p_conversion, p_through = map(np.concatenate, zip(*sample_batches()))
    return (
        transitions.channels,
        draw_ids,
        p_conversion,
        np.clip(p_through / p_conversion[:, None], 0.0, 1.0),
    )
